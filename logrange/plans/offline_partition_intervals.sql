-- Leaderless epochs, from their start to the next epoch's start.
WITH e AS (SELECT DISTINCT topic, "partition", leader_epoch, leader, since FROM partition_leaders),
w AS (SELECT *, lead(since) OVER (PARTITION BY topic, "partition" ORDER BY leader_epoch) AS nxt FROM e)
SELECT topic, "partition", leader_epoch, since AS offline_from, nxt AS offline_until FROM w WHERE leader IS NULL
