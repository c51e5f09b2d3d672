WITH records AS (
    SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key, value, timestamp FROM log_records
), changes AS (
    SELECT DISTINCT topic, partition, leader_epoch, since FROM partition_leaders WHERE leader_epoch > 0
), ranges AS (
    SELECT c.topic, c.partition,
        coalesce(min("offset") FILTER (timestamp >= since - INTERVAL 1 HOUR), max("offset") + 1) AS start,
        coalesce(min("offset") FILTER (timestamp >= since + INTERVAL 1 HOUR), max("offset") + 1) AS stop
    FROM changes c JOIN records r ON r.topic = c.topic AND r.partition = c.partition
    GROUP BY c.topic, c.partition, c.leader_epoch, c.since
)
SELECT r.topic, r.partition, r."offset", any_value(key) AS key, any_value(value) AS value, any_value(timestamp) AS timestamp,
    count(*) AS n_changes
FROM records r JOIN ranges g ON r.topic = g.topic AND r.partition = g.partition AND r."offset" >= start AND r."offset" < stop
GROUP BY r.topic, r.partition, r."offset"
