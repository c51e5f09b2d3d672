-- Per declared partition: records at or after the committed offset, and those whose
-- retention (timestamp + retention_ms, delete policy only) ends before the newest
-- record time in the log plus 24 hours.
WITH decl AS (SELECT DISTINCT topic, "partition" FROM partition_leaders),
b AS (SELECT topic, "partition", min("offset") AS lo FROM log_records GROUP BY 1, 2),
saved AS (
    SELECT topic, "partition", arg_max(stop_offset, load_id) AS s
    FROM load_checkpoints WHERE status = 'done' GROUP BY 1, 2
),
c AS (
    SELECT d.topic, d."partition", coalesce(sv.s, b.lo, 0) AS committed
    FROM decl d LEFT JOIN b USING (topic, "partition") LEFT JOIN saved sv USING (topic, "partition")
),
newest AS (SELECT coalesce(max(epoch_us("timestamp")), 0) AS us FROM log_records),
pol AS (
    SELECT topic, retention_ms * 1000 AS ret_us FROM log_topics
    WHERE list_contains(string_split(cleanup_policy, ','), 'delete') AND retention_ms > 0
),
recs AS (
    SELECT topic, "partition", "offset", any_value(epoch_us("timestamp")) AS ts_us
    FROM log_records GROUP BY 1, 2, 3
),
pend AS (
    SELECT c.topic, c."partition", r."offset", r.ts_us + pol.ret_us AS exp_us
    FROM c JOIN recs r ON r.topic = c.topic AND r."partition" = c."partition" AND r."offset" >= c.committed
    LEFT JOIN pol ON pol.topic = c.topic
),
agg AS (
    SELECT p.topic, p."partition", count(*) AS n,
           count(*) FILTER (WHERE p.exp_us < newest.us + 24 * 3600000000) AS n_exp,
           min(p.exp_us) FILTER (WHERE p.exp_us < newest.us + 24 * 3600000000) AS first_us
    FROM pend p, newest GROUP BY 1, 2
)
SELECT c.topic, c."partition", CAST(c.committed AS BIGINT) AS committed_offset,
       CAST(coalesce(agg.n, 0) AS BIGINT) AS pending_records,
       CAST(coalesce(agg.n_exp, 0) AS BIGINT) AS expiring_records,
       make_timestamp(agg.first_us) AS first_expiry,
       (agg.first_us - newest.us) / 3600000000.0 AS hours_left
FROM c LEFT JOIN agg USING (topic, "partition"), newest
