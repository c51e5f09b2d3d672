-- Every backlog record with the catch-up chunk (about 8,388,608 bytes) that loads it.
WITH decl AS (SELECT DISTINCT topic, "partition" FROM partition_leaders),
b AS (SELECT topic, "partition", min("offset") AS lo FROM log_records GROUP BY 1, 2),
m AS (SELECT topic, "partition", coalesce(lo, 0) AS lo FROM decl LEFT JOIN b USING (topic, "partition")),
saved AS (
    SELECT topic, "partition", arg_max(stop_offset, load_id) AS s
    FROM load_checkpoints WHERE status = 'done' GROUP BY 1, 2
),
st AS (SELECT m.topic, m."partition", greatest(coalesce(s, lo), lo) AS a FROM m LEFT JOIN saved USING (topic, "partition")),
recs AS (
    SELECT DISTINCT topic, "partition", "offset",
           coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0) AS size
    FROM log_records
),
p AS (
    SELECT r.*, coalesce(sum(size) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
    FROM recs r JOIN st USING (topic, "partition") WHERE r."offset" >= st.a
)
SELECT topic, "partition", "offset", CAST(prior // 8388608 AS BIGINT) AS chunk FROM p
