-- Committed offset, end, and records and bytes still to load, per declared partition.
WITH decl AS (SELECT DISTINCT topic, "partition" FROM partition_leaders),
b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM log_records GROUP BY 1, 2),
m AS (SELECT topic, "partition", coalesce(lo, 0) AS lo, coalesce(hi, 0) AS hi FROM decl LEFT JOIN b USING (topic, "partition")),
saved AS (
    SELECT topic, "partition", arg_max(stop_offset, load_id) AS s
    FROM load_checkpoints WHERE status = 'done' GROUP BY 1, 2
),
c AS (SELECT m.topic, m."partition", coalesce(s, lo) AS committed, hi FROM m LEFT JOIN saved USING (topic, "partition")),
recs AS (
    SELECT DISTINCT topic, "partition", "offset",
           coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0) AS size
    FROM log_records
),
p AS (
    SELECT c.topic, c."partition", count(r."offset") AS n, sum(r.size) AS bytes
    FROM c LEFT JOIN recs r ON r.topic = c.topic AND r."partition" = c."partition" AND r."offset" >= c.committed
    GROUP BY 1, 2
)
SELECT c.topic, c."partition", c.committed AS committed_offset, c.hi AS latest_offset,
       CAST(p.n AS BIGINT) AS pending_records, CAST(coalesce(p.bytes, 0) AS BIGINT) AS pending_bytes
FROM c JOIN p USING (topic, "partition")
