-- Consecutive ranges of about 1,048,576 bytes over each partition's records.
WITH recs AS (
    SELECT DISTINCT topic, "partition", "offset",
           coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0) AS size
    FROM log_records
),
p AS (
    SELECT *, coalesce(sum(size) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
    FROM recs
)
SELECT topic, "partition", CAST(prior // 1048576 AS BIGINT) AS chunk, min("offset") AS start_offset,
       max("offset") + 1 AS stop_offset, count(*) AS n_records, CAST(sum(size) AS BIGINT) AS n_bytes
FROM p GROUP BY 1, 2, 3
