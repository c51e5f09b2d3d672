-- Per partition: rows, distinct records, offset span, bytes, topic share, time range.
WITH parts AS (
    SELECT topic, "partition" FROM partition_leaders
    UNION
    SELECT topic, "partition" FROM log_records
),
rec AS (
    SELECT topic, "partition", "offset", count(*) AS copies,
           any_value(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS size,
           any_value("timestamp") AS ts
    FROM log_records GROUP BY 1, 2, 3
),
pp AS (
    SELECT topic, "partition", sum(copies) AS n_rows, count(*) AS n_records,
           max("offset") + 1 - min("offset") AS span, sum(size) AS n_bytes,
           min(ts) AS mn, max(ts) AS mx
    FROM rec GROUP BY 1, 2
),
j AS (
    SELECT topic, "partition", CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows,
           CAST(coalesce(n_records, 0) AS BIGINT) AS n_records,
           CAST(coalesce(span, 0) AS BIGINT) AS offset_span,
           CAST(coalesce(n_bytes, 0) AS BIGINT) AS n_bytes, mn, mx
    FROM parts LEFT JOIN pp USING (topic, "partition")
)
SELECT topic, "partition", n_rows, n_records, offset_span, n_bytes,
       CASE WHEN sum(n_records) OVER (PARTITION BY topic) > 0
            THEN n_records / sum(n_records) OVER (PARTITION BY topic) END AS topic_share,
       mn AS min_timestamp, mx AS max_timestamp
FROM j
