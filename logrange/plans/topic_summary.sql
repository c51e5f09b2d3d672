-- Per topic of log_topics: partitions, empty partitions, records, bytes, distinct keys, time range.
WITH parts AS (
    SELECT topic, "partition" FROM partition_leaders
    UNION
    SELECT topic, "partition" FROM log_records
),
present AS (SELECT DISTINCT topic, "partition" FROM log_records),
pc AS (
    SELECT p.topic, count(*) AS n_partitions,
           count(*) FILTER (WHERE pr.topic IS NULL) AS n_empty_partitions
    FROM parts p LEFT JOIN present pr USING (topic, "partition") GROUP BY 1
),
rec AS (
    SELECT topic, "partition", "offset", any_value(key) AS key,
           any_value(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS size,
           any_value("timestamp") AS ts
    FROM log_records GROUP BY 1, 2, 3
),
rt AS (
    SELECT topic, count(*) AS n_records, sum(size) AS n_bytes, count(DISTINCT key) AS n_distinct_keys,
           min(ts) AS mn, max(ts) AS mx
    FROM rec GROUP BY 1
)
SELECT t.topic, CAST(coalesce(n_partitions, 0) AS BIGINT) AS n_partitions,
       CAST(coalesce(n_empty_partitions, 0) AS BIGINT) AS n_empty_partitions,
       CAST(coalesce(n_records, 0) AS BIGINT) AS n_records,
       CAST(coalesce(n_bytes, 0) AS BIGINT) AS n_bytes,
       CAST(coalesce(n_distinct_keys, 0) AS BIGINT) AS n_distinct_keys,
       mn AS min_timestamp, mx AS max_timestamp
FROM log_topics t LEFT JOIN pc USING (topic) LEFT JOIN rt USING (topic)
