-- Records and bytes per topic per UTC hour of record time.
WITH rec AS (
    SELECT topic, "partition", "offset", any_value("timestamp") AS ts,
           any_value(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS size
    FROM log_records WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
)
SELECT topic, date_trunc('hour', ts) AS hour, count(*) AS n_records, CAST(sum(size) AS BIGINT) AS n_bytes
FROM rec GROUP BY 1, 2
