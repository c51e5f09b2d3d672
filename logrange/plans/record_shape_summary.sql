-- Per topic: records with null/empty keys and values, null timestamps, invalid UTF-8 values.
WITH rec AS (
    SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
           any_value("timestamp") AS ts
    FROM log_records GROUP BY 1, 2, 3
)
SELECT topic, count(*) AS n_records,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE octet_length(key) = 0) AS empty_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       count(*) FILTER (WHERE ts IS NULL) AS null_timestamps,
       count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL) AS invalid_utf8_values
FROM rec GROUP BY 1
