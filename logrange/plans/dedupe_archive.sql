-- One row per record with the number of archive rows carrying it.
SELECT any_value(key) AS key, any_value(value) AS value, topic, "partition", "offset",
       any_value("timestamp") AS "timestamp", any_value("timestampType") AS "timestampType", count(*) AS n_copies
FROM log_records GROUP BY topic, "partition", "offset"
