-- Every retained record of the declared partitions, once.
SELECT DISTINCT l.key, l.value, l.topic, l."partition", l."offset", l."timestamp", l."timestampType"
FROM log_records l JOIN (SELECT DISTINCT topic, "partition" FROM partition_leaders) d USING (topic, "partition")
