-- Every declared or present partition with its count of distinct offsets.
WITH parts AS (
    SELECT topic, "partition" FROM partition_leaders
    UNION
    SELECT topic, "partition" FROM log_records
)
SELECT p.topic, p."partition", count(DISTINCT l."offset") AS n_records
FROM parts p LEFT JOIN log_records l USING (topic, "partition")
GROUP BY 1, 2
