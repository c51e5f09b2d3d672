-- Records in the upper half [earliest + (end - earliest) div 2, end) of every declared partition.
WITH decl AS (SELECT DISTINCT topic, "partition" FROM partition_leaders),
b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM log_records GROUP BY 1, 2),
m AS (SELECT topic, "partition", coalesce(lo, 0) AS lo, coalesce(hi, 0) AS hi FROM decl LEFT JOIN b USING (topic, "partition")),
r AS (SELECT topic, "partition", lo + (hi - lo) // 2 AS a, hi AS z FROM m)
SELECT DISTINCT l.topic, l."partition", l."offset", l.key, l.value, l."timestamp"
FROM log_records l JOIN r USING (topic, "partition")
WHERE l."offset" >= r.a AND l."offset" < r.z
