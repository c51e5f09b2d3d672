-- Records between the offsets 2025-03-08 and 2025-03-12 resolve to, per declared partition.
WITH decl AS (SELECT DISTINCT topic, "partition" FROM partition_leaders),
b AS (
    SELECT topic, "partition", max("offset") + 1 AS hi,
           min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-03-08 00:00:00+00') AS t1,
           min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-03-12 00:00:00+00') AS t2
    FROM log_records GROUP BY 1, 2
),
m AS (SELECT topic, "partition", coalesce(t1, hi, 0) AS a, coalesce(t2, hi, 0) AS z FROM decl LEFT JOIN b USING (topic, "partition"))
SELECT DISTINCT l.topic, l."partition", l."offset", l.key, l.value, l."timestamp"
FROM log_records l JOIN m USING (topic, "partition")
WHERE l."offset" >= m.a AND l."offset" < m.z
