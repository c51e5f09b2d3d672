-- Resume offsets after reading [at 2025-03-08, at 2025-03-12) everywhere except audit.lines.
WITH decl AS (SELECT DISTINCT topic, "partition" FROM partition_leaders),
b AS (
    SELECT topic, "partition", max("offset") + 1 AS hi,
           min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-03-08 00:00:00+00') AS t1,
           min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-03-12 00:00:00+00') AS t2
    FROM log_records GROUP BY 1, 2
),
m AS (SELECT topic, "partition", coalesce(t1, hi, 0) AS a1, coalesce(t2, hi, 0) AS a2 FROM decl LEFT JOIN b USING (topic, "partition")),
rd AS (
    SELECT l.topic, l."partition", max(l."offset") + 1 AS read_to
    FROM log_records l JOIN m USING (topic, "partition")
    WHERE l.topic <> 'audit.lines' AND l."offset" >= m.a1 AND l."offset" < m.a2
    GROUP BY 1, 2
)
SELECT topic, "partition", greatest(a1, coalesce(read_to, a1)) AS "offset" FROM m LEFT JOIN rd USING (topic, "partition")
