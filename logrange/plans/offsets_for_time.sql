-- First offset stamped at or after 2025-03-12 per declared partition, else its end.
WITH decl AS (SELECT DISTINCT topic, "partition" FROM partition_leaders),
b AS (
    SELECT topic, "partition", max("offset") + 1 AS hi,
           min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-03-12 00:00:00+00') AS t
    FROM log_records GROUP BY 1, 2
)
SELECT topic, "partition", coalesce(t, hi, 0) AS "offset"
FROM decl LEFT JOIN b USING (topic, "partition")
