-- For each declared partition and each of 336 hour marks from 2025-03-03, the least
-- offset stamped at or after the mark, else the partition's end.
WITH decl AS (SELECT DISTINCT topic, "partition" FROM partition_leaders),
hours AS (
    SELECT TIMESTAMPTZ '2025-03-03 00:00:00+00' + k * INTERVAL 1 HOUR AS hour FROM range(336) r(k)
),
ends AS (SELECT topic, "partition", max("offset") + 1 AS hi FROM log_records GROUP BY 1, 2),
firsts AS (
    SELECT d.topic, d."partition", h.hour, min(l."offset") AS first_offset
    FROM decl d CROSS JOIN hours h
    LEFT JOIN log_records l
      ON l.topic = d.topic AND l."partition" = d."partition" AND l."timestamp" >= h.hour
    GROUP BY 1, 2, 3
)
SELECT f.topic, f."partition", f.hour, coalesce(f.first_offset, e.hi, 0) AS "offset"
FROM firsts f LEFT JOIN ends e USING (topic, "partition")
