-- Which of three chained loads (cut at 2025-03-08 and 2025-03-12) reads each record.
WITH decl AS (SELECT DISTINCT topic, "partition" FROM partition_leaders),
b AS (
    SELECT topic, "partition", max("offset") + 1 AS hi,
           min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-03-08 00:00:00+00') AS t1,
           min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-03-12 00:00:00+00') AS t2
    FROM log_records GROUP BY 1, 2
),
m AS (SELECT topic, "partition", coalesce(t1, hi, 0) AS a1, coalesce(t2, hi, 0) AS a2 FROM decl JOIN b USING (topic, "partition")),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records)
SELECT CAST(CASE WHEN "offset" < a1 THEN 0 WHEN "offset" < a2 THEN 1 ELSE 2 END AS INTEGER) AS load_id,
       topic, "partition", "offset"
FROM o JOIN m USING (topic, "partition")
