-- Each saved range labelled by whether it can still be read.
WITH r AS (SELECT DISTINCT load_id, topic, "partition", start_offset, stop_offset FROM load_checkpoints),
b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM log_records GROUP BY 1, 2),
j AS (
    SELECT r.*, coalesce(b.lo, 0) AS lo, coalesce(b.hi, 0) AS hi
    FROM r LEFT JOIN b USING (topic, "partition")
)
SELECT load_id, topic, "partition", start_offset, stop_offset,
       CASE WHEN start_offset > hi THEN 'beyond_end'
            WHEN start_offset >= stop_offset THEN 'empty'
            WHEN start_offset < lo THEN 'expired'
            WHEN stop_offset > hi THEN 'beyond_end'
            ELSE 'ok' END AS status
FROM j
