-- Ranges of loads that started and never finished, with what a replay would read now.
WITH unfinished AS (
    SELECT load_id FROM load_checkpoints GROUP BY 1
    HAVING bool_or(status = 'started') AND NOT bool_or(status = 'done')
),
r AS (
    SELECT DISTINCT c.load_id, c.topic, c."partition", c.start_offset, c.stop_offset
    FROM load_checkpoints c JOIN unfinished USING (load_id)
),
b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM log_records GROUP BY 1, 2)
SELECT r.load_id, r.topic, r."partition", r.start_offset, r.stop_offset,
       (SELECT count(DISTINCT l."offset") FROM log_records l
         WHERE l.topic = r.topic AND l."partition" = r."partition"
           AND l."offset" >= r.start_offset AND l."offset" < r.stop_offset) AS n_records,
       (r.start_offset >= coalesce(b.lo, 0) AND r.stop_offset <= coalesce(b.hi, 0)) AS available
FROM r LEFT JOIN b USING (topic, "partition")
