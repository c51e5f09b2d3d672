-- Done loads whose start differs from the previous done load's stop, per partition.
WITH d AS (
    SELECT DISTINCT load_id, topic, "partition", start_offset, stop_offset
    FROM load_checkpoints WHERE status = 'done'
),
w AS (
    SELECT *, lag(load_id) OVER x AS prev_load_id, lag(stop_offset) OVER x AS prev_stop
    FROM d WINDOW x AS (PARTITION BY topic, "partition" ORDER BY load_id)
)
SELECT topic, "partition", load_id, prev_load_id, prev_stop, start_offset,
       CASE WHEN start_offset > prev_stop THEN 'gap' ELSE 'overlap' END AS kind
FROM w WHERE prev_load_id IS NOT NULL AND start_offset <> prev_stop
