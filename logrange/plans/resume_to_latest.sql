-- Records from each declared partition's resume point (saved offset, at least the earliest) to its end.
WITH decl AS (SELECT DISTINCT topic, "partition" FROM partition_leaders),
b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM log_records GROUP BY 1, 2),
m AS (SELECT topic, "partition", coalesce(lo, 0) AS lo, coalesce(hi, 0) AS hi FROM decl LEFT JOIN b USING (topic, "partition")),
saved AS (
    SELECT topic, "partition", arg_max(stop_offset, load_id) AS s
    FROM load_checkpoints WHERE status = 'done' GROUP BY 1, 2
),
st AS (SELECT m.topic, m."partition", greatest(coalesce(s, lo), lo) AS a, hi FROM m LEFT JOIN saved USING (topic, "partition"))
SELECT DISTINCT l.topic, l."partition", l."offset", l.key, l.value, l."timestamp"
FROM log_records l JOIN st USING (topic, "partition")
WHERE l."offset" >= st.a AND l."offset" < st.hi
