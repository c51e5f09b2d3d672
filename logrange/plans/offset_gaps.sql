-- Holes between neighbouring present offsets of each partition.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" AS gap_stop FROM p WHERE "offset" > prev + 1
