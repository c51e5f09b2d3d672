-- Offsets of [0, end) no done load covered, cut at the earliest offset into lost and recoverable.
WITH decl AS (SELECT DISTINCT topic, "partition" FROM partition_leaders),
b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM log_records GROUP BY 1, 2),
m AS (SELECT topic, "partition", coalesce(lo, 0) AS lo, coalesce(hi, 0) AS hi FROM decl LEFT JOIN b USING (topic, "partition")),
r AS (
    SELECT DISTINCT c.topic, c."partition", greatest(c.start_offset, 0) AS a, least(c.stop_offset, m.hi) AS b
    FROM load_checkpoints c JOIN m USING (topic, "partition")
    WHERE c.status = 'done' AND greatest(c.start_offset, 0) < least(c.stop_offset, m.hi)
),
s AS (SELECT topic, "partition", a, b FROM r UNION ALL SELECT topic, "partition", hi, hi FROM m),
c AS (
    SELECT *, coalesce(max(b) OVER (PARTITION BY topic, "partition" ORDER BY a, b
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS covered
    FROM s
),
g AS (
    SELECT c.topic, c."partition", c.covered AS gs, c.a AS ge, m.lo
    FROM c JOIN m USING (topic, "partition") WHERE c.a > c.covered
)
SELECT topic, "partition", gs AS gap_start, least(ge, lo) AS gap_stop, 'lost' AS status FROM g WHERE gs < lo
UNION ALL
SELECT topic, "partition", greatest(gs, lo) AS gap_start, ge AS gap_stop, 'recoverable' AS status FROM g WHERE ge > lo
