-- Orders partitions since their last done load: records, paid orders, paid cents, next offset.
WITH decl AS (SELECT DISTINCT "partition" FROM partition_leaders WHERE topic = 'orders.v2'),
b AS (SELECT "partition", min("offset") AS lo FROM log_records WHERE topic = 'orders.v2' GROUP BY 1),
m AS (SELECT "partition", coalesce(lo, 0) AS lo FROM decl LEFT JOIN b USING ("partition")),
saved AS (
    SELECT "partition", arg_max(stop_offset, load_id) AS s
    FROM load_checkpoints WHERE status = 'done' AND topic = 'orders.v2' GROUP BY 1
),
st AS (SELECT "partition", greatest(coalesce(s, lo), lo) AS start_offset FROM m LEFT JOIN saved USING ("partition")),
rec AS (
    SELECT "partition", "offset", any_value(try(decode(value))) AS s
    FROM log_records WHERE topic = 'orders.v2' GROUP BY 1, 2
),
valid AS MATERIALIZED (SELECT * FROM rec WHERE s IS NOT NULL AND json_valid(s)),
typed AS (
    SELECT "partition", "offset",
           CASE WHEN json_type(s) = 'OBJECT' AND json_type(s, '$.status') = 'VARCHAR'
                THEN json_extract_string(s, '$.status') END AS status,
           CASE WHEN json_type(s) = 'OBJECT' AND json_type(s, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(s, '$.amount') AS DOUBLE) END AS amount
    FROM valid
),
j AS (
    SELECT r."partition", r."offset", t.status, t.amount,
           lower(regexp_replace(t.status, '^\s+|\s+$', '', 'g')) = 'paid' AS paid
    FROM rec r LEFT JOIN typed t USING ("partition", "offset")
)
SELECT st."partition", st.start_offset, count(j."offset") AS n_records,
       count(j."offset") FILTER (WHERE j.paid) AS n_paid,
       CAST(coalesce(sum(round(j.amount * 100)) FILTER (WHERE j.paid), 0) AS BIGINT) AS amount_cents,
       coalesce(max(j."offset") + 1, st.start_offset) AS next_offset
FROM st LEFT JOIN j ON j."partition" = st."partition" AND j."offset" >= st.start_offset
GROUP BY st."partition", st.start_offset
