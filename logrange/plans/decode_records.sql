-- Orders records with the key as text and each JSON field typed only when its JSON type fits.
WITH rec AS (
    SELECT "partition", "offset", any_value(key) AS key, any_value(try(decode(value))) AS s
    FROM log_records WHERE topic = 'orders.v2' GROUP BY 1, 2
),
valid AS MATERIALIZED (SELECT * FROM rec WHERE s IS NOT NULL AND json_valid(s)),
obj AS MATERIALIZED (SELECT * FROM valid WHERE json_type(s) = 'OBJECT'),
typed AS (
    SELECT "partition", "offset",
           CASE WHEN json_type(s, '$.order_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(s, '$.order_id') AS BIGINT) END AS order_id,
           CASE WHEN json_type(s, '$.account') = 'VARCHAR' THEN json_extract_string(s, '$.account') END AS account,
           CASE WHEN json_type(s, '$.status') = 'VARCHAR' THEN json_extract_string(s, '$.status') END AS status,
           CASE WHEN json_type(s, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(s, '$.amount') AS DOUBLE) END AS amount,
           CASE WHEN json_type(s, '$.currency') = 'VARCHAR' THEN json_extract_string(s, '$.currency') END AS currency,
           CASE WHEN json_type(s, '$.lines') = 'ARRAY' THEN CAST(json_array_length(s, '$.lines') AS INTEGER) END AS n_lines,
           CASE WHEN json_type(s, '$.placed_at') = 'VARCHAR' THEN try_cast(json_extract_string(s, '$.placed_at') AS TIMESTAMPTZ) END AS placed_at,
           CASE WHEN json_type(s, '$.note') = 'VARCHAR' THEN json_extract_string(s, '$.note') END AS note
    FROM obj
)
SELECT r."partition", r."offset", try(decode(r.key)) AS key, t.order_id, t.account, t.status, t.amount,
       t.currency, t.n_lines, t.placed_at, t.note
FROM rec r LEFT JOIN typed t USING ("partition", "offset")
