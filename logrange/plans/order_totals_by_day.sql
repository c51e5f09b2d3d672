-- Paid orders per UTC day and currency.
WITH rec AS (
    SELECT "partition", "offset", any_value("timestamp") AS ts, any_value(try(decode(value))) AS s
    FROM log_records WHERE topic = 'orders.v2' AND "timestamp" IS NOT NULL GROUP BY 1, 2
),
valid AS MATERIALIZED (SELECT * FROM rec WHERE s IS NOT NULL AND json_valid(s)),
obj AS MATERIALIZED (SELECT * FROM valid WHERE json_type(s) = 'OBJECT'),
typed AS (
    SELECT CAST(ts AS DATE) AS day,
           CASE WHEN json_type(s, '$.currency') = 'VARCHAR' THEN json_extract_string(s, '$.currency') END AS currency,
           CASE WHEN json_type(s, '$.order_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(s, '$.order_id') AS BIGINT) END AS order_id,
           CASE WHEN json_type(s, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(s, '$.amount') AS DOUBLE) END AS amount,
           CASE WHEN json_type(s, '$.status') = 'VARCHAR' THEN json_extract_string(s, '$.status') END AS status
    FROM obj
)
SELECT day, currency, count(*) AS n_paid_records, count(DISTINCT order_id) AS n_orders, sum(amount) AS paid_amount
FROM typed WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'paid'
GROUP BY 1, 2
