-- Records keyed exactly A000000007 stamped in [2025-03-12, 2025-03-15), with order id and status.
WITH rec AS (
    SELECT DISTINCT "partition", "offset", "timestamp", try(decode(value)) AS s
    FROM log_records
    WHERE topic = 'orders.v2' AND key = encode('A000000007')
      AND "timestamp" >= TIMESTAMPTZ '2025-03-12 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-03-15 00:00:00+00'
),
obj AS MATERIALIZED (SELECT * FROM rec WHERE s IS NOT NULL AND json_valid(s)),
typed AS (
    SELECT "partition", "offset",
           CASE WHEN json_type(s) = 'OBJECT' AND json_type(s, '$.order_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract(s, '$.order_id') AS BIGINT) END AS order_id,
           CASE WHEN json_type(s) = 'OBJECT' AND json_type(s, '$.status') = 'VARCHAR'
                THEN json_extract_string(s, '$.status') END AS status
    FROM obj
)
SELECT r."partition", r."offset", r."timestamp", t.order_id, t.status
FROM rec r LEFT JOIN typed t USING ("partition", "offset")
