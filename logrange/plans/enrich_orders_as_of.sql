-- Each order with the latest state record of its key at the order's time, and that state's tier.
WITH orders AS (
    SELECT DISTINCT "partition", "offset", key, "timestamp" FROM log_records WHERE topic = 'orders.v2'
),
rec AS (
    SELECT DISTINCT "partition", "offset", key, "timestamp", try(decode(value)) AS s
    FROM log_records WHERE topic = 'account-state'
),
valid AS MATERIALIZED (SELECT * FROM rec WHERE s IS NOT NULL AND json_valid(s)),
tiers AS (
    SELECT "partition", "offset", json_extract_string(s, '$.tier') AS tier
    FROM valid WHERE json_type(s) = 'OBJECT' AND json_type(s, '$.tier') = 'VARCHAR'
),
matched AS (
    SELECT o."partition" AS src_partition, o."offset" AS src_offset, o.key,
           r."partition" AS state_partition, r."offset" AS state_offset
    FROM orders o LEFT JOIN rec r ON r.key = o.key AND r."timestamp" <= o."timestamp"
    QUALIFY row_number() OVER (
        PARTITION BY o."partition", o."offset" ORDER BY r."timestamp" DESC NULLS LAST, r."partition" DESC, r."offset" DESC) = 1
)
SELECT m.*, t.tier FROM matched m
LEFT JOIN tiers t ON t."partition" = m.state_partition AND t."offset" = m.state_offset
