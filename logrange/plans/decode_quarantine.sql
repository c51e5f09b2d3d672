-- Records of JSON topics that do not decode cleanly, with the first reason that applies.
WITH rec AS (
    SELECT l.topic, l."partition", l."offset", any_value(try(decode(l.value))) AS s
    FROM log_records l JOIN log_topics t ON t.topic = l.topic AND t.value_format = 'json'
    WHERE l.value IS NOT NULL GROUP BY 1, 2, 3
),
valid AS MATERIALIZED (SELECT * FROM rec WHERE s IS NOT NULL AND json_valid(s)),
obj AS MATERIALIZED (SELECT * FROM valid WHERE json_type(s) = 'OBJECT'),
kinds AS (
    SELECT topic, "partition", "offset", j.key, j.type FROM obj, json_each(obj.s) j
),
wanted(topic, field, ok_types) AS (
    VALUES ('orders.v2', 'order_id', ['BIGINT', 'UBIGINT']), ('orders.v2', 'account', ['VARCHAR']),
           ('orders.v2', 'status', ['VARCHAR']), ('orders.v2', 'amount', ['BIGINT', 'UBIGINT', 'DOUBLE']),
           ('orders.v2', 'currency', ['VARCHAR']), ('orders.v2', 'lines', ['ARRAY']),
           ('orders.v2', 'placed_at', ['VARCHAR']), ('orders.v2', 'note', ['VARCHAR']),
           ('pageviews', 'user', ['VARCHAR']), ('pageviews', 'page', ['VARCHAR']), ('pageviews', 'ref', ['VARCHAR']),
           ('pageviews', 'dur_ms', ['BIGINT', 'UBIGINT']), ('pageviews', 'ua', ['VARCHAR']),
           ('account-state', 'account', ['VARCHAR']), ('account-state', 'tier', ['VARCHAR']),
           ('account-state', 'balance', ['BIGINT', 'UBIGINT', 'DOUBLE']),
           ('account-state', 'version', ['BIGINT', 'UBIGINT']), ('account-state', 'updated_at', ['VARCHAR'])
),
mismatched AS (
    SELECT DISTINCT k.topic, k."partition", k."offset"
    FROM kinds k JOIN wanted w ON w.topic = k.topic AND w.field = k.key
    WHERE k.type <> 'NULL' AND NOT list_contains(w.ok_types, k.type)
)
SELECT topic, "partition", "offset", 'invalid_utf8' AS reason FROM rec WHERE s IS NULL
UNION ALL
SELECT topic, "partition", "offset", 'not_json' FROM rec
WHERE s IS NOT NULL AND NOT EXISTS (SELECT 1 FROM obj o WHERE o.topic = rec.topic AND o."partition" = rec."partition" AND o."offset" = rec."offset")
UNION ALL
SELECT topic, "partition", "offset", 'type_mismatch' FROM mismatched
