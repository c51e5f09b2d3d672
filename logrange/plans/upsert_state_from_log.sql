-- Final keyed state of account-state: the latest non-tombstone record per key, fields decoded.
WITH rec AS (SELECT DISTINCT "partition", key, "offset", value FROM log_records WHERE topic = 'account-state' AND key IS NOT NULL),
latest AS (SELECT "partition", key, max("offset") AS "offset" FROM rec GROUP BY 1, 2),
live AS (
    SELECT r."partition", r.key, r."offset", try(decode(r.value)) AS s
    FROM rec r JOIN latest USING ("partition", key, "offset") WHERE r.value IS NOT NULL
),
valid AS (SELECT * FROM live WHERE s IS NOT NULL AND json_valid(s)),
typed AS (
    SELECT "partition", key, "offset",
           CASE WHEN json_type(s) = 'OBJECT' AND json_type(s, '$.tier') = 'VARCHAR' THEN json_extract_string(s, '$.tier') END AS tier,
           CASE WHEN json_type(s) = 'OBJECT' AND json_type(s, '$.balance') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(s, '$.balance') AS DOUBLE) END AS balance,
           CASE WHEN json_type(s) = 'OBJECT' AND json_type(s, '$.version') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(s, '$.version') AS BIGINT) END AS version,
           CASE WHEN json_type(s) = 'OBJECT' AND json_type(s, '$.updated_at') = 'VARCHAR' THEN try_cast(json_extract_string(s, '$.updated_at') AS TIMESTAMPTZ) END AS updated_at
    FROM valid
)
SELECT l."partition", try(decode(l.key)) AS account, l."offset", t.tier, t.balance, t.version, t.updated_at
FROM live l LEFT JOIN typed t USING ("partition", key, "offset")
