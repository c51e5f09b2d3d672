-- Latest record per (partition, key) of account-state, keys whose latest record is a tombstone removed.
WITH rec AS (SELECT DISTINCT "partition", key, "offset", value FROM log_records WHERE topic = 'account-state' AND key IS NOT NULL),
latest AS (SELECT "partition", key, max("offset") AS "offset" FROM rec GROUP BY 1, 2)
SELECT r."partition", r.key, r."offset", r.value FROM rec r JOIN latest USING ("partition", key, "offset")
WHERE r.value IS NOT NULL
