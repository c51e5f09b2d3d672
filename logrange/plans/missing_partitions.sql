-- Declared partitions without a row in their topic's latest done load.
WITH latest AS (
    SELECT topic, max(load_id) AS load_id FROM load_checkpoints WHERE status = 'done' GROUP BY 1
),
saved AS (SELECT DISTINCT c.topic, c."partition" FROM load_checkpoints c JOIN latest USING (topic, load_id)),
decl AS (SELECT DISTINCT topic, "partition" FROM partition_leaders)
SELECT d.topic, l.load_id, d."partition"
FROM decl d JOIN latest l USING (topic)
WHERE NOT EXISTS (SELECT 1 FROM saved s WHERE s.topic = d.topic AND s."partition" = d."partition")
