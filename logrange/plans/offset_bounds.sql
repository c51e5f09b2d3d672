-- Earliest offset and end (last offset + 1) per partition; (0, 0) when empty.
WITH parts AS (
    SELECT topic, "partition" FROM partition_leaders
    UNION
    SELECT topic, "partition" FROM log_records
),
b AS (
    SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi
    FROM log_records GROUP BY 1, 2
)
SELECT topic, "partition", coalesce(lo, 0) AS earliest_offset, coalesce(hi, 0) AS latest_offset
FROM parts LEFT JOIN b USING (topic, "partition")
