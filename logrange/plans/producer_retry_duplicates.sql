-- Records whose key and value equal those of the record at the next smaller offset.
WITH o AS (
    SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value
    FROM log_records GROUP BY 1, 2, 3
),
p AS (
    SELECT *, lag("offset") OVER w AS prev_offset, lag(key) OVER w AS prev_key, lag(value) OVER w AS prev_value
    FROM o WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", "offset", prev_offset FROM p
WHERE prev_offset IS NOT NULL AND key IS NOT DISTINCT FROM prev_key AND value IS NOT DISTINCT FROM prev_value
