-- Views and distinct users per UTC day and page, from the whole pageviews topic at once.
WITH rec AS (
    SELECT DISTINCT "partition", "offset", "timestamp", try(decode(value)) AS s
    FROM log_records WHERE topic = 'pageviews' AND "timestamp" IS NOT NULL
),
valid AS MATERIALIZED (SELECT * FROM rec WHERE s IS NOT NULL AND json_valid(s))
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, json_extract_string(s, '$.page') AS page, count(*) AS n_views,
       count(DISTINCT CASE WHEN json_type(s, '$.user') = 'VARCHAR' THEN json_extract_string(s, '$.user') END) AS n_users
FROM valid WHERE json_type(s) = 'OBJECT' AND json_type(s, '$.page') = 'VARCHAR' GROUP BY 1, 2
