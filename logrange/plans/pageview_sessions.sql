-- Visits per user: views of the pageviews topic with no pause over 30 minutes between them.
WITH rec AS (
    SELECT DISTINCT "partition", "offset", "timestamp", try(decode(value)) AS s
    FROM log_records WHERE topic = 'pageviews' AND "timestamp" IS NOT NULL
),
valid AS MATERIALIZED (SELECT * FROM rec WHERE s IS NOT NULL AND json_valid(s)),
views AS (
    SELECT "partition", "offset", "timestamp", json_extract_string(s, '$.user') AS "user",
           CASE WHEN json_type(s, '$.page') = 'VARCHAR' THEN json_extract_string(s, '$.page') END AS page
    FROM valid WHERE json_type(s) = 'OBJECT' AND json_type(s, '$.user') = 'VARCHAR'
),
marked AS (
    SELECT *, coalesce("timestamp" - lag("timestamp") OVER w > INTERVAL 30 MINUTE, true)::INT AS starts
    FROM views WINDOW w AS (PARTITION BY "user" ORDER BY "timestamp", "partition", "offset")
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY "user" ORDER BY "timestamp", "partition", "offset") AS session FROM marked
)
SELECT "user", min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS n_views,
       first(page ORDER BY "timestamp", "partition", "offset") AS entry_page,
       last(page ORDER BY "timestamp", "partition", "offset") AS exit_page
FROM numbered GROUP BY "user", session
