-- Each outbound row encoded as key = row id text, value = '<byte length>:<note>'.
SELECT row_id, encode(CAST(row_id AS VARCHAR)) AS key,
       CASE WHEN note IS NOT NULL THEN encode(CAST(strlen(note) AS VARCHAR) || ':' || note) END AS value
FROM outbound_rows
