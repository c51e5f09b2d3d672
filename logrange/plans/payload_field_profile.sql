-- Per JSON topic and top-level field: records having it, by JSON type.
WITH rec AS (
    SELECT l.topic, l."partition", l."offset", any_value(try(decode(l.value))) AS s
    FROM log_records l JOIN log_topics t ON t.topic = l.topic AND t.value_format = 'json'
    WHERE l.value IS NOT NULL GROUP BY 1, 2, 3
),
valid AS MATERIALIZED (SELECT * FROM rec WHERE s IS NOT NULL AND json_valid(s)),
objects AS MATERIALIZED (SELECT * FROM valid WHERE json_type(s) = 'OBJECT'),
fields AS (SELECT topic, j.key AS field, j.type AS kind FROM objects, json_each(objects.s) j)
SELECT topic, field, count(*) AS n_present,
       count(*) FILTER (WHERE kind = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
       count(*) FILTER (WHERE kind = 'NULL') AS n_null,
       count(*) FILTER (WHERE kind IN ('BOOLEAN', 'OBJECT', 'ARRAY')) AS n_other
FROM fields GROUP BY 1, 2
