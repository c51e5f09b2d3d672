-- Ten heaviest keys per topic by record count, ties by key bytes ascending.
WITH rec AS (
    SELECT topic, "partition", "offset", any_value(key) AS key,
           any_value(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS size
    FROM log_records WHERE key IS NOT NULL GROUP BY 1, 2, 3
),
k AS (SELECT topic, key, count(*) AS n_records, CAST(sum(size) AS BIGINT) AS n_bytes FROM rec GROUP BY 1, 2),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY topic ORDER BY n_records DESC, key ASC) AS INTEGER) AS rank
    FROM k
)
SELECT topic, rank, key, n_records, n_bytes FROM r WHERE rank <= 10
