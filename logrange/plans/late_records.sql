-- Records stamped more than an hour before the latest stamp at a smaller offset.
WITH o AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records WHERE "timestamp" IS NOT NULL
),
p AS (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM o
)
SELECT topic, "partition", "offset", "timestamp", prior_max,
       epoch_us(prior_max) - epoch_us("timestamp") AS delay_us
FROM p WHERE "timestamp" < prior_max - INTERVAL 1 HOUR
