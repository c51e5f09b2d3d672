-- Records where the offset interval of [2025-03-08, 2025-03-12) disagrees with a timestamp filter.
WITH b AS (
    SELECT topic, "partition", max("offset") + 1 AS hi,
           min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-03-08 00:00:00+00') AS a1,
           min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-03-12 00:00:00+00') AS a2
    FROM log_records GROUP BY 1, 2
),
o AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records),
j AS (
    SELECT o.*,
           ("offset" >= coalesce(a1, hi) AND "offset" < coalesce(a2, hi)) AS in_scan,
           coalesce("timestamp" >= TIMESTAMPTZ '2025-03-08 00:00:00+00'
                    AND "timestamp" < TIMESTAMPTZ '2025-03-12 00:00:00+00', false) AS in_filter
    FROM o JOIN b USING (topic, "partition")
)
SELECT topic, "partition", "offset", "timestamp", in_scan, in_filter FROM j WHERE in_scan <> in_filter
