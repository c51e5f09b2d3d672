-- Records whose key plus value bytes exceed their topic's max_message_bytes.
WITH recs AS (
    SELECT topic, "partition", "offset",
           any_value(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS n_bytes
    FROM log_records GROUP BY 1, 2, 3
)
SELECT r.topic, r."partition", r."offset", CAST(r.n_bytes AS BIGINT) AS n_bytes,
       CAST(t.max_message_bytes AS BIGINT) AS max_message_bytes
FROM recs r JOIN log_topics t USING (topic)
WHERE t.max_message_bytes IS NOT NULL AND r.n_bytes > t.max_message_bytes
