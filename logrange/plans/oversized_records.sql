-- Records whose key plus value exceed the 1,048,576-byte fetch size.
SELECT DISTINCT topic, "partition", "offset",
       CAST(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0) AS BIGINT) AS n_bytes
FROM log_records
WHERE coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0) > 1048576
