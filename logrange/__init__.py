"""Batch analytics on partitioned, offset-addressed message logs with PySpark.

A log is a DataFrame with the columns of Spark's Kafka source (key, value, topic,
partition, offset, timestamp, timestampType), read from a live topic or from a
Parquet archive of one. The package reads repeatable slices of it by offset or
time, resumes incremental loads, checks ranges and partitions, decodes payloads
and publishes records, all as DataFrame and Structured Streaming operations.
"""

from logrange.schema import LOG_COLUMNS, LOG_SCHEMA

__all__ = ["LOG_COLUMNS", "LOG_SCHEMA"]
