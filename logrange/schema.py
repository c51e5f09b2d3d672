"""Fixed schemas of the tables the library reads and writes.

A *log DataFrame* has the columns of Spark's Kafka source, so the same operators
serve a live topic and a Parquet archive of one. The schema is never inferred:
directory names such as ``partition=007`` would otherwise come back as integers of
the wrong width, and binary payloads would be guessed as strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# A partition of the log is named by (topic, partition); a record by its offset in it.
PARTITION_KEYS = ["topic", "partition"]
RECORD_KEYS = ["topic", "partition", "offset"]

# Saved half-open ranges [start_offset, stop_offset), one row per (load, partition).
# A load appends its rows as "started" before reading and again as "done" after
# its output is written; "failed" marks a load replayed later under a new id.
CHECKPOINT_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("start_offset", T.LongType(), False),
        T.StructField("stop_offset", T.LongType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("recorded_at", T.TimestampType(), False),
    ]
)
CHECKPOINT_COLUMNS = [f.name for f in CHECKPOINT_SCHEMA.fields]

STATUS_STARTED = "started"
STATUS_DONE = "done"
STATUS_FAILED = "failed"

# Partition metadata history: one row per leader epoch of a declared partition.
LEADERS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("leader_epoch", T.IntegerType(), False),
        T.StructField("leader", T.StringType(), True),
        T.StructField("isr", T.ArrayType(T.IntegerType()), False),
        T.StructField("since", T.TimestampType(), False),
    ]
)

TOPICS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("value_format", T.StringType(), False),
        T.StructField("cleanup_policy", T.StringType(), False),
        T.StructField("retention_ms", T.LongType(), False),
        T.StructField("timestamp_type", T.StringType(), True),
        T.StructField("max_message_bytes", T.IntegerType(), False),
        T.StructField("value_schema", T.StringType(), True),
    ]
)


def log_schema_with(*extra: tuple[str, str]) -> T.StructType:
    """The log schema followed by extra ``(name, type)`` columns, as a new StructType."""
    fields = list(LOG_SCHEMA.fields)
    for name, dtype in extra:
        fields.append(T.StructField(name, _simple(dtype), True))
    return T.StructType(fields)


def _simple(dtype: str) -> T.DataType:
    return {"int": T.IntegerType(), "long": T.LongType(), "bigint": T.LongType(), "string": T.StringType()}[dtype]
