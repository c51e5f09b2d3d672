"""Readers and the file layout for log tables and the metadata tables around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from logrange.schema import (
    CHECKPOINT_COLUMNS,
    CHECKPOINT_SCHEMA,
    LEADERS_SCHEMA,
    LOG_COLUMNS,
    LOG_SCHEMA,
    PARTITION_KEYS,
    TOPICS_SCHEMA,
)

# Consecutive offsets of one log partition that go to the same write task.
FILE_BLOCK_OFFSETS = 1 << 18


def clustered_for_write(df: DataFrame, block_offsets: int = FILE_BLOCK_OFFSETS) -> DataFrame:
    """Lay rows out for a log table partitioned by topic and partition.

    Rows are rebalanced on (topic, partition, offset block), so a task writes into
    few partition folders instead of one file into every folder, and each file holds
    a contiguous run of offsets, sorted, whose min/max statistics let offset-range
    reads skip it. Adaptive execution splits an oversized block and merges small
    ones, so a hot partition is spread over many tasks.
    """
    blk = "_file_block"
    keyed = df.withColumn(blk, F.expr(f"offset div {int(block_offsets)}"))
    return (
        keyed.hint("rebalance", "topic", "partition", blk)
        .sortWithinPartitions("topic", "partition", "offset")
        .drop(blk)
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log table (one Parquet file or a folder partitioned by topic and partition).

    The schema is fixed, never inferred, and the columns come back in log order even
    when ``topic`` and ``partition`` are directory columns. Filters on them prune
    directories; filters on ``offset`` and ``timestamp`` reach the Parquet scan.
    """
    return spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_COLUMNS)


def read_log_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The log table at ``path``, or None when nothing has been written there yet."""
    log = read_if_exists(spark, path, LOG_SCHEMA)
    return None if log is None else log.select(*LOG_COLUMNS)


def read_leaders(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEADERS_SCHEMA).parquet(path)


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOPICS_SCHEMA).parquet(path)


def read_checkpoints(spark: SparkSession, path: str) -> DataFrame:
    """Saved load ranges, in the checkpoint schema."""
    return spark.read.schema(CHECKPOINT_SCHEMA).parquet(path).select(*CHECKPOINT_COLUMNS)


def read_checkpoints_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    df = read_if_exists(spark, path, CHECKPOINT_SCHEMA)
    return None if df is None else df.select(*CHECKPOINT_COLUMNS)


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none; other errors are raised.

    A folder without data files, as a stopped write leaves it, is no table.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def declared_partitions(leaders: DataFrame) -> DataFrame:
    """Every declared (topic, partition), including partitions that hold no records."""
    return leaders.select(*PARTITION_KEYS).distinct()


def partitions_with_records(log: DataFrame) -> DataFrame:
    return log.select(*PARTITION_KEYS).distinct()
