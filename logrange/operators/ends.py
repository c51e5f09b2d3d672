"""Saved partition ends, so that numbering goes on where it stopped.

Retention may empty a whole partition, and then the log no longer shows where its
offsets ended. A table of ends keeps that: every publish appends each partition's new
end, and the greatest one counts. With it, finding the present ends also reads only
what lies past the saved ones, however long the topic has grown. A publish that
stopped before it saved its ends is found by that same look past them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrange.operators.bounds import collect_marks
from logrange.operators.scan import OffsetRange, apply_ranges
from logrange.schema import PARTITION_KEYS
from logrange.sources.log_table import read_if_exists, read_log_if_exists

ENDS_SCHEMA = "topic string, partition int, end_offset long, stream string, batch_id long"
NO_END = (1 << 63) - 1


def save_ends(ends: DataFrame, path: str, batch: tuple[str, int] | None = None) -> None:
    """Append (``topic``, ``partition``, ``end_offset``), with the stream and its batch that led to them."""
    stream, batch_id = batch or (None, None)
    rows = ends.select(
        *PARTITION_KEYS, F.col("end_offset").cast("long").alias("end_offset"),
        F.lit(stream).cast("string").alias("stream"), F.lit(batch_id).cast("long").alias("batch_id"),
    )
    rows.coalesce(1).write.mode("append").parquet(path)


def saved_ends(spark: SparkSession, path: str) -> DataFrame:
    """The greatest saved end of each partition; no rows where nothing was saved."""
    rows = read_if_exists(spark, path, ENDS_SCHEMA)
    if rows is None:
        rows = spark.createDataFrame([], ENDS_SCHEMA)
    return rows.groupBy(*PARTITION_KEYS).agg(F.max("end_offset").alias("end_offset"))


def last_batch(spark: SparkSession, path: str, stream: str) -> int:
    """The last batch of a stream whose ends were saved, or -1."""
    rows = read_if_exists(spark, path, ENDS_SCHEMA)
    found = None if rows is None else rows.where(F.col("stream") == stream).agg(F.max("batch_id")).first()[0]
    return -1 if found is None else found


def present_ends(spark: SparkSession, log_path: str, topic: str, ends_path: str | None = None) -> DataFrame:
    """(``topic``, ``partition``, ``end_offset``) of a topic, from its saved ends and the records past them.

    Partitions without a saved end are read whole, in their offset column only.
    """
    log = read_log_if_exists(spark, log_path)
    saved = saved_ends(spark, ends_path).where(F.col("topic") == topic) if ends_path else None
    if log is None:
        return saved if saved is not None else spark.createDataFrame([], "topic string, partition int, end_offset long")
    records = log.where(F.col("topic") == topic).select(*PARTITION_KEYS, "offset")
    if saved is not None:
        records = past_saved_ends(records, saved)
    found = records.groupBy(*PARTITION_KEYS).agg((F.max("offset") + 1).alias("end_offset"))
    if saved is not None:
        found = found.union(saved).groupBy(*PARTITION_KEYS).agg(F.max("end_offset").alias("end_offset"))
    return found


def past_saved_ends(records: DataFrame, ends: DataFrame) -> DataFrame:
    """The records at or past their partition's saved end, and all of partitions without one."""
    known = collect_marks(ends)
    if not known:
        return records
    starts = [OffsetRange(r["topic"], r["partition"], r["end_offset"], NO_END) for r in known]
    past = apply_ranges(records, starts)
    partitions: dict[str, list[int]] = {}
    for r in starts:
        partitions.setdefault(r.topic, []).append(r.partition)
    for topic, ids in partitions.items():  # a literal filter, so that their folders are not read again
        records = records.where((F.col("topic") != topic) | ~F.col("partition").isin(ids))
    return past.union(records)
