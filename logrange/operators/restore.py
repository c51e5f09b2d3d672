"""Restoring an archive into an empty log, and finding saved positions in it again.

A restored log numbers its records 0, 1, 2, ... without the holes and deleted heads of
the original. Each record keeps its former offset beside the new one, so a position of
the original translates to the number of restored records below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrange.operators.dedupe import distinct_records
from logrange.operators.publish import write_log
from logrange.operators.sequence import prefix_before
from logrange.schema import LOG_COLUMNS, PARTITION_KEYS, STATUS_DONE, log_schema_with


def restore_log(archive: DataFrame, path: str) -> DataFrame:
    """Write each record of an archive once, in offset order, to a new log table at ``path``.

    Topic, partition, key, value and timestamp stay. Returns the table as written, with
    the former offset in ``source_offset``.
    """
    records = distinct_records(archive.select(*LOG_COLUMNS)).withColumn("_one", F.lit(1))
    numbered = prefix_before(records, "_one", "sum", alias="_place")
    restored = numbered.withColumns({"source_offset": F.col("offset"), "offset": F.col("_place").cast("long")})
    write_log(restored, path, extra=["source_offset"])
    return archive.sparkSession.read.schema(log_schema_with(("source_offset", "long"))).parquet(path)


def translated_positions(restored: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``restored_offset`` and ``restored_end`` to positions in the original log.

    ``positions`` has one row per partition, with ``saved_offset``. A load of the restored
    log from ``restored_offset`` reads what a load of the original from ``saved_offset``
    would: all of it if that is null, nothing if it lies past the end. One pass over the
    offsets counts for all partitions, before anything is shuffled.
    """
    places = positions.select(*PARTITION_KEYS, F.col("saved_offset").alias("_saved"))
    counts = restored.select(*PARTITION_KEYS, "source_offset").join(places, PARTITION_KEYS).groupBy(*PARTITION_KEYS)
    counts = counts.agg(F.count_if(F.col("source_offset") < F.col("_saved")).alias("_below"), F.count("*").alias("_all"))
    joined = positions.join(counts, PARTITION_KEYS, "left")
    found = {"restored_offset": F.coalesce("_below", F.lit(0)), "restored_end": F.coalesce("_all", F.lit(0))}
    return joined.withColumns(found).drop("_below", "_all")


def save_positions(positions: DataFrame, path: str, offset: str, load_id: int = 0) -> None:
    """Append positions to a table of load checkpoints, as the stops of a finished load."""
    stop = F.col(offset).cast("long")
    rows = positions.select(
        F.lit(load_id).cast("long").alias("load_id"), *PARTITION_KEYS, stop.alias("start_offset"), stop.alias("stop_offset"),
        F.lit(STATUS_DONE).alias("status"), F.current_timestamp().alias("recorded_at"),
    )
    rows.write.mode("append").parquet(path)
