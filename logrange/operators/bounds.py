"""Per-partition offset lookups computed from the log itself.

One grouped aggregate over ``(topic, partition)`` gives each partition's earliest
offset, its end (last offset + 1) and, for any number of times, the first offset
stamped at or after that time. The aggregate is partial on the map side, so a hot
partition costs no more than a cold one, and its result has one row per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrange.schema import PARTITION_KEYS

# Bounds are collected to the driver as one row per partition. A log with more
# partitions than this is refused rather than silently flooding the driver.
MAX_PARTITIONS = 1_000_000


def _time_lit(t: dt.datetime) -> F.Column:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return F.lit(t).cast("timestamp")


def partition_marks(
    log: DataFrame,
    partitions: DataFrame | None = None,
    times: dict[str, dt.datetime] | None = None,
    include_unlisted: bool = False,
    ends: DataFrame | None = None,
) -> DataFrame:
    """One row per partition with ``earliest_offset``, ``end_offset`` and ``at_<name>``.

    ``at_<name>`` is the least offset whose timestamp is at or after that time, else
    the end; null timestamps never qualify. With ``partitions`` (declared ones), every
    declared partition gets a row and an empty one gets 0 for all marks; partitions
    found only in the log are kept when ``include_unlisted`` is set. ``ends`` are saved
    ends (``topic``, ``partition``, ``end_offset``): a partition never ends before its own,
    and one that retention has emptied begins and ends there instead of at 0.
    """
    times = times or {}
    aggs = [
        F.min("offset").alias("earliest_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("_n"),
    ]
    for name, t in times.items():
        aggs.append(F.min(F.when(F.col("timestamp") >= _time_lit(t), F.col("offset"))).alias(f"_first_{name}"))
    stats = log.groupBy(*PARTITION_KEYS).agg(*aggs)
    if partitions is not None:
        how = "full" if include_unlisted else "left"
        stats = partitions.select(*PARTITION_KEYS).join(stats, PARTITION_KEYS, how)
    if ends is not None:
        saved = ends.select(*PARTITION_KEYS, F.col("end_offset").alias("_saved"))
        end = F.greatest("end_offset", "_saved")
        stats = stats.join(saved, PARTITION_KEYS, "left").withColumns(
            {"end_offset": end, "earliest_offset": F.coalesce("earliest_offset", "_saved")}
        )
    zero = F.lit(0).cast("long")
    cols = [
        F.col("topic"),
        F.col("partition"),
        F.coalesce("earliest_offset", zero).alias("earliest_offset"),
        F.coalesce("end_offset", zero).alias("end_offset"),
    ]
    for name in times:
        cols.append(F.coalesce(f"_first_{name}", "end_offset", zero).alias(f"at_{name}"))
    return stats.select(*cols)


def offset_bounds(log: DataFrame, partitions: DataFrame | None = None, include_unlisted: bool = True) -> DataFrame:
    """Each partition's earliest retained offset and its end (last offset + 1)."""
    return partition_marks(log, partitions, include_unlisted=include_unlisted).select(
        "topic", "partition", "earliest_offset", F.col("end_offset").alias("latest_offset")
    )


def offsets_for_time(log: DataFrame, partitions: DataFrame | None, t: dt.datetime) -> DataFrame:
    """The first offset stamped at or after ``t`` in each partition, else its end."""
    return partition_marks(log, partitions, times={"t": t}).select(
        "topic", "partition", F.col("at_t").alias("offset")
    )


def topic_partitions(log: DataFrame, partitions: DataFrame | None = None) -> DataFrame:
    """Every partition, declared or present, with its count of distinct offsets."""
    counts = log.groupBy(*PARTITION_KEYS).agg(F.count_distinct("offset").alias("n_records"))
    if partitions is not None:
        counts = partitions.select(*PARTITION_KEYS).join(counts, PARTITION_KEYS, "full")
    return counts.select(
        "topic", "partition", F.coalesce("n_records", F.lit(0).cast("long")).alias("n_records")
    )


def collect_marks(marks: DataFrame, max_rows: int = MAX_PARTITIONS) -> list[dict]:
    """Bring per-partition marks to the driver, refusing more than ``max_rows`` rows."""
    rows = marks.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} partitions; narrow the topics first")
    return [r.asDict() for r in rows]


def frozen(df: DataFrame) -> DataFrame:
    """A small derived table (such as marks, one row per partition) computed once.

    It is checkpointed to the shared checkpoint folder, so a job that joins it
    several times scans the log for it only once, and a lost executor does not
    force the scan again.
    """
    from logrange.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

