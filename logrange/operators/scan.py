"""Bounded, repeatable scans of a log table by offset ranges.

A scan is defined in two steps. First its bounds are resolved, eagerly, from one
aggregate over the log (a row per partition is collected) and validated: every
declared partition needs a range, a range may not start below the earliest
retained offset or past the end. Then its rows are read lazily, as often as the
caller likes, by re-listing the table and applying the frozen ranges; records
appended after the definition are never returned.

Ranges become a literal filter: up to ``OR_FILTER_MAX`` ranges as an OR of
``topic = t AND partition = p AND offset >= a AND offset < b`` (pruned to the
topic/partition directories and pushed to the Parquet row-group statistics);
more ranges as a broadcast range join of the collected range list, behind a
literal prefilter of as many boxes, each around ranges that lie close together.
"""

from __future__ import annotations

import datetime as dt
import heapq
import itertools
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logrange.operators.bounds import collect_marks, partition_marks
from logrange.operators.dedupe import distinct_records
from logrange.schema import PARTITION_KEYS
from logrange.sources.log_table import read_log

OR_FILTER_MAX = 64
# A range row is four small fields, so this many stay far below broadcast limits.
BROADCAST_RANGES_MAX = 500_000

EARLIEST = "earliest"
LATEST = "latest"

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_EXPIRED = "expired"
STATUS_BEYOND_END = "beyond_end"

RANGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("start_offset", T.LongType(), False),
        T.StructField("stop_offset", T.LongType(), False),
    ]
)


@dataclass(frozen=True, order=True)
class OffsetRange:
    """Half-open range [start, stop) of one partition."""

    topic: str
    partition: int
    start: int
    stop: int

    @property
    def key(self) -> tuple[str, int]:
        return (self.topic, self.partition)


class RangeError(ValueError):
    """A range that cannot be read: a missing partition, expired data or a reset log."""


def range_status(start: int, stop: int, earliest: int, end: int) -> str:
    """Whether a range can still be read; the first rule that applies wins."""
    if start > end:
        return STATUS_BEYOND_END
    if start >= stop:
        return STATUS_EMPTY
    if start < earliest:
        return STATUS_EXPIRED
    if stop > end:
        return STATUS_BEYOND_END
    return STATUS_OK


def range_status_col(start: Column, stop: Column, earliest: Column, end: Column) -> Column:
    """:func:`range_status` as a column expression."""
    return (
        F.when(start > end, STATUS_BEYOND_END)
        .when(start >= stop, STATUS_EMPTY)
        .when(start < earliest, STATUS_EXPIRED)
        .when(stop > end, STATUS_BEYOND_END)
        .otherwise(STATUS_OK)
    )


def ranges_frame(spark: SparkSession, ranges: list[OffsetRange]) -> DataFrame:
    rows = [(r.topic, r.partition, int(r.start), int(r.stop)) for r in ranges]
    return spark.createDataFrame(rows, RANGE_SCHEMA)


def _balanced_or(conds: list[Column]) -> Column:
    # A left-deep OR of thousands of terms overflows the analyzer's stack.
    while len(conds) > 1:
        conds = [conds[i] | conds[i + 1] if i + 1 < len(conds) else conds[i] for i in range(0, len(conds), 2)]
    return conds[0]


def covering_filter(ranges: list[OffsetRange], most: int = OR_FILTER_MAX) -> Column:
    """A filter that holds all of some ranges, as an OR of at most ``most`` boxes.

    The ranges are parted where topics or partitions change or, beyond that, where
    neighbours lie furthest apart. All of it prunes directories or reaches the Parquet
    statistics.
    """
    ordered = sorted(ranges)

    def distance(i: int) -> tuple[bool, bool, int]:
        a, b = ordered[i - 1], ordered[i]
        return a.topic != b.topic, a.partition != b.partition, abs(b.start - a.stop)

    cuts = sorted(heapq.nlargest(most - 1, range(1, len(ordered)), key=distance))
    boxes = [ordered[a:b] for a, b in itertools.pairwise([0, *cuts, len(ordered)])]
    return _balanced_or(
        [
            F.col("topic").between(box[0].topic, box[-1].topic)
            & F.col("partition").between(min(r.partition for r in box), max(r.partition for r in box))
            & (F.col("offset") >= F.lit(min(r.start for r in box)))
            & (F.col("offset") < F.lit(max(r.stop for r in box)))
            for box in boxes
        ]
    )


def apply_ranges(log: DataFrame, ranges: list[OffsetRange], spark: SparkSession | None = None) -> DataFrame:
    """Rows of ``log`` inside any of the (non-overlapping) ranges; empty ranges drop out."""
    live = sorted(r for r in ranges if r.start < r.stop)
    if not live:
        return log.where(F.lit(False))
    if len(live) <= OR_FILTER_MAX:
        conds = [
            (F.col("topic") == r.topic)
            & (F.col("partition") == r.partition)
            & (F.col("offset") >= F.lit(r.start))
            & (F.col("offset") < F.lit(r.stop))
            for r in live
        ]
        return log.where(_balanced_or(conds))
    spark = spark or log.sparkSession
    pre = log.where(covering_filter(live))
    rf = ranges_frame(spark, live).select(
        F.col("topic").alias("_r_topic"),
        F.col("partition").alias("_r_partition"),
        F.col("start_offset").alias("_r_start"),
        F.col("stop_offset").alias("_r_stop"),
    )
    if len(live) <= BROADCAST_RANGES_MAX:
        rf = F.broadcast(rf)
    cond = (
        (pre["topic"] == rf["_r_topic"])
        & (pre["partition"] == rf["_r_partition"])
        & (pre["offset"] >= rf["_r_start"])
        & (pre["offset"] < rf["_r_stop"])
    )
    return pre.join(rf, cond, "inner").select(*[pre[c] for c in log.columns])


Bound = str | dt.datetime | dict


@dataclass
class LogScan:
    """A scan whose ranges were fixed when it was defined.

    ``records()`` re-reads the table each time, so every action sees the same rows
    whatever was appended since. ``ranges`` holds one range per declared partition
    (empty ones included) and ``unread`` the bounds given for unknown partitions.
    """

    spark: SparkSession
    path: str
    ranges: list[OffsetRange]
    unread: dict = field(default_factory=dict)

    @property
    def start_offsets(self) -> dict[tuple[str, int], int]:
        return {r.key: r.start for r in self.ranges}

    @property
    def stop_offsets(self) -> dict[tuple[str, int], int]:
        return {r.key: r.stop for r in self.ranges}

    @property
    def topics(self) -> list[str]:
        return sorted({r.topic for r in self.ranges})

    def ranges_frame(self) -> DataFrame:
        return ranges_frame(self.spark, self.ranges)

    def raw(self) -> DataFrame:
        """Rows in range, archive copies included."""
        return apply_ranges(read_log(self.spark, self.path), self.ranges, self.spark)

    def records(self) -> DataFrame:
        """One row per record in range."""
        return distinct_records(self.raw())


def _resolve(bound: Bound, mark: dict, time_names: dict, side: str):
    if isinstance(bound, str):
        if bound == EARLIEST:
            return mark["earliest_offset"]
        if bound == LATEST:
            return mark["end_offset"]
        raise ValueError(f"unknown bound {bound!r}")
    if isinstance(bound, dt.datetime):
        return mark[f"at_{time_names[side]}"]
    if isinstance(bound, dict):
        return bound.get((mark["topic"], mark["partition"]))
    raise TypeError(f"unsupported bound: {type(bound).__name__}")


def _format_missing(keys) -> str:
    by_topic: dict[str, list[int]] = {}
    for t, p in sorted(keys):
        by_topic.setdefault(t, []).append(p)
    return "; ".join(f"{t}: {', '.join(str(p) for p in ps)}" for t, ps in by_topic.items())


def define_scan(
    spark: SparkSession,
    path: str,
    start: Bound = EARLIEST,
    stop: Bound = LATEST,
    partitions: DataFrame | None = None,
    topics: list[str] | None = None,
    fail_on_data_loss: bool = True,
    clip_expired: bool = False,
    default_start: Bound | None = None,
    marks: list[dict] | None = None,
) -> LogScan:
    """Resolve bounds to one range per partition, validate them, and freeze them.

    A bound is ``"earliest"``, ``"latest"``, a time (the first offset stamped at or
    after it, else the end) or a dict ``{(topic, partition): offset}``. A dict must
    cover every declared partition (``RangeError`` names the missing ones); entries
    for unknown partitions are kept in ``unread``. A range starting past the end
    fails, as does one below the earliest offset or with its stop past the end unless
    ``fail_on_data_loss`` is off, in which case it reads what is left and stops at the end. ``clip_expired`` moves such starts up
    to the earliest offset in the reported ranges as well. ``default_start`` fills
    partitions a start dict leaves out (a new partition in a chain of loads), and
    ``marks`` reuses bounds already collected for the same partitions and times.
    """
    log = read_log(spark, path)
    if topics is not None:
        log = log.where(F.col("topic").isin(topics))
        if partitions is not None:
            partitions = partitions.where(F.col("topic").isin(topics))
    times: dict[str, dt.datetime] = {}
    names: dict[str, str] = {}
    for side, b in (("start", start), ("stop", stop)):
        if isinstance(b, dt.datetime):
            names[side] = side
            times[side] = b
    if marks is None:
        marks = collect_marks(partition_marks(log, partitions, times=times))
    declared = {(m["topic"], m["partition"]) for m in marks}
    unread = {}
    for side, b in (("start", start), ("stop", stop)):
        if isinstance(b, dict) and side == "start" and default_start is not None:
            continue
        if isinstance(b, dict):
            missing = declared - set(b)
            if missing:
                raise RangeError(f"no offset given for partitions {_format_missing(missing)}")
            unread.update({k: v for k, v in b.items() if k not in declared})
    ranges: list[OffsetRange] = []
    problems: list[str] = []
    for m in sorted(marks, key=lambda m: (m["topic"], m["partition"])):
        a = _resolve(start, m, names, "start")
        if a is None:
            a = _resolve(default_start, m, names, "start")
        a = int(a)
        b = int(_resolve(stop, m, names, "stop"))
        status = range_status(a, b, m["earliest_offset"], m["end_offset"])
        if status == STATUS_BEYOND_END and (fail_on_data_loss or a > m["end_offset"]):
            problems.append(
                f"{m['topic']}[{m['partition']}] range [{a}, {b}) lies beyond the end {m['end_offset']}"
            )
        elif status == STATUS_EXPIRED:
            if fail_on_data_loss:
                problems.append(
                    f"{m['topic']}[{m['partition']}] range [{a}, {b}) starts below the earliest "
                    f"retained offset {m['earliest_offset']}"
                )
            elif clip_expired:
                a = m["earliest_offset"]
        if not fail_on_data_loss:  # a stop past the end would let later records in
            b = min(b, m["end_offset"])
        ranges.append(OffsetRange(m["topic"], m["partition"], a, b))
    if problems:
        raise RangeError("; ".join(problems))
    return LogScan(spark=spark, path=path, ranges=ranges, unread=unread)


def scan_offset_ranges(
    spark: SparkSession,
    path: str,
    ranges: dict[tuple[str, int], tuple[int, int]],
    partitions: DataFrame | None = None,
    fail_on_data_loss: bool = True,
) -> LogScan:
    """A scan of explicit ``{(topic, partition): (start, stop)}`` ranges."""
    return define_scan(
        spark,
        path,
        start={k: v[0] for k, v in ranges.items()},
        stop={k: v[1] for k, v in ranges.items()},
        partitions=partitions,
        topics=sorted({k[0] for k in ranges}),
        fail_on_data_loss=fail_on_data_loss,
    )


__all__ = [
    "EARLIEST",
    "LATEST",
    "LogScan",
    "OffsetRange",
    "RangeError",
    "apply_ranges",
    "define_scan",
    "range_status",
    "range_status_col",
    "ranges_frame",
    "scan_offset_ranges",
    "PARTITION_KEYS",
]


def partition_ordered(records: DataFrame, max_partitions: int = 100_000) -> DataFrame:
    """One Spark partition per log partition, each in rising offset order.

    Log partitions are numbered densely (one collected row per partition) and rows
    are sent straight to the partition with that number, so distinct log
    partitions never share a task, unlike hashing them into buckets. Adds
    ``task_id`` (the Spark partition) and ``task_row`` (position within it).
    """
    spark = records.sparkSession
    parts = records.select(*PARTITION_KEYS).distinct().orderBy(*PARTITION_KEYS).limit(max_partitions + 1).collect()
    if len(parts) > max_partitions:
        raise ValueError(f"more than {max_partitions} log partitions for one ordered read")
    if not parts:
        return records.withColumn("task_id", F.lit(0)).withColumn("task_row", F.lit(0).cast("long"))
    index = spark.createDataFrame(
        [(r[0], r[1], i) for i, r in enumerate(parts)], "topic string, partition int, _pid int"
    )
    placed = records.join(F.broadcast(index), PARTITION_KEYS).repartitionById(len(parts), "_pid")
    ordered = placed.sortWithinPartitions("offset").drop("_pid")
    row_mask = (1 << 33) - 1
    return ordered.withColumn("task_id", F.spark_partition_id()).withColumn(
        "task_row", F.monotonically_increasing_id().bitwiseAND(F.lit(row_mask))
    )
