"""Batch loads of the log: explicit ranges, resumes, time windows, exports, chains
and chunked catch-ups, plus the lag and planning reports that go with them.

Every load fixes its ranges when it is defined (one collected row per partition),
validates them, writes its records as a Parquet log table partitioned by topic and
partition under a fresh folder of the shared work root, and saves its ranges in a
ledger: ``started`` before reading, ``done`` after writing. The job returns the
records read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrange.functions.bytes import record_bytes
from logrange.functions.json import decode_payloads, parse_schema
from logrange.operators import bounds
from logrange.operators import loads as ops
from logrange.operators.dedupe import distinct_records
from logrange.operators.scan import (
    EARLIEST,
    LATEST,
    OffsetRange,
    apply_ranges,
    define_scan,
    partition_ordered,
)
from logrange.plans.tables import Tables, utc
from logrange.schema import PARTITION_KEYS, RECORD_KEYS
from logrange.session import new_work_dir
from logrange.sources.log_table import read_log

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]
CATCH_UP_BUDGET = 8_388_608
FETCH_BUDGET = 1_048_576


def _run(spark: SparkSession, t: Tables, ranges: list[OffsetRange], name: str, work_dir: str | None) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, name)
    ledger = ops.LoadLedger(spark, f"{work_dir}/ledger")
    ops.run_load(spark, t.log_path, ranges, f"{work_dir}/records", ledger, ledger.next_load_id())
    return read_log(spark, f"{work_dir}/records").select(*RECORD_COLUMNS)


def load_offset_ranges(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the upper half of every declared partition, [earliest + (end - earliest) div 2, end).

    The ranges go through full validation: every declared partition needs one, and
    none may start below the earliest retained offset or past the end.
    """
    t = Tables(spark, tables_dir)
    marks = bounds.collect_marks(bounds.partition_marks(t.log, t.declared))
    def key(m: dict) -> tuple[str, int]:
        return (m["topic"], m["partition"])

    start = {key(m): m["earliest_offset"] + (m["end_offset"] - m["earliest_offset"]) // 2 for m in marks}
    stop = {key(m): m["end_offset"] for m in marks}
    scan = define_scan(spark, t.log_path, start=start, stop=stop, partitions=t.declared, marks=marks)
    return _run(spark, t, scan.ranges, "load_offset_ranges", work_dir)


def resume_to_latest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Resume every declared partition from its saved offset and read to the end.

    Expired saved offsets resume at the earliest retained offset; the lost ranges
    are written to ``expired`` in the work folder. A saved offset past the end fails
    the job. The ends are saved as the next checkpoint.
    """
    return _resume(spark, tables_dir, LATEST, "resume_to_latest", work_dir)


def resume_to_time(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = utc(2025, 3, 12), work_dir: str | None = None
) -> DataFrame:
    """Resume every declared partition from its saved offset up to the first offset
    stamped at or after ``cutoff`` (an offset bound, not a timestamp filter)."""
    return _resume(spark, tables_dir, cutoff, "resume_to_time", work_dir)


def _resume(spark, tables_dir, stop, name, work_dir):
    t = Tables(spark, tables_dir)
    work_dir = work_dir or new_work_dir(spark, name)
    _, expired = ops.resume_load(
        spark, t.log_path, t.declared, t.checkpoints, f"{work_dir}/records", f"{work_dir}/ledger", stop=stop
    )
    if expired:
        spark.createDataFrame(expired, "topic string, partition int, lost_start long, lost_stop long").write.mode(
            "overwrite"
        ).parquet(f"{work_dir}/expired")
    return read_log(spark, f"{work_dir}/records").select(*RECORD_COLUMNS)


def load_time_window(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = utc(2025, 3, 8),
    stop: dt.datetime = utc(2025, 3, 12),
    work_dir: str | None = None,
) -> DataFrame:
    """Load the offsets between the two times, each resolved per partition when the
    load is defined. Records stamped out of order inside the interval stay."""
    t = Tables(spark, tables_dir)
    scan = define_scan(spark, t.log_path, start=start, stop=stop, partitions=t.declared)
    return _run(spark, t, scan.ranges, "load_time_window", work_dir)


def export_full_topic(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Export everything retained, earliest to latest of every declared partition, as a
    log table; the ranges saved include empty partitions as (0, 0)."""
    t = Tables(spark, tables_dir)
    scan = define_scan(spark, t.log_path, start=EARLIEST, stop=LATEST, partitions=t.declared)
    work_dir = work_dir or new_work_dir(spark, "export_full_topic")
    ledger = ops.LoadLedger(spark, f"{work_dir}/ledger")
    ops.run_load(spark, t.log_path, scan.ranges, f"{work_dir}/records", ledger, 0)
    return read_log(spark, f"{work_dir}/records")


def incremental_load(
    spark: SparkSession,
    tables_dir: str,
    cuts: tuple[dt.datetime, ...] = (utc(2025, 3, 8), utc(2025, 3, 12)),
    work_dir: str | None = None,
) -> DataFrame:
    """Three chained loads: to the first cut, to the second, then to the end.

    Rerunning with the same ``work_dir`` after a stop skips finished loads and
    replays an unfinished one with its saved ranges.
    """
    t = Tables(spark, tables_dir)
    work_dir = work_dir or new_work_dir(spark, "incremental_load")
    out = ops.incremental_load(
        spark, t.log_path, t.declared, f"{work_dir}/ledger", f"{work_dir}/loads", [*cuts, LATEST]
    )
    return out.select("load_id", "topic", "partition", "offset")


def _backlog(spark: SparkSession, t: Tables) -> DataFrame:
    point = ops.resume_point(spark, t.log_path, t.declared, t.checkpoints)
    ranges = [
        OffsetRange(m["topic"], m["partition"], point.starts[(m["topic"], m["partition"])], m["end_offset"])
        for m in point.marks
    ]
    return distinct_records(apply_ranges(t.log, ranges, spark).select(*RECORD_KEYS, "key", "value"))


def plan_backfill_chunks(spark: SparkSession, tables_dir: str, budget: int = CATCH_UP_BUDGET) -> DataFrame:
    """Plan a catch-up from each partition's resume point to its end as consecutive
    ranges of about ``budget`` bytes."""
    t = Tables(spark, tables_dir)
    return ops.chunk_plan(_backlog(spark, t), budget)


def backfill_in_chunks(
    spark: SparkSession,
    tables_dir: str,
    budget: int = CATCH_UP_BUDGET,
    work_dir: str | None = None,
    chunks_per_wave: int = 16,
) -> DataFrame:
    """Catch up the planned backlog, one saved load per chunk, resumable after a stop."""
    t = Tables(spark, tables_dir)
    work_dir = work_dir or new_work_dir(spark, "backfill_in_chunks")
    plan = ops.chunk_plan(_backlog(spark, t), budget)
    out = ops.backfill_in_chunks(spark, t.log_path, plan, work_dir, chunks_per_wave=chunks_per_wave)
    return out.select("topic", "partition", "offset", "chunk")


def split_ranges_by_bytes(spark: SparkSession, tables_dir: str, budget: int = FETCH_BUDGET) -> DataFrame:
    """Cut every partition into consecutive offset ranges of about one fetch of bytes."""
    t = Tables(spark, tables_dir)
    return ops.chunk_plan(distinct_records(t.log.select(*RECORD_KEYS, "key", "value")), budget)


def partition_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared partition: the committed offset, the end, and the records and bytes
    at or after the committed offset still waiting to be loaded."""
    t = Tables(spark, tables_dir)
    point = ops.resume_point(spark, t.log_path, t.declared, t.checkpoints)
    rows, ranges = [], []
    for m in point.marks:
        committed = m["saved_offset"] if m["saved_offset"] is not None else m["earliest_offset"]
        rows.append((m["topic"], m["partition"], int(committed), int(m["end_offset"])))
        ranges.append(OffsetRange(m["topic"], m["partition"], max(committed, m["earliest_offset"]), m["end_offset"]))
    pending = distinct_records(apply_ranges(t.log, ranges, spark).select(*RECORD_KEYS, record_bytes().alias("size")))
    per_partition = pending.groupBy(*PARTITION_KEYS).agg(
        F.count(F.lit(1)).alias("pending_records"), F.sum("size").alias("pending_bytes")
    )
    committed = spark.createDataFrame(
        rows, "topic string, partition int, committed_offset long, latest_offset long"
    )
    return committed.join(per_partition, PARTITION_KEYS, "left").select(
        "topic",
        "partition",
        "committed_offset",
        "latest_offset",
        F.coalesce("pending_records", F.lit(0).cast("long")).alias("pending_records"),
        F.coalesce("pending_bytes", F.lit(0).cast("long")).alias("pending_bytes"),
    )


def next_offsets(
    spark: SparkSession,
    tables_dir: str,
    previous_time: dt.datetime = utc(2025, 3, 8),
    read_to: dt.datetime = utc(2025, 3, 12),
    idle_topics: tuple[str, ...] = ("audit.lines",),
) -> DataFrame:
    """Resume offsets after a load: the previous offsets resolve ``previous_time``,
    the load reads up to ``read_to`` except on ``idle_topics``, and each partition
    moves to one past the last offset read, or keeps its previous offset."""
    t = Tables(spark, tables_dir)
    marks = bounds.collect_marks(
        bounds.partition_marks(t.log, t.declared, times={"prev": previous_time, "to": read_to})
    )
    ranges = [
        OffsetRange(m["topic"], m["partition"], m["at_prev"], m["at_prev"] if m["topic"] in idle_topics else m["at_to"])
        for m in marks
    ]
    rows_read = apply_ranges(t.log, ranges, spark)
    previous = spark.createDataFrame(
        [(m["topic"], m["partition"], m["at_prev"]) for m in marks], "topic string, partition int, offset long"
    )
    return ops.next_offsets(rows_read, previous)


def arrivals_since_checkpoint(spark: SparkSession, tables_dir: str, topic: str = "orders.v2") -> DataFrame:
    """Since each partition's last finished load: records arrived, paid orders and their
    total in cents, and where the next load starts."""
    t = Tables(spark, tables_dir)
    declared = t.declared.where(F.col("topic") == topic)
    log = t.log.where(F.col("topic") == topic)
    marks = bounds.partition_marks(log, declared).join(
        ops.saved_offsets(t.checkpoints.where(F.col("topic") == topic)), PARTITION_KEYS, "left"
    )
    rows = bounds.collect_marks(marks)
    starts, ranges = [], []
    for m in rows:
        saved = m["saved_offset"] if m["saved_offset"] is not None else m["earliest_offset"]
        start = max(saved, m["earliest_offset"])
        starts.append((m["partition"], int(start)))
        ranges.append(OffsetRange(topic, m["partition"], start, m["end_offset"]))
    records = distinct_records(apply_ranges(log, ranges, spark).select(*RECORD_KEYS, "value"))
    staged = decode_payloads(records, parse_schema(t.value_schemas[topic]))
    status = F.lower(F.regexp_replace(F.col("status"), r"^\s+|\s+$", ""))
    paid = F.coalesce(status == "paid", F.lit(False))
    cents = F.round(F.col("amount") * 100, 0).cast("long")
    per_partition = staged.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(paid, 1)).alias("n_paid"),
        F.sum(F.when(paid, cents)).alias("amount_cents"),
        (F.max("offset") + 1).alias("read_to"),
    )
    start_df = spark.createDataFrame(starts, "partition int, start_offset long")
    return start_df.join(per_partition, "partition", "left").select(
        "partition",
        "start_offset",
        F.coalesce("n_records", F.lit(0).cast("long")).alias("n_records"),
        F.coalesce("n_paid", F.lit(0).cast("long")).alias("n_paid"),
        F.coalesce("amount_cents", F.lit(0).cast("long")).alias("amount_cents"),
        F.coalesce("read_to", "start_offset").alias("next_offset"),
    )


def scan_partition_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the whole log with one task per log partition, in offset order."""
    t = Tables(spark, tables_dir)
    records = distinct_records(t.log.select(*RECORD_KEYS))
    return partition_ordered(records).select("topic", "partition", "offset", "task_id", "task_row")

