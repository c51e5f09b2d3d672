"""Checkpointed batch loads: saved offsets, a load ledger, chained and chunked loads.

A load reads fixed offset ranges and writes their records to its own output
folder. Its ranges are appended to a *ledger* (a table in the checkpoint schema) as
``started`` before anything is read, and again as ``done`` only after the output is
written. A run that stops in between leaves a started load without a done row; the
next run replays it with its saved ranges, overwriting the partial output. Loads
therefore survive lost executors and restarts without gaps or repeats.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrange.operators.bounds import collect_marks, partition_marks
from logrange.operators.scan import (
    EARLIEST,
    LATEST,
    Bound,
    OffsetRange,
    RangeError,
    apply_ranges,
    define_scan,
)
from logrange.operators.sequence import prefix_before
from logrange.functions.bytes import record_bytes
from logrange.operators.dedupe import distinct_records
from logrange.schema import (
    CHECKPOINT_COLUMNS,
    CHECKPOINT_SCHEMA,
    LOG_COLUMNS,
    LOG_SCHEMA,
    PARTITION_KEYS,
    STATUS_DONE,
    STATUS_STARTED,
    log_schema_with,
)
from logrange.sources.log_table import clustered_for_write, read_checkpoints_if_exists, read_if_exists, read_log


def saved_offsets(checkpoints: DataFrame) -> DataFrame:
    """(topic, partition, saved_offset): the stop of each partition's latest done load.

    "Latest" is the greatest load_id with status exactly ``done`` that has a row for
    the partition, so a partition missing from the last load keeps an older stop.
    """
    done = checkpoints.where(F.col("status") == STATUS_DONE)
    return done.groupBy(*PARTITION_KEYS).agg(F.max_by("stop_offset", "load_id").alias("saved_offset"))


@dataclass
class ResumePoint:
    """Where each partition resumes, and which saved offsets had already expired."""

    marks: list[dict]
    starts: dict[tuple[str, int], int]
    expired: list[dict]
    beyond_end: list[dict]


def resume_point(
    spark: SparkSession,
    log_path: str,
    partitions: DataFrame,
    checkpoints: DataFrame,
    times: dict[str, dt.datetime] | None = None,
    ends: DataFrame | None = None,
) -> ResumePoint:
    """Resolve start(p) = max(saved(p), earliest(p)) for every declared partition.

    saved(p) falls back to earliest(p) when no done load has the partition. The
    bounds and the saved offsets are collected as one row per partition. ``ends`` are the
    ends of partitions that retention may have emptied (see ``partition_marks``).
    """
    log = read_log(spark, log_path)
    marks_df = partition_marks(log, partitions, times=times, ends=ends)
    joined = marks_df.join(saved_offsets(checkpoints), PARTITION_KEYS, "left")
    marks = collect_marks(joined)
    starts, expired, beyond = {}, [], []
    for m in marks:
        saved = m["saved_offset"] if m["saved_offset"] is not None else m["earliest_offset"]
        start = max(saved, m["earliest_offset"])
        starts[(m["topic"], m["partition"])] = start
        if saved < m["earliest_offset"]:
            expired.append({"topic": m["topic"], "partition": m["partition"], "lost_start": saved,
                            "lost_stop": m["earliest_offset"]})
        if start > m["end_offset"]:
            beyond.append(m)
    return ResumePoint(marks=marks, starts=starts, expired=expired, beyond_end=beyond)


class LoadLedger:
    """An append-only table of load ranges and their status, in the checkpoint schema."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame | None:
        return read_checkpoints_if_exists(self.spark, self.path)

    def append(self, load_id: int, ranges: list[OffsetRange], status: str) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(int(load_id), r.topic, r.partition, int(r.start), int(r.stop), status, now) for r in ranges]
        if not rows:
            return
        df = self.spark.createDataFrame(rows, CHECKPOINT_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self.path)

    def append_frame(self, load_id: int, ranges: DataFrame, status: str) -> None:
        """Like :meth:`append`, for any number of ranges in a table."""
        rows = ranges.withColumns(
            {"load_id": F.lit(load_id).cast("long"), "status": F.lit(status), "recorded_at": F.current_timestamp()}
        )
        rows.select(*CHECKPOINT_COLUMNS).write.mode("append").parquet(self.path)

    def statuses(self) -> dict[int, set[str]]:
        """Status words seen per load; one small row per (load, status)."""
        df = self.read()
        if df is None:
            return {}
        out: dict[int, set[str]] = {}
        for r in df.select("load_id", "status").distinct().collect():
            out.setdefault(r["load_id"], set()).add(r["status"])
        return out

    def ranges_of(self, load_id: int) -> list[OffsetRange]:
        df = self.read()
        if df is None:
            return []
        rows = (
            df.where(F.col("load_id") == load_id)
            .select("topic", "partition", "start_offset", "stop_offset")
            .distinct()
            .collect()
        )
        return sorted(OffsetRange(r[0], r[1], r[2], r[3]) for r in rows)

    def next_load_id(self, checkpoints: DataFrame | None = None) -> int:
        """An id above all in the ledger and in ``checkpoints``, so that its stops count as the latest."""
        tables = [df for df in (self.read(), checkpoints) if df is not None]
        found = [df.agg(F.max("load_id")).first()[0] for df in tables]
        return max((int(top) + 1 for top in found if top is not None), default=0)


def next_offsets(rows_read: DataFrame, previous: DataFrame) -> DataFrame:
    """Resume offsets from the rows a load read.

    ``previous`` has (topic, partition, offset). Each partition moves to one past
    the greatest offset read, never backwards; a partition that read nothing keeps
    its previous offset. The rows are reduced to one maximum per partition first.
    """
    read = rows_read.groupBy(*PARTITION_KEYS).agg((F.max("offset") + 1).alias("_read_to"))
    joined = previous.select(*PARTITION_KEYS, F.col("offset").alias("_prev")).join(read, PARTITION_KEYS, "full")
    return joined.select(*PARTITION_KEYS, F.greatest("_prev", "_read_to").alias("offset"))


def unfinished_loads(checkpoints: DataFrame) -> DataFrame:
    """load_ids with a ``started`` row and no ``done`` row."""
    flags = checkpoints.groupBy("load_id").agg(
        F.max((F.col("status") == STATUS_STARTED).cast("int")).alias("_started"),
        F.max((F.col("status") == STATUS_DONE).cast("int")).alias("_done"),
    )
    return flags.where((F.col("_started") == 1) & (F.col("_done") == 0)).select("load_id")


def write_records(records: DataFrame, out_dir: str, extra: list[str] | None = None) -> None:
    """Write records as a log table partitioned by topic and partition, replacing any
    partial output of an earlier attempt."""
    rows = clustered_for_write(records.select(*LOG_COLUMNS, *(extra or [])))
    rows.write.mode("overwrite").partitionBy("topic", "partition").parquet(out_dir)


def run_load(
    spark: SparkSession,
    log_path: str,
    ranges: list[OffsetRange],
    out_dir: str,
    ledger: LoadLedger,
    load_id: int,
    record_started: bool = True,
) -> None:
    """Save the ranges as started, write their records, then mark the load done."""
    if record_started:
        ledger.append(load_id, ranges, STATUS_STARTED)
    records = distinct_records(apply_ranges(read_log(spark, log_path), ranges, spark))
    write_records(records, out_dir)
    ledger.append(load_id, ranges, STATUS_DONE)


def incremental_load(
    spark: SparkSession,
    log_path: str,
    partitions: DataFrame,
    ledger_path: str,
    out_root: str,
    stops: list[Bound],
    fail_on_data_loss: bool = False,
) -> DataFrame:
    """Chain loads 0..n-1; load i reads from load i-1's saved stops to ``stops[i]``.

    Each load writes ``out_root/load_id=<i>``. A done load is skipped, a started
    one is replayed with its saved ranges, and a new one is defined from the
    previous load's saved stops (never from the rows read), so the union of the
    loads is the whole log once, whatever restarts happened in between. Returns the
    loaded records with their ``load_id``.
    """
    ledger = LoadLedger(spark, ledger_path)
    statuses = ledger.statuses()
    prev_stops: dict | None = None
    for i, stop in enumerate(stops):
        seen = statuses.get(i, set())
        out_dir = f"{out_root}/load_id={i}"
        if STATUS_DONE in seen:
            ranges = ledger.ranges_of(i)
        elif STATUS_STARTED in seen:
            ranges = ledger.ranges_of(i)
            run_load(spark, log_path, ranges, out_dir, ledger, i, record_started=False)
        else:
            scan = define_scan(
                spark,
                log_path,
                start=prev_stops if prev_stops is not None else EARLIEST,
                stop=stop,
                partitions=partitions,
                fail_on_data_loss=fail_on_data_loss,
                clip_expired=not fail_on_data_loss,
                default_start=EARLIEST,
            )
            ranges = scan.ranges
            run_load(spark, log_path, ranges, out_dir, ledger, i)
        prev_stops = {r.key: r.stop for r in ranges}
    schema = log_schema_with(("load_id", "int"))
    return spark.read.schema(schema).parquet(out_root)


def resume_load(
    spark: SparkSession,
    log_path: str,
    partitions: DataFrame,
    checkpoints: DataFrame,
    out_dir: str,
    ledger_path: str,
    stop: Bound = LATEST,
    fail_beyond_end: bool = True,
    ends: DataFrame | None = None,
) -> tuple[list[OffsetRange], list[dict]]:
    """Resume every declared partition from its saved offset up to ``stop``.

    Data loss is allowed: a saved offset below the earliest retained one resumes at
    the earliest, and is reported as ``(topic, partition, lost_start, lost_stop)``.
    A saved offset past the end means the log was reset under it; the load fails
    naming those partitions. The stops are saved as the next checkpoint (status
    done under a new load id) only after the records are written.
    """
    times = {"stop": stop} if isinstance(stop, dt.datetime) else None
    point = resume_point(spark, log_path, partitions, checkpoints, times, ends)
    if fail_beyond_end and point.beyond_end:
        names = ", ".join(f"{m['topic']}[{m['partition']}]" for m in point.beyond_end)
        raise RangeError(f"saved offsets lie past the end of partitions {names}")
    scan = define_scan(
        spark,
        log_path,
        start=point.starts,
        stop=stop,
        partitions=partitions,
        fail_on_data_loss=False,
        marks=point.marks,
    )
    ledger = LoadLedger(spark, ledger_path)
    run_load(spark, log_path, scan.ranges, out_dir, ledger, ledger.next_load_id(checkpoints))
    return scan.ranges, point.expired


def chunk_plan(records: DataFrame, budget: int, block_size: int | None = None) -> DataFrame:
    """Cut each partition's records into consecutive ranges of about ``budget`` bytes.

    ``records`` holds one row per record (topic, partition, offset, key, value).
    chunk = (bytes of the partition's earlier records) div budget, so a chunk holds
    less than ``budget`` bytes before its last record, and chunk numbers skip after
    a record larger than the budget. The running sum is computed in offset blocks
    (see :mod:`logrange.operators.sequence`), never a whole partition in one task.
    """
    sized = records.select(*PARTITION_KEYS, "offset", record_bytes().alias("size"))
    kwargs = {"block_size": block_size} if block_size else {}
    prior = prefix_before(sized, "size", "sum", alias="prior", **kwargs)
    chunked = prior.withColumn("chunk", F.expr(f"prior div {int(budget)}"))
    return chunked.groupBy(*PARTITION_KEYS, "chunk").agg(
        F.min("offset").alias("start_offset"),
        (F.max("offset") + 1).alias("stop_offset"),
        F.count(F.lit(1)).alias("n_records"),
        F.sum("size").alias("n_bytes"),
    )


def backfill_in_chunks(
    spark: SparkSession,
    log_path: str,
    plan: DataFrame,
    work_dir: str,
    chunks_per_wave: int = 16,
    max_waves: int | None = None,
) -> DataFrame:
    """Load a planned backlog one chunk range per load, in waves, resumably.

    ``plan`` has (topic, partition, chunk, start_offset, stop_offset). It is written
    once to ``work_dir/plan``; a restart reuses it. Wave w covers chunk numbers
    [w*k, (w+1)*k) of every partition: their ranges (at most k per partition) are
    saved as started loads (load_id = chunk), read in one range join, written to
    ``work_dir/out/wave=w`` (overwriting a partial attempt), and marked done. A run
    continues at the first wave with a chunk not done. ``max_waves`` stops early.
    Returns the records written so far with their chunk.
    """
    plan_path = f"{work_dir}/plan"
    ledger = LoadLedger(spark, f"{work_dir}/ledger")
    saved_plan = read_if_exists(spark, plan_path)
    if saved_plan is None:
        plan.select(*PARTITION_KEYS, "chunk", "start_offset", "stop_offset").write.mode("overwrite").parquet(
            plan_path
        )
        saved_plan = spark.read.parquet(plan_path)
    top = saved_plan.agg(F.max("chunk")).first()[0]
    n_waves = 0 if top is None else int(top) // chunks_per_wave + 1
    done_loads = {k for k, v in ledger.statuses().items() if STATUS_DONE in v}
    ran = 0
    for w in range(n_waves):
        lo, hi = w * chunks_per_wave, (w + 1) * chunks_per_wave
        rows = saved_plan.where((F.col("chunk") >= lo) & (F.col("chunk") < hi)).collect()
        if not rows or all(r["chunk"] in done_loads for r in rows):
            continue
        if max_waves is not None and ran >= max_waves:
            break
        by_chunk: dict[int, list[OffsetRange]] = {}
        for r in rows:
            by_chunk.setdefault(r["chunk"], []).append(
                OffsetRange(r["topic"], r["partition"], r["start_offset"], r["stop_offset"])
            )
        for chunk, rs in sorted(by_chunk.items()):
            ledger.append(chunk, rs, STATUS_STARTED)
        tagged = _tag_chunks(spark, read_log(spark, log_path), rows)
        write_records(distinct_records(tagged), f"{work_dir}/out/wave={w}", extra=["chunk"])
        for chunk, rs in sorted(by_chunk.items()):
            ledger.append(chunk, rs, STATUS_DONE)
        ran += 1
    out = read_if_exists(spark, f"{work_dir}/out", log_schema_with(("chunk", "long"), ("wave", "int")))
    if out is None:
        return spark.createDataFrame([], log_schema_with(("chunk", "long")))
    return out.drop("wave")


def _tag_chunks(spark: SparkSession, log: DataFrame, rows: list) -> DataFrame:
    """Records inside the given chunk ranges, with their chunk number."""
    from logrange.operators.scan import BROADCAST_RANGES_MAX

    if len(rows) > BROADCAST_RANGES_MAX:
        raise ValueError("too many chunk ranges in one wave; lower chunks_per_wave")
    rf = spark.createDataFrame(
        [(r["topic"], r["partition"], r["chunk"], r["start_offset"], r["stop_offset"]) for r in rows],
        "_t string, _p int, chunk long, _a long, _b long",
    )
    pre = log.where(
        F.col("topic").isin(sorted({r["topic"] for r in rows}))
        & (F.col("offset") >= min(r["start_offset"] for r in rows))
        & (F.col("offset") < max(r["stop_offset"] for r in rows))
    )
    cond = (
        (pre["topic"] == F.col("_t"))
        & (pre["partition"] == F.col("_p"))
        & (pre["offset"] >= F.col("_a"))
        & (pre["offset"] < F.col("_b"))
    )
    return pre.join(F.broadcast(rf), cond).select(*[pre[c] for c in LOG_COLUMNS], "chunk")


__all__ = [
    "CHECKPOINT_COLUMNS",
    "LoadLedger",
    "backfill_in_chunks",
    "chunk_plan",
    "incremental_load",
    "resume_load",
    "resume_point",
    "saved_offsets",
    "unfinished_loads",
    "collect_marks",
]
