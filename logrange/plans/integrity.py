"""Integrity checks: each returns a report DataFrame of what is wrong, empty when fine.

They cover the log itself (holes, oversized, late and retried records), the saved
load ranges (missing partitions, unreadable ranges, broken chains, uncovered
offsets, unfinished loads) and partition leadership (offline periods).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logrange.functions.bytes import byte_length, digest, record_bytes
from logrange.operators import bounds
from logrange.operators.dedupe import distinct_records
from logrange.operators.loads import LoadLedger, run_load, saved_offsets, unfinished_loads
from logrange.operators.scan import OffsetRange, range_status_col
from logrange.operators.sequence import prefix_before, previous_record
from logrange.plans.tables import Tables, utc
from logrange.schema import PARTITION_KEYS, RECORD_KEYS, STATUS_DONE
from logrange.session import new_work_dir

FETCH_MAX_BYTES = 1_048_576
HOUR_US = 3_600_000_000


def missing_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared partitions without a saved range in their topic's latest done load."""
    t = Tables(spark, tables_dir)
    cp = t.checkpoints
    latest = cp.where(F.col("status") == STATUS_DONE).groupBy("topic").agg(F.max("load_id").alias("load_id"))
    saved = cp.join(latest, ["topic", "load_id"]).select("topic", "partition").distinct()
    expected = t.declared.join(latest, "topic")
    return expected.join(saved, PARTITION_KEYS, "left_anti").select("topic", "load_id", "partition")


def range_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved range labelled ok, empty, expired or beyond_end against the log."""
    t = Tables(spark, tables_dir)
    ranges = t.checkpoints.select("load_id", "topic", "partition", "start_offset", "stop_offset").distinct()
    marks = bounds.partition_marks(t.log)
    joined = ranges.join(marks, PARTITION_KEYS, "left")
    earliest = F.coalesce("earliest_offset", F.lit(0))
    end = F.coalesce("end_offset", F.lit(0))
    return joined.select(
        "load_id",
        "topic",
        "partition",
        "start_offset",
        "stop_offset",
        range_status_col(F.col("start_offset"), F.col("stop_offset"), earliest, end).alias("status"),
    )


def oversized_records(spark: SparkSession, tables_dir: str, limit: int = FETCH_MAX_BYTES) -> DataFrame:
    """Records whose key and value together exceed ``limit`` bytes (wire overhead ignored)."""
    t = Tables(spark, tables_dir)
    sized = t.log.select(*RECORD_KEYS, record_bytes().alias("n_bytes")).where(F.col("n_bytes") > limit)
    return distinct_records(sized)


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes between neighbouring present offsets: [prev + 1, next) where next > prev + 1."""
    t = Tables(spark, tables_dir)
    offsets = distinct_records(t.log.select(*RECORD_KEYS))
    with_prev = previous_record(offsets, [])
    return with_prev.where(F.col("offset") > F.col("prev_offset") + 1).select(
        "topic", "partition", (F.col("prev_offset") + 1).alias("gap_start"), F.col("offset").alias("gap_stop")
    )


def late_records(spark: SparkSession, tables_dir: str, lateness_us: int = HOUR_US) -> DataFrame:
    """Records stamped more than ``lateness_us`` before the latest stamp at a smaller offset."""
    t = Tables(spark, tables_dir)
    stamped = distinct_records(t.log.where(F.col("timestamp").isNotNull()).select(*RECORD_KEYS, "timestamp"))
    prior = prefix_before(stamped, "timestamp", "max", alias="prior_max")
    delay = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    return prior.where(delay > lateness_us).select(
        "topic", "partition", "offset", "timestamp", "prior_max", delay.alias("delay_us")
    )


def producer_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose key and value equal those of the record at the next smaller offset.

    Payloads are compared by SHA-256 digest and length, so the comparison shuffles
    48 bytes per record instead of the payload. Null equals null, never empty.
    """
    t = Tables(spark, tables_dir)
    shaped = distinct_records(
        t.log.select(
            *RECORD_KEYS,
            digest("key").alias("kd"),
            digest("value").alias("vd"),
            byte_length("key").alias("kl"),
            byte_length("value").alias("vl"),
        )
    )
    with_prev = previous_record(shaped, ["kd", "vd", "kl", "vl"])
    same = (
        F.col("prev_offset").isNotNull()
        & F.col("kd").eqNullSafe(F.col("prev_kd"))
        & F.col("vd").eqNullSafe(F.col("prev_vd"))
        & (F.col("kl") == F.col("prev_kl"))
        & (F.col("vl") == F.col("prev_vl"))
    )
    return with_prev.where(same).select("topic", "partition", "offset", "prev_offset")


def time_scan_vs_filter(
    spark: SparkSession, tables_dir: str, t1: dt.datetime = utc(2025, 3, 8), t2: dt.datetime = utc(2025, 3, 12)
) -> DataFrame:
    """Records where reading [t1, t2) as an offset interval disagrees with a
    timestamp filter, with both verdicts."""
    t = Tables(spark, tables_dir)
    marks = bounds.partition_marks(t.log, times={"t1": t1, "t2": t2})
    records = distinct_records(t.log.select(*RECORD_KEYS, "timestamp"))
    joined = records.join(marks.select(*PARTITION_KEYS, "at_t1", "at_t2"), PARTITION_KEYS)
    in_scan = (F.col("offset") >= F.col("at_t1")) & (F.col("offset") < F.col("at_t2"))
    ts = F.col("timestamp")
    in_filter = F.coalesce((ts >= F.lit(t1).cast("timestamp")) & (ts < F.lit(t2).cast("timestamp")), F.lit(False))
    return joined.select(
        "topic", "partition", "offset", "timestamp", in_scan.alias("in_scan"), in_filter.alias("in_filter")
    ).where(F.col("in_scan") != F.col("in_filter"))


def offline_partition_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods without a leader: from an epoch with a null leader to the next epoch."""
    t = Tables(spark, tables_dir)
    epochs = t.leaders.select("topic", "partition", "leader_epoch", "leader", "since").distinct()
    w = Window.partitionBy(*PARTITION_KEYS).orderBy("leader_epoch")
    return epochs.select(
        "topic",
        "partition",
        "leader_epoch",
        F.col("since").alias("offline_from"),
        F.lead("since").over(w).alias("offline_until"),
        "leader",
    ).where(F.col("leader").isNull()).drop("leader")


def load_chain_continuity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Done loads of a partition whose start differs from the previous done load's stop."""
    t = Tables(spark, tables_dir)
    done = t.checkpoints.where(F.col("status") == STATUS_DONE).select(
        "load_id", "topic", "partition", "start_offset", "stop_offset"
    ).distinct()
    w = Window.partitionBy(*PARTITION_KEYS).orderBy("load_id")
    chained = done.select(
        "*", F.lag("load_id").over(w).alias("prev_load_id"), F.lag("stop_offset").over(w).alias("prev_stop")
    )
    return chained.where(
        F.col("prev_load_id").isNotNull() & (F.col("start_offset") != F.col("prev_stop"))
    ).select(
        "topic",
        "partition",
        "load_id",
        "prev_load_id",
        "prev_stop",
        "start_offset",
        F.when(F.col("start_offset") > F.col("prev_stop"), "gap").otherwise("overlap").alias("kind"),
    )


def load_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets of [0, end) that no done load covered, as maximal intervals, cut at the
    earliest retained offset into ``lost`` and ``recoverable`` parts.

    Ranges are clipped to [0, end) and sorted by start; an interval is uncovered
    where a start exceeds the highest stop before it. An end sentinel per
    partition closes the last interval.
    """
    t = Tables(spark, tables_dir)
    marks = bounds.frozen(bounds.partition_marks(t.log, t.declared))
    done = t.checkpoints.where(F.col("status") == STATUS_DONE).select(
        "topic", "partition", "start_offset", "stop_offset"
    ).distinct()
    clipped = (
        done.join(marks, PARTITION_KEYS)
        .select(
            "topic",
            "partition",
            F.greatest("start_offset", F.lit(0)).alias("a"),
            F.least("stop_offset", "end_offset").alias("b"),
        )
        .where(F.col("a") < F.col("b"))
    )
    sentinel = marks.select("topic", "partition", F.col("end_offset").alias("a"), F.col("end_offset").alias("b"))
    w = Window.partitionBy(*PARTITION_KEYS).orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    covered = clipped.unionByName(sentinel).select(
        "*", F.coalesce(F.max("b").over(w), F.lit(0).cast("long")).alias("covered_to")
    )
    gaps = covered.where(F.col("a") > F.col("covered_to")).select(
        "topic", "partition", F.col("covered_to").alias("gap_start"), F.col("a").alias("gap_stop")
    )
    with_earliest = gaps.join(marks.select(*PARTITION_KEYS, "earliest_offset"), PARTITION_KEYS)
    e = F.col("earliest_offset")
    lost = with_earliest.where(F.col("gap_start") < e).select(
        "topic", "partition", "gap_start", F.least("gap_stop", e).alias("gap_stop"), F.lit("lost").alias("status")
    )
    recoverable = with_earliest.where(F.col("gap_stop") > e).select(
        "topic",
        "partition",
        F.greatest("gap_start", e).alias("gap_start"),
        "gap_stop",
        F.lit("recoverable").alias("status"),
    )
    return lost.unionByName(recoverable)


def restart_unfinished_loads(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ranges of loads that started and never finished, with what a replay reads now.

    Each unfinished load is replayed with its saved ranges into its own folder under
    ``work_dir`` (overwriting a partial attempt) and marked done in the job's
    ledger only after its rows are written. The report counts the distinct offsets
    in each range and says whether the range still lies within the retained log.
    """
    t = Tables(spark, tables_dir)
    cp = t.checkpoints
    ranges = (
        cp.join(unfinished_loads(cp), "load_id")
        .select("load_id", "topic", "partition", "start_offset", "stop_offset")
        .distinct()
    )
    rows = ranges.collect()
    work_dir = work_dir or new_work_dir(spark, "restart_unfinished_loads")
    ledger = LoadLedger(spark, f"{work_dir}/ledger")
    by_load: dict[int, list[OffsetRange]] = {}
    for r in rows:
        by_load.setdefault(r["load_id"], []).append(
            OffsetRange(r["topic"], r["partition"], r["start_offset"], r["stop_offset"])
        )
    for load_id, rs in sorted(by_load.items()):
        run_load(spark, t.log_path, rs, f"{work_dir}/loads/load_id={load_id}", ledger, load_id, record_started=False)
    marks = bounds.partition_marks(t.log)
    report = ranges.join(marks, PARTITION_KEYS, "left")
    available = (F.col("start_offset") >= F.coalesce("earliest_offset", F.lit(0))) & (
        F.col("stop_offset") <= F.coalesce("end_offset", F.lit(0))
    )
    if rows:
        replayed = spark.read.schema("offset long, load_id long, topic string, partition int").parquet(
            f"{work_dir}/loads"
        )
        counts = replayed.groupBy("load_id", *PARTITION_KEYS).agg(F.count_distinct("offset").alias("n_records"))
        report = report.join(counts, ["load_id", *PARTITION_KEYS], "left")
    else:
        report = report.withColumn("n_records", F.lit(None).cast("long"))
    return report.select(
        "load_id",
        "topic",
        "partition",
        "start_offset",
        "stop_offset",
        F.coalesce("n_records", F.lit(0).cast("long")).alias("n_records"),
        available.alias("available"),
    )



def records_over_topic_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose key and value together exceed their own topic's
    ``max_message_bytes``: a copy of the log into a topic with those settings would
    reject them. The topic table is one row per topic; adaptive execution broadcasts
    it when its measured size is under the broadcast threshold."""
    t = Tables(spark, tables_dir)
    limits = t.topics.where(F.col("max_message_bytes").isNotNull()).select(
        "topic", F.col("max_message_bytes").cast("long").alias("max_message_bytes")
    )
    sized = t.log.select(*RECORD_KEYS, record_bytes().alias("n_bytes"))
    over = sized.join(limits, "topic").where(F.col("n_bytes") > F.col("max_message_bytes"))
    return distinct_records(over.select(*RECORD_KEYS, "n_bytes", "max_message_bytes"))


def expiring_backlog(
    spark: SparkSession, tables_dir: str, horizon_hours: int = 24, as_of: dt.datetime | None = None
) -> DataFrame:
    """Per declared partition: records still waiting to be loaded (at or after the
    committed offset, as in the lag report) and how many of them time retention
    deletes before ``as_of`` + ``horizon_hours``, with the first such deletion time.

    A record expires ``retention_ms`` after its timestamp on topics whose cleanup
    policy includes ``delete`` and whose ``retention_ms`` is positive; records
    without a timestamp never count as expiring. ``as_of`` defaults to the newest
    record time in the log, so the report is repeatable on an archive.
    """
    t = Tables(spark, tables_dir)
    if as_of is None:
        newest = t.log.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        as_of_us = newest if newest is not None else 0
    else:
        as_of_us = int(as_of.timestamp() * 1_000_000)
    deadline_us = as_of_us + horizon_hours * HOUR_US
    marks = bounds.partition_marks(t.log, t.declared)
    # One row per partition, joined twice below: computed once and kept.
    committed = bounds.frozen(
        marks.join(saved_offsets(t.checkpoints), PARTITION_KEYS, "left").select(
            *PARTITION_KEYS, F.coalesce("saved_offset", "earliest_offset").alias("committed_offset")
        )
    )
    retention = t.topics.where(
        F.array_contains(F.split(F.col("cleanup_policy"), ","), "delete") & (F.col("retention_ms") > 0)
    ).select("topic", (F.col("retention_ms") * 1000).alias("retention_us"))
    records = distinct_records(t.log.select(*RECORD_KEYS, F.unix_micros("timestamp").alias("ts_us")))
    pending = records.join(committed, PARTITION_KEYS).where(F.col("offset") >= F.col("committed_offset"))
    expiry = pending.join(retention, "topic", "left").select(
        *PARTITION_KEYS, (F.col("ts_us") + F.col("retention_us")).alias("expires_us")
    )
    soon = F.col("expires_us") < F.lit(deadline_us)
    per_partition = expiry.groupBy(*PARTITION_KEYS).agg(
        F.count(F.lit(1)).alias("pending_records"),
        F.count(F.when(soon, 1)).alias("expiring_records"),
        F.min(F.when(soon, F.col("expires_us"))).alias("first_expiry_us"),
    )
    out = committed.join(per_partition, PARTITION_KEYS, "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "topic",
        "partition",
        "committed_offset",
        F.coalesce("pending_records", zero).alias("pending_records"),
        F.coalesce("expiring_records", zero).alias("expiring_records"),
        F.timestamp_micros("first_expiry_us").alias("first_expiry"),
        ((F.col("first_expiry_us") - F.lit(as_of_us)) / F.lit(float(HOUR_US))).alias("hours_left"),
    )
