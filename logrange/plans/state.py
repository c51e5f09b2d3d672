"""Keyed state of the compacted topic, and repairs of the archive itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrange.functions.bytes import utf8_text
from logrange.functions.json import decode_payloads, parse_schema
from logrange.operators import bounds
from logrange.operators.dedupe import records_with_copies
from logrange.operators.publish import write_log
from logrange.operators.scan import OffsetRange, apply_ranges
from logrange.operators.state import StateTable, compacted_view, latest_per_key
from logrange.plans.tables import Tables, utc
from logrange.schema import LOG_COLUMNS, log_schema_with
from logrange.session import new_work_dir
from logrange.sources.log_table import read_log

STATE_TOPIC = "account-state"
ACCOUNT_FIELDS = ["tier", "balance", "version", "updated_at"]


def compacted_latest_state(spark: SparkSession, tables_dir: str, topic: str = STATE_TOPIC) -> DataFrame:
    """What compaction keeps of a topic: per partition and key the latest record,
    with keys whose latest record is a tombstone removed."""
    t = Tables(spark, tables_dir)
    records = t.log.where(F.col("topic") == topic).select("partition", "key", "offset", "value")
    return compacted_view(records).select("partition", "key", "offset", "value")


def decode_account_state(t: Tables, state: DataFrame, topic: str = STATE_TOPIC) -> DataFrame:
    """Live state rows with the account as text and the JSON fields typed."""
    schema = parse_schema(t.value_schemas[topic])
    decoded = decode_payloads(state.select("partition", "key", "offset", "value"), schema)
    return decoded.select("partition", utf8_text("key").alias("account"), "offset", *ACCOUNT_FIELDS)


def upsert_state_from_log(
    spark: SparkSession,
    tables_dir: str,
    cuts: tuple[dt.datetime, ...] = (utc(2025, 3, 8), utc(2025, 3, 12)),
    topic: str = STATE_TOPIC,
    work_dir: str | None = None,
) -> DataFrame:
    """Build a keyed state table from the first slice of the topic, then merge each
    later slice in place (update, insert, delete on tombstone). Slices are cut per
    partition at the offsets the times resolve to."""
    t = Tables(spark, tables_dir)
    log = t.log.where(F.col("topic") == topic)
    names = [f"c{i}" for i in range(len(cuts))]
    marks = bounds.collect_marks(bounds.partition_marks(log, times=dict(zip(names, cuts))))
    state = StateTable(spark, f"{work_dir or new_work_dir(spark, 'upsert_state')}/state")
    for i in range(len(cuts) + 1):
        ranges = []
        for m in marks:
            lo = m["earliest_offset"] if i == 0 else m[f"at_{names[i - 1]}"]
            hi = m["end_offset"] if i == len(cuts) else m[f"at_{names[i]}"]
            ranges.append(OffsetRange(topic, m["partition"], lo, hi))
        slice_ = apply_ranges(read_log(spark, t.log_path), ranges, spark)
        state.merge(latest_per_key(slice_.select("partition", "key", "offset", "value")))
    return decode_account_state(t, state.live(), topic)


def dedupe_archive(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Repair an archive holding some batches twice: one row per record, with the
    number of copies, written as a log table partitioned by topic and partition."""
    t = Tables(spark, tables_dir)
    path = f"{work_dir or new_work_dir(spark, 'dedupe_archive')}/log"
    write_log(records_with_copies(t.log), path, mode="overwrite", extra=["n_copies"])
    out = spark.read.schema(log_schema_with(("n_copies", "long"))).parquet(path)
    return out.select(*LOG_COLUMNS, "n_copies")
