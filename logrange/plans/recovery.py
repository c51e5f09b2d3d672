"""Carrying on after something went wrong: expired partitions, a lost log, a publish that
stopped partway, and records that could not be decoded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logrange.functions.json import decode_payloads, parse_schema
from logrange.functions.json_repair import numbers_from_text
from logrange.operators.bounds import MAX_PARTITIONS
from logrange.operators.dedupe import distinct_records
from logrange.operators.ends import present_ends, saved_ends
from logrange.operators.loads import LoadLedger, resume_load, saved_offsets, write_records
from logrange.operators.publish import DEFAULT_BUCKET_WIDTH, publish, publish_missing
from logrange.operators.ranges import disjoint_ranges, records_in_ranges
from logrange.operators.restore import restore_log, save_positions, translated_positions
from logrange.operators.scan import ranges_frame
from logrange.operators.tiers import load_across
from logrange.operators.time_index import extend_time_index, offsets_at
from logrange.plans.tables import Tables
from logrange.schema import PARTITION_KEYS, RECORD_KEYS, STATUS_DONE, STATUS_STARTED, log_schema_with
from logrange.session import new_work_dir, written
from logrange.sources.log_table import read_log

REPLAY_PARTITIONS = 12


def _row_id() -> Column:
    return F.try_variant_get(F.try_parse_json(F.col("value").cast("string")), "$.row_id", "bigint")


def continue_topic(
    spark: SparkSession, rows: DataFrame, log_path: str, ends_path: str, checkpoints: DataFrame, declared: DataFrame,
    topic: str, work_dir: str,
) -> DataFrame:
    """Go on with a topic after retention has emptied partitions of it: publish ``rows``,
    keyed by account, and load what is new since the last checkpoint.

    Offsets continue at the ends saved at ``ends_path``. The load writes to
    ``work_dir/records`` and saves every declared partition's end in ``work_dir/loads``.
    Returns the records loaded, with the id of their row.
    """
    declared = declared.where(F.col("topic") == topic)
    partitions = [r["partition"] for r in declared.select("partition").distinct().limit(MAX_PARTITIONS).collect()]
    publish(rows, log_path, topic, value=rows.columns, key="account", order_by=["row_id"], ends_path=ends_path, partitions=partitions)
    resume_load(
        spark, log_path, declared, checkpoints, f"{work_dir}/records", f"{work_dir}/loads", ends=saved_ends(spark, ends_path)
    )
    return read_log(spark, f"{work_dir}/records").select("partition", "offset", "key", _row_id().alias("row_id"))


def restore_topics(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Restore all topics from the archive into an empty log and translate the saved load
    positions, so that loads of the restored log resume at the same record.

    The log is written to ``work_dir/log`` and the translated positions, as checkpoints of
    a finished load, to ``work_dir/loads``.
    """
    t = Tables(spark, tables_dir)
    work_dir = work_dir or new_work_dir(spark, "restore_topics")
    restored = restore_log(t.log, f"{work_dir}/log")
    positions = t.declared.join(saved_offsets(t.checkpoints), PARTITION_KEYS, "left")
    positions = written(translated_positions(restored, positions), "positions")
    save_positions(positions, f"{work_dir}/loads", "restored_offset")
    return positions.select(*PARTITION_KEYS, "saved_offset", "restored_offset", "restored_end")


def finish_publish(rows: DataFrame, log_path: str, topic: str, num_partitions: int) -> DataFrame:
    """Send the rows that ``topic`` lacks, keyed by account, so that each arrives exactly once.

    The topic itself tells what it holds: every record carries its ``row_id``. Equal rows
    count once. Returns the whole topic; ``resumed`` marks the records sent now.
    """
    spark = rows.sparkSession
    before = written(present_ends(spark, log_path, topic), "ends").select("partition", "end_offset")
    publish_missing(
        rows.distinct(), log_path, topic, ["row_id"], lambda held: held.select(_row_id()),
        value=rows.columns, key="account", num_partitions=num_partitions, order_by=["row_id"],
    )
    records = read_log(spark, log_path).where(F.col("topic") == topic).join(before, "partition", "left")
    resumed = F.col("offset") >= F.coalesce("end_offset", F.lit(0))
    return records.select(_row_id().alias("row_id"), "partition", "offset", "key", resumed.alias("resumed"))


def replay_quarantine(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Mend JSON records whose numbers were sent as text, and publish them again.

    Mended records go, under their unchanged keys, to the topic named as their own plus
    ``.replay`` in ``work_dir/log``, together with the place they came from. Running the job
    again on the same folder publishes none twice. Records with a fault left stay in
    ``work_dir/quarantine`` with their raw bytes. Returns all quarantined records.
    """
    t = Tables(spark, tables_dir)
    work_dir = work_dir or new_work_dir(spark, "replay_quarantine")
    found = []
    for topic in t.topics_in_format("json"):
        schema = parse_schema(t.value_schemas[topic])
        records = distinct_records(t.log.where(F.col("topic") == topic).select(*RECORD_KEYS, "key", "value", "timestamp"))
        faulty = decode_payloads(records, schema).where("reason IS NOT NULL").select(*records.columns)
        mended = written(faulty.withColumns({"raw": F.col("value"), "value": numbers_from_text(schema)(F.col("value"))}), "mended")
        checked = decode_payloads(mended, schema).select(*mended.columns, "reason")
        repaired = F.col("value").isNotNull() & F.col("reason").isNull()
        checked = written(checked.withColumn("repaired", repaired), "checked")
        _replay(checked.where("repaired"), f"{work_dir}/log", f"{topic}.replay")
        found.append(checked)
    if not found:
        return spark.createDataFrame([], "topic string, partition int, offset long, repaired boolean, value binary")
    every = reduce(DataFrame.union, found)
    left = every.where("NOT repaired").select(*RECORD_KEYS, "key", F.col("raw").alias("value"), "timestamp")
    left.write.mode("overwrite").partitionBy("topic").parquet(f"{work_dir}/quarantine")
    return every.select(*RECORD_KEYS, "repaired", F.when(F.col("repaired"), F.col("value")).alias("value"))


def _replay(records: DataFrame, log_path: str, topic: str) -> None:
    places = ["src_partition", "src_offset"]
    records = records.select("key", "value", "timestamp", F.col("partition").alias(places[0]), F.col("offset").alias(places[1]))
    publish_missing(
        records, log_path, topic, places, lambda held: held.select(*places), value="value", key="key",
        num_partitions=REPLAY_PARTITIONS, order_by=places, timestamp="timestamp", keep=places, write_kept=True,
        bucket=F.struct("src_partition", F.expr(f"src_offset div {DEFAULT_BUCKET_WIDTH}")),
    )


def reload_after_leader_changes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load again what was written within an hour of each leader change, when records may
    have been lost or sent twice.

    The hours resolve to offset ranges by a time index kept in ``work_dir/time-index``; a
    later run on the same folder indexes only new records. The ranges are saved in
    ``work_dir/loads``, and every record in one of them is written once to
    ``work_dir/records``, with the number of changes whose range holds it.
    """
    t = Tables(spark, tables_dir)
    work_dir = work_dir or new_work_dir(spark, "reload_after_leader_changes")
    extend_time_index(spark, t.log_path, f"{work_dir}/time-index")
    hour = F.expr("INTERVAL 1 HOUR")
    changes = t.leaders.where("leader_epoch > 0").select(
        *PARTITION_KEYS, "leader_epoch", (F.col("since") - hour).alias("start"), (F.col("since") + hour).alias("stop")
    )
    for side in ("start", "stop"):
        changes = offsets_at(changes, f"{work_dir}/time-index", side, f"{side}_offset")
    ranges = written(changes, "ranges")
    ledger = LoadLedger(spark, f"{work_dir}/loads")
    load_id = ledger.next_load_id()
    ledger.append_frame(load_id, ranges, STATUS_STARTED)
    found = records_in_ranges(t.log, disjoint_ranges(ranges, "n_changes"))
    write_records(distinct_records(found), f"{work_dir}/records", extra=["n_changes"])
    ledger.append_frame(load_id, ranges, STATUS_DONE)
    loaded = spark.read.schema(log_schema_with(("n_changes", "long"))).parquet(f"{work_dir}/records")
    return loaded.select(*RECORD_KEYS, "key", "value", "timestamp", "n_changes")


def load_expired(
    spark: SparkSession, log_path: str, archive_path: str, partitions: DataFrame, checkpoints: DataFrame, work_dir: str
) -> DataFrame:
    """Load from saved offsets that retention has already deleted: the expired part comes
    from the archive, the rest from the topic, and each record once.

    The records go to ``work_dir/records`` and the next start offsets to ``work_dir/loads``.
    ``work_dir/missing`` reports the offset ranges that neither of the two holds.
    """
    loaded, missing = load_across(
        spark, log_path, archive_path, partitions, checkpoints, f"{work_dir}/records", f"{work_dir}/loads"
    )
    ranges_frame(spark, missing).write.mode("overwrite").parquet(f"{work_dir}/missing")
    return loaded.select(*RECORD_KEYS, "source", "key", "value", "timestamp")
