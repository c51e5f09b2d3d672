"""Structured Streaming jobs over the log and over rows to publish.

Each job reads a streaming DataFrame and writes through ``foreachBatch`` into
Parquet tables, with a stream checkpoint so a restart continues after the last
finished micro-batch. Batch writes commit atomically (Spark's file commit), and
each batch is merged idempotently (anti-join on the record key, or
greatest-offset-wins state), so a batch replayed after a failure changes nothing.
Publishing is the exception: it appends, so a replayed batch may be published
again, which is at-least-once delivery.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logrange.functions.bytes import record_bytes
from logrange.operators.bounds import collect_marks
from logrange.functions.json import decode_payloads
from logrange.operators.dedupe import distinct_records
from logrange.operators.ends import last_batch
from logrange.operators.publish import publish
from logrange.operators.scan import OffsetRange, apply_ranges
from logrange.operators.state import StateTable, latest_per_key, merge_into_archive
from logrange.schema import LOG_SCHEMA, PARTITION_KEYS, RECORD_KEYS
from logrange.sources.log_table import read_if_exists, read_log


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A log table folder read as a file stream, with the fixed log schema."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(stream: DataFrame, checkpoint: str, fn: Callable[[DataFrame, int], None], available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def archive_stream(stream: DataFrame, archive_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Archive each micro-batch into a log table, each record once.

    Copies inside a batch collapse; records an earlier batch already archived are
    dropped by an anti-join against the overlapping part of the archive.
    """
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_archive(spark, archive_path, batch)

    return _start(stream, checkpoint, merge, available_now)


def state_upsert_stream(
    stream: DataFrame, state_path: str, checkpoint: str, topic: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each micro-batch of a compacted topic into a versioned keyed state table.

    Per key the greatest offset wins and tombstones are kept as deleted rows, so the
    result does not depend on batch boundaries or order.
    """
    spark = stream.sparkSession
    state = StateTable(spark, state_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("topic") == topic).select("partition", "key", "offset", "value")
        state.merge(latest_per_key(rows))

    return _start(stream, checkpoint, merge, available_now)


def decode_stream_to_tables(
    stream: DataFrame,
    schemas: dict[str, object],
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Decode each micro-batch of JSON topics into one typed table per topic and set
    undecodable records aside in ``out_root/quarantine`` with their reason.

    ``schemas`` maps topic to its StructType. Null payloads are skipped. A record
    already written by an earlier batch is not written again.
    """
    spark = stream.sparkSession
    topics = sorted(schemas)

    def decode(batch: DataFrame, batch_id: int) -> None:
        records = distinct_records(
            batch.where(F.col("topic").isin(topics) & F.col("value").isNotNull())
        ).persist()
        spans = batch_spans(records)
        for topic in topics:
            schema = schemas[topic]
            # Held while both tables are written, so that each payload is parsed once.
            decoded = decode_payloads(records.where(F.col("topic") == topic), schema).persist()
            typed_path = f"{out_root}/typed/topic={topic}"
            clean = _not_yet_written(spark, decoded.where(F.col("reason").isNull()), typed_path, spans, topic)
            clean.drop("reason", "value", "topic").write.mode("append").parquet(typed_path)
            bad_path = f"{out_root}/quarantine"
            bad = decoded.where(F.col("reason").isNotNull()).select(*RECORD_KEYS, "key", "value", "reason")
            _not_yet_written(spark, bad, bad_path, spans).write.mode("append").parquet(bad_path)
            decoded.unpersist()
        records.unpersist()

    return _start(stream, checkpoint, decode, available_now)


def batch_spans(records: DataFrame) -> list[OffsetRange]:
    """Each partition's offset span in a micro-batch (one collected row per partition)."""
    marks = collect_marks(
        records.groupBy(*PARTITION_KEYS).agg(F.min("offset").alias("lo"), (F.max("offset") + 1).alias("hi"))
    )
    return [OffsetRange(m["topic"], m["partition"], m["lo"], m["hi"]) for m in marks]


def _not_yet_written(
    spark: SparkSession, rows: DataFrame, path: str, spans: list[OffsetRange], topic: str | None = None
) -> DataFrame:
    """``rows`` minus records already in the table at ``path``.

    Only the part of the table inside the batch's offset spans is read, so the
    check costs what the batch costs, not what the table has grown to. A table of
    one topic (``topic`` given) has no topic column of its own.
    """
    held = read_if_exists(spark, path)
    if held is None:
        return rows
    if topic is not None:
        held = held.select(F.lit(topic).alias("topic"), "partition", "offset")
        spans = [r for r in spans if r.topic == topic]
    else:
        held = held.select(*RECORD_KEYS)
    overlapping = apply_ranges(held, spans, spark).select(*RECORD_KEYS)
    keys = RECORD_KEYS if topic is None else ["partition", "offset"]
    return rows.join(overlapping.select(*keys), keys, "left_anti")


def publish_stream(
    stream: DataFrame,
    path: str,
    topic: str,
    checkpoint: str,
    value,
    key=None,
    num_partitions: int = 1,
    order_by: list[str] | None = None,
    available_now: bool = True,
    ends_path: str | None = None,
) -> StreamingQuery:
    """Publish each micro-batch as it arrives, numbering its records after each
    partition's present end.

    Ends are saved with the batch's number at ``ends_path`` (by default beside the log
    table), so a batch reads only what lies past them, however long the topic is. A batch
    whose ends were saved is not sent again; one that stopped before that may be.
    """
    ends_path = ends_path or f"{path.rstrip('/')}-ends"

    def send(batch: DataFrame, batch_id: int) -> None:
        if batch_id > last_batch(batch.sparkSession, ends_path, checkpoint):
            publish(
                batch, path, topic, value=value, key=key, num_partitions=num_partitions, order_by=order_by,
                ends_path=ends_path, batch=(checkpoint, batch_id),
            )

    return _start(stream, checkpoint, send, available_now)


def topic_throughput(stream: DataFrame, window: str = "10 minutes", lateness: str = "2 hours") -> DataFrame:
    """Records and bytes per topic in windows of record time, over a log stream.

    Copies of a record inside the lateness bound are dropped by the watermark-aware
    ``dropDuplicatesWithinWatermark``; a window is emitted once the watermark passes
    its end, and records later than the bound are dropped, as the bound promises.
    """
    stamped = stream.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", lateness)
    unique = stamped.dropDuplicatesWithinWatermark(RECORD_KEYS)
    return unique.groupBy("topic", F.window("timestamp", window).alias("window")).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum(record_bytes()).alias("n_bytes")
    ).select(
        "topic",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "n_records",
        "n_bytes",
    )


def throughput_stream(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    window: str = "10 minutes",
    lateness: str = "2 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep windowed throughput current in ``out_path``.

    Runs :func:`topic_throughput` in update mode: each micro-batch appends the
    windows it changed, tagged with the batch id, so the newest row per (topic,
    window) is the current count (see :func:`read_throughput`). Unlike append mode,
    windows still open when the stream stops are not lost.
    """
    counts = topic_throughput(stream, window, lateness)

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out_path)

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(save)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_throughput(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest count per (topic, window) written by :func:`throughput_stream`."""
    rows = spark.read.parquet(out_path)
    latest = rows.groupBy("topic", "window_start", "window_end").agg(
        F.max_by(F.struct("n_records", "n_bytes"), "batch_id").alias("c")
    )
    return latest.select("topic", "window_start", "window_end", "c.n_records", "c.n_bytes")
