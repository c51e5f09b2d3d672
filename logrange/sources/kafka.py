"""Options for running the scans and writers against a live Kafka topic.

Spark's Kafka source and sink take their settings as options. These helpers map
the consumer and producer properties a batch loader is configured with to those
options, and turn frozen offset ranges into the JSON the source expects. They
need the ``spark-sql-kafka`` package on the classpath and a broker at run time.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrange.operators.scan import OffsetRange
from logrange.schema import LOG_SCHEMA

DEFAULT_PORT = 9092

# Consumer properties of a batch loader and the Spark Kafka option each maps to,
# with the property's default. Values come from the loader's configuration keys.
CONSUMER_PROPERTIES = {
    "metadata.broker.list": ("kafka.bootstrap.servers", "localhost:9092"),
    "socket.timeout.ms": ("kafka.request.timeout.ms", "30000"),
    "socket.receive.buffer.bytes": ("kafka.receive.buffer.bytes", "65536"),
    "fetch.message.max.bytes": ("kafka.max.partition.fetch.bytes", "1048576"),
    "client.id": ("kafka.client.id", ""),
    "refresh.leader.backoff.ms": ("fetchOffset.retryIntervalMs", "200"),
    "refresh.leader.max.retries": ("fetchOffset.numRetries", "4"),
}


# Settings of Spark's own source, which take no prefix.
SOURCE_OPTIONS = {
    "failOnDataLoss", "minPartitions", "maxRecordsPerPartition", "kafkaConsumer.pollTimeoutMs", "fetchOffset.numRetries",
    "fetchOffset.retryIntervalMs", "maxOffsetsPerTrigger", "minOffsetsPerTrigger", "maxTriggerDelay", "groupIdPrefix",
    "includeHeaders",
}


def bootstrap_servers(broker_list: str) -> str:
    """``host[:port]`` entries, comma-separated; a bare host gets port 9092."""
    out = []
    for part in broker_list.split(","):
        part = part.strip()
        if not part:
            continue
        out.append(part if ":" in part else f"{part}:{DEFAULT_PORT}")
    if not out:
        raise ValueError("no broker given")
    return ",".join(out)


def consumer_options(settings: dict[str, str] | None = None) -> dict[str, str]:
    """Spark Kafka source options for the given loader settings (defaults filled in)."""
    settings = dict(settings or {})
    opts = {}
    for prop, (option, default) in CONSUMER_PROPERTIES.items():
        value = str(settings.pop(prop, default))
        if prop == "metadata.broker.list":
            value = bootstrap_servers(value)
        if prop == "client.id" and value == "":
            continue
        opts[option] = value
    for prop, value in settings.items():
        opts[prop if prop in SOURCE_OPTIONS else f"kafka.{prop}"] = str(value)
    return opts


def producer_options(settings: dict[str, str] | None = None) -> dict[str, str]:
    """Spark Kafka sink options: every producer property passes through as ``kafka.*``.

    ``serializer.class`` has no counterpart: records are encoded to bytes before the
    sink (see :func:`logrange.operators.publish.encode_records`).
    """
    settings = dict(settings or {})
    settings.pop("serializer.class", None)
    opts = {}
    brokers = settings.pop("metadata.broker.list", settings.pop("bootstrap.servers", "localhost:9092"))
    opts["kafka.bootstrap.servers"] = bootstrap_servers(brokers)
    for prop, value in settings.items():
        opts[f"kafka.{prop}"] = str(value)
    return opts


def range_options(topic: str, ranges: list[OffsetRange]) -> dict[str, str]:
    """``assign`` plus ``startingOffsets``/``endingOffsets`` JSON for frozen ranges.

    Empty ranges are left out of ``assign``, since the source rejects a start equal
    to its end; the source also needs numbers rather than "latest" as a start.
    """
    live = [r for r in ranges if r.topic == topic and r.start < r.stop]
    return {
        "assign": json.dumps({topic: [r.partition for r in live]}),
        "startingOffsets": json.dumps({topic: {str(r.partition): r.start for r in live}}),
        "endingOffsets": json.dumps({topic: {str(r.partition): r.stop for r in live}}),
    }


def time_options(topic: str, partitions: list[int], start: dt.datetime | None, stop: dt.datetime | None) -> dict[str, str]:
    """``assign`` plus per-partition timestamp bounds for a time window.

    Each bound resolves to the first offset whose timestamp is at or after it, or to
    the partition's end when there is none (strategy ``latest``). A missing bound
    means the earliest (start) or latest (stop) offset.
    """
    opts = {"assign": json.dumps({topic: sorted(partitions)}), "startingOffsetsByTimestampStrategy": "latest"}
    if start is not None:
        ms = _epoch_ms(start)
        opts["startingOffsetsByTimestamp"] = json.dumps({topic: {str(p): ms for p in sorted(partitions)}})
    else:
        opts["startingOffsets"] = "earliest"
    if stop is not None:
        ms = _epoch_ms(stop)
        opts["endingOffsetsByTimestamp"] = json.dumps({topic: {str(p): ms for p in sorted(partitions)}})
    else:
        opts["endingOffsets"] = "latest"
    return opts


def _epoch_ms(t: dt.datetime) -> int:
    if t.tzinfo is None:
        raise ValueError("times must carry a time zone")
    return int(t.timestamp() * 1000)


def _as_log(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields])


def read_kafka(
    spark: SparkSession, topic: str, ranges: list[OffsetRange], settings: dict[str, str] | None = None
) -> DataFrame:
    """Batch-read frozen ranges of a live topic; the rows have the log schema.

    The ranges are fixed before the read, so every action returns the same rows.
    """
    if not any(r.topic == topic and r.start < r.stop for r in ranges):
        return spark.createDataFrame([], LOG_SCHEMA)
    opts = {**consumer_options(settings), **range_options(topic, ranges)}
    return _as_log(spark.read.format("kafka").options(**opts).load())


def read_kafka_time_range(
    spark: SparkSession,
    topic: str,
    partitions: list[int],
    start: dt.datetime | None = None,
    stop: dt.datetime | None = None,
    settings: dict[str, str] | None = None,
) -> DataFrame:
    """Batch-read the records between two times of a live topic, in the log schema."""
    opts = {**consumer_options(settings), **time_options(topic, partitions, start, stop)}
    return _as_log(spark.read.format("kafka").options(**opts).load())


def resume_options(topic: str, starts: dict[int, int], partitions: list[int] | None = None) -> dict[str, str]:
    """``assign`` plus ``startingOffsets`` for a load that goes on from saved offsets.

    ``partitions`` without a saved offset are read from their earliest one.
    """
    earliest = -2  # the source's sign for it
    offsets = {str(p): starts.get(p, earliest) for p in sorted({*starts, *(partitions or [])})}
    return {"assign": json.dumps({topic: [int(p) for p in offsets]}), "startingOffsets": json.dumps({topic: offsets})}


def stops_read(progress: list[dict], topic: str) -> dict[int, int]:
    """Where each partition's reading stopped, from a finished query's progress reports in order."""
    stops = {}
    for report in progress:
        for source in report["sources"]:
            offsets = source.get("endOffset") or {}
            offsets = json.loads(offsets) if isinstance(offsets, str) else offsets
            stops |= {int(p): offset for p, offset in offsets.get(topic, {}).items()}
    return stops


def resume_kafka(
    spark: SparkSession, topic: str, starts: dict[int, int], out_dir: str, checkpoint: str,
    partitions: list[int] | None = None, settings: dict[str, str] | None = None,
) -> dict[int, int]:
    """Load a live topic from saved offsets to its present end, and return where that was.

    The end is frozen when the load begins: the available-now trigger asks the brokers
    once for the latest offsets and stops there. Records go to the log table ``out_dir``.
    The result is the next load's ``starts``. A load that was stopped is finished by calling
    this again with the same ``checkpoint``; the next load takes a new one.
    """
    opts = {**consumer_options(settings), **resume_options(topic, starts, partitions)}
    records = _as_log(spark.readStream.format("kafka").options(**opts).load())
    query = (
        records.writeStream.format("parquet")
        .partitionBy("topic", "partition")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out_dir)
    )
    query.awaitTermination()
    # Partitions that no report names had nothing new.
    return starts | stops_read([json.loads(p.json) for p in query.recentProgress], topic)


def write_kafka(df: DataFrame, topic: str, settings: dict[str, str] | None = None) -> None:
    """Publish ``key``/``value`` bytes to a live topic; Kafka routes and numbers them.

    Encode typed rows first with :func:`logrange.operators.publish.encode_records`.
    """
    df.select("key", "value").write.format("kafka").options(**producer_options(settings)).option(
        "topic", topic
    ).save()


def write_kafka_stream(df: DataFrame, topic: str, checkpoint: str, settings: dict[str, str] | None = None):
    """Start publishing a stream of ``key``/``value`` bytes to a live topic."""
    return (
        df.select("key", "value")
        .writeStream.format("kafka")
        .options(**producer_options(settings))
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
