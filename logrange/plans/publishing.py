"""Publishing rows to new log table topics, and mirroring a topic.

Each job appends to a log table in a fresh folder of the shared work root and
returns the records read back from it, with the published row id decoded from the
payload so callers can match records to rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrange.operators.dedupe import distinct_records
from logrange.operators.publish import DEFAULT_BUCKET_WIDTH, publish
from logrange.plans.tables import Tables
from logrange.schema import log_schema_with
from logrange.session import new_work_dir
from logrange.sources.log_table import read_log

PAYMENT_FIELDS = ["row_id", "event_time", "kind", "amount", "currency", "tags", "attrs", "note"]


def _row_id(value: str = "value") -> F.Column:
    return F.try_variant_get(F.try_parse_json(F.col(value).cast("string")), "$.row_id", "bigint")


def publish_keyed(
    spark: SparkSession, tables_dir: str, topic: str = "payments.out", num_partitions: int = 12,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish every outbound row as a keyed record: the account as key, the row as a
    JSON object, equal accounts in one partition, offsets in row order."""
    t = Tables(spark, tables_dir)
    path = f"{work_dir or new_work_dir(spark, 'publish_keyed')}/log"
    publish(t.outbound, path, topic, value=PAYMENT_FIELDS, key="account", num_partitions=num_partitions,
            order_by=["row_id"])
    out = read_log(spark, path)
    return out.select("topic", "partition", "offset", "key", _row_id().alias("row_id"), "value")


def publish_unkeyed(
    spark: SparkSession, tables_dir: str, topic: str = "payments.raw", num_partitions: int = 12,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish every outbound row as an unkeyed record (null key), spread over the
    partitions by row id, offsets in row order."""
    t = Tables(spark, tables_dir)
    path = f"{work_dir or new_work_dir(spark, 'publish_unkeyed')}/log"
    publish(t.outbound, path, topic, value=["row_id", "account", *PAYMENT_FIELDS[1:]], key=None,
            num_partitions=num_partitions, order_by=["row_id"])
    out = read_log(spark, path)
    return out.select("topic", "partition", "offset", "key", _row_id().alias("row_id"), "value")


def mirror_topic(
    spark: SparkSession, tables_dir: str, source: str = "orders.v2", target: str = "orders.mirror",
    num_partitions: int = 3, work_dir: str | None = None,
) -> DataFrame:
    """Copy a topic into a new topic with another partition count.

    Keys, values and timestamps are copied as bytes; equal keys land in one target
    partition, and target offsets follow (source partition, source offset), so each
    key keeps its order. The source coordinates are kept as two extra columns of
    the target table (``src_partition``, ``src_offset``), like provenance headers.
    """
    t = Tables(spark, tables_dir)
    path = f"{work_dir or new_work_dir(spark, 'mirror_topic')}/log"
    records = distinct_records(t.log.where(F.col("topic") == source)).select(
        "key", "value", "timestamp", F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset")
    )
    bucket = F.struct("src_partition", F.expr(f"src_offset div {DEFAULT_BUCKET_WIDTH}"))
    publish(records, path, target, value="value", key="key", num_partitions=num_partitions,
            order_by=["src_partition", "src_offset"], bucket=bucket, timestamp="timestamp",
            keep=["src_partition", "src_offset"], write_kept=True)
    out = spark.read.schema(log_schema_with(("src_partition", "int"), ("src_offset", "long"))).parquet(path)
    return out.select("src_partition", "src_offset", "partition", "offset", "key", "value")
