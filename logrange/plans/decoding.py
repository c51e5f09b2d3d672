"""Decoding payloads into typed columns, and encoding rows into payloads.

JSON payloads are decoded strictly against the topic's registered schema (see
:mod:`logrange.functions.json`): a field that does not fit its type is null while
the rest of the record keeps its values, and no record is dropped. Text payloads
become UTF-8 strings with invalid bytes replaced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logrange.functions.bytes import utf8_text
from logrange.functions.json import decode_payloads, parse_schema
from logrange.operators.dedupe import distinct_records
from logrange.operators.publish import encode_records
from logrange.plans.tables import Tables, utc
from logrange.schema import RECORD_KEYS
from logrange.session import new_work_dir
from logrange.sources.log_table import read_if_exists

ORDERS_TOPIC = "orders.v2"


def _topic_records(t: Tables, topic: str, columns: list[str]) -> DataFrame:
    return distinct_records(t.log.where(F.col("topic") == topic).select(*RECORD_KEYS, *columns))


def decode_records(spark: SparkSession, tables_dir: str, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Every record of the orders topic with its key as text and its JSON fields typed."""
    t = Tables(spark, tables_dir)
    schema = parse_schema(t.value_schemas[topic])
    decoded = decode_payloads(_topic_records(t, topic, ["key", "value"]), schema, counts=("lines",))
    return decoded.select(
        "partition",
        "offset",
        utf8_text("key").alias("key"),
        "order_id",
        "account",
        "status",
        "amount",
        "currency",
        F.col("lines_count").alias("n_lines"),
        "placed_at",
        "note",
    )


def decode_text_records(spark: SparkSession, tables_dir: str, topic: str = "audit.lines") -> DataFrame:
    """Keys and payloads of a text topic as UTF-8 strings; invalid bytes become U+FFFD."""
    t = Tables(spark, tables_dir)
    records = _topic_records(t, topic, ["key", "value"])
    return records.select("partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def split_decodable(t: Tables, records: DataFrame, topic: str) -> DataFrame:
    """Records of one JSON topic with typed fields and ``reason`` (null when clean)."""
    return decode_payloads(records, parse_schema(t.value_schemas[topic]))


def decode_quarantine(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Decode every JSON topic; write clean rows to one typed table per topic and set
    aside undecodable records, with their raw bytes and reason, in a quarantine table.

    Returns the quarantine table as written (without the payload bytes).
    """
    t = Tables(spark, tables_dir)
    work_dir = work_dir or new_work_dir(spark, "decode_quarantine")
    for topic in t.topics_in_format("json"):
        records = _topic_records(t, topic, ["key", "value", "timestamp"]).where(F.col("value").isNotNull())
        # Decoded rows are stored once and split from there; a repeated run replaces its own output.
        stored = f"{work_dir}/decoded/topic={topic}"
        split_decodable(t, records, topic).drop("topic").write.mode("overwrite").parquet(stored)
        decoded = spark.read.parquet(stored)
        decoded.where(F.col("reason").isNull()).drop("reason", "value").withColumn("topic", F.lit(topic)).write.mode(
            "overwrite"
        ).parquet(f"{work_dir}/typed/topic={topic}")
        decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "key", "value", "reason").write.mode(
            "overwrite"
        ).parquet(f"{work_dir}/quarantine/topic={topic}")
    columns = "partition int, offset long, key binary, value binary, reason string, topic string"
    out = read_if_exists(spark, f"{work_dir}/quarantine", columns)
    if out is None:
        out = spark.createDataFrame([], columns)
    return out.select("topic", "partition", "offset", "reason")


def key_history(
    spark: SparkSession,
    tables_dir: str,
    account: str = "A000000007",
    start: dt.datetime = utc(2025, 3, 12),
    stop: dt.datetime = utc(2025, 3, 15),
    topic: str = ORDERS_TOPIC,
) -> DataFrame:
    """Every record with exactly this key stamped in [start, stop), with order id and
    status as sent. The key and time filters reach the Parquet scan."""
    t = Tables(spark, tables_dir)
    key = bytearray(account.encode("utf-8"))
    hits = t.log.where(
        (F.col("topic") == topic)
        & (F.col("key") == F.lit(key))
        & (F.col("timestamp") >= F.lit(start).cast("timestamp"))
        & (F.col("timestamp") < F.lit(stop).cast("timestamp"))
    ).select(*RECORD_KEYS, "timestamp", "value")
    decoded = decode_payloads(distinct_records(hits), parse_schema(t.value_schemas[topic]))
    return decoded.select("partition", "offset", "timestamp", "order_id", "status")


def _trimmed_lower(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def order_totals_by_day(spark: SparkSession, tables_dir: str, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Paid orders per UTC day and currency: records, distinct order ids, amount."""
    t = Tables(spark, tables_dir)
    records = _topic_records(t, topic, ["timestamp", "value"]).where(F.col("timestamp").isNotNull())
    decoded = decode_payloads(records, parse_schema(t.value_schemas[topic]))
    typed = decoded.select(
        F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int")).alias("day"),
        "currency",
        "order_id",
        "amount",
        F.coalesce(_trimmed_lower(F.col("status")) == "paid", F.lit(False)).alias("paid"),
    ).where("paid")
    return typed.groupBy("day", "currency").agg(
        F.count(F.lit(1)).alias("n_paid_records"),
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("amount").alias("paid_amount"),
    )


def length_prefixed_encoder() -> Callable[[Column], Column]:
    """A pandas UDF writing ``<UTF-8 byte length>:<text>`` as UTF-8 bytes; null stays null.

    The function is built inside this factory so it ships to executors by value,
    with no need for this package to be importable there.
    """

    def length_prefixed(notes: pd.Series) -> pd.Series:
        encoded = notes.str.encode("utf-8")
        out = encoded.str.len().astype("Int64").astype("string") + ":" + notes
        return out.str.encode("utf-8").where(notes.notna(), None)

    return F.pandas_udf(length_prefixed, "binary")


def encode_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each outbound row with a caller's own value encoder (a pandas UDF writing
    ``<byte length>:<note>``); the key is the row id as text."""
    t = Tables(spark, tables_dir)
    return encode_records(t.outbound, value="note", key="row_id", encoder=length_prefixed_encoder(), keep=["row_id"])
