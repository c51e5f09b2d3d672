"""Reports that describe the log: partitions, bounds, time index, profiles.

Every job reads the tables in one folder (see :class:`logrange.plans.tables.Tables`)
and returns a DataFrame. Where a report needs each record once, copies are
collapsed on (topic, partition, offset) after projecting to the few columns the
report needs, so the shuffle carries sizes and flags rather than payloads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logrange.functions.bytes import byte_length, is_valid_utf8, record_bytes
from logrange.functions.json import json_kind, top_level_fields
from logrange.operators import bounds
from logrange.operators.dedupe import distinct_records
from logrange.plans.tables import Tables, utc
from logrange.schema import PARTITION_KEYS, RECORD_KEYS
from logrange.sources.log_table import declared_partitions


def _zero() -> F.Column:
    return F.lit(0).cast("long")


def topic_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partition of every topic, declared or present, with its record count."""
    t = Tables(spark, tables_dir)
    return bounds.topic_partitions(t.log, t.declared)


def offset_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest retained offset and end of every partition; empty ones get (0, 0)."""
    t = Tables(spark, tables_dir)
    return bounds.offset_bounds(t.log, t.declared, include_unlisted=True)


def offsets_for_time(spark: SparkSession, tables_dir: str, at: dt.datetime = utc(2025, 3, 12)) -> DataFrame:
    """The first offset stamped at or after ``at`` per declared partition, else its end."""
    t = Tables(spark, tables_dir)
    return bounds.offsets_for_time(t.log, t.declared, at)


def hourly_offset_index(
    spark: SparkSession, tables_dir: str, first_hour: dt.datetime = utc(2025, 3, 3), hours: int = 336
) -> DataFrame:
    """A time-to-offset index: per declared partition and hour mark H, the least
    offset stamped at or after H, else the partition's end.

    Records are grouped by the hour mark they fall in (those past the last mark
    count for the last one), giving one minimum per (partition, hour). The answer
    for H is the minimum over its hour and all later ones: a suffix minimum over
    at most ``hours`` rows per partition. No record is compared with any mark.
    """
    t = Tables(spark, tables_dir)
    first_us = int(first_hour.timestamp() * 1_000_000)
    hour_us = 3_600_000_000
    in_range = F.col("timestamp") >= F.lit(first_hour).cast("timestamp")
    k = F.when(in_range, F.least(F.expr(f"(unix_micros(timestamp) - {first_us}) div {hour_us}"), F.lit(hours - 1)))
    # One pass over the log: the least offset per hour slot (slot null before the
    # first mark or without a timestamp) and the greatest, which gives the end. It
    # has at most partitions x (hours + 1) rows and feeds two branches, so it is
    # kept once rather than planned twice.
    per_hour = bounds.frozen(
        t.log.groupBy(*PARTITION_KEYS, k.alias("k")).agg(
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
        )
    )
    ends = per_hour.groupBy(*PARTITION_KEYS).agg((F.max("last_offset") + 1).alias("end_offset"))
    marks = t.declared.join(ends, PARTITION_KEYS, "left").select(
        *PARTITION_KEYS, F.coalesce("end_offset", F.lit(0).cast("long")).alias("end_offset")
    )
    grid = marks.select(*PARTITION_KEYS, "end_offset", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("k"))
    w = Window.partitionBy(*PARTITION_KEYS).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    slots = per_hour.where(F.col("k").isNotNull()).select(*PARTITION_KEYS, "k", "first_offset")
    idx = grid.join(slots, [*PARTITION_KEYS, "k"], "left").select(
        *PARTITION_KEYS, "k", "end_offset", F.min("first_offset").over(w).alias("suffix_min")
    )
    return idx.select(
        "topic",
        "partition",
        F.timestamp_micros(F.lit(first_us) + F.col("k").cast("long") * hour_us).alias("hour"),
        F.coalesce("suffix_min", "end_offset").alias("offset"),
    )


def partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: rows, records, offset span, bytes, share of its topic, time range."""
    t = Tables(spark, tables_dir)
    per_record = (
        t.log.select(*RECORD_KEYS, record_bytes().alias("size"), "timestamp")
        .groupBy(*RECORD_KEYS)
        .agg(F.count(F.lit(1)).alias("copies"), F.any_value("size").alias("size"), F.any_value("timestamp").alias("ts"))
    )
    per_partition = per_record.groupBy(*PARTITION_KEYS).agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        (F.max("offset") + 1 - F.min("offset")).alias("offset_span"),
        F.sum("size").alias("n_bytes"),
        F.min("ts").alias("min_timestamp"),
        F.max("ts").alias("max_timestamp"),
    )
    joined = t.declared.join(per_partition, PARTITION_KEYS, "full")
    topic_total = F.sum(F.coalesce("n_records", _zero())).over(Window.partitionBy("topic"))
    n_records = F.coalesce("n_records", _zero())
    return joined.select(
        "topic",
        "partition",
        F.coalesce("n_rows", _zero()).alias("n_rows"),
        n_records.alias("n_records"),
        F.coalesce("offset_span", _zero()).alias("offset_span"),
        F.coalesce("n_bytes", _zero()).alias("n_bytes"),
        F.when(topic_total > 0, n_records / topic_total).alias("topic_share"),
        "min_timestamp",
        "max_timestamp",
    )


def topic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: declared and empty partitions, records, bytes, distinct keys, time range."""
    t = Tables(spark, tables_dir)
    records = distinct_records(t.log.select(*RECORD_KEYS, "key", record_bytes().alias("size"), "timestamp"))
    per_topic = records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("size").alias("n_bytes"),
        F.count_distinct("key").alias("n_distinct_keys"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )
    # One pass over two narrow columns finds the partitions with records; the full
    # join with the declared partitions gives all of them with that flag.
    present = t.log.select(*PARTITION_KEYS).distinct().withColumn("_has", F.lit(1))
    parts = declared_partitions(t.leaders).join(present, PARTITION_KEYS, "full")
    part_counts = parts.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_partitions"),
        F.count(F.when(F.col("_has").isNull(), 1)).alias("n_empty_partitions"),
    )
    out = t.topics.select("topic").join(part_counts, "topic", "left").join(per_topic, "topic", "left")
    return out.select(
        "topic",
        F.coalesce("n_partitions", _zero()).alias("n_partitions"),
        F.coalesce("n_empty_partitions", _zero()).alias("n_empty_partitions"),
        F.coalesce("n_records", _zero()).alias("n_records"),
        F.coalesce("n_bytes", _zero()).alias("n_bytes"),
        F.coalesce("n_distinct_keys", _zero()).alias("n_distinct_keys"),
        "min_timestamp",
        "max_timestamp",
    )


def record_shape_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records with null or empty keys and values, null timestamps and
    values that are not valid UTF-8."""
    t = Tables(spark, tables_dir)
    flags = t.log.select(
        *RECORD_KEYS,
        F.col("key").isNull().cast("int").alias("nk"),
        (F.octet_length("key") == 0).cast("int").alias("ek"),
        F.col("value").isNull().cast("int").alias("nv"),
        (F.octet_length("value") == 0).cast("int").alias("ev"),
        F.col("timestamp").isNull().cast("int").alias("nt"),
        F.coalesce(~is_valid_utf8("value"), F.lit(False)).cast("int").alias("bad"),
    )
    per_record = distinct_records(flags)

    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), _zero()).cast("long")

    return per_record.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        total("nk").alias("null_keys"),
        total("ek").alias("empty_keys"),
        total("nv").alias("null_values"),
        total("ev").alias("empty_values"),
        total("nt").alias("null_timestamps"),
        total("bad").alias("invalid_utf8_values"),
    )


def topic_throughput_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes per topic per hour of record time."""
    t = Tables(spark, tables_dir)
    records = distinct_records(
        t.log.where(F.col("timestamp").isNotNull()).select(*RECORD_KEYS, "timestamp", record_bytes().alias("size"))
    )
    return records.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("size").alias("n_bytes")
    )


def top_keys_by_volume(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` heaviest keys of each topic by record count, ties by key bytes.

    The rank filter lets Spark keep only ``top`` rows per topic in each task before
    the final shuffle (a window group limit), so a topic with millions of keys
    never sorts them in one task.
    """
    t = Tables(spark, tables_dir)
    records = distinct_records(
        t.log.where(F.col("key").isNotNull()).select(*RECORD_KEYS, "key", record_bytes().alias("size"))
    )
    per_key = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n_records"), F.sum("size").alias("n_bytes"))
    w = Window.partitionBy("topic").orderBy(F.col("n_records").desc(), F.col("key").asc())
    ranked = per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("topic", "rank", "key", "n_records", "n_bytes")


def approx_distinct_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per partition (relative std. dev. ``rsd``).

    Sketches merge on the map side, so the cost is one small sketch per partition
    per task, whatever the number of keys or copies.
    """
    t = Tables(spark, tables_dir)
    return (
        t.log.where(F.col("key").isNotNull())
        .groupBy(*PARTITION_KEYS)
        .agg(F.approx_count_distinct("key", rsd).cast("double").alias("n_keys_estimate"))
    )


def approx_value_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of payload size per topic, exact count and max.

    ``percentile_approx`` returns sizes from the data whose rank is within
    1/``accuracy`` of the target.
    """
    t = Tables(spark, tables_dir)
    sizes = distinct_records(
        t.log.where(F.col("value").isNotNull()).select(*RECORD_KEYS, byte_length("value").alias("size"))
    )
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    agg = sizes.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("q"), F.max("size").alias("max_bytes")
    )
    return agg.select(
        "topic",
        "n_values",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
        F.col("max_bytes").cast("long").alias("max_bytes"),
    )


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per JSON topic and top-level field: how often it appears, by JSON type.

    Each payload is reduced to its (field, JSON type) pairs before copies are
    collapsed, so only those small pairs are shuffled.
    """
    t = Tables(spark, tables_dir)
    json_topics = t.topics_in_format("json")
    shapes = t.log.where(F.col("topic").isin(json_topics)).select(
        *RECORD_KEYS,
        F.map_entries(F.transform_values(top_level_fields(F.col("value")), lambda k, v: json_kind(v))).alias("fields"),
    )
    # explode_outer, then a test on the exploded field: with plain explode Spark
    # infers a filter on the array and pushes it below the copy collapse, where it
    # would evaluate the whole JSON expression a second time.
    pairs = (
        distinct_records(shapes)
        .select("topic", F.explode_outer("fields").alias("f"))
        .where(F.col("f").isNotNull())
        .select("topic", F.col("f.key").alias("field"), F.col("f.value").alias("kind"))
    )

    def n(kind_set: tuple[str, ...]) -> F.Column:
        return F.count(F.when(F.col("kind").isin(*kind_set), 1))

    return pairs.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("n_present"),
        n(("string",)).alias("n_string"),
        n(("number",)).alias("n_number"),
        n(("null",)).alias("n_null"),
        n(("boolean", "object", "array", "other")).alias("n_other"),
    )
