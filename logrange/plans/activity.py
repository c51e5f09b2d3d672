"""What users did: visits and page statistics from page views, orders with account tiers."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logrange.functions.json import computed_once, json_kind, top_level_fields
from logrange.operators import bounds
from logrange.operators.dedupe import distinct_records
from logrange.operators.publish import DEFAULT_BUCKET_WIDTH, publish
from logrange.operators.scan import OffsetRange, apply_ranges
from logrange.plans.tables import Tables, utc
from logrange.schema import RECORD_KEYS, log_schema_with
from logrange.session import new_work_dir
from logrange.sources.log_table import read_if_exists

VIEWS_TOPIC = "pageviews"


def _text_fields(records: DataFrame, *names: str) -> DataFrame:
    """Replace ``value`` by its top-level string fields ``names`` (null where it has none)
    and ``is_object``, whether it is one JSON object."""
    kept = [c for c in records.columns if c != "value"]
    parsed = records.withColumn("_fields", top_level_fields(F.col("value")))

    def text(name: str) -> Column:
        field = F.col("_fields")[name]
        return F.when(json_kind(field) == "string", F.try_variant_get(field, "$", "string")).alias(name)

    found = computed_once(parsed, F.col("_fields").isNotNull().alias("is_object"), *map(text, names))
    return found.select(*kept, "is_object", *names)


def pageview_sessions(spark: SparkSession, tables_dir: str, topic: str = VIEWS_TOPIC, idle_minutes: int = 30) -> DataFrame:
    """Each user's visits: views with no pause of more than ``idle_minutes`` between them.

    Views in one clock interval of that length always belong together. They are merged
    first, also before the shuffle, so the window over a user's intervals grows with the
    time covered and not with the user's views.
    """
    log = Tables(spark, tables_dir).log.where((F.col("topic") == topic) & F.col("timestamp").isNotNull())
    fields = _text_fields(log.select(*RECORD_KEYS, "timestamp", "value"), "user", "page")
    views = distinct_records(fields.where(F.col("user").isNotNull()))
    pause = idle_minutes * 60 * 1_000_000
    view = F.struct("timestamp", "partition", "offset", "page")
    interval = F.floor(F.unix_micros("timestamp") / pause)
    merged = views.groupBy("user", interval.alias("interval")).agg(
        F.min(view).alias("first"), F.max(view).alias("last"), F.count(F.lit(1)).alias("n_views")
    )
    by_user = Window.partitionBy("user").orderBy("interval")
    waited = F.unix_micros("first.timestamp") - F.unix_micros(F.lag("last.timestamp").over(by_user))
    starts = merged.withColumn("starts", F.coalesce((waited > pause).cast("int"), F.lit(1)))
    sessions = starts.withColumn("session", F.sum("starts").over(by_user)).groupBy("user", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_views").alias("n_views")
    )
    return sessions.select(
        "user",
        F.col("first.timestamp").alias("session_start"),
        F.col("last.timestamp").alias("session_end"),
        "n_views",
        F.col("first.page").alias("entry_page"),
        F.col("last.page").alias("exit_page"),
    )


def latest_state_at(orders: DataFrame, states: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Add ``state``: of the states with a row's ``key``, the latest at its ``timestamp``.

    ``states`` has ``key``, ``timestamp`` and ``state``, a struct that begins with the
    timestamp and then breaks ties. Rows without a key, a timestamp or an earlier state
    get null. Time is cut into blocks, each with the last state of the blocks before it,
    so that a busy key is spread over many tasks.
    """
    matchable = F.col("key").isNotNull() & F.col("timestamp").isNotNull()
    block = F.floor(F.unix_seconds("timestamp") / block_seconds)
    # Rows that match nothing need no common block; negative ones hold no states.
    apart = -1 - F.pmod(F.xxhash64(*orders.columns), F.lit(1 << 20))
    asked = orders.withColumn("_block", F.when(matchable, block).otherwise(apart)).withColumn("_asked", F.lit(True))
    known = states.where(matchable).select("key", "timestamp", "state", block.alias("_block"), F.lit(False).alias("_asked"))
    rows = asked.unionByName(known, allowMissingColumns=True)
    within = F.max("state").over(Window.partitionBy("key", "_block").orderBy("timestamp"))
    found = rows.withColumn("_within", within).where("_asked").drop("state", "_asked")
    ends = known.groupBy("key", "_block").agg(F.max("state").alias("_end"))
    marks = ends.unionByName(asked.where(matchable).select("key", "_block").distinct(), allowMissingColumns=True)
    blocks = marks.groupBy("key", "_block").agg(F.max("_end").alias("_end"))
    earlier = Window.partitionBy("key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("key", "_block", F.max("_end").over(earlier).alias("_before"))
    joined = found.join(carried, ["key", "_block"], "left")
    return joined.select(*orders.columns, F.coalesce("_within", "_before").alias("state"))


def enrich_orders_as_of(
    spark: SparkSession, tables_dir: str, orders: str = "orders.v2", states: str = "account-state",
    target: str = "orders.enriched", num_partitions: int = 12, work_dir: str | None = None,
) -> DataFrame:
    """Publish every order with the tier that its account had at the order's time.

    Keys and payloads are copied as bytes. The tier, the state record it comes from and
    the order's own place stand in extra columns of the target table.
    """
    log = Tables(spark, tables_dir).log.select(*RECORD_KEYS, "key", "timestamp", "value")
    tiers = distinct_records(_text_fields(log.where(F.col("topic") == states), "tier"))
    state = F.struct("timestamp", "partition", "offset", "tier")
    sent = distinct_records(log.where(F.col("topic") == orders)).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "key", "timestamp", "value"
    )
    enriched = latest_state_at(sent, tiers.select("key", "timestamp", state.alias("state"))).select(
        *sent.columns,
        F.col("state.partition").alias("state_partition"),
        F.col("state.offset").alias("state_offset"),
        F.col("state.tier").alias("tier"),
    )
    path = f"{work_dir or new_work_dir(spark, 'enrich_orders')}/log"
    added = ["state_partition", "state_offset", "tier"]
    publish(enriched, path, target, value="value", key="key", num_partitions=num_partitions,
            order_by=["src_partition", "src_offset"],
            bucket=F.struct("src_partition", F.expr(f"src_offset div {DEFAULT_BUCKET_WIDTH}")),
            timestamp="timestamp", keep=added, write_kept=True)
    extra = [("src_partition", "int"), ("src_offset", "long"), ("state_partition", "int"), ("state_offset", "long"), ("tier", "string")]
    return spark.read.schema(log_schema_with(*extra)).parquet(path).select("src_partition", "src_offset", "key", *added)


class PageStats:
    """Daily views and distinct users per page, kept current load by load.

    ``views`` holds each load's views per day, page and user; ``stats`` holds new figures
    for the days that a load touched. Both only grow. ``loads`` names the finished loads,
    and rows of others are never read, so a load may stop anywhere and run again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _finished(self) -> DataFrame:
        schema = "load int, attempt string"
        found = read_if_exists(self.spark, f"{self.path}/loads", schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def add(self, load: int, records: DataFrame) -> None:
        """Count one load's page views; a load that is already counted changes nothing."""
        if not self._finished().where(F.col("load") == load).isEmpty():
            return
        attempt = uuid.uuid4().hex
        mark = [F.lit(load).alias("load"), F.lit(attempt).alias("attempt")]
        fields = distinct_records(_text_fields(records.select(*RECORD_KEYS, "timestamp", "value"), "page", "user"))
        day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int")).alias("day")
        views = fields.where("timestamp is not null and page is not null").groupBy(day, "page", "user")
        views.agg(F.count(F.lit(1)).alias("n_views")).select("*", *mark).write.mode("append").parquet(f"{self.path}/views")
        stored = self.spark.read.parquet(f"{self.path}/views")
        this = self.spark.createDataFrame([(load, attempt)], "load int, attempt string")
        counted = stored.join(self._finished().unionByName(this), ["load", "attempt"], "left_semi")
        touched = stored.where(F.col("attempt") == attempt).select("day").distinct()
        stats = counted.join(touched, "day", "left_semi").groupBy("day", "page").agg(
            F.sum("n_views").alias("n_views"), F.count_distinct("user").alias("n_users")
        )
        stats.select("*", *mark).write.mode("append").parquet(f"{self.path}/stats")
        this.coalesce(1).write.mode("append").parquet(f"{self.path}/loads")

    def read(self) -> DataFrame:
        """The current figures: of each day and page, those of the last load that touched it."""
        stats = self.spark.read.parquet(f"{self.path}/stats").join(self._finished(), ["load", "attempt"], "left_semi")
        newest = stats.groupBy("day", "page").agg(F.max(F.struct("load", "n_views", "n_users")).alias("s"))
        return newest.select("day", "page", "s.n_views", "s.n_users")


def maintain_page_stats(
    spark: SparkSession, tables_dir: str, cuts: tuple[dt.datetime, ...] = (utc(2025, 3, 8, 12), utc(2025, 3, 12, 12)),
    topic: str = VIEWS_TOPIC, work_dir: str | None = None,
) -> DataFrame:
    """Daily views and distinct users per page after loading the topic in slices, each up
    to the offsets that one of the times resolves to and the last one to the end."""
    log = Tables(spark, tables_dir).log.where(F.col("topic") == topic)
    times = {str(i): cut for i, cut in enumerate(cuts)}
    marks = bounds.collect_marks(bounds.partition_marks(log, times=times))
    stats = PageStats(spark, work_dir or new_work_dir(spark, "page_stats"))
    edges = ["earliest_offset", *(f"at_{name}" for name in times), "end_offset"]
    for load, (start, stop) in enumerate(zip(edges, edges[1:], strict=False)):
        ranges = [OffsetRange(topic, m["partition"], m[start], max(m[start], m[stop])) for m in marks]
        stats.add(load, apply_ranges(log, ranges, spark))
    return stats.read()
