"""A stored index from times to offsets, so that lookups need not read the log.

The first record at or after a time is always a *high*: a record stamped later than
every one before it in its partition. So the highs alone answer every lookup exactly,
also where times are out of order. The index holds one small row per high, with the
time of the high before it: the record answers the times after that one, up to its own.

Extending the index reads only what lies past the ends that it has saved. An extension
that stopped before it saved them is done again, and adds equal rows at worst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrange.operators.ends import past_saved_ends, save_ends, saved_ends
from logrange.operators.sequence import prefix_before
from logrange.schema import PARTITION_KEYS
from logrange.session import written
from logrange.sources.log_table import read_if_exists, read_log

HIGHS_SCHEMA = "topic string, partition int, offset long, after timestamp, until timestamp"
#: Highs and looked-up times meet by day, so that a long partition is spread over many tasks.
DAY_SECONDS = 86_400


def extend_time_index(spark: SparkSession, log_path: str, index_path: str) -> None:
    """Add the records that were appended to the log since the last call, or all at first."""
    ends = written(saved_ends(spark, f"{index_path}/ends"), "indexed-ends")
    log = read_log(spark, log_path).select(*PARTITION_KEYS, "offset", "timestamp")
    new = written(past_saved_ends(log, ends).distinct(), "unindexed")
    known = _highs(spark, index_path).join(ends, PARTITION_KEYS).where("offset < end_offset")
    known = known.groupBy(*PARTITION_KEYS).agg(F.max("until").alias("_indexed"))
    marked = prefix_before(new, "timestamp", how="max", alias="_before").join(known, PARTITION_KEYS, "left")
    marked = marked.withColumn("after", F.greatest("_before", "_indexed"))
    highs = marked.where("timestamp > after OR timestamp IS NOT NULL AND after IS NULL")
    highs = highs.select(*PARTITION_KEYS, "offset", "after", F.col("timestamp").alias("until"))
    ordered = highs.repartitionByRange(*PARTITION_KEYS, "offset").sortWithinPartitions(*PARTITION_KEYS, "offset")
    ordered.write.mode("append").parquet(f"{index_path}/highs")
    save_ends(new.groupBy(*PARTITION_KEYS).agg((F.max("offset") + 1).alias("end_offset")), f"{index_path}/ends")


def _highs(spark: SparkSession, index_path: str) -> DataFrame:
    highs = read_if_exists(spark, f"{index_path}/highs", HIGHS_SCHEMA)
    return spark.createDataFrame([], HIGHS_SCHEMA) if highs is None else highs


def _day(time: str) -> F.Column:
    return F.floor(F.unix_seconds(time) / DAY_SECONDS)


def offsets_at(times: DataFrame, index_path: str, time: str = "time", alias: str = "offset") -> DataFrame:
    """Add to each row the offset that its ``time`` resolves to in its partition.

    ``times`` has ``topic``, ``partition`` and any number of times for each. The offset is
    the least one stamped at or after the time, else the partition's end; 0 for a
    partition without records. A null time resolves to the end. Equal rows come back once.
    Only the index is read.
    """
    spark = times.sparkSession
    highs = _highs(spark, index_path)
    marks = highs.groupBy(*PARTITION_KEYS).agg(F.min("until").alias("_first"), F.max("until").alias("_last"))
    marks = saved_ends(spark, f"{index_path}/ends").join(marks, PARTITION_KEYS, "left")
    placed = times.distinct().join(marks, PARTITION_KEYS, "left")
    # A time before the first high has the same answer as that high's own time.
    placed = placed.withColumn("_at", F.when(F.col(time) <= F.col("_last"), F.greatest(time, "_first")))
    placed = placed.withColumn("_day", _day("_at"))
    days = F.sequence(_day("since"), _day("until"))
    answers = highs.withColumn("since", F.coalesce("after", "until")).select(
        F.col("topic").alias("_t"), F.col("partition").alias("_p"), F.col("offset").alias("_offset"), "after", "until",
        F.explode(days).alias("_d"),
    )
    same = (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p")) & (F.col("_day") == F.col("_d"))
    within = (F.col("_at") <= F.col("until")) & (F.col("after").isNull() | (F.col("_at") > F.col("after")))
    found = placed.join(answers.distinct(), same & within, "left")
    return found.select(*times.columns, F.coalesce("_offset", "end_offset", F.lit(0).cast("long")).alias(alias))
