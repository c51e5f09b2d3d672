"""Publishing rows as records of a log table topic.

Publishing encodes key and value bytes, routes each record to a partition (equal
keys together), numbers records consecutively from each partition's current end,
and appends them to a Parquet log table partitioned by topic and partition.

Numbering is the only order-dependent step. ``row_number`` over a whole target
partition would run in one task, and one hot key can fill a partition, so rows are
numbered in ordered buckets instead: a count per (partition, bucket), a running
sum of those counts over the small count table, then ``row_number`` within each
bucket plus the bucket's base. No task holds more than one bucket of one partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logrange.functions.bytes import text_bytes
from logrange.functions.routing import route_by_key
from logrange.operators.ends import present_ends, save_ends
from logrange.operators.sequence import with_order_ids
from logrange.schema import LOG_COLUMNS
from logrange.session import written
from logrange.sources.log_table import clustered_for_write, read_if_exists

DEFAULT_BUCKET_WIDTH = 1 << 16
# Full microsecond precision; Spark's default JSON format stops at milliseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"}

TIMESTAMP_CREATE = 0
TIMESTAMP_LOG_APPEND = 1

Encoder = Callable[[Column], Column]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_column(df: DataFrame, c: str | Column | list, encoder: Encoder | None = None) -> Column:
    """Bytes for one outgoing field.

    Binary passes as is; text is UTF-8; other scalars go through their text form;
    structs, arrays, maps and lists of columns become a JSON object. ``encoder`` is
    any caller function from a column to a binary column (a ``pandas_udf`` too).
    """
    if isinstance(c, list):
        c = F.struct(*[_col(x) for x in c])
    col = _col(c)
    if encoder is not None:
        return encoder(col)
    dtype = df.select(col).schema.fields[0].dataType
    if isinstance(dtype, T.BinaryType):
        return col
    if isinstance(dtype, T.StringType):
        return text_bytes(col)
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return text_bytes(F.to_json(col, JSON_OPTIONS))
    return text_bytes(col.cast("string"))


def encode_records(
    df: DataFrame,
    value: str | Column | list,
    key: str | Column | None = None,
    encoder: Encoder | None = None,
    key_encoder: Encoder | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """``key`` and ``value`` bytes for each row; a missing key gives null keys."""
    key_col = F.lit(None).cast("binary") if key is None else encode_column(df, key, key_encoder)
    return df.select(*(keep or []), key_col.alias("key"), encode_column(df, value, encoder).alias("value"))


def route_records(df: DataFrame, num_partitions: int, fallback: str | Column | None = None) -> DataFrame:
    """Add ``partition`` from the key bytes; null keys are spread by ``fallback``."""
    fb = _col(fallback) if fallback is not None else F.col("value")
    return df.withColumn("partition", route_by_key(F.col("key"), num_partitions, fb))


def assign_offsets(
    df: DataFrame,
    order: list[str],
    bucket: Column | None = None,
    start_offsets: DataFrame | None = None,
    partition: str = "partition",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``offset``: 0, 1, 2, ... per ``partition`` in ``order``, after its start.

    ``bucket`` must rise with ``order``. By default it is the first order column divided by
    ``bucket_width`` when that is an integer; rows in any other order are stored sorted first,
    and their places in it make the buckets. ``start_offsets`` has ``partition`` and
    ``start_offset`` (a partition's current end); partitions not in it start at 0.
    """
    if bucket is None:
        first = df.select(order[0]).schema.fields[0].dataType
        if isinstance(first, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            bucket = F.expr(f"`{order[0]}` div {bucket_width}")
        else:
            df, order = with_order_ids(df, order, "_place"), ["_place"]
            bucket = F.expr(f"_place div {bucket_width}")
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(partition, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wc = Window.partitionBy(partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select(partition, "_bucket", F.coalesce(F.sum("_n").over(wc), F.lit(0)).alias("_base"))
    if start_offsets is not None:
        base = base.join(start_offsets.select(partition, "start_offset"), partition, "left").select(
            partition, "_bucket", (F.col("_base") + F.coalesce("start_offset", F.lit(0))).alias("_base")
        )
    wr = Window.partitionBy(partition, "_bucket").orderBy(*order)
    # Null order values make a null bucket, which comes first like the nulls themselves.
    base = base.select(F.col(partition).alias("_p"), F.col("_bucket").alias("_b"), "_base")
    same = F.col(partition).eqNullSafe(F.col("_p")) & F.col("_bucket").eqNullSafe(F.col("_b"))
    numbered = b.join(base, same).withColumn("offset", F.col("_base") + F.row_number().over(wr) - 1)
    return numbered.withColumn("offset", F.col("offset").cast("long")).drop("_bucket", "_base", "_p", "_b", "_place")


def write_log(df: DataFrame, path: str, mode: str = "append", extra: list[str] | None = None) -> None:
    """Append log rows to a Parquet log table partitioned by topic and partition.

    ``extra`` columns are written after the log columns; readers using the fixed
    log schema do not see them.
    """
    rows = clustered_for_write(df.select(*LOG_COLUMNS, *(extra or [])))
    rows.write.mode(mode).partitionBy("topic", "partition").parquet(path)


def publish(
    df: DataFrame,
    path: str,
    topic: str,
    value: str | Column | list,
    key: str | Column | None = None,
    num_partitions: int = 1,
    order_by: list[str] | None = None,
    bucket: Column | None = None,
    timestamp: str | Column | None = None,
    encoder: Encoder | None = None,
    keep: list[str] | None = None,
    write_kept: bool = False,
    ends_path: str | None = None,
    partitions: list[int] | None = None,
    batch: tuple[str, int] | None = None,
) -> None:
    """Encode, route, number and append ``df`` as records of ``topic`` at ``path``.

    ``order_by`` fixes the offset order and must be unique for numbering to be repeatable.
    Writing has no commit step across retries, so delivery is at least once.
    ``keep`` columns ride along and are written too when ``write_kept`` is set.
    With ``ends_path``, offsets go on from the ends saved there, also in partitions that
    retention has emptied, and the new ends are saved. ``partitions`` names the
    topic's partitions if they are not 0 to ``num_partitions`` - 1. ``batch`` notes with
    the ends which stream, and which batch of it, the rows came from.
    """
    spark = df.sparkSession
    order_by = order_by or []
    keep_cols = list(dict.fromkeys([*(keep or []), *order_by]))
    ts = F.current_timestamp() if timestamp is None else _col(timestamp)
    staged = df.withColumn("_ts", ts.cast("timestamp"))
    encoded = encode_records(staged, value, key, encoder, keep=[*keep_cols, "_ts"])
    # All order columns together spread null keys; the hash of nulls is a value too.
    fallback = F.xxhash64(*(order_by or ["value"]))
    routed = route_records(encoded, len(partitions) if partitions else num_partitions, fallback)
    if partitions:
        routed = routed.withColumn("partition", F.array(*map(F.lit, sorted(partitions)))[F.col("partition")])
    starts = present_ends(spark, path, topic, ends_path).select("partition", F.col("end_offset").alias("start_offset"))
    order = order_by or ["value"]
    numbered = assign_offsets(routed, order, bucket=bucket, start_offsets=starts)
    out = numbered.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        F.col("_ts").alias("timestamp"),
        F.lit(TIMESTAMP_CREATE).alias("timestampType"),
        *keep_cols,
    )
    write_log(out, path, extra=keep_cols if write_kept else None)
    if ends_path:
        save_ends(present_ends(spark, path, topic, ends_path), ends_path, batch)


def publish_missing(df: DataFrame, path: str, topic: str, ids: list[str], published: Callable[[DataFrame], DataFrame], **how) -> None:
    """Publish the rows of ``df`` that ``topic`` does not hold yet, and each only once.

    ``ids`` name a row. ``published`` gets the table's records of the topic, with all
    their columns, and returns the ids they carry. So a publish that stopped partway is
    finished by running it again, and one that is complete adds nothing. ``how`` goes to
    :func:`publish`.
    """
    held = read_if_exists(df.sparkSession, path)
    if held is not None:
        sent = published(held.where(F.col("topic") == topic)).toDF(*ids)
        df = df.join(sent.distinct(), ids, "left_anti")
    # The rows to send are settled before any of them changes the topic.
    publish(written(df, "unpublished"), path, topic, **how)
