"""Choosing a partition for each outgoing record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hash32(c: Column) -> Column:
    # First 32 bits of the MD5 of the bytes, as a non-negative integer; stable across
    # engines and versions, so a key lands in the same partition on every run.
    return F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("long")


def route_by_key(key: Column, num_partitions: int, fallback: Column | None = None) -> Column:
    """Partition id in [0, n) so that equal keys land together.

    A null key is routed by ``fallback`` (the ordering column or the value) as text,
    which spreads unkeyed records instead of piling them into one partition. With
    neither, a record goes to partition 0.
    """
    by_key = F.pmod(_hash32(key), F.lit(num_partitions))
    if fallback is None:
        return F.coalesce(by_key, F.lit(0)).cast("int")
    by_fallback = F.coalesce(F.pmod(_hash32(fallback.cast("string")), F.lit(num_partitions)), F.lit(0))
    return F.when(key.isNull(), by_fallback).otherwise(by_key).cast("int")
