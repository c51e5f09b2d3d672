"""Collapsing archive copies.

Two rows with the same (topic, partition, offset) are copies of one record, equal
in every column. Both helpers therefore group on all the columns they keep, which
Spark runs as a hash aggregate, partial on the map side: copies collapse before
the shuffle, and a record copied many times never lands whole in one task.
Keeping "any copy" of payload columns with ``first`` instead would force a
sort-based aggregate, since binary buffers are not fixed-width. Project to the
needed columns first to keep the shuffle narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrange.schema import LOG_COLUMNS, RECORD_KEYS


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record. ``df`` holds the record keys plus columns that depend only
    on the record, so copies are equal rows."""
    missing = [k for k in RECORD_KEYS if k not in df.columns]
    if missing:
        raise ValueError(f"record keys missing: {missing}")
    return df.distinct()


def records_with_copies(log: DataFrame) -> DataFrame:
    """One row per record in log column order, with ``n_copies`` rows carrying it."""
    agg = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    return agg.select(*LOG_COLUMNS, "n_copies")
