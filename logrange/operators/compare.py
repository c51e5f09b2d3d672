"""Comparing two log tables record by record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrange.schema import LOG_COLUMNS, RECORD_KEYS


def archive_differences(source: DataFrame, archive: DataFrame) -> DataFrame:
    """The records at which an archive differs from its source, with a ``status``:

    ``missing`` (only the source has it), ``extra`` (only the archive has it), ``changed``
    (a copy differs in key, value, timestamp or timestamp type) or ``repeated`` (stored
    more than once). ``n_copies`` counts the archive's rows of the record. Repeats in the
    source count once. Bytes are compared exactly; null and empty are different.

    Equal rows of both tables are counted together before anything is shuffled, so
    payloads move once and a record with many copies never fills one task.
    """
    rows = source.select(*LOG_COLUMNS, F.lit(0).alias("_copy")).unionByName(archive.select(*LOG_COLUMNS, F.lit(1).alias("_copy")))
    contents = rows.groupBy(*LOG_COLUMNS).agg(F.sum("_copy").alias("_archived"), F.sum(1 - F.col("_copy")).alias("_sent"))
    records = contents.groupBy(*RECORD_KEYS).agg(
        F.sum("_archived").alias("n_copies"),
        F.max("_sent").alias("_sent"),
        F.max((F.col("_archived") > 0) & (F.col("_sent") == 0)).alias("_changed"),
    )
    status = (
        F.when(F.col("n_copies") == 0, "missing")
        .when(F.col("_sent") == 0, "extra")
        .when(F.col("_changed"), "changed")
        .when(F.col("n_copies") > 1, "repeated")
    )
    return records.select(*RECORD_KEYS, status.alias("status"), "n_copies").where("status is not null")
