"""The tables one deployment of the jobs reads, by name, from one folder.

``<folder>/log_records.parquet`` is the log archive; next to it lie the topic
settings (``log_topics``), the partition leadership history (``partition_leaders``),
saved load ranges (``load_checkpoints``) and rows waiting to be published
(``outbound_rows``).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from logrange.sources.log_table import (
    declared_partitions,
    read_checkpoints,
    read_leaders,
    read_log,
    read_topics,
)

UTC = dt.timezone.utc


def utc(*args: int) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


class Tables:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def log_path(self) -> str:
        return self.path("log_records")

    @property
    def log(self) -> DataFrame:
        return read_log(self.spark, self.log_path)

    @property
    def leaders(self) -> DataFrame:
        return read_leaders(self.spark, self.path("partition_leaders"))

    @property
    def topics(self) -> DataFrame:
        return read_topics(self.spark, self.path("log_topics"))

    @property
    def checkpoints(self) -> DataFrame:
        return read_checkpoints(self.spark, self.path("load_checkpoints"))

    @property
    def outbound(self) -> DataFrame:
        return self.spark.read.parquet(self.path("outbound_rows"))

    @property
    def declared(self) -> DataFrame:
        return declared_partitions(self.leaders)

    @cached_property
    def value_schemas(self) -> dict[str, str | None]:
        """topic -> DDL schema of its JSON payloads (one row per topic)."""
        return {r["topic"]: r["value_schema"] for r in self.topics.select("topic", "value_schema").collect()}

    @cached_property
    def value_formats(self) -> dict[str, str]:
        return {r["topic"]: r["value_format"] for r in self.topics.select("topic", "value_format").collect()}

    def topics_in_format(self, value_format: str) -> list[str]:
        return sorted(t for t, f in self.value_formats.items() if f == value_format)
