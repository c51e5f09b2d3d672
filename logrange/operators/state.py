"""Keyed state from a compacted topic, and idempotent archive merges.

The latest record per key is a grouped ``max`` of ``struct(offset, value)``: the
aggregate is partial on the map side, so a hot key reduces to one row per task
before the shuffle, and no window sorts a key's history.

A state table keeps one row per (partition, key) with the offset that produced
it and a ``deleted`` flag. Tombstones stay in the table as deleted rows so that an
older record arriving later (a re-merged or out-of-order slice) cannot bring a
deleted key back. A merge keeps, per key, whichever side has the greater offset,
which makes merging the same slice twice a no-op. A merge appends the slice's
rows as a change set and reads resolve them (see :class:`StateTable`); no
committed version is ever overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrange.operators.dedupe import distinct_records
from logrange.operators.scan import OffsetRange, apply_ranges
from logrange.operators.bounds import collect_marks
from logrange.operators.publish import write_log
from logrange.schema import PARTITION_KEYS, RECORD_KEYS
from logrange.sources.log_table import read_if_exists, read_log_if_exists

STATE_KEYS = ["partition", "key"]
STATE_COLUMNS = ["partition", "key", "offset", "value", "deleted"]
STATE_SCHEMA = "partition int, key binary, offset long, value binary, deleted boolean"


def latest_per_key(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key, the record with the greatest offset; ``deleted`` marks a null value.

    Records with a null key are ignored. Copies of a record do not matter.
    """
    keys = keys or STATE_KEYS
    last = (
        records.where(F.col("key").isNotNull())
        .groupBy(*keys)
        .agg(F.max(F.struct("offset", "value")).alias("_last"))
    )
    return last.select(
        *keys,
        F.col("_last.offset").alias("offset"),
        F.col("_last.value").alias("value"),
        F.col("_last.value").isNull().alias("deleted"),
    )


def compacted_view(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """What log compaction keeps: the latest record per key, deleted keys removed."""
    return latest_per_key(records, keys).where(~F.col("deleted")).drop("deleted")


def merge_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a slice's latest-per-key rows into a state table; the greater offset wins."""
    s = state.select(*STATE_KEYS, *[F.col(c).alias(f"s_{c}") for c in ("offset", "value", "deleted")])
    c = changes.select(*STATE_KEYS, *[F.col(x).alias(f"c_{x}") for x in ("offset", "value", "deleted")])
    joined = s.join(c, STATE_KEYS, "full")
    take_change = F.col("s_offset").isNull() | (F.col("c_offset").isNotNull() & (F.col("c_offset") > F.col("s_offset")))
    return joined.select(
        *STATE_KEYS,
        *[F.when(take_change, F.col(f"c_{x}")).otherwise(F.col(f"s_{x}")).alias(x) for x in ("offset", "value", "deleted")],
    )


class StateTable:
    """A keyed state table under ``path``: a base plus change sets appended since.

    A merge writes only the slice's latest-per-key rows as a new change set, so its
    cost follows the slice, not the state. Reading resolves base and change sets
    with one grouped ``max`` of ``struct(offset, ...)`` per key, which is what
    ``merge_state`` computes, so the greatest offset wins whatever the order of
    the slices and re-merging a slice changes nothing. After ``compact_every``
    change sets the resolved state is written as a new base.

    Versions are ``v=<n>`` folders. A version counts only once it is listed in the
    small ``_commits`` table, which is appended after the folder is written, so a
    run that dies mid-write leaves nothing half-applied; the next merge reuses the
    folder number and overwrites it.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 16):
        self.spark = spark
        self.path = path
        self.compact_every = compact_every

    @property
    def _commits_path(self) -> str:
        return f"{self.path}/_commits"

    def commits(self) -> list[tuple[int, str]]:
        """(version, kind) of committed versions in order; kind is base or changes."""
        found = read_if_exists(self.spark, self._commits_path, "version long, kind string")
        return sorted((int(r["version"]), r["kind"]) for r in (found.collect() if found is not None else []))

    def _live_versions(self) -> tuple[list[int], int]:
        commits = self.commits()
        bases = [v for v, k in commits if k == "base"]
        first = bases[-1] if bases else None
        live = [v for v, _ in commits if first is None or v >= first]
        return live, (commits[-1][0] + 1 if commits else 0)

    def _commit(self, rows: DataFrame, kind: str) -> int:
        _, v = self._live_versions()
        rows.select(*STATE_COLUMNS).write.mode("overwrite").parquet(f"{self.path}/v={v}")
        self.spark.createDataFrame([(v, kind)], "version long, kind string").coalesce(1).write.mode(
            "append"
        ).parquet(self._commits_path)
        return v

    def read(self) -> DataFrame | None:
        """The resolved state, one row per key, tombstones included as deleted rows."""
        live, _ = self._live_versions()
        if not live:
            return None
        rows = self.spark.read.schema(STATE_SCHEMA).parquet(*[f"{self.path}/v={v}" for v in live])
        if len(live) == 1:
            return rows.select(*STATE_COLUMNS)
        last = rows.groupBy(*STATE_KEYS).agg(F.max(F.struct("offset", "value", "deleted")).alias("_last"))
        return last.select(*STATE_KEYS, "_last.offset", "_last.value", "_last.deleted")

    def merge(self, changes: DataFrame) -> int:
        """Append latest-per-key ``changes``; compact when enough change sets piled up."""
        live, _ = self._live_versions()
        kind = "base" if not live else "changes"
        v = self._commit(changes, kind)
        if len(live) >= self.compact_every:
            v = self.compact()
        return v

    def compact(self) -> int:
        """Write the resolved state as a new base; older versions are no longer read."""
        current = self.read()
        if current is None:
            raise ValueError("nothing to compact")
        return self._commit(current, "base")

    def live(self) -> DataFrame:
        """Rows whose latest record is not a tombstone."""
        df = self.read()
        if df is None:
            return self.spark.createDataFrame([], "partition int, key binary, offset long, value binary")
        return df.where(~F.col("deleted")).drop("deleted")


def merge_into_archive(spark: SparkSession, archive_path: str, batch: DataFrame) -> int:
    """Append the records of ``batch`` that the archive does not hold yet, once each.

    Only the part of the archive that can overlap the batch is read: the batch's
    offset span per partition (collected, one row per partition) becomes a range
    filter that prunes directories and row groups. Archive rows never change, so
    merging the same batch again appends nothing. Returns the rows appended.
    """
    batch = distinct_records(batch)
    spans = collect_marks(
        batch.groupBy(*PARTITION_KEYS).agg(F.min("offset").alias("lo"), (F.max("offset") + 1).alias("hi"))
    )
    ranges = [OffsetRange(m["topic"], m["partition"], m["lo"], m["hi"]) for m in spans]
    archive = read_log_if_exists(spark, archive_path)
    if archive is None:
        new = batch.persist()
    else:
        held = apply_ranges(archive, ranges, spark).select(*RECORD_KEYS)
        new = batch.join(held, RECORD_KEYS, "left_anti").persist()
    n = new.count()
    if n:
        write_log(new, archive_path)
    new.unpersist()
    return n
