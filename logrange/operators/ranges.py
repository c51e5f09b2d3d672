"""Reading very many offset ranges, which may overlap, as a DataFrame of ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrange.operators.bounds import collect_marks
from logrange.operators.scan import OffsetRange, covering_filter
from logrange.operators.sequence import DEFAULT_BLOCK_SIZE, prefix_before, previous_record
from logrange.schema import PARTITION_KEYS
from logrange.session import written
from logrange.sources.log_table import FILE_BLOCK_OFFSETS


def disjoint_ranges(ranges: DataFrame, count: str = "n_ranges") -> DataFrame:
    """Cut ranges (``topic``, ``partition``, ``start_offset``, ``stop_offset``) where others
    begin or end, and add how many of them hold each piece. Empty ranges drop out."""
    edge = [F.struct(F.col(c).alias("offset"), F.lit(n).alias("change")) for c, n in (("start_offset", 1), ("stop_offset", -1))]
    edges = ranges.where("start_offset < stop_offset").select(*PARTITION_KEYS, F.inline(F.array(*edge)))
    edges = written(edges.groupBy(*PARTITION_KEYS, "offset").agg(F.sum("change").alias("change")), "range-edges")
    pieces = previous_record(prefix_before(edges, "change", alias=count), [])
    pieces = pieces.where(F.col(count) > 0)
    return pieces.select(*PARTITION_KEYS, F.col("prev_offset").alias("start_offset"), F.col("offset").alias("stop_offset"), count)


def records_in_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows of ``log`` inside disjoint ranges, with the further columns of their range.

    A pushed filter of a few boxes around the ranges lets the scan skip files. One row for
    each block of offsets that a range begins in is collected for it. The exact join is by
    blocks of offsets, so a partition with many ranges is spread over many tasks.
    """
    near = ranges.groupBy(*PARTITION_KEYS, F.expr(f"start_offset div {FILE_BLOCK_OFFSETS}").alias("_file_block"))
    near = collect_marks(near.agg(F.min("start_offset").alias("start"), F.max("stop_offset").alias("stop")))
    if not near:
        log = log.where(F.lit(False))
    else:
        log = log.where(covering_filter([OffsetRange(r["topic"], r["partition"], r["start"], r["stop"]) for r in near]))
    size = DEFAULT_BLOCK_SIZE
    blocks = F.expr(f"explode(sequence(start_offset div {size}, (stop_offset - 1) div {size}))")
    further = [c for c in ranges.columns if c not in (*PARTITION_KEYS, "start_offset", "stop_offset")]
    placed = ranges.select("*", blocks.alias("_block"))
    joined = log.withColumn("_block", F.expr(f"offset div {size}")).join(placed, [*PARTITION_KEYS, "_block"])
    return joined.where("offset >= start_offset AND offset < stop_offset").select(*log.columns, *further)
