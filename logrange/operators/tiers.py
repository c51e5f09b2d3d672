"""Loads that begin in an archive and go on in the topic that retention has shortened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrange.operators.bounds import collect_marks, partition_marks
from logrange.operators.dedupe import distinct_records
from logrange.operators.loads import LoadLedger, saved_offsets, write_records
from logrange.operators.scan import OffsetRange, RangeError, apply_ranges, ranges_frame
from logrange.schema import PARTITION_KEYS, STATUS_DONE, STATUS_STARTED, log_schema_with
from logrange.sources.log_table import read_log


def split_at_retention(mark: dict) -> tuple[OffsetRange, OffsetRange, list[OffsetRange]]:
    """What a load of one partition takes from the archive and from the topic, and what neither holds.

    ``mark`` has the partition's ``earliest_offset`` and ``end_offset`` in the topic,
    ``archive_start`` and ``archive_end`` in the archive (both 0 if it holds nothing), and
    ``saved_offset``, null to begin with the oldest record of either.
    """
    key = mark["topic"], mark["partition"]
    earliest, end = mark["earliest_offset"], mark["end_offset"]
    start = mark["saved_offset"]
    if start is None:
        start = min(earliest, mark["archive_start"]) if mark["archive_end"] else earliest
    kept = max(start, earliest)
    first, last = max(start, mark["archive_start"]), min(kept, mark["archive_end"])
    if first >= last:
        archived, missing = OffsetRange(*key, start, start), [OffsetRange(*key, start, kept)]
    else:
        archived, missing = OffsetRange(*key, first, last), [OffsetRange(*key, start, first), OffsetRange(*key, last, kept)]
    return archived, OffsetRange(*key, kept, end), [r for r in missing if r.start < r.stop]


def load_across(
    spark: SparkSession, log_path: str, archive_path: str, partitions: DataFrame, checkpoints: DataFrame, out_dir: str,
    ledger_path: str, ends: DataFrame | None = None,
) -> tuple[DataFrame, list[OffsetRange]]:
    """Load every partition from its saved offset to its end, taking from the archive what
    the topic no longer holds.

    Records that both hold come from the topic, so each arrives once. Returns the records
    written to ``out_dir``, with their ``source``, and the offset ranges that neither
    holds. Each partition's end is saved as its next start once everything is written.
    ``ends`` are the ends of partitions that retention may have emptied.
    """
    marks = partition_marks(read_log(spark, log_path), partitions, ends=ends)
    archive = partition_marks(read_log(spark, archive_path), partitions).select(
        *PARTITION_KEYS, F.col("earliest_offset").alias("archive_start"), F.col("end_offset").alias("archive_end")
    )
    marks = collect_marks(marks.join(archive, PARTITION_KEYS).join(saved_offsets(checkpoints), PARTITION_KEYS, "left"))
    if beyond := [f"{m['topic']}[{m['partition']}]" for m in marks if (m["saved_offset"] or 0) > m["end_offset"]]:
        raise RangeError(f"saved offsets lie past the end of partitions {', '.join(sorted(beyond))}")
    parts = [split_at_retention(m) for m in marks]
    missing = sorted(r for _, _, lost in parts for r in lost)
    whole = [OffsetRange(*kept.key, min(r.start for r in (archived, kept, *lost)), kept.stop) for archived, kept, lost in parts]
    ledger = LoadLedger(spark, ledger_path)
    load_id = ledger.next_load_id(checkpoints)
    ledger.append_frame(load_id, ranges_frame(spark, whole), STATUS_STARTED)
    old = apply_ranges(read_log(spark, archive_path), [p[0] for p in parts]).withColumn("source", F.lit("archive"))
    new = apply_ranges(read_log(spark, log_path), [p[1] for p in parts]).withColumn("source", F.lit("topic"))
    write_records(distinct_records(old.union(new)), out_dir, extra=["source"])
    ledger.append_frame(load_id, ranges_frame(spark, whole), STATUS_DONE)
    return spark.read.schema(log_schema_with(("source", "string"))).parquet(out_dir), missing
