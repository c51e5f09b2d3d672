"""Frozen offset-range scans: bounds, validation and repeatability on a small log."""

from __future__ import annotations

import datetime as dt

import pytest

from logrange.operators import scan as scan_ops
from logrange.operators.publish import write_log
from logrange.operators.scan import EARLIEST, LATEST, OffsetRange, RangeError, apply_ranges, define_scan
from logrange.schema import LOG_SCHEMA
from logrange.sources.log_table import read_log

UTC = dt.timezone.utc


def at(minute: int) -> dt.datetime:
    return dt.datetime(2025, 3, 1, 0, minute, tzinfo=UTC)


def make_log(spark, path):
    """Partition 0 keeps offsets 3-9 (0-2 expired); partition 1 has 0, 1, 2, 5 (a hole)
    and a copy of offset 1; partition 2 is declared but empty. Values are made up."""
    rows = [(None, f"v{o}".encode(), "t", 0, o, at(o), 0) for o in range(3, 10)]
    rows += [(b"k", f"w{o}".encode(), "t", 1, o, at(o), 0) for o in (0, 1, 1, 2, 5)]
    write_log(spark.createDataFrame(rows, LOG_SCHEMA), path, mode="overwrite")
    declared = spark.createDataFrame([("t", 0), ("t", 1), ("t", 2)], "topic string, partition int")
    return declared


def offsets(scan):
    return sorted((r.partition, r.offset) for r in scan.records().collect())


def test_earliest_to_latest_reads_everything_once(spark, scratch):
    path = f"{scratch}/log"
    declared = make_log(spark, path)
    s = define_scan(spark, path, EARLIEST, LATEST, partitions=declared)
    assert offsets(s) == [(0, o) for o in range(3, 10)] + [(1, 0), (1, 1), (1, 2), (1, 5)]
    assert s.start_offsets == {("t", 0): 3, ("t", 1): 0, ("t", 2): 0}
    assert s.stop_offsets == {("t", 0): 10, ("t", 1): 6, ("t", 2): 0}


def test_stop_is_exclusive_even_across_a_hole(spark, scratch):
    path = f"{scratch}/log"
    declared = make_log(spark, path)
    s = scan_ops.scan_offset_ranges(
        spark, path, {("t", 0): (3, 3), ("t", 1): (0, 4), ("t", 2): (0, 0)}, partitions=declared
    )
    assert offsets(s) == [(1, 0), (1, 1), (1, 2)]


def test_inverted_range_reads_nothing(spark, scratch):
    path = f"{scratch}/log"
    declared = make_log(spark, path)
    s = scan_ops.scan_offset_ranges(
        spark, path, {("t", 0): (8, 5), ("t", 1): (2, 2), ("t", 2): (0, 0)}, partitions=declared
    )
    assert offsets(s) == []


def test_missing_partitions_are_named_in_order(spark, scratch):
    path = f"{scratch}/log"
    declared = make_log(spark, path)
    with pytest.raises(RangeError, match=r"t: 1, 2"):
        scan_ops.scan_offset_ranges(spark, path, {("t", 0): (3, 5)}, partitions=declared)


def test_expired_start_fails_unless_data_loss_allowed(spark, scratch):
    path = f"{scratch}/log"
    declared = make_log(spark, path)
    ranges = {("t", 0): (0, 5), ("t", 1): (0, 1), ("t", 2): (0, 0)}
    with pytest.raises(RangeError, match="earliest"):
        scan_ops.scan_offset_ranges(spark, path, ranges, partitions=declared)
    s = scan_ops.scan_offset_ranges(spark, path, ranges, partitions=declared, fail_on_data_loss=False)
    assert offsets(s) == [(0, 3), (0, 4), (1, 0)]


def test_range_past_the_end_fails(spark, scratch):
    path = f"{scratch}/log"
    declared = make_log(spark, path)
    with pytest.raises(RangeError, match="beyond the end"):
        scan_ops.scan_offset_ranges(
            spark, path, {("t", 0): (3, 11), ("t", 1): (0, 1), ("t", 2): (0, 0)}, partitions=declared
        )
    with pytest.raises(RangeError, match="beyond the end"):
        scan_ops.scan_offset_ranges(
            spark, path, {("t", 0): (12, 13), ("t", 1): (0, 1), ("t", 2): (0, 0)}, partitions=declared
        )


def test_unknown_partitions_are_reported_not_read(spark, scratch):
    path = f"{scratch}/log"
    declared = make_log(spark, path)
    s = define_scan(
        spark,
        path,
        start={("t", 0): 3, ("t", 1): 0, ("t", 2): 0, ("t", 7): 0},
        stop=LATEST,
        partitions=declared,
    )
    assert s.unread == {("t", 7): 0}
    assert len(offsets(s)) == 11


def test_time_bounds_resolve_to_first_offset_at_or_after(spark, scratch):
    path = f"{scratch}/log"
    declared = make_log(spark, path)
    s = define_scan(spark, path, at(4), at(6), partitions=declared)
    assert s.start_offsets == {("t", 0): 4, ("t", 1): 5, ("t", 2): 0}
    # Partition 1 has nothing stamped at or after minute 6, so its stop is its end.
    assert s.stop_offsets == {("t", 0): 6, ("t", 1): 6, ("t", 2): 0}
    assert offsets(s) == [(0, 4), (0, 5), (1, 5)]


def test_appends_after_definition_are_not_seen(spark, scratch):
    path = f"{scratch}/log"
    declared = make_log(spark, path)
    s = define_scan(spark, path, EARLIEST, LATEST, partitions=declared)
    before = offsets(s)
    more = [(None, b"late", "t", 0, 10, at(10), 0), (None, b"new", "t", 2, 0, at(11), 0)]
    write_log(spark.createDataFrame(more, LOG_SCHEMA), path)
    assert offsets(s) == before
    assert offsets(s) == before
    assert read_log(spark, path).count() == 14


@pytest.mark.parametrize("or_max,broadcast_max", [(0, 10**6), (0, 0)])
def test_range_join_paths_equal_literal_filter(spark, scratch, monkeypatch, or_max, broadcast_max):
    path = f"{scratch}/log"
    make_log(spark, path)
    log = read_log(spark, path)
    ranges = [OffsetRange("t", 0, 4, 7), OffsetRange("t", 1, 1, 6), OffsetRange("t", 2, 0, 0)]
    def rows(df):
        return sorted((r.topic, r.partition, r.offset, r.value) for r in df.collect())

    literal = rows(apply_ranges(log, ranges))
    monkeypatch.setattr(scan_ops, "OR_FILTER_MAX", or_max)
    monkeypatch.setattr(scan_ops, "BROADCAST_RANGES_MAX", broadcast_max)
    joined = rows(apply_ranges(log, ranges))
    assert joined == literal
    assert len(literal) == 3 + 4
