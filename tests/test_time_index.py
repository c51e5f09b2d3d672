"""The stored time index and reads of many ranges, against plain lookups over made-up logs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from logrange.operators.publish import write_log
from logrange.operators.ranges import disjoint_ranges, records_in_ranges
from logrange.operators.scan import OffsetRange, apply_ranges, covering_filter
from logrange.operators.time_index import extend_time_index, offsets_at
from logrange.schema import LOG_SCHEMA
from logrange.sources.log_table import read_log

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
RANGES = "topic string, partition int, start_offset long, stop_offset long"


def made_up_log(spark, stamps: dict[int, dict[int, float | None]]):
    """Records of topic ``t`` by partition and offset, stamped with hours after the start."""
    rows = [
        (None, b"x", "t", p, o, None if h is None else START + dt.timedelta(hours=h), 0)
        for p, by_offset in stamps.items() for o, h in by_offset.items()
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_lookups_by_the_index_match_the_log(spark, scratch):
    r = random.Random(4)
    # Times out of order, ties, silent weeks, nulls, and a partition that has no times at all.
    stamps = {p: {3 * o + p: r.choice([None, o, o, o + r.randrange(-40, 40), 900.0]) if o % 90 == 7 else o + r.random() * 5 for o in range(300)} for p in range(2)}
    stamps[2] = {o: None for o in range(5)}
    stamps[3] = {70_000 * o: o * 400.0 for o in range(8)}
    log, index = f"{scratch}/log", f"{scratch}/index"
    asked = [(t, p, START + dt.timedelta(hours=h)) for t, p in [("t", 0), ("t", 1), ("t", 2), ("t", 3), ("none", 0)] for h in range(-30, 3000, 17)]
    times = spark.createDataFrame([*asked, asked[0], ("t", 0, None)], "topic string, partition int, time timestamp")
    for part in (0, 1, 2):  # the log grows, and the index with it
        some = {p: {o: h for o, h in by.items() if part == min(2, o * 3 // (max(by) + 1))} for p, by in stamps.items()}
        write_log(made_up_log(spark, some), log)
        write_log(made_up_log(spark, {0: dict([next(iter(some[0].items()))])}), log)  # a record stored twice
        extend_time_index(spark, log, index)
        held = {p: {o: h for o, h in by.items() if min(2, o * 3 // (max(by) + 1)) <= part} for p, by in stamps.items()}
        found = {(x["topic"], x["partition"], x["time"]): x["offset"] for x in offsets_at(times, index).collect()}
        assert len(found) == len(asked) + 1
        for topic, p, time in asked:
            records = held[p] if topic == "t" else {}
            reached = [o for o, h in records.items() if h is not None and START + dt.timedelta(hours=h) >= time]
            assert found[topic, p, time.replace(tzinfo=None)] == min(reached, default=max(records, default=-1) + 1)
        assert found["t", 0, None] == max(held[0]) + 1


def test_extending_the_index_reads_only_new_records(spark, scratch):
    log, index = f"{scratch}/log", f"{scratch}/index"
    write_log(made_up_log(spark, {0: {o: o for o in range(9)}}), log)
    extend_time_index(spark, log, index)
    extend_time_index(spark, log, index)
    assert spark.read.parquet(f"{index}/highs").count() == 9


def test_overlapping_ranges_are_counted(spark, scratch):
    r = random.Random(5)
    ranges = [("t", p, a, a + r.randrange(-5, 200_000)) for p in (0, 1) for a in (r.randrange(400_000) for _ in range(30))]
    offsets = sorted(r.sample(range(600_000), 500))
    log = made_up_log(spark, {p: dict.fromkeys(offsets, 0) for p in (0, 1, 2)})
    found = records_in_ranges(log, disjoint_ranges(spark.createDataFrame(ranges, RANGES)))
    counts = {(p, o): sum(q == p and a <= o < b for _, q, a, b in ranges) for p in (0, 1) for o in offsets}
    assert {(x["partition"], x["offset"]): x["n_ranges"] for x in found.collect()} == {k: n for k, n in counts.items() if n}
    assert records_in_ranges(log, disjoint_ranges(spark.createDataFrame([], RANGES))).count() == 0


def test_many_ranges_skip_files(spark, scratch):
    """Two thousand ranges at both ends of a partition leave the files between unread."""
    path = f"{scratch}/log"
    for start in range(0, 100_000, 10_000):
        write_log(made_up_log(spark, {0: dict.fromkeys(range(start, start + 10_000, 5), 0)}), path)
    starts = [90_000 * (i % 2) + 5 * i for i in range(2000)]
    ranges = [OffsetRange("t", 0, start, start + 1) for start in starts]
    found = apply_ranges(read_log(spark, path), ranges)
    assert sorted(x["offset"] for x in found.select("offset").collect()) == sorted(r.start for r in ranges)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000000")
    plan = apply_ranges(read_log(spark, path), ranges)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters") :]
    assert "GreaterThanOrEqual(offset,90005)" in pushed and pushed.count("GreaterThanOrEqual(offset") == 64
    near = read_log(spark, path).where(covering_filter(ranges))
    assert near.select(F.input_file_name()).distinct().count() == 2
