"""Archive comparison, state lookups and page statistics on small logs."""

from __future__ import annotations

import datetime as dt

from logrange.operators.compare import archive_differences
from logrange.plans.activity import PageStats, latest_state_at
from logrange.schema import LOG_COLUMNS

NOON = dt.datetime(2025, 3, 3, 12, tzinfo=dt.timezone.utc)
SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def record(offset, value, key=None, minutes=0, partition=0):
    return key, value, "t", partition, offset, NOON + dt.timedelta(minutes=minutes), 0


def log(spark, *records):
    return spark.createDataFrame(records, SCHEMA).select(*LOG_COLUMNS)


def test_archive_differences_tell_null_from_empty_and_find_repeats(spark):
    source = log(spark, record(0, None), record(1, b""), record(2, b"x"), record(2, b"x"), record(3, b"y"), record(4, b"z"))
    archive = log(spark, record(0, b""), record(1, b""), record(2, b"x"), record(3, b"y"), record(3, b"y"), record(5, b"n"))
    found = {r["offset"]: (r["status"], r["n_copies"]) for r in archive_differences(source, archive).collect()}
    assert found == {0: ("changed", 1), 3: ("repeated", 2), 4: ("missing", 0), 5: ("extra", 1)}
    assert archive_differences(source, source.distinct()).isEmpty()


def test_state_is_carried_over_many_time_blocks_and_ties_go_to_the_greatest(spark):
    def at(minutes):
        return NOON + dt.timedelta(minutes=minutes)

    states = spark.createDataFrame(
        [("a", at(0), (at(0), 1)), ("a", at(0), (at(0), 2)), ("a", at(500), (at(500), 3)), (None, at(0), (at(0), 4))],
        "key string, timestamp timestamp, state struct<timestamp: timestamp, n: int>",
    )
    asked = [(0, "a", at(-1)), (1, "a", at(0)), (2, "a", at(499)), (3, "a", at(5000)), (4, None, at(9)), (5, "a", None), (6, "b", at(9))]
    orders = spark.createDataFrame(asked, "id int, key string, timestamp timestamp")
    found = {r["id"]: r["state"] and r["state"]["n"] for r in latest_state_at(orders, states).collect()}
    assert found == {0: None, 1: 2, 2: 2, 3: 3, 4: None, 5: None, 6: None}


def test_repeated_loads_and_returning_users_count_once(spark, scratch):
    stats = PageStats(spark, f"{scratch}/stats")
    first = log(spark, record(0, b'{"page": "/", "user": "u"}'), record(1, b'{"page": "/a"}'), record(2, b"no object"))
    second = log(spark, record(3, b'{"page": "/", "user": "u"}'), record(4, b'{"page": "/", "user": "v"}'))
    for load, records in [(0, first), (0, first), (1, second), (1, second)]:
        stats.add(load, records)
    assert {(r["page"], r["n_views"], r["n_users"]) for r in stats.read().collect()} == {("/", 3, 2), ("/a", 1, 0)}
