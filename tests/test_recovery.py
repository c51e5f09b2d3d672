"""Going on after expiry, restores, stopped publishes and quarantine, on small made-up logs."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logrange.functions.json_repair import numbers_from_text
from logrange.operators.bounds import partition_marks
from logrange.operators.ends import last_batch, present_ends, save_ends, saved_ends
from logrange.operators.loads import saved_offsets
from logrange.operators.publish import assign_offsets, publish, write_log
from logrange.operators.restore import restore_log, save_positions, translated_positions
from logrange.operators.scan import RangeError
from logrange.plans import recovery
from logrange.plans.tables import Tables
from logrange.schema import LOG_SCHEMA
from logrange.sources.log_table import read_checkpoints, read_log

ROWS = "row_id long, account string"


def log_rows(spark, offsets: dict[int, list[int]]):
    """Records of topic ``t`` with made-up values."""
    rows = [(None, f"{p}-{o}".encode(), "t", p, o, None, -1) for p, all_offsets in offsets.items() for o in all_offsets]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def ends_of(df):
    return {r["partition"]: r["end_offset"] for r in df.collect()}


def test_ends_outlive_the_records(spark, scratch):
    log, ends = f"{scratch}/log", f"{scratch}/ends"
    assert ends_of(present_ends(spark, log, "t", ends)) == {}
    write_log(log_rows(spark, {0: [3, 4], 1: [0]}), log)
    save_ends(spark.createDataFrame([("t", 0, 5), ("t", 2, 9), ("other", 1, 99)], "topic string, partition int, end_offset long"), ends)
    assert ends_of(present_ends(spark, log, "t", ends)) == {0: 5, 1: 1, 2: 9}
    write_log(log_rows(spark, {0: [5, 6], 2: [9]}), log)  # as by a publish that stopped before it saved its ends
    assert ends_of(present_ends(spark, log, "t", ends)) == {0: 7, 1: 1, 2: 10}
    declared = spark.createDataFrame([("t", p) for p in range(4)], "topic string, partition int")
    save_ends(spark.createDataFrame([("t", 3, 8)], "topic string, partition int, end_offset long"), ends, ("stream", 4))
    marks = partition_marks(read_log(spark, log), declared, ends=saved_ends(spark, ends))
    assert {r["partition"]: (r["earliest_offset"], r["end_offset"]) for r in marks.collect()} == {0: (3, 7), 1: (0, 1), 2: (9, 10), 3: (8, 8)}
    assert last_batch(spark, ends, "stream") == 4 and last_batch(spark, ends, "another") == -1


def test_looking_for_ends_reads_only_what_lies_past_the_saved_ones(spark, scratch):
    log, ends = f"{scratch}/log", f"{scratch}/ends"
    write_log(log_rows(spark, {0: [3, 4]}), log)
    save_ends(present_ends(spark, log, "t"), ends)
    plan = present_ends(spark, log, "t", ends)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(offset,5)" in plan


def test_an_expired_topic_goes_on(spark, scratch):
    declared = spark.createDataFrame([("t", 4), ("t", 6), ("t", 6)], "topic string, partition int")
    write_log(log_rows(spark, {4: [10, 11]}), f"{scratch}/log")
    ends = spark.createDataFrame([("t", 4, 12), ("t", 6, 70)], "topic string, partition int, end_offset long")
    save_ends(ends, f"{scratch}/ends")
    save_positions(ends, f"{scratch}/saved", "end_offset")
    rows = spark.createDataFrame([(i, None if i % 5 == 0 else f"a{i % 3}") for i in range(30)] + [(7, "a1")], ROWS)
    found = recovery.continue_topic(
        spark, rows, f"{scratch}/log", f"{scratch}/ends", read_checkpoints(spark, f"{scratch}/saved"), declared, "t", f"{scratch}/new"
    ).collect()
    assert Counter(r["row_id"] for r in found) == Counter([*range(30), 7])
    places = {p: sorted(r["offset"] for r in found if r["partition"] == p) for p in (4, 6)}
    assert places == {4: list(range(12, 12 + len(places[4]))), 6: list(range(70, 70 + len(places[6])))}
    stops = {r["partition"]: r["stop_offset"] for r in read_checkpoints(spark, f"{scratch}/new/loads").where("status = 'done'").collect()}
    assert stops == {p: start + len(places[p]) for p, start in ((4, 12), (6, 70))}


def test_positions_mean_the_same_records_after_a_restore(spark, scratch):
    archive = log_rows(spark, {0: [3, 4, 4, 9], 1: [0]})
    restored = restore_log(archive, f"{scratch}/log")
    values = {(r["partition"], r["offset"]): bytes(r["value"]).decode() for r in read_log(spark, f"{scratch}/log").collect()}
    assert values == {(0, 0): "0-3", (0, 1): "0-4", (0, 2): "0-9", (1, 0): "1-0"}
    for saved, place in ((None, 0), (2, 0), (4, 1), (5, 2), (50, 3)):
        positions = spark.createDataFrame([("t", 0, saved), ("t", 2, 5)], "topic string, partition int, saved_offset long")
        found = {r["partition"]: (r["restored_offset"], r["restored_end"]) for r in translated_positions(restored, positions).collect()}
        assert found == {0: (place, 3), 2: (0, 0)}


def test_a_stopped_publish_is_finished_once(spark, scratch):
    rows = spark.createDataFrame([(i, None if i % 4 == 0 else f"a{i % 3}") for i in range(40)] + [(7, "a1")], ROWS)
    publish(rows.distinct().where("row_id % 3 <> 0"), f"{scratch}/log", "t", value=rows.columns, key="account", num_partitions=3, order_by=["row_id"])
    first = recovery.finish_publish(rows, f"{scratch}/log", "t", 3).collect()
    assert sorted(r["row_id"] for r in first) == list(range(40))
    assert all(r["resumed"] == (r["row_id"] % 3 == 0) for r in first)
    again = recovery.finish_publish(rows, f"{scratch}/log", "t", 3).collect()
    assert sorted(r["row_id"] for r in again) == list(range(40)) and not any(r["resumed"] for r in again)
    places = {}
    for r in again:
        places.setdefault(r["partition"], []).append(r["offset"])
    assert all(sorted(x) == list(range(len(x))) for x in places.values())


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ('{"n": " 12 ", "x": "12", "l": [{"q": "1e3"}], "m": {"k": "-0.50"}}', '{"n": 12, "x": "12", "l": [{"q": 1e3}], "m": {"k": -0.50}}'),
        ('{"n": "twelve", "more": 1.2300, "n2": null}', '{"n": "twelve", "more": 1.2300, "n2": null}'),
        ('{"n": "012", "x": "\\ud83d\\ude00é"}', '{"n": "012", "x": "\\ud83d\\ude00é"}'),
        ("[1]", None), ('{"n": NaN}', None), ('{"n": 1', None), ("", None), (None, None),
    ],
)
def test_only_numbers_sent_as_text_change(spark, value, expected):
    schema = T.DataType.fromDDL("n BIGINT, x STRING, l ARRAY<STRUCT<q: DOUBLE>>, m MAP<STRING, DECIMAL(4,2)>")
    df = spark.createDataFrame([(None if value is None else value.encode(),)], "value binary")
    found = df.select(numbers_from_text(schema)(F.col("value")).alias("value")).first()["value"]

    def read(x):
        return json.loads(x, parse_int=lambda n: ("number", n), parse_float=lambda n: ("number", n))

    assert found is None if expected is None else read(bytes(found)) == read(expected)


def test_a_replay_publishes_nothing_twice(spark, root, scratch):
    folder = f"{root}/sf0.01"
    found = recovery.replay_quarantine(spark, folder, scratch).collect()
    repaired = sorted((r["topic"], r["partition"], r["offset"], bytes(r["value"])) for r in found if r["repaired"])
    recovery.replay_quarantine(spark, folder, scratch)
    log = spark.read.parquet(f"{scratch}/log")
    sent = log.select(F.expr("substring_index(topic, '.replay', 1)"), "src_partition", "src_offset", "value").collect()
    assert sorted((*r[:3], bytes(r[3])) for r in sent) == repaired and repaired
    keys = Tables(spark, folder).log.selectExpr("concat(topic, '.replay') AS topic", "partition AS src_partition", "offset AS src_offset", "key AS old")
    joined = log.join(keys.distinct(), ["topic", "src_partition", "src_offset"])
    assert joined.where("NOT key <=> old").count() == 0 and joined.count() == len(repaired)
    assert spark.read.parquet(f"{scratch}/quarantine").count() == len(found) - len(repaired)


def test_a_load_goes_from_the_archive_on_into_the_topic(spark, scratch):
    log, archive = f"{scratch}/log", f"{scratch}/archive"
    write_log(log_rows(spark, {0: [50, 51], 1: [50], 2: [7], 3: [5, 6], 5: [9]}), log)
    write_log(log_rows(spark, {0: [10, 20, 50], 1: [20, 30], 3: [1, 2, 3], 4: [0]}), archive)
    saved = spark.createDataFrame([("t", 0, 15), ("t", 1, 12), ("t", 2, 3), ("t", 3, 6), ("t", 5, 10)], "topic string, partition int, at long")
    save_positions(saved, f"{scratch}/saved", "at")
    declared = spark.createDataFrame([("t", p) for p in range(7) if p != 4], "topic string, partition int")
    work = f"{scratch}/work"
    found = recovery.load_expired(spark, log, archive, declared, read_checkpoints(spark, f"{scratch}/saved"), work)
    assert sorted((x["partition"], x["offset"], x["source"]) for x in found.collect()) == [
        (0, 20, "archive"), (0, 50, "topic"), (0, 51, "topic"), (1, 20, "archive"), (1, 30, "archive"), (1, 50, "topic"),
        (2, 7, "topic"), (3, 6, "topic"),
    ]
    missing = spark.read.parquet(f"{work}/missing").collect()
    assert sorted(tuple(x)[1:] for x in missing) == [(1, 12, 20), (1, 31, 50), (2, 3, 7)]
    stops = {x["partition"]: x["saved_offset"] for x in saved_offsets(read_checkpoints(spark, f"{work}/loads")).collect()}
    assert stops == {0: 52, 1: 51, 2: 8, 3: 7, 5: 10, 6: 0}
    save_positions(saved.where("partition = 5").withColumn("at", F.lit(11)), f"{scratch}/past", "at")
    with pytest.raises(RangeError, match=r"t\[5\]"):
        recovery.load_expired(spark, log, archive, declared, read_checkpoints(spark, f"{scratch}/past"), work)


def test_rows_are_numbered_in_any_order(spark, scratch):
    """Text order, with nulls and one value that half of the rows share."""
    rows = [(i, None if i % 10 == 0 else "same" if i % 2 else f"n{i * 7919 % 1000:03}") for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, name string").withColumn("partition", F.lit(0))
    numbered = assign_offsets(df, ["name", "id"], bucket_width=64)
    assert numbered.columns == ["id", "name", "partition", "offset"]
    found = [(x["id"], x["name"]) for x in sorted(numbered.collect(), key=lambda x: x["offset"])]
    assert found == sorted(rows, key=lambda x: (x[1] is not None, x[1] or "", x[0]))
    assert sorted(x["offset"] for x in numbered.collect()) == list(range(1000))
