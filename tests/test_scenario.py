"""Publishing sensor readings in batches and loading each batch from where the last load stopped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logrange.functions.json import decode_payloads, parse_schema
from logrange.operators.loads import resume_load
from logrange.operators.publish import publish
from logrange.operators.scan import RangeError, scan_offset_ranges
from logrange.plans.decoding import decode_quarantine
from logrange.schema import CHECKPOINT_SCHEMA
from logrange.sources.log_table import read_checkpoints_if_exists

READINGS = "readings"
PARTITIONS = 3


def send(spark, path, minutes, sensors=("attic", "cellar", None)):
    """Publish one made-up reading per minute and sensor; one sensor has no name, so no key."""
    rows = [(m, s, f"{m}/{s}") for m in minutes for s in sensors]
    readings = spark.createDataFrame(rows, "minute long, sensor string, reading string")
    publish(readings, path, READINGS, value="reading", key="sensor", num_partitions=PARTITIONS, order_by=["minute", "reading"])


def test_each_load_reads_only_what_came_since_the_last(spark, scratch):
    log, ledger = f"{scratch}/log", f"{scratch}/ledger"
    declared = spark.createDataFrame([(READINGS, p) for p in range(PARTITIONS)], "topic string, partition int")
    # An older table of checkpoints with a high load id must not hide the new stops.
    saved = spark.createDataFrame([], CHECKPOINT_SCHEMA)
    for number, minutes in enumerate([range(4), range(4, 5), range(5, 30)]):
        send(spark, log, minutes)
        resume_load(spark, log, declared, saved, f"{scratch}/load{number}", ledger)
        loaded = {bytes(r["value"]).decode() for r in spark.read.parquet(f"{scratch}/load{number}").collect()}
        assert loaded == {f"{m}/{s}" for m in minutes for s in ("attic", "cellar", None)}
        saved = read_checkpoints_if_exists(spark, ledger)


def test_rows_with_null_order_key_and_value_are_published(spark, scratch):
    rows = [(1, "a", "x"), (None, "a", "y"), (None, None, None), (2, None, None)]
    df = spark.createDataFrame(rows, "seq long, key string, value string")
    publish(df, f"{scratch}/ordered", "t", value="value", key="key", num_partitions=2, order_by=["seq"])
    publish(df, f"{scratch}/unordered", "t", value="value", key="key", num_partitions=2)
    for name in ("ordered", "unordered"):
        written = spark.read.parquet(f"{scratch}/{name}")
        assert written.count() == written.select("partition", "offset").distinct().count() == 4
        assert written.where("partition IS NULL OR offset IS NULL").count() == 0


def test_scan_that_allows_loss_stays_frozen_at_the_end(spark, scratch):
    path = f"{scratch}/log"
    numbers = spark.range(7).select(F.col("id").alias("n"))
    publish(numbers, path, "t", value="n", order_by=["n"])
    scan = scan_offset_ranges(spark, path, {("t", 0): (2, 50)}, fail_on_data_loss=False)
    assert scan.records().count() == 5 and scan.stop_offsets == {("t", 0): 7}
    publish(numbers, path, "t", value="n", order_by=["n"])
    assert scan.records().count() == 5
    with pytest.raises(RangeError):
        scan_offset_ranges(spark, path, {("t", 0): (2, 50)})


def test_payloads_are_one_json_object_and_nothing_else(spark):
    # Deliberately broken payloads, made up for this test.
    cases = {
        '{"a": 1}': (1, None), ' {"a": 2} ': (2, None), '{"a": 1, "a": 3}': (3, None), '{"a": "1"}': (None, "type_mismatch"),
        '{"a": 1} trailing': (None, "not_json"), '{"a": 1}{"a": 2}': (None, "not_json"), '{"a": 1}]': (None, "not_json"),
        '{"a": 1}, {"a": 2}': (None, "not_json"), "[1]": (None, "not_json"), "": (None, "not_json"), '{"a": ': (None, "not_json"),
    }
    df = spark.createDataFrame([(x,) for x in cases], "text string").withColumn("value", F.col("text").cast("binary"))
    got = {r["text"]: (r["a"], r["reason"]) for r in decode_payloads(df, parse_schema("a BIGINT")).collect()}
    assert got == cases


def test_quarantine_run_twice_gives_the_same_rows(spark, root, scratch):
    first = decode_quarantine(spark, f"{root}/sf0.001", scratch).collect()
    assert first and sorted(first) == sorted(decode_quarantine(spark, f"{root}/sf0.001", scratch).collect())
