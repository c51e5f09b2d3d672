"""Loader settings map to Spark Kafka options; no broker is needed for these checks."""

from __future__ import annotations

import datetime as dt
import json

from logrange.operators.scan import OffsetRange
from logrange.schema import LOG_SCHEMA
from logrange.sources import kafka


def test_consumer_defaults():
    opts = kafka.consumer_options()
    assert opts == {
        "kafka.bootstrap.servers": "localhost:9092",
        "kafka.request.timeout.ms": "30000",
        "kafka.receive.buffer.bytes": "65536",
        "kafka.max.partition.fetch.bytes": "1048576",
        "fetchOffset.retryIntervalMs": "200",
        "fetchOffset.numRetries": "4",
    }


def test_consumer_settings_override_and_pass_through():
    opts = kafka.consumer_options(
        {
            "metadata.broker.list": "b1, b2:9093",
            "socket.timeout.ms": 5000,
            "client.id": "loader",
            "refresh.leader.max.retries": "7",
            "security.protocol": "SSL",
        }
    )
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9093"
    assert opts["kafka.request.timeout.ms"] == "5000"
    assert opts["kafka.client.id"] == "loader"
    assert opts["fetchOffset.numRetries"] == "7"
    assert opts["kafka.security.protocol"] == "SSL"


def test_producer_options_drop_serializer():
    opts = kafka.producer_options({"metadata.broker.list": "h", "serializer.class": "x", "acks": "all"})
    assert opts == {"kafka.bootstrap.servers": "h:9092", "kafka.acks": "all"}


def test_range_options_leave_out_empty_ranges():
    ranges = [OffsetRange("t", 0, 5, 9), OffsetRange("t", 1, 3, 3), OffsetRange("u", 0, 0, 4)]
    opts = kafka.range_options("t", ranges)
    assert json.loads(opts["assign"]) == {"t": [0]}
    assert json.loads(opts["startingOffsets"]) == {"t": {"0": 5}}
    assert json.loads(opts["endingOffsets"]) == {"t": {"0": 9}}


def test_time_options():
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    opts = kafka.time_options("t", [1, 0], start, None)
    assert json.loads(opts["startingOffsetsByTimestamp"]) == {"t": {"0": 1740787200000, "1": 1740787200000}}
    assert opts["endingOffsets"] == "latest"
    assert opts["startingOffsetsByTimestampStrategy"] == "latest"


def test_all_empty_ranges_read_nothing(spark):
    df = kafka.read_kafka(spark, "t", [OffsetRange("t", 0, 4, 4)])
    assert df.schema == LOG_SCHEMA
    assert df.count() == 0


def test_settings_of_the_source_take_no_prefix():
    opts = kafka.consumer_options({"failOnDataLoss": "false", "minPartitions": 64, "group.id": "g"})
    assert opts["failOnDataLoss"] == "false" and opts["minPartitions"] == "64" and opts["kafka.group.id"] == "g"


def test_a_resumed_load_starts_at_saved_offsets():
    opts = kafka.resume_options("t", {1: 7, 0: 3}, partitions=[0, 1, 2])
    assert json.loads(opts["assign"]) == {"t": [0, 1, 2]}
    assert json.loads(opts["startingOffsets"]) == {"t": {"0": 3, "1": 7, "2": -2}}


def test_stops_come_from_the_progress_of_all_batches():
    reports = [
        {"sources": [{"startOffset": None, "endOffset": {"t": {"0": 5, "1": 7}}}]},
        {"sources": [{"startOffset": {"t": {"0": 5, "1": 7}}, "endOffset": '{"t": {"0": 9}}'}]},
        {"sources": [{"endOffset": None}]},
    ]
    assert kafka.stops_read(reports, "t") == {0: 9, 1: 7}
