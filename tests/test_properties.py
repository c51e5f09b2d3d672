"""Laws of the operators, checked on generated inputs.

* Adjacent offset ranges read together what their union reads.
* Decoding a payload returns what encoding it was given.
* A chain of loads reads the whole log once, also when a load is interrupted.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logrange.functions.json import decode_payloads, parse_schema
from logrange.operators.loads import STATUS_STARTED, LoadLedger, incremental_load, write_records
from logrange.operators.publish import encode_records, write_log
from logrange.operators.scan import LATEST, OffsetRange, apply_ranges
from logrange.schema import LOG_SCHEMA

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
UTC = dt.timezone.utc


def log_frame(spark, offsets_by_partition):
    rows = [
        (None, f"{p}:{o}".encode(), "t", p, o, dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=o), 0)
        for p, offsets in offsets_by_partition.items()
        for o in offsets
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def keys(df):
    return Counter((r.partition, r.offset) for r in df.select("partition", "offset").collect())


@SETTINGS
@given(
    offsets=st.dictionaries(st.integers(0, 2), st.sets(st.integers(0, 40), max_size=15), min_size=1, max_size=3),
    cuts=st.lists(st.integers(0, 45), min_size=3, max_size=3),
)
def test_adjacent_ranges_add_up(spark, offsets, cuts):
    a, m, b = sorted(cuts)
    log = log_frame(spark, offsets)
    whole = keys(apply_ranges(log, [OffsetRange("t", p, a, b) for p in offsets]))
    left = keys(apply_ranges(log, [OffsetRange("t", p, a, m) for p in offsets]))
    right = keys(apply_ranges(log, [OffsetRange("t", p, m, b) for p in offsets]))
    assert left + right == whole
    assert whole == Counter((p, o) for p, os_ in offsets.items() for o in os_ if a <= o < b)


SCHEMA = "id BIGINT, name STRING, amount DOUBLE, flag BOOLEAN, tags ARRAY<STRING>"
rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(-(2**62), 2**62)),
        st.one_of(st.none(), st.text(max_size=12)),
        st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64)),
        st.one_of(st.none(), st.booleans()),
        st.one_of(st.none(), st.lists(st.text(max_size=5), max_size=3)),
    ),
    min_size=1,
    max_size=20,
)


@SETTINGS
@given(rows=rows_strategy)
def test_decode_inverts_encode(spark, rows):
    data = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, f"seq INT, {SCHEMA}")
    fields = ["id", "name", "amount", "flag", "tags"]
    encoded = encode_records(df, value=fields, keep=["seq"])
    decoded = decode_payloads(encoded, parse_schema(SCHEMA)).orderBy("seq").collect()
    assert [r.reason for r in decoded] == [None] * len(rows)
    for r, want in zip(decoded, rows):
        got = (r.id, r.name, r.amount, r.flag, r.tags)
        assert got == tuple(want)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    offsets=st.dictionaries(st.integers(0, 2), st.sets(st.integers(0, 30), min_size=1, max_size=12), min_size=1),
    cuts=st.lists(st.integers(0, 35), min_size=2, max_size=2),
    interrupt=st.booleans(),
)
def test_chained_loads_read_the_log_once(spark, offsets, cuts, interrupt):
    folder = tempfile.mkdtemp(prefix="logrange-chain-")
    path = f"{folder}/log"
    write_log(log_frame(spark, offsets), path, mode="overwrite")
    declared = spark.createDataFrame([("t", p) for p in range(3)], "topic string, partition int")
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    stops = [base + dt.timedelta(minutes=c) for c in sorted(cuts)] + [LATEST]
    ledger_path, out_root = f"{folder}/ledger", f"{folder}/out"
    if interrupt:
        # A first run saved load 0 as started over [earliest, cut) of each partition,
        # wrote part of its output, and died before marking it done.
        cut = min(cuts)
        ends = {p: max(offsets[p]) + 1 if p in offsets else 0 for p in range(3)}
        starts = {p: min(offsets[p]) if p in offsets else 0 for p in range(3)}
        saved = [OffsetRange("t", p, starts[p], max(starts[p], min(cut, ends[p]))) for p in range(3)]
        LoadLedger(spark, ledger_path).append(0, saved, STATUS_STARTED)
        partial = log_frame(spark, {p: [min(os_)] for p, os_ in offsets.items()})
        write_records(partial, f"{out_root}/load_id=0")
    out = incremental_load(spark, path, declared, ledger_path, out_root, stops)
    got = Counter((r.partition, r.offset) for r in out.select("partition", "offset").collect())
    assert got == Counter((p, o) for p, os_ in offsets.items() for o in os_)
    per_load = out.groupBy("load_id", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    spans = sorted((r.partition, r.load_id, r.lo, r.hi) for r in per_load.collect())
    for (p1, l1, _, hi1), (p2, l2, lo2, _) in zip(spans, spans[1:]):
        if p1 == p2:
            assert l1 < l2 and hi1 < lo2
