"""Block-wise ordered operators equal a plain per-partition scan for every block size.

Small block sizes force records across many blocks, empty blocks between them,
and carries over several blocks, which the full-size blocks of the sample tables
never reach.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logrange.operators.loads import chunk_plan
from logrange.operators.sequence import prefix_before, previous_record

SCHEMA = "topic string, partition int, offset long, v long"


def brute_previous(rows):
    out = {}
    by_part = {}
    for t, p, o, v in rows:
        by_part.setdefault((t, p), []).append((o, v))
    for (t, p), recs in by_part.items():
        recs.sort()
        prev = (None, None)
        for o, v in recs:
            out[(t, p, o)] = prev
            prev = (o, v)
    return out


def brute_prefix(rows, how):
    out = {}
    by_part = {}
    for t, p, o, v in rows:
        by_part.setdefault((t, p), []).append((o, v))
    for (t, p), recs in by_part.items():
        recs.sort()
        acc_sum, acc_max = 0, None
        for o, v in recs:
            out[(t, p, o)] = acc_sum if how == "sum" else acc_max
            if v is not None:
                acc_sum += v
                acc_max = v if acc_max is None else max(acc_max, v)
    return out


records = st.lists(
    st.tuples(
        st.sampled_from(["a", "b"]),
        st.integers(0, 2),
        st.integers(0, 60),
        st.one_of(st.none(), st.integers(-5, 50)),
    ),
    max_size=40,
    unique_by=lambda r: (r[0], r[1], r[2]),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=records, block=st.integers(1, 7))
def test_previous_record_matches_scan(spark, rows, block):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {
        (r.topic, r.partition, r.offset): (r.prev_offset, r.prev_v)
        for r in previous_record(df, ["v"], block_size=block).collect()
    }
    assert got == brute_previous(rows)


@SETTINGS
@given(rows=records, block=st.integers(1, 7), how=st.sampled_from(["sum", "max"]))
def test_prefix_before_matches_scan(spark, rows, block, how):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {
        (r.topic, r.partition, r.offset): r.prior
        for r in prefix_before(df, "v", how, alias="prior", block_size=block).collect()
    }
    assert got == brute_prefix(rows, how)


def brute_chunks(rows, budget):
    """Cut each partition at the first record whose bytes before it reach k * budget."""
    out = set()
    by_part = {}
    for t, p, o, size in rows:
        by_part.setdefault((t, p), []).append((o, size))
    for (t, p), recs in by_part.items():
        recs.sort()
        chunks = {}
        before = 0
        for o, size in recs:
            c = before // budget
            lo, hi = chunks.get(c, (o, o))
            chunks[c] = (min(lo, o), max(hi, o))
            before += size
        for lo, hi in chunks.values():
            out.add((t, p, lo, hi + 1))
    return out


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a"]), st.integers(0, 1), st.integers(0, 50), st.integers(0, 9)),
        max_size=30,
        unique_by=lambda r: (r[0], r[1], r[2]),
    ),
    block=st.integers(1, 5),
    budget=st.integers(1, 20),
)
def test_chunk_plan_cuts_by_bytes_before(spark, rows, block, budget):
    data = [(t, p, o, None, b"x" * size) for t, p, o, size in rows]
    df = spark.createDataFrame(data, "topic string, partition int, offset long, key binary, value binary")
    plan = chunk_plan(df, budget, block_size=block)
    got = {(r.topic, r.partition, r.start_offset, r.stop_offset) for r in plan.collect()}
    assert got == brute_chunks(rows, budget)
