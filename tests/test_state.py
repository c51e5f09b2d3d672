"""The keyed state table: greatest offset wins, tombstones delete, merges are idempotent."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logrange.operators.state import StateTable, latest_per_key, merge_state

SCHEMA = "partition int, key binary, offset long, value binary"

record = st.tuples(
    st.integers(0, 1),
    st.sampled_from([b"a", b"b", b"c", b"", None]),
    st.integers(0, 30),
    st.one_of(st.none(), st.sampled_from([b"x", b"y", b""])),
)


def brute(slices):
    """Per (partition, key): the greatest-offset record over all slices, unless a tombstone."""
    best = {}
    for sl in slices:
        for p, k, o, v in sl:
            if k is None:
                continue
            if (p, k) not in best or o > best[(p, k)][0]:
                best[(p, k)] = (o, v)
    return {(p, k): (o, v) for (p, k), (o, v) in best.items() if v is not None}


def unique_offsets(rows):
    seen, out = set(), []
    for r in rows:
        if (r[0], r[2]) not in seen:
            seen.add((r[0], r[2]))
            out.append(r)
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(record, max_size=25).map(unique_offsets),
    cuts=st.lists(st.integers(0, 25), min_size=2, max_size=2),
    compact_every=st.integers(1, 3),
)
def test_state_table_matches_latest_record(spark, rows, cuts, compact_every):
    a, b = sorted(cuts)
    slices = [rows[:a], rows[a:b], rows[b:]]
    state = StateTable(spark, f"{tempfile.mkdtemp(prefix='logrange-state-')}/state", compact_every=compact_every)
    # Out of order, and the middle slice twice: neither may change the result.
    for sl in (slices[2], slices[0], slices[1], slices[1]):
        state.merge(latest_per_key(spark.createDataFrame(sl, SCHEMA)))
    got = {(r.partition, bytes(r.key)): (r.offset, bytes(r.value)) for r in state.live().collect()}
    assert got == brute(slices)


def test_uncommitted_version_is_ignored(spark, scratch):
    state = StateTable(spark, f"{scratch}/state")
    state.merge(latest_per_key(spark.createDataFrame([(0, b"k", 1, b"v1")], SCHEMA)))
    # A made-up half-finished merge: its folder is written but never committed.
    latest_per_key(spark.createDataFrame([(0, b"k", 9, None)], SCHEMA)).write.parquet(f"{scratch}/state/v=1")
    assert [(r.offset, bytes(r.value)) for r in state.live().collect()] == [(1, b"v1")]
    state.merge(latest_per_key(spark.createDataFrame([(0, b"k", 2, b"v2")], SCHEMA)))
    assert [(r.offset, bytes(r.value)) for r in state.live().collect()] == [(2, b"v2")]


def test_merge_state_keeps_greater_offset(spark):
    old = latest_per_key(spark.createDataFrame([(0, b"k", 5, b"old"), (0, b"j", 1, b"j1")], SCHEMA))
    new = latest_per_key(spark.createDataFrame([(0, b"k", 3, b"stale"), (0, b"j", 2, None)], SCHEMA))
    got = {bytes(r.key): (r.offset, r.deleted) for r in merge_state(old, new).collect()}
    assert got == {b"k": (5, False), b"j": (2, True)}
