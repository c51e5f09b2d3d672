"""Jobs whose answer is fixed by rules rather than one exact table.

Each test runs the job on the small tables and on the odd tables (nulls, repeats,
repeated keys) and checks its rules against a brute-force answer computed with
DuckDB and plain Python.
"""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from logrange.functions.bytes import utf8_text
from logrange.plans import decoding, inventory, loads, publishing

FOLDERS = ["sf0.001", "odd"]


def folder_path(root: str, folder: str) -> str:
    path = os.path.join(root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


def duck(path: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("log_records", "outbound_rows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_keys_within_five_percent(spark, root, folder):
    path = folder_path(root, folder)
    exact = dict(
        ((t, p), n)
        for t, p, n in duck(
            path,
            "SELECT topic, partition, count(DISTINCT key) FROM log_records WHERE key IS NOT NULL GROUP BY ALL",
        )
    )
    got = {(r.topic, r.partition): r.n_keys_estimate for r in inventory.approx_distinct_keys(spark, path).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def _rank_ok(sizes: list[int], value: int, q: float) -> bool:
    """Whether ``value`` is a size from the data whose 1-based rank among the sorted
    sizes is within 1% of n of the nearest rank ``ceil(q * n)``."""
    n = len(sizes)
    lo = sum(1 for s in sizes if s < value) + 1
    hi = sum(1 for s in sizes if s <= value)
    if hi < lo:
        return False
    target = math.ceil(q * n)
    return max(lo, target - 0.01 * n) <= min(hi, target + 0.01 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_value_size_quantiles_rank_bound(spark, root, folder):
    path = folder_path(root, folder)
    sizes = defaultdict(list)
    rows = duck(
        path,
        "SELECT topic, octet_length(any_value(value)) FROM log_records WHERE value IS NOT NULL "
        "GROUP BY topic, partition, \"offset\"",
    )
    for topic, size in rows:
        sizes[topic].append(size)
    got = {r.topic: r for r in inventory.approx_value_size_quantiles(spark, path).collect()}
    assert set(got) == set(sizes)
    for topic, s in sizes.items():
        r = got[topic]
        assert r.n_values == len(s)
        assert r.max_bytes == max(s)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(s, v, q), (topic, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_text_records_replaces_invalid_bytes(spark, root, folder):
    path = folder_path(root, folder)

    def text(b):
        return None if b is None else bytes(b).decode("utf-8", errors="replace")

    expected = Counter(
        (p, o, text(k), text(v))
        for p, o, k, v in duck(
            path,
            "SELECT partition, \"offset\", any_value(key), any_value(value) FROM log_records "
            "WHERE topic = 'audit.lines' GROUP BY partition, \"offset\"",
        )
    )
    got = Counter(tuple(r) for r in decoding.decode_text_records(spark, path).collect())
    assert got == expected


def test_make_valid_utf8_matches_replacement_rule(spark):
    # Made-up byte strings: truncated and overlong sequences, stray continuation bytes.
    samples = [b"a\xffb", b"\xe2\x82", b"\xc0\xaf", b"\x80\x80x", b"ok \xf0\x9f\x98\x80", b"", None]
    df = spark.createDataFrame([(s,) for s in samples], "b binary")
    got = [r[0] for r in df.select(utf8_text("b")).collect()]
    assert got == [None if s is None else s.decode("utf-8", errors="replace") for s in samples]


def _check_offsets(df: pd.DataFrame) -> None:
    for _, g in df.groupby("partition"):
        assert sorted(g["offset"]) == list(range(len(g)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_mirror_topic_keeps_keys_together_and_in_order(spark, root, folder):
    path = folder_path(root, folder)
    source = {
        (p, o): (bytes(k) if k is not None else None, bytes(v) if v is not None else None)
        for p, o, k, v in duck(
            path,
            "SELECT partition, \"offset\", any_value(key), any_value(value) FROM log_records "
            "WHERE topic = 'orders.v2' GROUP BY partition, \"offset\"",
        )
    }
    out = publishing.mirror_topic(spark, path).toPandas()
    assert len(out) == len(source)
    assert set(zip(out.src_partition, out.src_offset)) == set(source)
    assert set(out.partition) <= {0, 1, 2}
    for r in out.itertuples():
        k = bytes(r.key) if r.key is not None else None
        v = bytes(r.value) if r.value is not None else None
        assert (k, v) == source[(r.src_partition, r.src_offset)]
    _check_offsets(out)
    keyed = out[out.key.notna()].assign(k=lambda d: d.key.map(bytes))
    for _, g in keyed.groupby("k"):
        assert g.partition.nunique() == 1
        by_source = g.sort_values(["src_partition", "src_offset"])
        assert list(by_source.offset) == sorted(by_source.offset)


def _outbound(path: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.sql(f"SELECT * FROM read_parquet('{path}/outbound_rows.parquet')").df()


def _same_value(decoded: dict, row: pd.Series, fields: list[str]) -> None:
    for f in fields:
        want = row[f]
        have = decoded.get(f)
        if want is None or (not isinstance(want, (list, dict)) and not hasattr(want, "__len__") and pd.isna(want)):
            assert have is None, (f, have)
        elif f == "event_time":
            assert pd.Timestamp(have).tz_convert("UTC") == pd.Timestamp(want).tz_convert("UTC")
        elif f == "amount":
            assert Decimal(str(have)) == Decimal(str(want))
        elif f == "tags":
            assert list(have) == list(want)
        elif f == "attrs":
            assert {k: v for k, v in have.items() if v is not None} == {
                k: v for k, v in dict(want).items() if v is not None and not (isinstance(v, float) and pd.isna(v))
            }
        else:
            assert have == want, (f, have, want)


def _check_published(out: pd.DataFrame, rows: pd.DataFrame, topic: str, fields: list[str]) -> None:
    assert set(out.topic) == {topic}
    assert set(out.partition) <= set(range(12))
    assert Counter(out.row_id) == Counter(rows.row_id)
    _check_offsets(out)
    for _, g in out.groupby("partition"):
        g = g.sort_values("offset")
        assert list(g.row_id) == sorted(g.row_id)
    by_id = {r.row_id: r for _, r in rows.iterrows()}
    for r in out.itertuples():
        decoded = json.loads(bytes(r.value).decode("utf-8"))
        assert decoded["row_id"] == r.row_id
        _same_value(decoded, by_id[r.row_id], fields)


@pytest.mark.parametrize("folder", FOLDERS)
def test_publish_keyed(spark, root, folder):
    path = folder_path(root, folder)
    rows = _outbound(path)
    out = publishing.publish_keyed(spark, path).toPandas()
    fields = ["event_time", "kind", "amount", "currency", "tags", "attrs", "note"]
    _check_published(out, rows, "payments.out", fields)
    accounts = {r.row_id: r.account for r in rows.itertuples()}
    for r in out.itertuples():
        account = accounts[r.row_id]
        assert (None if r.key is None else bytes(r.key)) == (None if account is None else account.encode("utf-8"))
    keyed = out[out.key.notna()].assign(k=lambda d: d.key.map(bytes))
    assert (keyed.groupby("k").partition.nunique() == 1).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_publish_unkeyed(spark, root, folder):
    path = folder_path(root, folder)
    rows = _outbound(path)
    out = publishing.publish_unkeyed(spark, path).toPandas()
    fields = ["account", "event_time", "kind", "amount", "currency", "tags", "attrs", "note"]
    _check_published(out, rows, "payments.raw", fields)
    assert out.key.isna().all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_partition_ordered_one_task_per_partition(spark, root, folder):
    path = folder_path(root, folder)
    out = loads.scan_partition_ordered(spark, path).toPandas()
    expected = duck(path, "SELECT DISTINCT topic, partition, \"offset\" FROM log_records")
    assert len(out) == len(expected)
    assert set(zip(out.topic, out.partition, out.offset)) == set(expected)
    tasks = out.groupby(["topic", "partition"]).task_id.nunique()
    assert (tasks == 1).all()
    owner = out.groupby(["topic", "partition"]).task_id.first()
    assert owner.is_unique
    ranked = out.sort_values("offset").groupby(["topic", "partition"]).cumcount()
    assert (out.loc[ranked.index, "task_row"] == ranked).all()
