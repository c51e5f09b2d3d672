"""Every job with reference SQL returns exactly what the SQL returns, in DuckDB."""

from __future__ import annotations

import os

import pytest

from logrange.plans import activity, decoding, integrity, inventory, loads, publishing, recovery, state
from logrange.plans.oracle import oracle_queries
from tests.compare import diff, duckdb_rows, rows_of

MODULES = [activity, inventory, integrity, loads, decoding, publishing, recovery, state]
ORACLES = oracle_queries()


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, root, folder, name):
    path = os.path.join(root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    columns, expected = duckdb_rows(path, ORACLES[name])
    df = job(name)(spark, path)
    assert df.columns == columns
    actual = rows_of(df.collect())
    assert actual == expected, diff(expected, actual)
