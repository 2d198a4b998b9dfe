"""Every job with cross-check SQL gives the same multiset of rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from relcat import jobs
from relcat.oracle import FREE_TEXT_COLUMNS, ORACLE_SQL
from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_dir

FOLDERS = ("sf0.001", "sf0.01", "odd")


@pytest.fixture(scope="module")
def connections():
    return {f: duck(data_dir() / f) for f in FOLDERS if (data_dir() / f).exists()}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_cross_check_sql(spark, connections, name, folder):
    if folder not in connections:
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, str(data_dir() / folder))
    drop = FREE_TEXT_COLUMNS.get(name, ())
    got = rows_of_spark(df, drop)
    want = rows_of_sql(connections[folder], ORACLE_SQL[name], df.columns, drop)
    assert got == want, diff(got, want)
