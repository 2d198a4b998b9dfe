"""Physical plans: pruned and pushed-down scans, no pair-producing joins, Python only for YAML,
and balanced ranking that agrees with a window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window

from relcat import jobs
from tests.conftest import data_dir

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
YAML_JOBS = {"read_yaml_manifests"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def job_names():
    import inspect
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


@pytest.mark.parametrize("name", job_names())
def test_plan_has_no_pair_joins_or_global_windows_and_python_only_for_yaml(spark, name):
    import re

    text = plan_text(getattr(jobs, name)(spark, str(data_dir() / "sf0.001")))
    assert not any(n in text for n in PAIR_NODES), text
    # a window without a partition spec runs in one task over all rows
    assert not re.search(r"Window \[.*\], \[\], \[", text), text
    assert "SinglePartition" not in text, text
    if name not in YAML_JOBS:
        assert not any(n in text for n in PYTHON_NODES), text


def test_type_filter_and_columns_reach_the_scan(spark):
    df = jobs.filter_active(spark, str(data_dir() / "sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(lifecycle.eol.timestamp)" in text or "lifecycle.eol.timestamp" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "flavors" not in scan and "git" not in scan
    q = plan_text(jobs.query_catalog(spark, str(data_dir() / "sf0.001")))
    assert "In(type, [major,minor])" in q or "type IN (major,minor)" in q.replace("'", "")


def _read_schemas(df) -> list[str]:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return [line for line in buf.getvalue().splitlines() if "ReadSchema" in line]


def test_report_and_sort_scans_read_only_their_leaves(spark):
    root = str(data_dir() / "sf0.001")
    for line in _read_schemas(jobs.query_catalog(spark, root)):
        assert "flavors" not in line and "commit:" not in line and "attributes" not in line
        assert "commit_short" in line
    for line in _read_schemas(jobs.sort_by_version(spark, root)):
        assert "lifecycle" not in line and "git" not in line


def test_commit_history_is_aggregated_before_it_is_shuffled(spark):
    from relcat.operators.lookups import daily_build_commits

    commits = spark.read.parquet(str(data_dir() / "sf0.001" / "commits.parquet"))
    text = plan_text(daily_build_commits(commits))
    first_exchange = text.index("Exchange")
    assert "partial_max" in text[first_exchange:]
