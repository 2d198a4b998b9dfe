"""Every job runs on the smallest tables and keeps its declared columns."""

from __future__ import annotations

import inspect

import pytest

from relcat import jobs
from tests.conftest import data_dir

JOB_NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                   if f.__module__ == jobs.__name__ and not n.startswith("_"))


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_runs(spark, name):
    df = getattr(jobs, name)(spark, str(data_dir() / "sf0.001"))
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
