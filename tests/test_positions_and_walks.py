"""Positions keep every row whatever the partitions, and commit walks end on any history."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from relcat.functions.names import split_name
from relcat.functions.versions import parse_version_text
from relcat.operators.ancestry import earliest_descendant_value, history_depth, history_size, looping_commits
from relcat.operators.lookups import calendar_days
from relcat.plans.manage import manage_deletes
from relcat.sources.yaml_manifest import read_yaml_manifests
from relcat.tables import load
from tests.conftest import data_dir


def test_management_keeps_every_minor_when_partitions_are_merged(spark):
    root = str(data_dir() / "sf0.1")
    one = load(spark, root, "releases")
    many = one.crossJoin(spark.range(10).withColumnRenamed("id", "copy")).withColumn(
        "product", F.concat("product", F.lit("-"), F.col("copy"))).drop("copy")
    requests = load(spark, root, "delete_requests").limit(0)
    kept = manage_deletes(many, requests).catalog.where("type = 'minor'").count()
    assert kept == 10 * one.where("type = 'minor'").distinct().count()


@pytest.fixture(scope="module")
def history(spark):
    # made up: a root with a branch, a commit whose parent is not stored, and a loop of two
    rows = [("p", "root", None), ("p", "left", "root"), ("p", "right", "root"), ("p", "tip", "left"),
            ("p", "orphan", "gone"), ("p", "x", "y"), ("p", "y", "x")]
    return spark.createDataFrame(rows, "product string, commit string, parent string")


def test_depth_of_branch_missing_parent_and_loop(history):
    depth = {r["commit"]: r["depth"] for r in history_depth(history).collect()}
    assert depth == {"root": 1, "left": 2, "right": 2, "tip": 3, "orphan": 1}
    assert {r["commit"] for r in looping_commits(history).collect()} == {"x", "y"}


def test_history_size_counts_a_loop_once(spark, history):
    size = {r["commit"]: r["size"] for r in history_size(history).collect()}
    assert size == {"root": 1, "left": 2, "right": 2, "tip": 3, "orphan": 1, "x": 2, "y": 2}
    # made up: two ways into a loop of three, and a commit that is its own parent
    rows = [("p", "a", "b"), ("p", "b", "c"), ("p", "c", "a"), ("p", "d", "a"), ("p", "e", "d"), ("p", "f", "c"), ("p", "s", "s"), ("p", "t", "s")]
    loops = spark.createDataFrame(rows, "product string, commit string, parent string")
    assert {r["commit"]: r["size"] for r in history_size(loops).collect()} == dict(a=3, b=3, c=3, d=4, e=5, f=4, s=1, t=2)


def diverged(rows):
    """Branch divergence by walking every branch's history commit by commit."""
    parents, tips = {}, {}
    for product, branch, commit, parent, at in rows:
        known = parents.setdefault((product, commit), parent)
        parents[product, commit] = max(known or "", parent or "") or None
        tips[product, branch] = max(tips.get((product, branch), (at, commit)), (at, commit))

    def way(product, commit):
        seen = {}
        while (product, commit) in parents and commit not in seen:
            seen[commit] = None
            commit = parents[product, commit]
        return seen

    mains = {product: way(product, tip) for (product, branch), (_, tip) in tips.items() if branch == "main"}
    for (product, branch), (_, tip) in tips.items():
        if branch != "main":
            own, main = way(product, tip), mains.get(product, {})
            yield (product, branch, tip, next((c for c in own if c in main), None), len(own.keys() - main.keys()), len(main.keys() - own.keys()))


@pytest.fixture(scope="module")
def scattered(spark):
    """Made-up commits in 8 blocks: most follow the one before, some any commit, so that ways
    cross blocks to and fro and run into loops within and across them."""
    draw = random.Random(5)
    parents = {i: i - 1 if draw.random() < 0.9 else draw.choice([None, -1, draw.randrange(600), draw.randrange(600)]) for i in range(600)}
    rows = [("p" if i < 400 else "q", "main" if i % 40 else f"b{i}", str(i), None if j is None else str(j), i) for i, j in parents.items()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield rows, spark.createDataFrame(rows, "product string, branch string, commit string, parent string, committed_at int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_values_travel_across_blocks(spark, scattered):
    rows, commits = scattered
    known = {(product, commit): (product, parent) for product, _, commit, parent, _ in rows}
    values = {key: i * 7919 % 101 for i, key in enumerate(known) if i % 9 == 0}
    want = {}
    for key, value in values.items():
        seen = set()
        while key in known and key not in seen:
            seen.add(key)
            want[key] = min(value, want.get(key, value))
            key = known[key]
    given = spark.createDataFrame([(*key, value) for key, value in values.items()], "product string, commit string, value int")
    got = {(r["product"], r["commit"]): r["value"] for r in earliest_descendant_value(commits, given).collect()}
    assert got == want


def test_values_travel_to_all_ancestors(spark, history):
    values = spark.createDataFrame([("p", "tip", 5), ("p", "right", 3), ("p", "x", 9)], "product string, commit string, value int")
    got = {r["commit"]: r["value"] for r in earliest_descendant_value(history, values).collect()}
    assert got == {"tip": 5, "left": 5, "right": 3, "root": 3, "x": 9, "y": 9}


def test_text_ending_in_a_line_break_is_no_version(spark):
    row = spark.range(1).select(parse_version_text(F.lit("1801.3\n"))[0].alias("n"),
                                split_name(F.lit("minor-1801.3\n"))["reason"].alias("reason")).first()
    assert row["n"] is None or row["n"] == -1
    assert row["reason"] == "not_integer"


def test_an_impossible_date_rejects_one_manifest_only(spark):
    # made up: the first manifest holds a date that does not exist
    item = "releases:\n  - name: major-41\n    type: major\n    version: {{major: 41}}\n    lifecycle: {{released: {{isodate: {}}}}}\n"
    files = spark.createDataFrame([("a.yaml", "p", item.format("2024-02-30")), ("b.yaml", "p", item.format("2024-02-28"))],
                                  "path string, product string, body string")
    rows, rejects = read_yaml_manifests(files)
    assert [r["path"] for r in rows.collect()] == ["b.yaml"]
    assert [(r["path"], r["reason"]) for r in rejects.collect()] == [("a.yaml", "unparseable")]


def test_calendars_of_many_products_are_made_by_several_tasks(spark):
    products = spark.range(1000).select(F.concat(F.lit("p"), "id").alias("product"))
    days = calendar_days(products, F.lit("2026-01-01").cast("date"), F.lit("2026-01-31").cast("date"))
    per_task = [r["count"] for r in days.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == days.distinct().count() == 31_000 and max(per_task) < 10_000
