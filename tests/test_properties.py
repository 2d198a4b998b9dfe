"""Properties: repeatable steps change nothing the second time, and results do not depend on
partitioning or on other products being present."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relcat.operators import changes, lifecycle, ordering
from relcat.operators.catalog import FLAT_COLUMNS, flat
from relcat.plans import query
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.read.parquet(str(data_dir() / "sf0.01" / "releases.parquet"))


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_completion_is_idempotent(catalog):
    once = lifecycle.complete_lifecycle(catalog)
    assert rows(lifecycle.complete_lifecycle(once)) == rows(once)


def test_chaining_is_idempotent(catalog):
    base = flat(catalog).distinct()
    chained = lifecycle.chain_minor_eol(base).drop("pos")
    again_input = base.where("type <> 'minor'").unionByName(chained.select(*base.columns))
    again = lifecycle.chain_minor_eol(again_input).drop("pos")
    assert rows(again) == rows(chained)


def test_upsert_with_itself_changes_nothing(catalog):
    base = flat(catalog).where(F.col("name").isNotNull())
    files = base.withColumn("path", F.lit("same.json"))
    merged = changes.upsert_releases(base, files)
    assert merged.count() == base.select("product", "name").distinct().count()
    assert changes.diff_keys(base, files).where("change <> 'unchanged'").count() == 0


def test_results_ignore_partitioning_and_other_products(catalog):
    other = catalog.withColumn("product", F.concat(F.lit("copy-"), F.col("product")))
    mixed = catalog.unionByName(other).repartition(13, "seq")
    for fn in (ordering.sort_by_version, ordering.latest_release, query.latest_supported_minor,
               lambda df: lifecycle.chain_minor_eol(df).drop("pos")):
        alone = fn(catalog)
        together = fn(mixed).where(~F.col("product").startswith("copy-"))
        assert rows(together) == rows(alone)


def test_flat_form_keeps_every_leaf(spark, catalog):
    from relcat.operators.catalog import FLAT_SCHEMA

    assert list(flat(catalog).columns) == list(FLAT_COLUMNS)
    assert flat(catalog).schema.simpleString() == spark.createDataFrame([], FLAT_SCHEMA).schema.simpleString()


def test_active_and_archived_never_overlap(catalog):
    from relcat.operators import filters

    active = filters.filter_active(catalog).select("product", "seq", "name")
    archived = filters.filter_archived(catalog).select("product", "seq", "name")
    assert active.intersect(archived).count() == 0


def test_upserting_the_same_records_twice_changes_nothing(catalog):
    base = flat(catalog).where(F.col("name").isNotNull())
    files = base.limit(50).withColumn("path", F.lit("f.json"))
    once = changes.upsert_releases(base, files).select(*FLAT_COLUMNS, "pos")
    again = changes.upsert_releases(once.drop("pos"), files).select(*FLAT_COLUMNS, "pos")
    assert rows(again) == rows(once)
