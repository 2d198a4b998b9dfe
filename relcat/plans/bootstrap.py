"""Bootstrapping a first catalog per product from the repository and hand-written manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relcat import config as C
from relcat.operators.catalog import FLAT_COLUMNS
from relcat.operators.changes import merge_releases
from relcat.operators.generate import bootstrap_from_tags, nightly_calendar, nightly_records, tag_records
from relcat.operators.lifecycle import complete_lifecycle
from relcat.plans.manage import rechain
from relcat.session import stable
from relcat.sources.yaml_manifest import read_yaml_manifests


def manifest_records(files: DataFrame) -> DataFrame:
    """Hand-written manifest items as flat catalog rows."""
    rows, _ = read_yaml_manifests(files)
    return rows.select(*FLAT_COLUMNS, "path")


def bootstrap_catalog(published: DataFrame, tags: DataFrame, files: DataFrame, commits: DataFrame,
                      end: str = C.DEFAULT_CALENDAR_END) -> DataFrame:
    """Majors and minors from published tags, overridden by hand-written manifest items (their
    dates completed first), plus a nightly per day from the first major with its as-of commit;
    all upserted by name, then chained and completed.
    """
    tagged = tag_records(bootstrap_from_tags(published, tags))
    # hand-written dates often lack timestamps; fill them before they start the calendar
    manifests = complete_lifecycle(manifest_records(files).drop("path")).withColumn(
        "path", F.lit("manifests"))
    first = stable(merge_releases(tagged, manifests).select(*FLAT_COLUMNS))
    calendar = nightly_calendar(first, commits, end)
    nightlies = nightly_records(calendar).withColumn("path", F.lit("calendar"))
    catalog = stable(merge_releases(first, nightlies).select(*FLAT_COLUMNS))
    return rechain(catalog)
