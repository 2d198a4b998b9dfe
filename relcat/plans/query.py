"""The catalog query job and the support questions built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relcat import config as C
from relcat.functions import versions as V
from relcat.operators.catalog import PAIRS, flat, flat_columns, nested
from relcat.operators.filters import is_active, is_archived, type_in, version_matches
from relcat.operators.lifecycle import MAJOR_EOL_SQL, chain_minor_eol
from relcat.operators.ordering import LATEST_KEYS_SQL, SORT_KEYS_SQL, sort_by_version
from relcat.operators.reports import (DEFAULT_REPORT_COLUMNS, LIFECYCLE_TIMELINE_SQL, REPORT_INPUTS, VERSION_STRING_SQL,
                                     flat_version_string, flavor_links, oci, report_columns, timeline_steps)
from relcat.sources.documents import documents, record_json


def latest_rows(df: DataFrame) -> DataFrame:
    """One row per product: its highest release as in ``latest_release``, all columns kept."""
    key = V.latest_key("type", "major", "minor", "patch", "seq")
    cols = [c for c in df.columns if c != "product"]
    best = F.min(F.struct(key.alias("_k"), F.col("name").alias("_n"), *[F.col(c) for c in cols]))
    return df.groupBy("product").agg(best.alias("_b")).select("product", *[F.col(f"_b.{c}").alias(c) for c in cols])


def selected_releases(releases: DataFrame, types: Sequence[str] = ("major", "minor"), version: str | None = None,
                      active: bool = True, archived: bool = False, latest: bool = False,
                      as_of: int = C.DEFAULT_AS_OF) -> DataFrame:
    """Flat rows of the given types, filtered by version prefix and activity at ``as_of``, with
    ``latest`` only each product's highest one.

    The type filter comes first so that it reaches the scan (partition pruning on a stored
    snapshot, row-group skipping on a single file). An empty source gives an empty result.
    """
    df = flat(releases).where(type_in(types))
    if version is not None:
        df = df.where(version_matches(version))
    if active:
        df = df.where(is_active(as_of))
    elif archived:
        df = df.where(is_archived(as_of))
    return latest_rows(df) if latest else df


def query_catalog(releases: DataFrame, fields: Sequence[str] = DEFAULT_REPORT_COLUMNS, **options) -> DataFrame:
    """The report columns of the ``selected_releases``, ranked in version order (``pos``)."""
    cols = report_columns()
    # rank only the columns the report reads, so the scan reads no others
    needed = ["product", "seq", "name", "type", "major", "minor", "patch"]
    needed += [c for f in fields for c in REPORT_INPUTS[f]]
    ranked = sort_by_version(selected_releases(releases, **options).select(*dict.fromkeys(needed)))
    return ranked.select("product", "pos", *[cols[f].alias(f) for f in fields])


def query_documents(releases: DataFrame, **options) -> DataFrame:
    """The ``selected_releases`` of each product as one JSON document, in version order.

    A record holds what is stored, with ``flavors`` as a map from each flavor to its download
    locations, and the image reference ``oci``.
    """
    stored = releases if "version" in releases.columns else nested(releases)
    rows = stored.select(*flat_columns(), record_json(flavors=False).alias("stored"))
    ranked = sort_by_version(selected_releases(rows, **options))
    links = F.struct(flavor_links().alias("flavors"), oci(flat_version_string()).alias("oci"))
    # both texts are objects with members: the links follow what is stored
    record = F.concat(F.expr("substring(stored, 1, length(stored) - 1)"), F.lit(","),
                      F.substring(F.to_json(links, {"ignoreNullFields": "false"}), 2, 1 << 30))
    return documents(ranked, record, ["product"], ["pos"])


def query_timeline(releases: DataFrame, **options) -> DataFrame:
    """Milestones and tasks of the ``selected_releases``, each with its release's rank in version order.

    A release without dates has no rows, but keeps its rank.
    """
    needed = ["product", "seq", "name", "type", "major", "minor", "patch", *[f"{p}_isodate" for p in PAIRS]]
    ranked = sort_by_version(selected_releases(releases, **options).select(*needed))
    return ranked.select("product", "pos", "name", flat_version_string().alias("section"), F.inline(timeline_steps()))


def latest_supported_minor(releases: DataFrame, as_of: int = C.DEFAULT_AS_OF) -> DataFrame:
    """Each product's highest minor still maintained at ``as_of`` after end-of-life chaining."""
    minors = chain_minor_eol(releases).where(is_active(as_of))
    best = latest_rows(minors)
    return best.select("product", "name", "seq", flat_version_string().alias("version_string"),
                       "eol_isodate", "eol_ts")


# Cross-check SQL (DuckDB, tables as views) for the default query and the supported-minor question.
QUERY_CATALOG_SQL = f"""
WITH k AS (SELECT *, {VERSION_STRING_SQL} AS vs FROM releases WHERE type IN ('major', 'minor')
           AND lifecycle.eol."timestamp" <> 0 AND lifecycle.eol."timestamp" > 1767225600)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY {SORT_KEYS_SQL}) - 1 AS pos,
  COALESCE(name, 'N/A') AS "Name", COALESCE(vs, 'N/A') AS "Version", COALESCE(type, 'N/A') AS "Type",
  COALESCE(git.commit_short, 'N/A') AS "GitCommitShort", COALESCE(lifecycle.released.isodate, 'N/A') AS "ReleaseDate",
  CASE WHEN COALESCE(lifecycle.extended.isodate, '') = '' THEN 'N/A' ELSE lifecycle.extended.isodate END
    AS "ExtendedMaintenance",
  CASE WHEN COALESCE(lifecycle.eol.isodate, '') = '' THEN 'N/A' ELSE lifecycle.eol.isodate END AS "EndOfMaintenance"
FROM k
"""

QUERY_TIMELINE_SQL = f"""
WITH k AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY {SORT_KEYS_SQL}) - 1 AS pos FROM releases
           WHERE type IN ('major', 'minor') AND lifecycle.eol."timestamp" <> 0 AND lifecycle.eol."timestamp" > 1767225600)
SELECT product, seq AS pos, name, section, step, label, kind, start, months
FROM ({LIFECYCLE_TIMELINE_SQL.replace("FROM releases", "FROM (SELECT * REPLACE (pos AS seq) FROM k)")})
"""

LATEST_SUPPORTED_MINOR_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM releases WHERE type = 'minor'),
k AS (SELECT *, lead(lifecycle.released) OVER w AS nxt, lead(1) OVER w AS has_next FROM m
      WINDOW w AS (PARTITION BY product, version.major
                   ORDER BY COALESCE(version.minor, -1), COALESCE(version.patch, -1), seq, name)),
p AS ({MAJOR_EOL_SQL}),
c AS (SELECT k.*,
  CASE WHEN k.version.major IS NULL THEN k.lifecycle.eol.isodate WHEN has_next = 1 THEN nxt.isodate
       WHEN p.major IS NOT NULL THEN p.m_iso ELSE k.lifecycle.eol.isodate END AS eol_isodate,
  CASE WHEN k.version.major IS NULL THEN k.lifecycle.eol."timestamp" WHEN has_next = 1 THEN nxt."timestamp"
       WHEN p.major IS NOT NULL THEN p.m_ts ELSE k.lifecycle.eol."timestamp" END AS eol_ts
  FROM k LEFT JOIN p ON k.product = p.product AND k.version.major = p.major),
a AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY {LATEST_KEYS_SQL}) AS rn FROM c
      WHERE eol_ts IS NOT NULL AND eol_ts <> 0 AND eol_ts > 1767225600)
SELECT product, name, seq, {VERSION_STRING_SQL} AS version_string, eol_isodate, eol_ts FROM a WHERE rn = 1
"""
