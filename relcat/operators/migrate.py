"""Migration repairs of stored build rows: version fields, source-repo flag and flavors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relcat import config as C
from relcat.functions import versions as V
from relcat.operators.catalog import flat
from relcat.operators.filters import is_backfill_candidate
from relcat.operators.lookups import FLAVOR_LOOKUP_CTES_SQL, attach_flavors
from relcat.operators.reports import VERSION_STRING_SQL


def with_repaired_versions(releases: DataFrame) -> DataFrame:
    """Every row with ``new_patch`` and ``new_name``: on build rows with a major the patch by the
    2017 rule and the name rebuilt from the version, on others the stored ones."""
    build = F.col("type").isin(*C.BUILD_TYPES) & F.col("major").isNotNull()
    three = F.col("major") >= C.THREE_PART_MAJOR
    patch = F.when(three, F.coalesce("patch", F.lit(0).cast("bigint")))
    df = flat(releases).withColumn("new_patch", F.when(build, patch).otherwise(F.col("patch")))
    name = V.canonical_name("type", V.version_string("type", "major", "minor", "new_patch"))
    return df.withColumn("new_name", F.when(build, name).otherwise(F.col("name")))


def _fixes() -> Column:
    """Fixes of a repaired row, 0 to 2: one for the patch and one for the name."""
    return ((~F.col("new_patch").eqNullSafe(F.col("patch"))).cast("int")
            + (~F.col("new_name").eqNullSafe(F.col("name"))).cast("int"))


def migrate_versions(releases: DataFrame) -> DataFrame:
    """Build rows with a major: patch repaired by the 2017 rule and the name rebuilt.

    ``fixes`` counts a field fix and a name fix (0 to 2). A second run changes nothing.
    """
    df = flat(releases).where(F.col("type").isin(*C.BUILD_TYPES) & F.col("major").isNotNull())
    return with_repaired_versions(df).withColumn("fixes", _fixes())


def repaired_name_clashes(releases: DataFrame) -> DataFrame:
    """Names that two or more stored rows would share after the version repair.

    Dropping a patch below major 2017 can give two rows one name; the repaired catalog must
    not be published while this returns rows. One row per (product, new name) with the count
    of distinct stored names that map to it.
    """
    names = with_repaired_versions(releases).where(F.col("new_name").isNotNull())
    return (names.groupBy("product", F.col("new_name").alias("name"))
            .agg(F.count_distinct("name").alias("stored_names"))
            .where(F.col("stored_names") > 1))


def backfill_source_repo(releases: DataFrame) -> DataFrame:
    """Backfill candidates with the source-repo flag their version implies."""
    df = flat(releases).where(is_backfill_candidate())
    flag = V.source_repo_flag("major", "minor")
    return df.withColumn("new_source_repo", flag).withColumn(
        "changed", ~F.col("source_repo").eqNullSafe(flag))


def migrate(releases: DataFrame, declared: DataFrame, listing: DataFrame, version: str | None = None,
            repair: bool = True) -> DataFrame:
    """Every row after migration, with per-row change flags.

    With ``repair``, build rows take the repaired name and patch. Backfill candidates, with a
    ``version`` only those of exactly that version as it then stands, take the derived source-repo
    flag and refreshed flavors. Other rows are unchanged.
    """
    stored = flat(releases)
    rel = with_repaired_versions(stored) if repair else stored.withColumns(
        {"new_patch": F.col("patch"), "new_name": F.col("name")})
    candidate = is_backfill_candidate(version, "new_patch")
    lookups = attach_flavors(rel.where(candidate), declared, listing).select("found", *rel.columns)
    rest = rel.where(~candidate).select(F.lit(None).cast("array<string>").alias("found"), *rel.columns)
    df = lookups.withColumn("candidate", F.lit(True)).unionByName(rest.withColumn("candidate", F.lit(False)))
    flag = F.when(F.col("candidate"), V.source_repo_flag("major", "minor")).otherwise(F.col("source_repo"))
    has_found = F.coalesce(F.size("found") > 0, F.lit(False))
    flavors = F.when(has_found, F.col("found")).otherwise(F.col("flavors"))
    changed = (_fixes() > 0) | ~flag.eqNullSafe(F.col("source_repo")) | ~flavors.eqNullSafe(F.col("flavors"))
    return df.select(
        *stored.columns, "new_name", "new_patch", flag.alias("new_source_repo"), flavors.alias("new_flavors"),
        "candidate", has_found.alias("flavors_found"), _fixes().alias("version_fixes"), changed.alias("changed"))


def migrated_catalog(migration: DataFrame) -> DataFrame:
    """The flat catalog after migration (repaired values in place of the stored ones)."""
    return migration.select(
        "product", "seq", F.col("new_name").alias("name"), "type", "major", "minor",
        F.col("new_patch").alias("patch"), "released_isodate", "released_ts", "extended_isodate",
        "extended_ts", "eol_isodate", "eol_ts", "commit", "commit_short", "github_release",
        F.col("new_flavors").alias("flavors"), F.col("new_source_repo").alias("source_repo"))


def migration_summary(migration: DataFrame) -> DataFrame:
    """Counts per catalog file (product, type), per product (type null) and overall."""
    files = migration.groupBy("product", "type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("candidate").alias("candidates"),
        F.count_if("flavors_found").alias("flavors_found"),
        F.sum("version_fixes").cast("bigint").alias("version_fixes"),
        F.count_if("changed").alias("changed_rows"),
    ).withColumn("files_changed", (F.col("changed_rows") > 0).cast("bigint"))
    return files.rollup("product", "type").agg(*[F.sum(c).alias(c) for c in files.columns[2:]])


# Cross-check SQL (DuckDB, tables as views) for the repairs above.
_NEW_PATCH_SQL = """CASE WHEN version.major >= 2017 AND version.patch IS NULL THEN 0
  WHEN version.major < 2017 AND version.patch IS NOT NULL THEN NULL ELSE version.patch END"""

MIGRATE_VERSIONS_SQL = f"""
WITH b AS (SELECT *, {_NEW_PATCH_SQL} AS np FROM releases
           WHERE type IN ('minor', 'nightly', 'dev') AND version.major IS NOT NULL),
n AS (SELECT *, type || '-' || version.major || '.' || COALESCE(version.minor, 0)
                || CASE WHEN version.major >= 2017 THEN '.' || COALESCE(np, 0) ELSE '' END AS new_name FROM b)
SELECT product, seq, name, new_name, CAST(np AS BIGINT) AS patch,
  CAST((np IS DISTINCT FROM version.patch) AS INT) + CAST((new_name IS DISTINCT FROM name) AS INT) AS fixes
FROM n
"""

BACKFILL_SOURCE_REPO_SQL = """
WITH c AS (SELECT product, seq, name, attributes.source_repo AS stored,
  COALESCE(version.major, 0) > 1592 OR (COALESCE(version.major, 0) = 1592 AND COALESCE(version.minor, 0) >= 4) AS flag
  FROM releases WHERE type IN ('minor', 'nightly', 'dev') AND git."commit" IS NOT NULL AND git."commit" <> '')
SELECT product, seq, name, flag AS source_repo, stored IS DISTINCT FROM flag AS changed FROM c
"""

_MIGRATION_ROWS_SQL = f"""
WITH r AS (SELECT *, {VERSION_STRING_SQL} AS vs,
             type IN ('minor', 'nightly', 'dev') AND git."commit" IS NOT NULL AND git."commit" <> '' AS cand,
             type IN ('minor', 'nightly', 'dev') AND version.major IS NOT NULL AS build,
             {_NEW_PATCH_SQL} AS np FROM releases),
{FLAVOR_LOOKUP_CTES_SQL},
j AS (SELECT r.*, CASE WHEN len(d.fl) > 0 THEN d.fl WHEN len(s.fl) > 0 THEN s.fl END AS found
      FROM r LEFT JOIN d ON r.product = d.product AND r.git."commit" = d.c
      LEFT JOIN s ON r.product = s.product AND r.vs = s.vs AND r.git.commit_short = s.cs),
m AS (SELECT *,
  CASE WHEN build THEN type || '-' || version.major || '.' || COALESCE(version.minor, 0)
       || CASE WHEN version.major >= 2017 THEN '.' || COALESCE(np, 0) ELSE '' END ELSE name END AS new_name,
  CASE WHEN build THEN np ELSE version.patch END AS new_patch,
  CASE WHEN cand THEN COALESCE(version.major, 0) > 1592 OR (COALESCE(version.major, 0) = 1592
       AND COALESCE(version.minor, 0) >= 4) ELSE attributes.source_repo END AS new_repo,
  CASE WHEN cand AND found IS NOT NULL THEN found ELSE flavors END AS new_flavors FROM j)
SELECT *, CASE WHEN build THEN CAST(new_patch IS DISTINCT FROM version.patch AS INT)
                               + CAST(new_name IS DISTINCT FROM name AS INT) ELSE 0 END AS fixes,
  (CASE WHEN build THEN CAST(new_patch IS DISTINCT FROM version.patch AS INT)
        + CAST(new_name IS DISTINCT FROM name AS INT) ELSE 0 END) > 0
  OR new_repo IS DISTINCT FROM attributes.source_repo OR new_flavors IS DISTINCT FROM flavors AS changed
FROM m
"""

MIGRATE_ONE_VERSION_SQL = f"""
WITH m AS (SELECT *, cand AND version.major = 2460 AND version.minor = 0 AND new_patch = 0 IS TRUE AS selected
           FROM ({_MIGRATION_ROWS_SQL}))
SELECT product, seq, type, new_name AS name, version.major AS major, version.minor AS minor, new_patch AS patch,
       CASE WHEN selected THEN new_repo ELSE attributes.source_repo END AS source_repo,
       CASE WHEN selected THEN new_flavors ELSE flavors END AS flavors, COALESCE(selected, false) AS selected
FROM m
"""

MIGRATE_CATALOG_SQL = f"""
SELECT product, seq, type, new_name AS name, version.major AS major, version.minor AS minor, new_patch AS patch,
       new_repo AS source_repo, new_flavors AS flavors
FROM ({_MIGRATION_ROWS_SQL})
"""

MIGRATION_SUMMARY_SQL = f"""
WITH m AS (SELECT *, bool_or(changed) OVER (PARTITION BY product, type) AS file_changed FROM ({_MIGRATION_ROWS_SQL}))
SELECT product, type, count(*) AS rows, count(*) FILTER (WHERE cand) AS candidates,
  count(*) FILTER (WHERE cand AND found IS NOT NULL) AS flavors_found, CAST(sum(fixes) AS BIGINT) AS version_fixes,
  count(*) FILTER (WHERE changed) AS changed_rows,
  count(DISTINCT CASE WHEN file_changed THEN (product, type) END) AS files_changed
FROM m GROUP BY ROLLUP (product, type)
"""
