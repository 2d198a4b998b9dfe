"""Version order, latest releases and first releases.

Top-1 questions are aggregations of a struct key (partial aggregation before the shuffle, so
a product with most of the rows costs no more than any other). Full per-product positions use
``relcat.functions.positions``, which numbers the rows of each major by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relcat.functions import versions as V
from relcat.functions.positions import with_position
from relcat.operators.catalog import flat
from relcat.operators.reports import VERSION_STRING_SQL, flat_version_string


def flat_sort_keys():
    return V.sort_keys("type", "major", "minor", "patch", "seq") + [F.col("name")]


def sort_by_version(releases: DataFrame) -> DataFrame:
    """Every row with ``pos``, its rank within the product in numeric version order."""
    keys = flat_sort_keys()
    return with_position(flat(releases), ["product"], keys[:2], keys[2:])


def latest_release(releases: DataFrame) -> DataFrame:
    """Each product's highest release by version number (next first), not by date."""
    df = flat(releases)
    key = V.latest_key("type", "major", "minor", "patch", "seq")
    best = F.min(F.struct(key.alias("k"), F.col("name"), F.col("type"),
                          flat_version_string().alias("version_string"), F.col("seq")))
    return (df.groupBy("product").agg(best.alias("b"))
            .select("product", "b.name", "b.seq", "b.type", "b.version_string"))


def latest_per_major(releases: DataFrame) -> DataFrame:
    """Highest (minor, patch) per product and major among minors; lowest seq on ties."""
    df = flat(releases).where((F.col("type") == "minor") & F.col("major").isNotNull())
    best = F.max(F.struct(F.coalesce("minor", F.lit(-1)).alias("m"), F.coalesce("patch", F.lit(-1)).alias("p"),
                          (-F.col("seq")).alias("s"), F.col("minor"), F.col("patch"), F.col("name")))
    return (df.groupBy("product", "major").agg(best.alias("b"))
            .select("product", "major", "b.minor", "b.patch", "b.name"))


def first_major_release(releases: DataFrame) -> DataFrame:
    """Each product's earliest released major (ties: lower seq, then lower name)."""
    df = flat(releases).where((F.col("type") == "major") & F.col("released_ts").isNotNull())
    best = F.min(F.struct("released_ts", "seq", "name", "released_isodate"))
    return (df.groupBy("product").agg(best.alias("b"))
            .select("product", "b.name", "b.seq", "b.released_ts", "b.released_isodate"))


# Cross-check SQL (DuckDB, tables as views) for the orderings above.
SORT_KEYS_SQL = """version.major IS NULL, COALESCE(version.major, 0), COALESCE(version.minor, -1),
  CASE WHEN version.major >= 2017 THEN COALESCE(version.patch, -1) ELSE -1 END,
  CASE type WHEN 'next' THEN 0 WHEN 'major' THEN 1 WHEN 'minor' THEN 2 WHEN 'nightly' THEN 3 WHEN 'dev' THEN 4
            ELSE 5 END, seq, name"""

LATEST_KEYS_SQL = """CASE WHEN type = 'next' THEN 0 WHEN version.major IS NULL THEN 2 ELSE 1 END,
  COALESCE(version.major, 0) DESC, COALESCE(version.minor, 0) DESC,
  CASE WHEN version.major >= 2017 THEN COALESCE(version.patch, 0) ELSE 0 END DESC,
  CASE type WHEN 'next' THEN 0 WHEN 'major' THEN 1 WHEN 'minor' THEN 2 WHEN 'nightly' THEN 3 WHEN 'dev' THEN 4
            ELSE 5 END, seq, name"""

SORT_BY_VERSION_SQL = f"""
SELECT product, row_number() OVER (PARTITION BY product ORDER BY {SORT_KEYS_SQL}) - 1 AS pos, seq, name, type
FROM releases
"""

LATEST_RELEASE_SQL = f"""
SELECT product, name, seq, type, version_string FROM (
  SELECT product, name, seq, type, {VERSION_STRING_SQL} AS version_string,
         row_number() OVER (PARTITION BY product ORDER BY {LATEST_KEYS_SQL}) AS rn
  FROM releases) WHERE rn = 1
"""

LATEST_PER_MAJOR_SQL = """
SELECT product, major, minor, patch, name FROM (
  SELECT product, version.major AS major, version.minor AS minor, version.patch AS patch, name,
         row_number() OVER (PARTITION BY product, version.major
                            ORDER BY COALESCE(version.minor, -1) DESC, COALESCE(version.patch, -1) DESC, seq, name) AS rn
  FROM releases WHERE type = 'minor' AND version.major IS NOT NULL) WHERE rn = 1
"""

FIRST_MAJOR_RELEASE_SQL = """
SELECT product, name, seq, released_ts, released_isodate FROM (
  SELECT product, name, seq, lifecycle.released."timestamp" AS released_ts,
         lifecycle.released.isodate AS released_isodate,
         row_number() OVER (PARTITION BY product ORDER BY lifecycle.released."timestamp", seq, name,
                            lifecycle.released.isodate) AS rn
  FROM releases WHERE type = 'major' AND lifecycle.released."timestamp" IS NOT NULL) WHERE rn = 1
"""
