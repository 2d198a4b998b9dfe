"""Checks between the catalog's flavors and the artifact store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relcat import config as C
from relcat.functions import flavors as FL
from relcat.functions import versions as V
from relcat.operators.analytics import MINOR_PAIRS_SQL, minor_pairs
from relcat.operators.catalog import flat
from relcat.operators.filters import is_archived
from relcat.operators.lifecycle import CHAIN_MINOR_EOL_SQL, chain_minor_eol
from relcat.operators.ordering import SORT_KEYS_SQL
from relcat.operators.reports import FLAVOR_URLS_SQL, VERSION_STRING_SQL, flat_version_string, flavor_urls
from relcat.sources.artifacts import LIST_ARTIFACTS_SQL, list_artifacts


def stored_paths(listing: DataFrame) -> DataFrame:
    return listing.select("product", "path").distinct()


def with_existence(urls: DataFrame, listing: DataFrame, url_col: str, flag: str) -> DataFrame:
    """``urls`` with a ``flag`` that tells whether the store holds the object of ``url_col``."""
    paths = stored_paths(listing).withColumn(flag, F.lit(True))
    j = urls.withColumn("path", FL.object_path(F.col(url_col))).join(paths, ["product", "path"], "left")
    return j.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop("path")


def missing_artifacts(releases: DataFrame, listing: DataFrame) -> DataFrame:
    """(product, name, flavor) of listed downloadable flavors lacking a manifest or image."""
    urls = flavor_urls(releases).where(F.col("metadata").isNotNull()).select(
        "product", "name", "flavor", "metadata", "image").distinct()
    checked = with_existence(with_existence(urls, listing, "metadata", "has_manifest"), listing, "image", "has_image")
    per = checked.groupBy("product", "name", "flavor").agg(
        F.bool_and("has_manifest").alias("has_manifest"), F.bool_and("has_image").alias("has_image"))
    return per.where(~F.col("has_manifest") | ~F.col("has_image"))


def verified_download_links(releases: DataFrame, listing: DataFrame) -> DataFrame:
    """Image links of downloadable flavors, flagged by whether the object is stored."""
    urls = flavor_urls(releases).where(F.col("image").isNotNull()).select("product", "seq", "name", "flavor", "image")
    return with_existence(urls, listing, "image", "image_exists")


FOLDER = ["product", "flavor", "version_string", "commit_short"]


def build_folders(listing: DataFrame) -> DataFrame:
    """Stored build folders with the number of their objects and their bytes."""
    return list_artifacts(listing).groupBy(*FOLDER).agg(
        F.count(F.lit(1)).alias("objects"), F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"))


def listed_folders(releases: DataFrame, *columns: str) -> DataFrame:
    """The folder of every flavor that a release lists, with further ``columns`` of the release."""
    rel = flat(releases).withColumn("version_string", flat_version_string())
    return (rel.select("product", "version_string", "commit_short", F.explode("flavors").alias("flavor"), *columns)
            .where(F.col("flavor").isNotNull() & F.col("version_string").isNotNull() & F.col("commit_short").isNotNull()))


def orphan_artifacts(listing: DataFrame, releases: DataFrame) -> DataFrame:
    """Stored build folders that no release of the product lists, with object count and bytes."""
    return build_folders(listing).join(listed_folders(releases).select(*FOLDER).distinct(), FOLDER, "left_anti")


def reclaimable_storage(listing: DataFrame, releases: DataFrame, as_of: int = C.DEFAULT_AS_OF) -> DataFrame:
    """Stored build folders that only minors past their end of life list, and the bytes they hold.

    A minor ends where chaining puts it. Nightly and dev builds have no end of life, so a folder
    that one of them shares stays, and so does one that a minor without a known end lists.
    """
    rel = flat(releases)
    others = rel.where(~F.col("type").eqNullSafe("minor")).withColumn("eol_ts", F.lit(None).cast("bigint"))
    listed = listed_folders(chain_minor_eol(rel).select(*rel.columns).unionByName(others), "eol_ts")
    ended = F.coalesce(is_archived(as_of), F.lit(False))
    over = listed.groupBy(*FOLDER).agg(F.bool_and(ended).alias("over"), F.max("eol_ts").alias("last_eol_ts")).where("over")
    return build_folders(listing).join(over, FOLDER).select(*FOLDER, "last_eol_ts", "objects", "bytes")


def artifact_storage_by_platform(listing: DataFrame) -> DataFrame:
    """Objects, bytes and objects of unknown size per product, platform and extension."""
    objs = list_artifacts(listing)
    return objs.groupBy("product", "platform", "ext").agg(
        F.count(F.lit(1)).alias("objects"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(F.col("size_bytes").isNull()).alias("unsized"))


def flavor_platform_matrix(releases: DataFrame) -> DataFrame:
    """Releases and flavors per product, type, platform and architecture."""
    f = (flat(releases).select("product", "type", "name", F.explode("flavors").alias("flavor"))
         .where(F.col("flavor").isNotNull()).distinct())
    return (f.groupBy("product", "type", FL.platform("flavor").alias("platform"),
                      FL.architecture("flavor").alias("arch"))
            .agg(F.count_distinct("name").alias("releases"), F.count_distinct("flavor").alias("flavors")))


def flavor_changes_between_minors(releases: DataFrame) -> DataFrame:
    """Flavors added or removed from each minor's predecessor within its major."""
    pairs = minor_pairs(releases).where("prev_exists")

    def as_set(c):
        return F.array_distinct(F.array_compact(F.coalesce(F.col(c), F.array().cast("array<string>"))))

    cur, prev = as_set("flavors"), as_set("prev_flavors")
    added = pairs.select("product", "major", "name", F.explode(F.array_except(cur, prev)).alias("flavor"),
                         F.lit("added").alias("change"))
    removed = pairs.select("product", "major", "name", F.explode(F.array_except(prev, cur)).alias("flavor"),
                           F.lit("removed").alias("change"))
    return added.unionByName(removed)


def flavor_first_seen(releases: DataFrame) -> DataFrame:
    """First release in version order that shipped each flavor of each product."""
    df = flat(releases)
    keys = V.sort_keys("type", "major", "minor", "patch", "seq")
    key = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)], F.col("name"), F.col("type"))
    f = df.select("product", key.alias("key"), F.explode(F.array_distinct("flavors")).alias("flavor")).where(
        F.col("flavor").isNotNull())
    return (f.groupBy("product", "flavor").agg(F.min("key").alias("k"))
            .select("product", "flavor", "k.name", "k.type"))


# Cross-check SQL (DuckDB, tables as views) for the checks above.
_PATH_SQL = "substr({0}, length('https://artifacts.example.net/') + 1)"

MISSING_ARTIFACTS_SQL = f"""
WITH u AS (SELECT DISTINCT product, name, flavor, metadata, image FROM ({FLAVOR_URLS_SQL}) WHERE metadata IS NOT NULL),
a AS (SELECT DISTINCT product, path FROM artifacts),
c AS (SELECT u.product, u.name, u.flavor,
        EXISTS (SELECT 1 FROM a WHERE a.product = u.product AND a.path = {_PATH_SQL.format('u.metadata')}) AS m,
        EXISTS (SELECT 1 FROM a WHERE a.product = u.product AND a.path = {_PATH_SQL.format('u.image')}) AS i FROM u)
SELECT product, name, flavor, bool_and(m) AS has_manifest, bool_and(i) AS has_image FROM c GROUP BY ALL
HAVING NOT bool_and(m) OR NOT bool_and(i)
"""

VERIFIED_DOWNLOAD_LINKS_SQL = f"""
WITH a AS (SELECT DISTINCT product, path FROM artifacts)
SELECT u.product, u.seq, u.name, u.flavor, u.image,
  EXISTS (SELECT 1 FROM a WHERE a.product = u.product AND a.path = {_PATH_SQL.format('u.image')}) AS image_exists
FROM ({FLAVOR_URLS_SQL}) u WHERE u.image IS NOT NULL
"""

ORPHAN_ARTIFACTS_SQL = f"""
WITH o AS ({LIST_ARTIFACTS_SQL}),
l AS (SELECT DISTINCT product, vs, cs, flavor FROM (
        SELECT product, {VERSION_STRING_SQL} AS vs, git.commit_short AS cs, unnest(flavors) AS flavor FROM releases)
      WHERE flavor IS NOT NULL AND vs IS NOT NULL),
f AS (SELECT product, flavor, version_string, commit_short, count(DISTINCT path) AS objects,
             CAST(COALESCE(sum(size_bytes), 0) AS BIGINT) AS bytes FROM o GROUP BY ALL)
SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.product = f.product AND l.vs = f.version_string
                                  AND l.cs = f.commit_short AND l.flavor = f.flavor)
"""

RECLAIMABLE_STORAGE_SQL = f"""
WITH o AS (SELECT DISTINCT product, flavor, version_string, commit_short, path, size_bytes FROM ({LIST_ARTIFACTS_SQL})),
e AS (SELECT DISTINCT product, seq, name, eol_ts FROM ({CHAIN_MINOR_EOL_SQL})),
r AS (SELECT product, type, seq, name, {VERSION_STRING_SQL} AS vs, git.commit_short AS cs, unnest(flavors) AS flavor
      FROM releases),
l AS (SELECT r.*, e.eol_ts FROM r LEFT JOIN e ON r.type = 'minor' AND r.product = e.product AND r.seq = e.seq
                                                 AND r.name = e.name),
f AS (SELECT product, flavor, version_string, commit_short, count(DISTINCT path) AS objects,
             CAST(COALESCE(sum(size_bytes), 0) AS BIGINT) AS bytes FROM o GROUP BY ALL)
SELECT f.product, f.flavor, version_string, commit_short, max(eol_ts) AS last_eol_ts, objects, bytes
FROM f JOIN l ON l.product = f.product AND l.vs = f.version_string AND l.cs = f.commit_short AND l.flavor = f.flavor
GROUP BY ALL HAVING bool_and(COALESCE(eol_ts <> 0 AND eol_ts < 1767225600, false))
"""

ARTIFACT_STORAGE_BY_PLATFORM_SQL = f"""
SELECT product, platform, ext, count(*) AS objects, CAST(COALESCE(sum(size_bytes), 0) AS BIGINT) AS bytes,
  count(*) FILTER (WHERE size_bytes IS NULL) AS unsized
FROM ({LIST_ARTIFACTS_SQL}) GROUP BY ALL
"""

FLAVOR_PLATFORM_MATRIX_SQL = """
WITH f AS (SELECT DISTINCT product, type, name, flavor FROM (
  SELECT product, type, name, unnest(flavors) AS flavor FROM releases) WHERE flavor IS NOT NULL)
SELECT product, type, split_part(flavor, '-', 1) AS platform, regexp_extract(flavor, '[^-]*$') AS arch,
  count(DISTINCT name) AS releases, count(DISTINCT flavor) AS flavors
FROM f GROUP BY ALL
"""

FLAVOR_CHANGES_BETWEEN_MINORS_SQL = f"""
WITH p AS (SELECT product, major, name, list_distinct(COALESCE(flavors, CAST([] AS VARCHAR[]))) AS cur,
                  list_distinct(COALESCE(prev_flavors, CAST([] AS VARCHAR[]))) AS prev
           FROM ({MINOR_PAIRS_SQL}) WHERE has_prev = 1)
SELECT product, major, name, unnest(list_filter(cur, lambda x: NOT list_contains(prev, x))) AS flavor, 'added' AS change FROM p
UNION ALL
SELECT product, major, name, unnest(list_filter(prev, lambda x: NOT list_contains(cur, x))), 'removed' FROM p
"""

FLAVOR_FIRST_SEEN_SQL = f"""
WITH f AS (SELECT product, name, type, flavor, row_number() OVER (PARTITION BY product, flavor ORDER BY {SORT_KEYS_SQL})
             AS rn
           FROM (SELECT *, unnest(list_distinct(flavors)) AS flavor FROM releases) WHERE flavor IS NOT NULL)
SELECT product, flavor, name, type FROM f WHERE rn = 1
"""


def artifact_coverage(releases: DataFrame, listing: DataFrame) -> DataFrame:
    """Per release row with downloadable flavors: how many have a manifest, an image, both."""
    urls = (flavor_urls(releases).where(F.col("metadata").isNotNull())
            .select("product", "seq", "name", "flavor", "metadata", "image").distinct())
    checked = with_existence(with_existence(urls, listing, "metadata", "has_manifest"), listing, "image", "has_image")
    return checked.groupBy("product", "seq", "name").agg(
        F.count(F.lit(1)).alias("flavors"),
        F.count_if("has_manifest").alias("with_manifest"),
        F.count_if("has_image").alias("with_image"),
        F.count_if(F.col("has_manifest") & F.col("has_image")).alias("complete"))


ARTIFACT_COVERAGE_SQL = f"""
WITH u AS (SELECT DISTINCT product, seq, name, flavor, metadata, image FROM ({FLAVOR_URLS_SQL})
           WHERE metadata IS NOT NULL),
a AS (SELECT DISTINCT product, path FROM artifacts),
c AS (SELECT u.*, EXISTS (SELECT 1 FROM a WHERE a.product = u.product AND a.path = {_PATH_SQL.format('u.metadata')}) AS m,
        EXISTS (SELECT 1 FROM a WHERE a.product = u.product AND a.path = {_PATH_SQL.format('u.image')}) AS i FROM u)
SELECT product, seq, name, count(*) AS flavors, count(*) FILTER (WHERE m) AS with_manifest,
  count(*) FILTER (WHERE i) AS with_image, count(*) FILTER (WHERE m AND i) AS complete
FROM c GROUP BY ALL
"""
