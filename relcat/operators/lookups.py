"""Lookups that the catalog jobs resolve against side tables: tags, commits and flavors.

The as-of commit lookup never windows over a product's commit history. Commits are first
reduced to the best commit per (product, build day) with a partially aggregated ``max``; the
running maximum then only spans one row per product and calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relcat import config as C
from relcat.functions import dates as D
from relcat.operators.catalog import flat
from relcat.operators.filters import is_backfill_candidate
from relcat.operators.reports import VERSION_STRING_SQL, flat_version_string
from relcat.session import stable
from relcat.sources.artifacts import LIST_ARTIFACTS_SQL

#: Products whose calendars one task makes.
PRODUCTS_TOGETHER = 200
TAG_RE = r"^[0-9]+(\.[0-9]+){0,2}\z"


def extract_tag_versions(tags: DataFrame) -> DataFrame:
    """Distinct tags that are plain 'M', 'M.m' or 'M.m.p' numbers, with kind and parts."""
    t = tags.select("product", "tag_name", "commit").where(F.col("tag_name").rlike(TAG_RE)).distinct()
    parts = F.split("tag_name", r"\.")
    n = F.size(parts)
    return t.select(
        "product", "tag_name", "commit",
        F.when(n == 1, F.lit("major")).otherwise(F.lit("minor")).alias("kind"),
        F.get(parts, 0).try_cast("bigint").alias("major"),
        F.get(parts, 1).try_cast("bigint").alias("minor"),
        F.get(parts, 2).try_cast("bigint").alias("patch"),
    )


def resolve_tag_commits(published: DataFrame, tags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each distinct published tag with its commit when exactly one distinct commit matches.

    Returns (resolved, rejects); rejects lists the tags without a single commit.
    """
    pub = published.select("product", "tag_name").distinct()
    per_tag = (tags.select("product", "tag_name", "commit").distinct()
               .groupBy("product", "tag_name")
               .agg(F.count(F.lit(1)).alias("n"), F.min("commit").alias("commit")))
    j = pub.join(per_tag, ["product", "tag_name"], "left")
    found = F.coalesce(F.col("n") == 1, F.lit(False))
    out = j.select("product", "tag_name",
                   F.when(found, F.col("commit")).alias("commit"),
                   F.when(found, F.substring("commit", 1, 8)).alias("commit_short"),
                   found.alias("found"))
    rejects = j.where(~found).select(
        "product", "tag_name",
        F.when(F.col("n").isNull(), F.lit("no_commit")).otherwise(F.lit("several_commits")).alias("reason"))
    return out, rejects


def daily_build_commits(commits: DataFrame) -> DataFrame:
    """Best main-branch commit per (product, build day): greatest (committed_at, commit).

    The build day of a commit is the first day whose 06:00 UTC cut-off it makes.
    """
    main = commits.where(F.col("branch") == C.BUILD_BRANCH)
    return (main.groupBy("product", D.build_day("committed_at").alias("day"))
            .agg(F.max(F.struct("committed_at", "commit")).alias("best")))


def calendar_days(products: DataFrame, start: Column, end: Column) -> DataFrame:
    """(product, day) for every day from ``start`` to ``end`` of each row of ``products``.

    A few bytes of a product become thousands of days, so Spark, which deals out work by its size
    before that, would make them all in one task; each task here gets a bounded number of products.
    """
    spans = stable(products.select("product", start.alias("first"), end.alias("last")))
    return (spans.repartition(2 + spans.count() // PRODUCTS_TOGETHER)
            .select("product", F.explode(F.sequence("first", "last")).alias("day")))


def as_of_days(daily: DataFrame, probes: DataFrame) -> DataFrame:
    """For distinct (product, day) probes, the newest daily best on or before that day.

    The window spans at most one row per product and calendar day.
    """
    days = probes.select("product", "day").distinct()
    both = (daily.select("product", "day", "best")
            .unionByName(days.withColumn("best", F.lit(None).cast(daily.schema["best"].dataType))))
    w = Window.partitionBy("product").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = (both.groupBy("product", "day").agg(F.max("best").alias("best"))
               .withColumn("best", F.max("best").over(w)))
    return days.join(running, ["product", "day"], "left")


def commit_as_of(releases: DataFrame, commits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nightly rows with the newest main commit up to 06:00 UTC on their release date.

    Returns (rows, rejects); rejects are the rows without such a commit.
    """
    nightly = flat(releases).where(F.col("type") == "nightly")
    day = F.to_date(F.when(F.col("released_isodate").rlike(D.DATE_RE),
                           F.try_to_timestamp("released_isodate", F.lit("yyyy-M-d"))))
    probes = nightly.select("product", "seq", "name", day.alias("day"))
    found = as_of_days(daily_build_commits(commits), probes.where(F.col("day").isNotNull()))
    j = probes.join(found, ["product", "day"], "left")
    ok = F.col("best").isNotNull()
    out = j.select("product", "seq", "name", D.build_cutoff("day").alias("cutoff"),
                   F.col("best.commit").alias("commit"), ok.alias("found"))
    return out, out.where(~F.col("found"))


def declared_flavor_sets(declared: DataFrame) -> DataFrame:
    return (declared.select("product", "commit", "flavor").where(F.col("flavor").isNotNull())
            .groupBy("product", "commit")
            .agg(F.array_sort(F.collect_set("flavor")).alias("declared")))


def seen_flavor_sets(listing: DataFrame) -> DataFrame:
    return (listing.groupBy("product", "version_string", "commit_short")
            .agg(F.array_sort(F.collect_set("flavor")).alias("seen")))


def attach_flavors(releases: DataFrame, declared: DataFrame, listing: DataFrame) -> DataFrame:
    """Build rows with flavors declared at their commit, else seen in the store, else none.

    ``listing`` is the parsed artifact listing (``relcat.sources.artifacts.list_artifacts``).
    """
    builds = (flat(releases).where(F.col("type").isin(*C.BUILD_TYPES))
              .withColumn("version_string", flat_version_string()))
    j = (builds.join(declared_flavor_sets(declared), ["product", "commit"], "left")
         .join(seen_flavor_sets(listing), ["product", "version_string", "commit_short"], "left"))
    has_declared = F.coalesce(F.size("declared") > 0, F.lit(False))
    has_seen = F.coalesce(F.size("seen") > 0, F.lit(False))
    return j.select(
        *builds.columns,
        F.when(has_declared, F.col("declared")).when(has_seen, F.col("seen"))
         .otherwise(F.array().cast("array<string>")).alias("found"),
        F.when(has_declared, "declared").when(has_seen, "artifacts").otherwise("none").alias("source"),
    )


def refresh_flavors(releases: DataFrame, declared: DataFrame, listing: DataFrame,
                    version: str | None = None) -> DataFrame:
    """Backfill candidates with flavors replaced when the lookup finds any."""
    found = attach_flavors(flat(releases).where(is_backfill_candidate(version)), declared, listing)
    new = F.when(F.size("found") > 0, F.col("found")).otherwise(F.col("flavors"))
    same = F.coalesce(new == F.col("flavors"), F.col("flavors").isNull() & new.isNull())
    return found.withColumn("new_flavors", new).withColumn("changed", ~same)


# Cross-check SQL (DuckDB, tables as views) for the lookups above.
EXTRACT_TAG_VERSIONS_SQL = r"""
SELECT DISTINCT product, tag_name, "commit",
  CASE WHEN len(string_split(tag_name, '.')) = 1 THEN 'major' ELSE 'minor' END AS kind,
  TRY_CAST(string_split(tag_name, '.')[1] AS BIGINT) AS major,
  TRY_CAST(string_split(tag_name, '.')[2] AS BIGINT) AS minor,
  TRY_CAST(string_split(tag_name, '.')[3] AS BIGINT) AS patch
FROM tags WHERE regexp_full_match(tag_name, '[0-9]+(\.[0-9]+){0,2}')
"""

RESOLVE_TAG_COMMITS_SQL = """
WITH p AS (SELECT DISTINCT product, tag_name FROM published),
t AS (SELECT product, tag_name, count(DISTINCT "commit") AS n, min("commit") AS c FROM tags GROUP BY ALL)
SELECT p.product, p.tag_name, CASE WHEN n = 1 THEN c END AS "commit", CASE WHEN n = 1 THEN left(c, 8) END AS commit_short,
       COALESCE(n = 1, false) AS found
FROM p LEFT JOIN t USING (product, tag_name)
"""

COMMIT_AS_OF_SQL = """
WITH n AS (SELECT product, seq, name,
  CASE WHEN regexp_full_match(lifecycle.released.isodate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
       THEN CAST(try_strptime(lifecycle.released.isodate, '%Y-%m-%d') AS DATE) END AS d
  FROM releases WHERE type = 'nightly'),
c AS (SELECT product, committed_at, "commit" FROM commits WHERE branch = 'main'),
q AS (SELECT product, seq, name, CAST(d AS TIMESTAMP) + INTERVAL 6 HOUR AS cutoff FROM n)
SELECT *, "commit" IS NOT NULL AS found FROM (
  SELECT q.product, q.seq, q.name, q.cutoff,
    (SELECT c."commit" FROM c WHERE c.product = q.product AND c.committed_at <= CAST(q.cutoff AS TIMESTAMPTZ)
     ORDER BY c.committed_at DESC, c."commit" DESC LIMIT 1) AS "commit"
  FROM q)
"""

FLAVOR_LOOKUP_CTES_SQL = f"""d AS (SELECT product, "commit" AS c, list_sort(list(DISTINCT flavor)) AS fl FROM declared_flavors
      GROUP BY ALL),
l AS ({LIST_ARTIFACTS_SQL}),
s AS (SELECT product, version_string AS vs, commit_short AS cs, list_sort(list(DISTINCT flavor)) AS fl FROM l
      GROUP BY ALL)"""

ATTACH_FLAVORS_SQL = f"""
WITH b AS (SELECT product, seq, name, git."commit" AS c, git.commit_short AS cs, {VERSION_STRING_SQL} AS vs, flavors,
                  git."commit" IS NOT NULL AND git."commit" <> '' AS candidate
           FROM releases WHERE type IN ('minor', 'nightly', 'dev')),
{FLAVOR_LOOKUP_CTES_SQL}
SELECT b.product, b.seq, b.name, b.flavors AS stored, b.candidate,
  CASE WHEN len(d.fl) > 0 THEN d.fl WHEN len(s.fl) > 0 THEN s.fl ELSE CAST([] AS VARCHAR[]) END AS flavors,
  CASE WHEN len(d.fl) > 0 THEN 'declared' WHEN len(s.fl) > 0 THEN 'artifacts' ELSE 'none' END AS source
FROM b LEFT JOIN d ON b.product = d.product AND b.c = d.c
LEFT JOIN s ON b.product = s.product AND b.vs = s.vs AND b.cs = s.cs
"""

ATTACH_FLAVORS_OUT_SQL = f"SELECT product, seq, name, flavors, source FROM ({ATTACH_FLAVORS_SQL})"

REFRESH_FLAVORS_SQL = f"""
WITH a AS ({ATTACH_FLAVORS_SQL}),
n AS (SELECT *, CASE WHEN len(flavors) > 0 THEN flavors ELSE stored END AS new FROM a WHERE candidate)
SELECT product, seq, name, new AS flavors, NOT COALESCE(new = stored, stored IS NULL AND new IS NULL) AS changed FROM n
"""
