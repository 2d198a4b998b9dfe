"""Dashboard series and summaries over the catalog and its commit history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relcat import config as C
from relcat.functions import dates as D
from relcat.functions import flavors as FL
from relcat.functions import versions as V
from relcat.operators.catalog import flat
from relcat.operators.ordering import LATEST_RELEASE_SQL, latest_release
from relcat.operators.lifecycle import chain_minor_eol, minors_in_order
from relcat.operators.reports import VERSION_STRING_SQL, flat_version_string


def release_counts_by_month(releases: DataFrame) -> DataFrame:
    """Releases (distinct names) and stored rows per product, type and 'YYYY-MM' of release."""
    df = flat(releases).where(F.col("released_isodate").isNotNull())
    return (df.groupBy("product", "type", F.substring("released_isodate", 1, 7).alias("month"))
            .agg(F.count_distinct("name").alias("releases"), F.count(F.lit(1)).alias("rows")))


def product_release_summary(releases: DataFrame) -> DataFrame:
    """Per product: distinct names per type, first and last release time, latest version."""
    df = flat(releases)

    def names_of(t: str):
        return F.count_distinct(F.when(F.col("type") == t, F.col("name")))

    counts = df.groupBy("product").agg(
        names_of("major").alias("majors"), names_of("minor").alias("minors"),
        names_of("nightly").alias("nightlies"), names_of("dev").alias("devs"),
        F.min("released_ts").alias("first_released"), F.max("released_ts").alias("last_released"))
    latest = latest_release(df).select("product", F.col("version_string").alias("latest_version"))
    return counts.join(latest, "product", "left")


def active_majors_by_month(releases: DataFrame, first: str = "2020-06-01", last: str = "2026-12-01") -> DataFrame:
    """Per product and month start, the number of distinct majors maintained at that instant.

    Each major contributes the months in [released, eol); products with majors get every
    month, zero included.
    """
    majors = flat(releases).where((F.col("type") == "major") & F.col("major").isNotNull())
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    rel = F.timestamp_seconds("released_ts")
    month0 = F.to_date(F.date_trunc("month", rel))
    start = F.when(F.to_timestamp(month0) < rel, F.add_months(month0, 1)).otherwise(month0)
    start = F.greatest(start, lo)
    eol = F.timestamp_seconds("eol_ts")
    end_month = F.to_date(F.date_trunc("month", eol))
    end = F.when(F.to_timestamp(end_month) < eol, end_month).otherwise(F.add_months(end_month, -1))
    end = F.least(end, hi)
    valid = (F.col("released_ts").isNotNull() & F.col("eol_ts").isNotNull() & (F.col("eol_ts") != 0)
             & (F.col("released_ts") != 0))
    spans = majors.where(valid).select("product", "major", start.alias("s"), end.alias("e")).where(F.col("s") <= F.col("e"))
    active = (spans.select("product", "major", F.explode(F.sequence("s", "e", F.expr("INTERVAL 1 MONTH"))).alias("month"))
              .groupBy("product", "month").agg(F.count_distinct("major").alias("active")))
    grid = majors.select("product").distinct().select(
        "product", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (grid.join(active, ["product", "month"], "left")
            .select("product", "month", F.coalesce("active", F.lit(0)).cast("bigint").alias("active")))


def nightly_gaps(releases: DataFrame) -> DataFrame:
    """Days without a nightly between each product's first and last nightly day.

    The day of a nightly is its day-number major. Each product's span of days is generated
    and the days that have a nightly are removed by an anti-join, so no product's history is
    gathered in one place.
    """
    days = (flat(releases).where((F.col("type") == "nightly") & F.col("major").isNotNull())
            .select("product", D.day_of_number("major").alias("day")).distinct())
    spans = days.groupBy("product").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    inside = spans.where(F.datediff("hi", "lo") > 1).select(
        "product", F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("day"))
    return inside.join(days, ["product", "day"], "left_anti")


def stale_products(releases: DataFrame, as_of: int = C.DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Products whose newest nightly is older than ``days`` at ``as_of``."""
    last = (flat(releases).where((F.col("type") == "nightly") & F.col("released_ts").isNotNull())
            .groupBy("product").agg(F.max("released_ts").alias("last_nightly_ts")))
    return (last.where(F.col("last_nightly_ts") < F.lit(as_of - days * 86400))
            .select("product", "last_nightly_ts",
                    F.floor((F.lit(as_of) - F.col("last_nightly_ts")) / 86400).cast("bigint").alias("days_since")))


def minor_pairs(releases: DataFrame, carry=("name", "released_ts", "flavors")) -> DataFrame:
    """Distinct minor rows with their predecessor within (product, major) in chain order."""
    minors = flat(releases).where((F.col("type") == "minor") & F.col("major").isNotNull()).distinct()
    before = minors_in_order()
    return minors.withColumns({"prev_exists": F.lag(F.lit(True), 1, False).over(before),
                               **{f"prev_{c}": F.lag(c).over(before) for c in carry}})


def release_cadence(releases: DataFrame) -> DataFrame:
    """Days between consecutive minors of a major in version order (may be negative)."""
    pairs = minor_pairs(releases).where("prev_exists")
    gap = (F.col("released_ts") - F.col("prev_released_ts")) / F.lit(86400.0)
    return pairs.select("product", "major", "name", F.col("prev_name"), gap.alias("gap_days"))


def orphan_minors(releases: DataFrame) -> DataFrame:
    """Minors whose major has no major row in the catalog."""
    df = flat(releases)
    majors = df.where(F.col("type") == "major").select("product", "major").distinct()
    minors = df.where((F.col("type") == "minor") & F.col("major").isNotNull()).select("product", "major", "name").distinct()
    return minors.join(majors, ["product", "major"], "left_anti")


def upcoming_eol(releases: DataFrame, as_of: int = C.DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Majors, minors and next whose end of life falls in (as_of, as_of + days]."""
    t = F.col("eol_ts")
    df = flat(releases).where(F.col("type").isin("major", "minor", "next")
                              & (t > F.lit(as_of)) & (t <= F.lit(as_of + days * 86400)))
    return (df.select("product", "name", "eol_ts").distinct()
            .withColumn("days_left", F.floor((t - F.lit(as_of)) / 86400).cast("bigint")))


def approx_distinct_flavors(releases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct flavors and platforms per product (HyperLogLog++ sketches), 0 without any."""
    f = flat(releases).select("product", F.explode_outer("flavors").alias("flavor"))
    return (f.groupBy("product").agg(
        F.approx_count_distinct("flavor", rsd).alias("flavors"),
        F.approx_count_distinct(FL.platform("flavor"), rsd).alias("platforms")))


def daily_main_commits(commits: DataFrame) -> DataFrame:
    """Distinct main-branch commits per product and UTC day, zero days included between the
    first and last day of each product."""
    main = (commits.where(F.col("branch") == C.BUILD_BRANCH)
            .select("product", "commit", F.to_date("committed_at").alias("day")).distinct())
    counts = main.groupBy("product", "day").agg(F.count(F.lit(1)).alias("n"))
    spans = counts.groupBy("product").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = spans.select("product", F.explode(F.sequence("lo", "hi")).alias("day"))
    return grid.join(counts, ["product", "day"], "left").select(
        "product", "day", F.coalesce("n", F.lit(0)).alias("n"))


def approx_commit_rate_quantiles(commits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of daily main-branch commits per product."""
    daily = daily_main_commits(commits)
    q = F.percentile_approx("n", [0.5, 0.95], accuracy)
    return (daily.groupBy("product").agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
            .select("product", "days", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p95")))


# Cross-check SQL (DuckDB, tables as views) for the series above.
RELEASE_COUNTS_BY_MONTH_SQL = """
SELECT product, type, left(lifecycle.released.isodate, 7) AS month, count(DISTINCT name) AS releases, count(*) AS rows
FROM releases WHERE lifecycle.released.isodate IS NOT NULL GROUP BY ALL
"""

PRODUCT_RELEASE_SUMMARY_SQL = f"""
WITH c AS (SELECT product,
  count(DISTINCT name) FILTER (WHERE type = 'major') AS majors,
  count(DISTINCT name) FILTER (WHERE type = 'minor') AS minors,
  count(DISTINCT name) FILTER (WHERE type = 'nightly') AS nightlies,
  count(DISTINCT name) FILTER (WHERE type = 'dev') AS devs,
  min(lifecycle.released."timestamp") AS first_released, max(lifecycle.released."timestamp") AS last_released
  FROM releases GROUP BY ALL)
SELECT c.*, l.version_string AS latest_version FROM c LEFT JOIN ({LATEST_RELEASE_SQL}) l USING (product)
"""

ACTIVE_MAJORS_BY_MONTH_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2020-06-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH)) AS DATE)
             AS month),
p AS (SELECT DISTINCT product FROM releases WHERE type = 'major' AND version.major IS NOT NULL),
g AS (SELECT product, month, CAST(epoch(CAST(month AS TIMESTAMP)) AS BIGINT) AS t FROM p, m)
SELECT g.product, g.month, (SELECT count(DISTINCT version.major) FROM releases r
  WHERE r.product = g.product AND r.type = 'major' AND r.version.major IS NOT NULL
    AND r.lifecycle.released."timestamp" IS NOT NULL AND r.lifecycle.released."timestamp" <> 0
    AND r.lifecycle.released."timestamp" <= g.t
    AND r.lifecycle.eol."timestamp" IS NOT NULL AND r.lifecycle.eol."timestamp" <> 0
    AND r.lifecycle.eol."timestamp" > g.t) AS active
FROM g
"""

NIGHTLY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT product, CAST(DATE '2020-03-31' + CAST(version.major AS INTEGER) AS DATE) AS day
           FROM releases WHERE type = 'nightly' AND version.major IS NOT NULL),
s AS (SELECT product, min(day) AS lo, max(day) AS hi FROM d GROUP BY ALL),
a AS (SELECT product, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
        AS day FROM s)
SELECT a.product, a.day FROM a JOIN s USING (product)
WHERE a.day > s.lo AND a.day < s.hi AND NOT EXISTS (SELECT 1 FROM d WHERE d.product = a.product AND d.day = a.day)
"""

STALE_PRODUCTS_SQL = """
SELECT product, max(lifecycle.released."timestamp") AS last_nightly_ts,
  CAST(floor((1767225600 - max(lifecycle.released."timestamp")) / 86400) AS BIGINT) AS days_since
FROM releases WHERE type = 'nightly' AND lifecycle.released."timestamp" IS NOT NULL GROUP BY ALL
HAVING max(lifecycle.released."timestamp") < 1767225600 - 14 * 86400
"""

MINOR_PAIRS_SQL = """
WITH m AS (SELECT DISTINCT * FROM releases WHERE type = 'minor' AND version.major IS NOT NULL)
SELECT product, version.major AS major, name, lifecycle.released."timestamp" AS ts, flavors,
  lag(name) OVER w AS prev_name, lag(lifecycle.released."timestamp") OVER w AS prev_ts, lag(flavors) OVER w AS prev_flavors,
  lag(1) OVER w AS has_prev
FROM m WINDOW w AS (PARTITION BY product, version.major
                    ORDER BY COALESCE(version.minor, -1), COALESCE(version.patch, -1), seq, name)
"""

RELEASE_CADENCE_SQL = f"""
SELECT product, major, name, prev_name, (ts - prev_ts) / 86400.0 AS gap_days FROM ({MINOR_PAIRS_SQL}) WHERE has_prev = 1
"""

ORPHAN_MINORS_SQL = """
SELECT DISTINCT product, version.major AS major, name FROM releases r
WHERE type = 'minor' AND version.major IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM releases m WHERE m.type = 'major' AND m.product = r.product AND m.version.major = r.version.major)
"""

UPCOMING_EOL_SQL = """
SELECT DISTINCT product, name, lifecycle.eol."timestamp" AS eol_ts,
  CAST(floor((lifecycle.eol."timestamp" - 1767225600) / 86400) AS BIGINT) AS days_left
FROM releases WHERE type IN ('major', 'minor', 'next') AND lifecycle.eol."timestamp" > 1767225600
  AND lifecycle.eol."timestamp" <= 1767225600 + 90 * 86400
"""


def support_windows(releases: DataFrame) -> DataFrame:
    """Validity interval of every major, minor and next: from release to end of life.

    Minors end where end-of-life chaining puts them; majors and next end at their stored end
    of life. ``days`` is the span in days (fractional, may be negative, null when an end is
    unknown).
    """
    df = flat(releases)
    minors = chain_minor_eol(df)
    others = df.where(F.col("type").isin("major", "next"))
    rows = others.unionByName(minors.select(*df.columns))
    return rows.select(
        "product", "seq", "name", "type", flat_version_string().alias("version_string"),
        F.col("released_isodate").alias("valid_from_isodate"), F.col("released_ts").alias("valid_from_ts"),
        F.col("eol_isodate").alias("valid_to_isodate"), F.col("eol_ts").alias("valid_to_ts"),
        ((F.col("eol_ts") - F.col("released_ts")) / F.lit(86400.0)).alias("days"))


def branch_activity(commits: DataFrame) -> DataFrame:
    """Distinct commits per product, branch and UTC month of commit."""
    c = commits.select("product", "branch", "commit",
                       F.date_format("committed_at", "yyyy-MM").alias("month")).distinct()
    return c.groupBy("product", "branch", "month").agg(F.count(F.lit(1)).alias("commits"))


SUPPORT_WINDOWS_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM releases WHERE type = 'minor'),
k AS (SELECT *, lead(lifecycle.released) OVER w AS nxt, lead(1) OVER w AS has_next FROM m
      WINDOW w AS (PARTITION BY product, version.major
                   ORDER BY COALESCE(version.minor, -1), COALESCE(version.patch, -1), seq, name)),
p AS (SELECT product, version.major AS major,
        min_by(lifecycle.eol.isodate, (seq, lifecycle.eol.isodate, lifecycle.eol."timestamp")) AS m_iso,
        min_by(lifecycle.eol."timestamp", (seq, lifecycle.eol.isodate, lifecycle.eol."timestamp")) AS m_ts
      FROM releases WHERE type = 'major' AND version.major IS NOT NULL GROUP BY ALL),
c AS (SELECT k.product, k.seq, k.name, k.type, k.version, k.lifecycle.released AS rel,
  CASE WHEN k.version.major IS NULL THEN k.lifecycle.eol.isodate WHEN has_next = 1 THEN nxt.isodate
       WHEN p.major IS NOT NULL THEN p.m_iso ELSE k.lifecycle.eol.isodate END AS eol_isodate,
  CASE WHEN k.version.major IS NULL THEN k.lifecycle.eol."timestamp" WHEN has_next = 1 THEN nxt."timestamp"
       WHEN p.major IS NOT NULL THEN p.m_ts ELSE k.lifecycle.eol."timestamp" END AS eol_ts
  FROM k LEFT JOIN p ON k.product = p.product AND k.version.major = p.major
  UNION ALL
  SELECT product, seq, name, type, version, lifecycle.released, lifecycle.eol.isodate, lifecycle.eol."timestamp"
  FROM releases WHERE type IN ('major', 'next'))
SELECT product, seq, name, type, {VERSION_STRING_SQL} AS version_string, rel.isodate AS valid_from_isodate,
  rel."timestamp" AS valid_from_ts, eol_isodate AS valid_to_isodate, eol_ts AS valid_to_ts,
  (eol_ts - rel."timestamp") / 86400.0 AS days
FROM c
"""

BRANCH_ACTIVITY_SQL = """
SELECT product, branch, month, count(*) AS commits FROM (
  SELECT DISTINCT product, branch, "commit", strftime(committed_at, '%Y-%m') AS month FROM commits) GROUP BY ALL
"""
