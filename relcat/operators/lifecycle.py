"""End-of-life chaining and completion of lifecycle date pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relcat import config as C
from relcat.functions import dates as D
from relcat.functions import versions as V
from relcat.operators.catalog import FLAT_COLUMNS, PAIRS, flat


def parent_majors(releases: DataFrame) -> DataFrame:
    """One row per (product, major) of major rows: the lowest-seq row's eol pair."""
    majors = flat(releases).where((F.col("type") == "major") & F.col("major").isNotNull())
    first = F.min(F.struct("seq", "eol_isodate", "eol_ts"))
    return (majors.groupBy("product", "major").agg(first.alias("m"))
            .select("product", "major", F.col("m.eol_isodate").alias("major_eol_isodate"),
                    F.col("m.eol_ts").alias("major_eol_ts"), F.lit(True).alias("has_major")))


def minors_in_order() -> Window:
    """The minors of one major (flat rows) in chain order: a major has few of them."""
    return Window.partitionBy("product", "major").orderBy(
        *V.chain_keys("minor", "patch", "seq"), "name", F.xxhash64(*FLAT_COLUMNS))


def chain_minor_eol(releases: DataFrame) -> DataFrame:
    """Distinct minor rows with their chained end of life.

    Within (product, major), in (minor, patch, seq) order, a minor ends when its successor is
    released; the last minor takes its major's eol pair, or keeps its own when the major has
    no row. Minors without a major keep their own. Returns the flat rows with ``eol_*``
    replaced.
    """
    minors = flat(releases).where(F.col("type") == "minor").distinct()
    keyed = minors.where(F.col("major").isNotNull())
    after = minors_in_order()
    chained = keyed.withColumns({
        "next_exists": F.lead(F.lit(True), 1, False).over(after),
        "next_released_isodate": F.lead("released_isodate").over(after),
        "next_released_ts": F.lead("released_ts").over(after)})
    chained = chained.join(parent_majors(releases), ["product", "major"], "left")
    has_next = F.col("next_exists")
    has_major = F.coalesce(F.col("has_major"), F.lit(False))
    chained = chained.select(
        *[c for c in minors.columns if c not in ("eol_isodate", "eol_ts")],
        F.when(has_next, F.col("next_released_isodate")).when(has_major, F.col("major_eol_isodate"))
         .otherwise(F.col("eol_isodate")).alias("eol_isodate"),
        F.when(has_next, F.col("next_released_ts")).when(has_major, F.col("major_eol_ts"))
         .otherwise(F.col("eol_ts")).alias("eol_ts"),
    )
    return chained.unionByName(minors.where(F.col("major").isNull())).select(*minors.columns)


def inherit_major_eol(releases: DataFrame) -> DataFrame:
    """The last minor of each major with the major's eol pair (or its own for orphans)."""
    minors = flat(releases).where((F.col("type") == "minor") & F.col("major").isNotNull())
    last = F.max(F.struct(*[k.alias(f"k{i}") for i, k in enumerate(V.chain_keys("minor", "patch", "seq"))],
                          F.col("name"), F.col("seq"), F.col("eol_isodate"), F.col("eol_ts")))
    per_major = minors.groupBy("product", "major").agg(last.alias("l"))
    joined = per_major.join(parent_majors(releases), ["product", "major"], "left")
    inherited = F.coalesce(F.col("has_major"), F.lit(False))
    return joined.select(
        "product", "major", F.col("l.name").alias("name"), F.col("l.seq").alias("seq"),
        F.when(inherited, F.col("major_eol_isodate")).otherwise(F.col("l.eol_isodate")).alias("eol_isodate"),
        F.when(inherited, F.col("major_eol_ts")).otherwise(F.col("l.eol_ts")).alias("eol_ts"),
        inherited.alias("inherited"),
    )


def complete_pair(iso: Column, ts: Column) -> tuple[Column, Column]:
    """Fill the missing member of one pair from the other; a full pair is left alone."""
    iso_missing, ts_missing = D.is_blank_text(iso), D.is_blank_ts(ts)
    parsed = F.unix_seconds(D.parse_isodate(iso))
    new_ts = F.when(ts_missing & ~iso_missing & parsed.isNotNull(), parsed).otherwise(ts)
    new_iso = F.when(iso_missing & ~ts_missing, D.iso_day(ts)).otherwise(iso)
    return new_iso, new_ts


def complete_lifecycle(releases: DataFrame) -> DataFrame:
    """Every row with each lifecycle pair completed from its other member where possible."""
    df = flat(releases)
    cols = {}
    for p in PAIRS:
        cols[f"{p}_isodate"], cols[f"{p}_ts"] = complete_pair(F.col(f"{p}_isodate"), F.col(f"{p}_ts"))
    return df.withColumns(cols)


def add_months_keep_time(ts_seconds: Column, months: int) -> Column:
    """Unix seconds ``months`` calendar months later, same time of day, clamped to month end."""
    return F.unix_seconds(F.timestamp_seconds(ts_seconds) + F.make_ym_interval(F.lit(0), F.lit(months)))


def default_major_lifecycle(releases: DataFrame) -> DataFrame:
    """Majors with a release time, their missing extended and eol dates defaulted."""
    df = flat(releases).where((F.col("type") == "major") & F.col("released_ts").isNotNull())
    out = {}
    for p, months in (("extended", C.EXTENDED_MONTHS), ("eol", C.EOL_MONTHS)):
        default = add_months_keep_time(F.col("released_ts"), months)
        missing = F.col(f"{p}_ts").isNull()
        out[f"{p}_ts"] = F.when(missing, default).otherwise(F.col(f"{p}_ts"))
        out[f"{p}_isodate"] = F.when(missing, D.iso_day(default)).otherwise(F.col(f"{p}_isodate"))
    return df.withColumns(out)


# Cross-check SQL (DuckDB, tables as views) for the chaining and completion above.
MAJOR_EOL_SQL = """SELECT product, version.major AS major,
       min_by(lifecycle.eol.isodate, (seq, lifecycle.eol.isodate, lifecycle.eol."timestamp")) AS m_iso,
       min_by(lifecycle.eol."timestamp", (seq, lifecycle.eol.isodate, lifecycle.eol."timestamp")) AS m_ts
FROM releases WHERE type = 'major' AND version.major IS NOT NULL GROUP BY ALL"""

CHAIN_MINOR_EOL_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM releases WHERE type = 'minor'),
k AS (SELECT *, lead(lifecycle.released) OVER w AS nxt, lead(1) OVER w AS has_next FROM m
      WINDOW w AS (PARTITION BY product, version.major
                   ORDER BY COALESCE(version.minor, -1), COALESCE(version.patch, -1), seq, name)),
p AS ({MAJOR_EOL_SQL})
SELECT k.product, k.seq, k.name, k.version.major AS major,
  CASE WHEN k.version.major IS NULL THEN k.lifecycle.eol.isodate WHEN has_next = 1 THEN nxt.isodate
       WHEN p.major IS NOT NULL THEN p.m_iso ELSE k.lifecycle.eol.isodate END AS eol_isodate,
  CASE WHEN k.version.major IS NULL THEN k.lifecycle.eol."timestamp" WHEN has_next = 1 THEN nxt."timestamp"
       WHEN p.major IS NOT NULL THEN p.m_ts ELSE k.lifecycle.eol."timestamp" END AS eol_ts
FROM k LEFT JOIN p ON k.product = p.product AND k.version.major = p.major
"""

INHERIT_MAJOR_EOL_SQL = f"""
WITH l AS (SELECT * FROM (
  SELECT product, version.major AS major, name, seq, lifecycle.eol AS eol,
         row_number() OVER (PARTITION BY product, version.major
                            ORDER BY COALESCE(version.minor, -1) DESC, COALESCE(version.patch, -1) DESC, seq DESC,
                                     name DESC) AS rn
  FROM releases WHERE type = 'minor' AND version.major IS NOT NULL) WHERE rn = 1),
p AS ({MAJOR_EOL_SQL})
SELECT l.product, l.major, l.name, l.seq,
  CASE WHEN p.major IS NOT NULL THEN p.m_iso ELSE l.eol.isodate END AS eol_isodate,
  CASE WHEN p.major IS NOT NULL THEN p.m_ts ELSE l.eol."timestamp" END AS eol_ts,
  p.major IS NOT NULL AS inherited
FROM l LEFT JOIN p ON l.product = p.product AND l.major = p.major
"""

_PARSE_ISO = """CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({0}, '%Y-%m-%d')
  WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}Z')
  THEN try_strptime({0}, '%Y-%m-%dT%H:%M:%SZ') END"""


def _complete_sql(p: str) -> str:
    iso, ts = f"lifecycle.{p}.isodate", f'lifecycle.{p}."timestamp"'
    parsed = f"epoch({_PARSE_ISO.format(iso)})"
    iso_missing, ts_missing = f"COALESCE({iso}, '') = ''", f"COALESCE({ts}, 0) = 0"
    return (f"CASE WHEN {iso_missing} AND NOT {ts_missing} THEN strftime(make_timestamp({ts} * 1000000), '%Y-%m-%d') "
            f"ELSE {iso} END AS {p}_isodate, "
            f"CASE WHEN {ts_missing} AND NOT {iso_missing} AND {parsed} IS NOT NULL THEN CAST({parsed} AS BIGINT) "
            f"ELSE {ts} END AS {p}_ts")


COMPLETE_LIFECYCLE_SQL = (
    "SELECT product, seq, name, " + ", ".join(_complete_sql(p) for p in PAIRS) + " FROM releases")

DEFAULT_MAJOR_LIFECYCLE_SQL = """
WITH m AS (SELECT product, seq, name, lifecycle.released."timestamp" AS rts, lifecycle.extended AS x, lifecycle.eol AS e
           FROM releases WHERE type = 'major' AND lifecycle.released."timestamp" IS NOT NULL),
d AS (SELECT *, CAST(epoch(make_timestamp(rts * 1000000) + INTERVAL 6 MONTH) AS BIGINT) AS x6,
                CAST(epoch(make_timestamp(rts * 1000000) + INTERVAL 9 MONTH) AS BIGINT) AS e9 FROM m)
SELECT product, seq, name,
  CASE WHEN x."timestamp" IS NULL THEN strftime(make_timestamp(x6 * 1000000), '%Y-%m-%d') ELSE x.isodate END
    AS extended_isodate,
  COALESCE(x."timestamp", x6) AS extended_ts,
  CASE WHEN e."timestamp" IS NULL THEN strftime(make_timestamp(e9 * 1000000), '%Y-%m-%d') ELSE e.isodate END
    AS eol_isodate,
  COALESCE(e."timestamp", e9) AS eol_ts
FROM d
"""
