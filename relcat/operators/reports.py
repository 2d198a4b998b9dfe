"""Read-side projections: identifiers, the flat text report, nested records, flavor URLs and
the milestone rows behind a support timeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relcat import config as C
from relcat.functions import dates as D
from relcat.functions import flavors as FL
from relcat.functions import versions as V
from relcat.operators.catalog import flat

NA = "N/A"

REPORT_COLUMNS = (
    "Name", "Version", "Type", "GitCommit", "GitCommitShort", "ReleaseDate", "ReleaseTime",
    "ExtendedMaintenance", "EndOfMaintenance", "Flavors", "OCI", "AttributesSourceRepo",
)
# Flat input columns each report column reads (besides the version parts and type).
REPORT_INPUTS = {
    "Name": ("name",), "Version": (), "Type": (), "GitCommit": ("commit",), "GitCommitShort": ("commit_short",),
    "ReleaseDate": ("released_isodate",), "ReleaseTime": ("released_ts",),
    "ExtendedMaintenance": ("extended_isodate",), "EndOfMaintenance": ("eol_isodate",), "Flavors": ("flavors",),
    "OCI": (), "AttributesSourceRepo": ("source_repo",),
}
DEFAULT_REPORT_COLUMNS = (
    "Name", "Version", "Type", "GitCommitShort", "ReleaseDate", "ExtendedMaintenance",
    "EndOfMaintenance",
)


def flat_version_string() -> Column:
    return V.version_string("type", "major", "minor", "patch")


def oci(vs: Column) -> Column:
    return F.concat(F.lit(C.REGISTRY + ":"), vs)


def derive_identifiers(releases: DataFrame) -> DataFrame:
    """Version string, canonical name, image reference and release page URL of every row."""
    df = flat(releases).withColumn("version_string", flat_version_string())
    vs = F.col("version_string")
    canon = V.canonical_name("type", vs)
    return df.select(
        "product", "seq", "name", "type", "version_string",
        canon.alias("canonical_name"),
        oci(vs).alias("oci"),
        F.concat(F.lit(C.CODE_BASE_URL + "/"), F.col("product"), F.lit("/releases/tag/"), vs).alias("page_url"),
        F.when(canon.isNotNull(), F.coalesce(F.col("name") == canon, F.lit(False))).alias("name_matches"),
    )


def _na(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NA))


def _na_blank(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(NA)).otherwise(c)


def report_columns() -> dict[str, Column]:
    """The twelve report columns of a flat row, all text, 'N/A' for missing values."""
    vs = flat_version_string()
    ts = F.col("released_ts")
    return {
        "Name": _na(F.col("name")),
        "Version": _na(vs),
        "Type": _na(F.col("type")),
        "GitCommit": _na(F.col("commit")),
        "GitCommitShort": _na(F.col("commit_short")),
        "ReleaseDate": _na(F.col("released_isodate")),
        "ReleaseTime": F.when(ts.isNull() | (ts == 0), F.lit(NA))
                        .otherwise(F.date_format(F.timestamp_seconds(ts), "HH:mm:ss")),
        "ExtendedMaintenance": _na_blank(F.col("extended_isodate")),
        "EndOfMaintenance": _na_blank(F.col("eol_isodate")),
        "Flavors": F.when(F.col("flavors").isNull() | (F.size("flavors") == 0), F.lit(NA))
                    .otherwise(F.array_join("flavors", ",")),
        "OCI": _na(oci(vs)),
        "AttributesSourceRepo": F.when(F.col("source_repo").isNull(), F.lit(NA))
                                 .when(F.col("source_repo"), F.lit("True")).otherwise(F.lit("False")),
    }


def report_fields(releases: DataFrame, fields=REPORT_COLUMNS) -> DataFrame:
    """Flat text report with the caller's choice and order of the standard columns."""
    cols = report_columns()
    unknown = [f for f in fields if f not in cols]
    if unknown:
        raise ValueError(f"unknown report columns: {unknown}")
    return flat(releases).select("product", "seq", *[cols[f].alias(f) for f in fields])


def flavor_urls(releases: DataFrame) -> DataFrame:
    """One row per release and distinct flavor with its download locations."""
    df = flat(releases).withColumn("_vs", flat_version_string())
    exploded = df.select("product", "seq", "name", "_vs", "commit_short",
                         F.posexplode(FL.ordered_distinct("flavors")).alias("pos", "flavor"))
    u = FL.urls("flavor", "_vs", "commit_short")
    return exploded.select("product", "seq", "name", "flavor", F.col("pos").cast("bigint").alias("pos"),
                           u["metadata"].alias("metadata"), u["image"].alias("image"), u["oci"].alias("oci"))


def flavor_links() -> Column:
    """A map from each distinct flavor of a flat row to its download locations, empty without any."""
    entries = F.transform(FL.ordered_distinct("flavors"), lambda f: F.struct(
        f.alias("key"), FL.url_map(FL.urls(f, flat_version_string(), F.col("commit_short"))).alias("value")))
    return F.coalesce(F.map_from_entries(entries), F.create_map().cast("map<string,map<string,string>>"))


def enriched_records(releases: DataFrame) -> DataFrame:
    """Nested records: identifiers plus a map from each distinct flavor to its locations."""
    df = flat(releases).withColumn("version_string", flat_version_string())
    return df.select(
        "product", "seq", "name", "type", "version_string",
        oci(F.col("version_string")).alias("oci"),
        "released_isodate", "extended_isodate", "eol_isodate", "commit_short", "source_repo",
        flavor_links().alias("flavor_urls"),
    )


def timeline_steps() -> Column:
    """The milestones and tasks of a flat row's lifecycle: step, label, kind, start and months."""
    def present(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    def months(a: str, b: str) -> Column:
        days = F.datediff(F.to_date(D.parse_isodate(b)), F.to_date(D.parse_isodate(a)))
        return F.bround(days / F.lit(C.DAYS_PER_MONTH), 0).cast("bigint")

    def step(n: int, label: str, kind: str, start: str, length: Column) -> Column:
        return F.struct(F.lit(n).alias("step"), F.lit(label).alias("label"), F.lit(kind).alias("kind"),
                        F.col(start).alias("start"), length.cast("bigint").alias("months"))

    rel, ext, eol = "released_isodate", "extended_isodate", "eol_isodate"
    return F.array_compact(F.array(
        F.when(present(rel), step(1, "Release", "milestone", rel, F.lit(0))),
        F.when(present(rel) & present(ext), step(2, "Standard maintenance", "task", rel, months(rel, ext))),
        F.when(present(ext) & present(eol), step(3, "Extended maintenance", "milestone", ext, F.lit(0))),
        F.when(present(ext) & present(eol), step(4, "Extended maintenance", "task", ext, months(ext, eol))),
        F.when(present(eol), step(5, "End of maintenance", "milestone", eol, F.lit(0))),
    ))


def lifecycle_timeline(releases: DataFrame) -> DataFrame:
    """Milestone and task rows of majors, minors and next for a support-timeline chart."""
    df = flat(releases).where(F.col("type").isin("major", "minor", "next"))
    return df.select("product", "seq", "name", flat_version_string().alias("section"), F.inline(timeline_steps()))


# Cross-check SQL (DuckDB, tables as views) for the projections above.
VERSION_STRING_SQL = """CASE WHEN type = 'next' THEN 'next'
     WHEN version.major IS NULL THEN NULL
     WHEN type = 'major' THEN CAST(version.major AS VARCHAR)
     ELSE CAST(version.major AS VARCHAR) || '.' || CAST(COALESCE(version.minor, 0) AS VARCHAR)
          || CASE WHEN version.major >= 2017 THEN '.' || CAST(COALESCE(version.patch, 0) AS VARCHAR) ELSE '' END
END"""

DERIVE_IDENTIFIERS_SQL = f"""
WITH r AS (SELECT *, {VERSION_STRING_SQL} AS vs FROM releases),
c AS (SELECT *, CASE WHEN type = 'next' THEN 'next' ELSE type || '-' || vs END AS canon FROM r)
SELECT product, seq, name, type, vs AS version_string, canon AS canonical_name,
       'registry.example.net/os:' || vs AS oci,
       'https://code.example.net/' || product || '/releases/tag/' || vs AS page_url,
       CASE WHEN canon IS NULL THEN NULL ELSE COALESCE(name = canon, false) END AS name_matches
FROM c
"""

REPORT_FIELDS_SQL = f"""
WITH r AS (SELECT *, {VERSION_STRING_SQL} AS vs FROM releases)
SELECT product, seq,
  COALESCE(name, 'N/A') AS "Name", COALESCE(vs, 'N/A') AS "Version", COALESCE(type, 'N/A') AS "Type",
  COALESCE(git."commit", 'N/A') AS "GitCommit", COALESCE(git.commit_short, 'N/A') AS "GitCommitShort",
  COALESCE(lifecycle.released.isodate, 'N/A') AS "ReleaseDate",
  CASE WHEN COALESCE(lifecycle.released."timestamp", 0) = 0 THEN 'N/A'
       ELSE strftime(make_timestamp(lifecycle.released."timestamp" * 1000000), '%H:%M:%S') END AS "ReleaseTime",
  CASE WHEN COALESCE(lifecycle.extended.isodate, '') = '' THEN 'N/A' ELSE lifecycle.extended.isodate END
    AS "ExtendedMaintenance",
  CASE WHEN COALESCE(lifecycle.eol.isodate, '') = '' THEN 'N/A' ELSE lifecycle.eol.isodate END AS "EndOfMaintenance",
  CASE WHEN flavors IS NULL OR len(flavors) = 0 THEN 'N/A' ELSE array_to_string(flavors, ',') END AS "Flavors",
  COALESCE('registry.example.net/os:' || vs, 'N/A') AS "OCI",
  CASE WHEN attributes.source_repo IS NULL THEN 'N/A' WHEN attributes.source_repo THEN 'True' ELSE 'False' END
    AS "AttributesSourceRepo"
FROM r
"""

FLAVOR_URLS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, *, {VERSION_STRING_SQL} AS vs FROM releases),
f AS (SELECT DISTINCT rid, product, seq, name, vs, git.commit_short AS cs, flavor
      FROM (SELECT rid, product, seq, name, vs, git, unnest(flavors) AS flavor FROM r) WHERE flavor IS NOT NULL),
g AS (SELECT *, split_part(flavor, '-', 1) AS platform,
             flavor || '-' || vs || '-' || COALESCE(cs, '') AS stem FROM f)
SELECT product, seq, name, flavor,
  row_number() OVER (PARTITION BY rid ORDER BY CASE WHEN platform IN ('container', 'bare') THEN 1 ELSE 0 END,
                     flavor) - 1 AS pos,
  CASE WHEN platform NOT IN ('container', 'bare')
       THEN 'https://artifacts.example.net/objects/' || stem || '/' || stem || '.manifest' END AS metadata,
  CASE WHEN platform NOT IN ('container', 'bare')
       THEN 'https://artifacts.example.net/objects/' || stem || '/' || stem || '.' ||
            CASE WHEN platform IN ('ali', 'openstack', 'openstackbaremetal', 'lima') THEN 'qcow2'
                 WHEN platform = 'azure' THEN 'vhd' WHEN platform IN ('gcp', 'gdch') THEN 'gcpimage.tar.gz'
                 WHEN platform = 'vmware' THEN 'ova' ELSE 'raw' END END AS image,
  CASE WHEN platform = 'container' THEN 'registry.example.net/os:' || vs
       WHEN platform = 'bare' THEN 'registry.example.net/os/' ||
            CASE WHEN strpos(flavor, '-') > 0 THEN regexp_replace(flavor, '-[^-]*$', '') ELSE '' END || ':' || vs
  END AS oci
FROM g
"""

_ISO_DAY = """CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN CAST(try_strptime({0}, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}Z')
      THEN CAST(try_strptime({0}, '%Y-%m-%dT%H:%M:%SZ') AS DATE) END"""

LIFECYCLE_TIMELINE_SQL = f"""
WITH r AS (SELECT product, seq, name, {VERSION_STRING_SQL} AS section,
                  NULLIF(lifecycle.released.isodate, '') AS rel, NULLIF(lifecycle.extended.isodate, '') AS ext,
                  NULLIF(lifecycle.eol.isodate, '') AS eol
           FROM releases WHERE type IN ('major', 'minor', 'next')),
d AS (SELECT *, {_ISO_DAY.format('rel')} AS rd, {_ISO_DAY.format('ext')} AS xd, {_ISO_DAY.format('eol')} AS ed FROM r)
SELECT product, seq, name, section, 1 AS step, 'Release' AS label, 'milestone' AS kind, rel AS start, 0 AS months
FROM d WHERE rel IS NOT NULL
UNION ALL
SELECT product, seq, name, section, 2, 'Standard maintenance', 'task', rel,
       CAST(round_even(datediff('day', rd, xd) / 30.44, 0) AS BIGINT) FROM d WHERE rel IS NOT NULL AND ext IS NOT NULL
UNION ALL
SELECT product, seq, name, section, 3, 'Extended maintenance', 'milestone', ext, 0 FROM d
WHERE ext IS NOT NULL AND eol IS NOT NULL
UNION ALL
SELECT product, seq, name, section, 4, 'Extended maintenance', 'task', ext,
       CAST(round_even(datediff('day', xd, ed) / 30.44, 0) AS BIGINT) FROM d WHERE ext IS NOT NULL AND eol IS NOT NULL
UNION ALL
SELECT product, seq, name, section, 5, 'End of maintenance', 'milestone', eol, 0 FROM d WHERE eol IS NOT NULL
"""
