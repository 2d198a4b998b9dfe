"""Data-quality checks: record validation, request checks, duplicates and lifecycle anomalies.

Checks never stop at the first bad row: every violation becomes a row, so one run reports
everything that blocks publishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relcat import config as C
from relcat.functions import dates as D
from relcat.functions import names as N
from relcat.functions import versions as V
from relcat.operators.catalog import PAIRS, flat

COMMIT_RE = r"^[0-9a-f]{40}\z"
SHORT_RE = r"^[0-9a-f]{7,8}\z"


def _pair_missing(p: str) -> Column:
    return F.col(f"{p}_isodate").isNull() & F.col(f"{p}_ts").isNull()


def _violation(cond: Column, field: str, rule: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule")))


def record_rules() -> list[Column]:
    """Per-row schema rules as (field, rule) structs, null when the rule holds."""
    t = F.col("type")
    known = F.coalesce(t.isin(*C.RELEASE_TYPES), F.lit(False))
    build = t.isin(*C.BUILD_TYPES)
    rules = [
        _violation(known & F.col("name").isNull(), "name", "required"),
        _violation(~known, "type", "not one of " + ", ".join(C.RELEASE_TYPES)),
        _violation(known & _pair_missing("released"), "lifecycle.released", "required"),
        _violation((t == "major") & F.col("major").isNull(), "version.major", "required"),
        _violation(t.isin("major", "next") & _pair_missing("extended"), "lifecycle.extended", "required"),
        _violation(t.isin("major", "next", "minor") & _pair_missing("eol"), "lifecycle.eol", "required"),
        _violation(build & F.col("minor").isNull(), "version.minor", "required"),
        _violation(build & (F.col("major") >= C.THREE_PART_MAJOR) & F.col("patch").isNull(),
                   "version.patch", "required from major 2017"),
        _violation(build & F.col("commit").isNull(), "git.commit", "required"),
        _violation(build & F.col("commit").isNotNull() & ~F.col("commit").rlike(COMMIT_RE),
                   "git.commit", "40 lowercase hex digits"),
        _violation(build & F.col("commit_short").isNull(), "git.commit_short", "required"),
        _violation(build & F.col("commit_short").isNotNull() & ~F.col("commit_short").rlike(SHORT_RE),
                   "git.commit_short", "7 or 8 lowercase hex digits"),
        _violation((t == "minor") & F.col("github_release").isNull(), "github.release", "required"),
    ]
    return rules


def violated_fields() -> Column:
    """The distinct fields of a flat row that break a record rule, by code point; empty if none."""
    return F.array_sort(F.array_distinct(F.transform(F.array_compact(F.array(*record_rules())), lambda v: v["field"])))


def validate_catalog(releases: DataFrame) -> DataFrame:
    """One row per (stored row, violated field): product, seq, name, field, rule.

    Rows whose (product, name) is stored more than once also get field 'name'.
    """
    df = flat(releases)
    dup = (df.where(F.col("name").isNotNull()).groupBy("product", "name")
           .agg((F.count(F.lit(1)) > 1).alias("_dup")))
    df = df.join(dup, ["product", "name"], "left")
    rules = record_rules() + [_violation(F.col("_dup"), "name", "duplicate name")]
    found = df.select("product", "seq", "name", F.array_compact(F.array(*rules)).alias("v"))
    # one row per violated field: rules on the same field are merged
    per_field = found.select(
        "product", "seq", "name",
        F.transform(F.array_distinct(F.transform("v", lambda s: s["field"])),
                    lambda f: F.struct(f.alias("field"), F.array_join(
                        F.transform(F.filter("v", lambda s: s["field"] == f), lambda s: s["rule"]), "; ").alias("rule"))
                    ).alias("v"))
    return per_field.select("product", "seq", "name", F.inline("v"))


def date_ok(c: Column) -> Column:
    return c.isNull() | D.parse_request_time(c).isNotNull()


def check_create_requests(requests: DataFrame) -> DataFrame:
    """One row per create request: valid, or the first failing check as reason."""
    t, v = F.col("type"), F.col("version")
    n, major, _, _ = V.parse_version_text(v)
    build_ok = (F.when(major < C.THREE_PART_MAJOR, n == 2).otherwise(n == 3))
    version_ok = (F.when(v.isNull() | (t == "next"), F.lit(True))
                  .when(t == "major", F.coalesce(n == 1, F.lit(False)))
                  .otherwise(F.coalesce(build_ok, F.lit(False))))
    reason = (F.when(~t.isin(*C.RELEASE_TYPES) | t.isNull(), "unknown_type")
              .when(~version_ok, "bad_version")
              .when(~(date_ok(F.col("released")) & date_ok(F.col("extended")) & date_ok(F.col("eol"))), "bad_date")
              .when(F.col("commit").isNotNull() & (F.length("commit") != 40), "bad_commit"))
    return requests.select("request_seq", "product", reason.isNull().alias("valid"), reason.alias("reason"))


def check_patch_requests(requests: DataFrame, releases: DataFrame) -> DataFrame:
    """One row per patch request: valid, or the first failing check as reason."""
    names = flat(releases).select("product", "name").distinct().withColumn("_known", F.lit(True))
    req = (requests.withColumn("_n", N.split_name("name"))
           .join(names, ["product", "name"], "left"))
    t = F.col("_n.type")
    fields = ["commit", "released", "extended", "eol"]
    allowed = (F.when(F.col("extended").isNotNull() & ~t.isin("next", "major"), False)
               .when(F.col("eol").isNotNull() & ~t.isin("next", "major", "minor"), False)
               .when(F.col("commit").isNotNull() & ~t.isin(*C.BUILD_TYPES), False)
               .otherwise(True))
    dates_ok = date_ok(F.col("released")) & date_ok(F.col("extended")) & date_ok(F.col("eol"))
    no_fields = F.lit(True)
    for f in fields:
        no_fields = no_fields & F.col(f).isNull()
    reason = (F.when(F.col("_n.reason").isNotNull(), "malformed_name")
              .when(F.col("_known").isNull(), "unknown_name")
              .when(no_fields, "no_fields")
              .when(~allowed, "field_not_allowed")
              .when(~dates_ok, "bad_date")
              .when(F.col("commit").isNotNull() & (F.length("commit") != 40), "bad_commit"))
    return req.select("request_seq", "product", reason.isNull().alias("valid"), reason.alias("reason"))


def duplicate_release_keys(releases: DataFrame) -> DataFrame:
    """(product, name) stored more than once: row count and number of distinct full rows."""
    df = flat(releases)
    content = F.struct(*[F.col(c) for c in df.columns if c not in ("product", "name", "seq")])
    return (df.groupBy("product", "name")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(content).alias("variants"))
            .where(F.col("rows") > 1))


def lifecycle_anomalies(releases: DataFrame) -> DataFrame:
    """Oddities the schema allows: pairs whose members disagree, dates out of order, zero
    timestamps. Informational only."""
    df = flat(releases)

    def day(p: str) -> Column:
        return F.to_date(D.parse_isodate(F.col(f"{p}_isodate")))

    findings = []
    for p in PAIRS:
        iso, ts = F.col(f"{p}_isodate"), F.col(f"{p}_ts")
        real = ts.isNotNull() & (ts != 0)
        differs = F.coalesce(day(p) != F.to_date(F.timestamp_seconds(ts)), iso != D.iso_day(ts))
        findings.append(F.when(F.coalesce(iso.isNotNull() & real & differs, F.lit(False)),
                               F.struct(F.lit("pair_mismatch").alias("finding"), F.lit(p).alias("pair"))))
    for p in ("extended", "eol"):
        findings.append(F.when(F.coalesce(day(p) < day("released"), F.lit(False)),
                               F.struct(F.lit(f"{p}_before_released").alias("finding"),
                                         F.lit(None).cast("string").alias("pair"))))
    for p in PAIRS:
        findings.append(F.when(F.coalesce(F.col(f"{p}_ts") == 0, F.lit(False)),
                               F.struct(F.lit("zero_timestamp").alias("finding"), F.lit(p).alias("pair"))))
    return df.select("product", "seq", "name", F.inline(F.array_compact(F.array(*findings))))


def catalog_health_summary(releases: DataFrame) -> DataFrame:
    """Per product, rows per validation field and per lifecycle finding."""
    v = validate_catalog(releases).select("product", F.concat(F.lit("violation:"), "field").alias("check"))
    a = lifecycle_anomalies(releases).select("product", F.concat(F.lit("anomaly:"), "finding").alias("check"))
    return v.unionByName(a).groupBy("product", "check").agg(F.count(F.lit(1)).alias("rows"))


# Cross-check SQL (DuckDB, tables as views) for the checks above.
SPLIT_NAME_SQL = r"""CASE
  WHEN {0} = 'next' THEN NULL
  WHEN {0} IS NULL OR strpos({0}, '-') = 0 THEN 'no_dash'
  WHEN split_part({0}, '-', 1) NOT IN ('major', 'minor', 'nightly', 'dev') THEN 'unknown_type'
  WHEN len(string_split(substr({0}, strpos({0}, '-') + 1), '.')) > 3 THEN 'too_many_parts'
  WHEN NOT list_bool_and(list_transform(string_split(substr({0}, strpos({0}, '-') + 1), '.'),
                                        lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
  THEN 'not_integer' END"""

SPLIT_RELEASE_NAMES_SQL = f"""
WITH r AS (SELECT 'patch' AS source, request_seq, name FROM patch_requests
           UNION ALL SELECT 'delete', request_seq, name FROM delete_requests),
p AS (SELECT *, {SPLIT_NAME_SQL.format('name')} AS reason,
             string_split(substr(name, strpos(name, '-') + 1), '.') AS parts FROM r)
SELECT source, request_seq, name,
  CASE WHEN name = 'next' THEN 'next' WHEN reason IS NULL THEN split_part(name, '-', 1) END AS type,
  CASE WHEN reason IS NULL AND name <> 'next' THEN CAST(parts[1] AS BIGINT) END AS major,
  CASE WHEN reason IS NULL AND name <> 'next' THEN TRY_CAST(parts[2] AS BIGINT) END AS minor,
  CASE WHEN reason IS NULL AND name <> 'next' THEN TRY_CAST(parts[3] AS BIGINT) END AS patch,
  reason
FROM p
"""

_DATE_OK_SQL = r"""({0} IS NULL OR
  (regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND try_strptime({0}, '%Y-%m-%d') IS NOT NULL) OR
  (regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
   AND try_strptime({0}, '%Y-%m-%dT%H:%M:%S') IS NOT NULL))"""

CHECK_CREATE_REQUESTS_SQL = rf"""
WITH r AS (SELECT *, regexp_full_match(version, '[0-9]+(\.[0-9]+){{0,2}}') AS vok,
                  len(string_split(version, '.')) AS n, TRY_CAST(split_part(version, '.', 1) AS BIGINT) AS m
           FROM create_requests),
c AS (SELECT request_seq, product, CASE
  WHEN type IS NULL OR type NOT IN ('next', 'major', 'minor', 'nightly', 'dev') THEN 'unknown_type'
  WHEN version IS NOT NULL AND type <> 'next' AND NOT COALESCE(CASE
       WHEN type = 'major' THEN vok AND n = 1
       ELSE vok AND m IS NOT NULL AND ((m < 2017 AND n = 2) OR (m >= 2017 AND n = 3)) END, false) THEN 'bad_version'
  WHEN NOT ({_DATE_OK_SQL.format('released')} AND {_DATE_OK_SQL.format('extended')} AND {_DATE_OK_SQL.format('eol')})
  THEN 'bad_date'
  WHEN "commit" IS NOT NULL AND length("commit") <> 40 THEN 'bad_commit' END AS reason FROM r)
SELECT request_seq, product, reason IS NULL AS valid, reason FROM c
"""

CHECK_PATCH_REQUESTS_SQL = f"""
WITH n AS (SELECT DISTINCT product, name FROM releases),
r AS (SELECT p.*, {SPLIT_NAME_SQL.format('p.name')} AS parse,
             CASE WHEN p.name = 'next' THEN 'next' ELSE split_part(p.name, '-', 1) END AS t,
             n.name IS NOT NULL AS known
      FROM patch_requests p LEFT JOIN n ON p.product = n.product AND p.name = n.name),
c AS (SELECT request_seq, product, CASE
  WHEN parse IS NOT NULL THEN 'malformed_name'
  WHEN NOT known THEN 'unknown_name'
  WHEN "commit" IS NULL AND released IS NULL AND extended IS NULL AND eol IS NULL THEN 'no_fields'
  WHEN (extended IS NOT NULL AND t NOT IN ('next', 'major')) OR (eol IS NOT NULL AND t NOT IN ('next', 'major', 'minor'))
       OR ("commit" IS NOT NULL AND t NOT IN ('minor', 'nightly', 'dev')) THEN 'field_not_allowed'
  WHEN NOT ({_DATE_OK_SQL.format('released')} AND {_DATE_OK_SQL.format('extended')} AND {_DATE_OK_SQL.format('eol')})
  THEN 'bad_date'
  WHEN "commit" IS NOT NULL AND length("commit") <> 40 THEN 'bad_commit' END AS reason FROM r)
SELECT request_seq, product, reason IS NULL AS valid, reason FROM c
"""


def _rule_sql(cond: str, field: str) -> str:
    return f"CASE WHEN COALESCE({cond}, false) THEN '{field}' END"


_KNOWN = "type IN ('next', 'major', 'minor', 'nightly', 'dev')"
_BUILD = "type IN ('minor', 'nightly', 'dev')"


def _pair_missing_sql(p: str) -> str:
    return f'(lifecycle.{p}.isodate IS NULL AND lifecycle.{p}."timestamp" IS NULL)'


VALIDATE_CATALOG_SQL = f"""
WITH r AS (SELECT *, count(*) OVER (PARTITION BY product, name) AS cnt FROM releases),
v AS (SELECT product, seq, name, list_distinct(list_filter([
  {_rule_sql(f"{_KNOWN} AND name IS NULL", "name")},
  {_rule_sql(f"NOT COALESCE({_KNOWN}, false)", "type")},
  {_rule_sql(f"{_KNOWN} AND {_pair_missing_sql('released')}", "lifecycle.released")},
  {_rule_sql("type = 'major' AND version.major IS NULL", "version.major")},
  {_rule_sql(f"type IN ('major', 'next') AND {_pair_missing_sql('extended')}", "lifecycle.extended")},
  {_rule_sql(f"type IN ('major', 'next', 'minor') AND {_pair_missing_sql('eol')}", "lifecycle.eol")},
  {_rule_sql(f"{_BUILD} AND version.minor IS NULL", "version.minor")},
  {_rule_sql(f"{_BUILD} AND version.major >= 2017 AND version.patch IS NULL", "version.patch")},
  {_rule_sql(f"{_BUILD} AND NOT COALESCE(regexp_full_match(git.\"commit\", '[0-9a-f]{{40}}'), false)", "git.commit")},
  {_rule_sql(f"{_BUILD} AND NOT COALESCE(regexp_full_match(git.commit_short, '[0-9a-f]{{7,8}}'), false)",
             "git.commit_short")},
  {_rule_sql("type = 'minor' AND github.release IS NULL", "github.release")},
  {_rule_sql("name IS NOT NULL AND cnt > 1", "name")}
  ], lambda x: x IS NOT NULL)) AS fields FROM r)
SELECT product, seq, name, unnest(fields) AS field FROM v
"""

DUPLICATE_RELEASE_KEYS_SQL = """
SELECT product, name, count(*) AS rows,
  count(DISTINCT (type, version, lifecycle, git, github, flavors, attributes)) AS variants
FROM releases GROUP BY ALL HAVING count(*) > 1
"""

_DAY_SQL = r"""CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN CAST(try_strptime({0}, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}Z')
  THEN CAST(try_strptime({0}, '%Y-%m-%dT%H:%M:%SZ') AS DATE) END"""


def _mismatch_sql(p: str) -> str:
    iso, ts = f"lifecycle.{p}.isodate", f'lifecycle.{p}."timestamp"'
    utc = f"make_timestamp({ts} * 1000000)"
    return (f"SELECT product, seq, name, 'pair_mismatch' AS finding, '{p}' AS pair FROM releases "
            f"WHERE {iso} IS NOT NULL AND {ts} IS NOT NULL AND {ts} <> 0 AND "
            f"COALESCE({_DAY_SQL.format(iso)} <> CAST({utc} AS DATE), {iso} <> strftime({utc}, '%Y-%m-%d'))")


LIFECYCLE_ANOMALIES_SQL = " UNION ALL ".join(
    [_mismatch_sql(p) for p in PAIRS]
    + [f"SELECT product, seq, name, '{p}_before_released', NULL FROM releases WHERE "
       f"{_DAY_SQL.format(f'lifecycle.{p}.isodate')} < {_DAY_SQL.format('lifecycle.released.isodate')}"
       for p in ("extended", "eol")]
    + [f"SELECT product, seq, name, 'zero_timestamp', '{p}' FROM releases WHERE lifecycle.{p}.\"timestamp\" = 0"
       for p in PAIRS])

CATALOG_HEALTH_SUMMARY_SQL = f"""
SELECT product, "check", count(*) AS rows FROM (
  SELECT product, 'violation:' || field AS "check" FROM ({VALIDATE_CATALOG_SQL})
  UNION ALL SELECT product, 'anomaly:' || finding FROM ({LIFECYCLE_ANOMALIES_SQL})) GROUP BY ALL
"""
