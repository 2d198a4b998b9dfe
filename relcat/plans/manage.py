"""The catalog management job: one batch of changes, then chaining, completion, validation,
diff and a gated publish."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relcat import config as C
from relcat.session import stable
from relcat.operators.catalog import FLAT_COLUMNS, flat, nested
from relcat.operators.changes import (REQUEST_TIME_SQL, TYPE_RANK_SQL, delete_releases, diff_changes, in_place, last_rows,
                                     merge_releases, patch_releases, upsert_releases)
from relcat.operators.generate import bootstrap_from_tags, create_releases, planned_releases, tag_records
from relcat.operators.lifecycle import chain_minor_eol, complete_lifecycle, default_major_lifecycle
from relcat.operators.lookups import attach_flavors
from relcat.operators.migrate import with_repaired_versions
from relcat.operators.quality import (CHECK_PATCH_REQUESTS_SQL, SPLIT_NAME_SQL, VALIDATE_CATALOG_SQL,
                                     check_create_requests, check_patch_requests, validate_catalog, violated_fields)
from relcat.operators.reports import flat_version_string
from relcat.sources.snapshots import new_snapshot_folder, write_reports, write_snapshot
from relcat.sources.yaml_manifest import manifest_rejects, manifest_rows, parse_manifests


@dataclass
class ManageResult:
    """What a run made and found. ``reports`` is the folder that its diff, rejects and violations
    belong to (see ``relcat.sources.snapshots.report_folder``), ``published`` the same folder if the
    catalog was valid and a snapshot was written there."""

    catalog: DataFrame
    rejects: DataFrame
    violations: DataFrame
    diff: DataFrame
    published: str | None = None
    reports: str | None = None


def rechain(df: DataFrame) -> DataFrame:
    """Minor rows take their chained end of life; every row gets its pairs completed."""
    chained = chain_minor_eol(df)
    others = df.where(~F.col("type").eqNullSafe("minor"))
    return complete_lifecycle(others.unionByName(chained.select(*df.columns)))


def finish(before: DataFrame, after: DataFrame, rejects: DataFrame, publish_root: str | None) -> ManageResult:
    """Validate, diff against the stored catalog and publish only when nothing is wrong.

    The diff, the rejected requests and the violations are stored on every run that may publish.
    """
    after = stable(after)
    found = {"violations": validate_catalog(after), "diff": diff_changes(last_rows(before), last_rows(after)),
             "rejects": rejects}
    published = folder = None
    if publish_root is not None:
        folder = new_snapshot_folder(publish_root)
        found = write_reports(folder, found)
        if found["violations"].isEmpty():
            published, _ = write_snapshot(nested(after), publish_root, folder=folder)
    return ManageResult(after, published=published, reports=folder, **found)


def manage_deletes(releases: DataFrame, requests: DataFrame, publish_root: str | None = None) -> ManageResult:
    """Delete named releases, re-link end-of-life dates over what remains, complete dates."""
    base = flat(releases).distinct()
    kept, rejects = delete_releases(base, requests)
    return finish(base, rechain(kept), rejects, publish_root)


def manage_patches(releases: DataFrame, requests: DataFrame, publish_root: str | None = None) -> ManageResult:
    """Apply field patches, then re-chain end-of-life dates and complete dates."""
    base = flat(releases).distinct()
    patched, rejects = patch_releases(base, requests)
    return finish(base, rechain(patched), rejects, publish_root)


def apply_changes(releases: DataFrame, file_rows: DataFrame, patches: DataFrame, deletes: DataFrame,
                  creates: DataFrame, commits: DataFrame, declared: DataFrame, listing: DataFrame,
                  publish_root: str | None = None, as_of: int = C.DEFAULT_AS_OF) -> ManageResult:
    """One batch: deletes, upserts of exchanged records, creates, patches; then re-chain,
    complete, validate, diff and publish when valid."""
    base = flat(releases).distinct()
    kept, del_rejects = delete_releases(base, deletes)
    upserted = stable(merge_releases(kept, file_rows.select("path", *FLAT_COLUMNS)).select(*FLAT_COLUMNS))
    created = create_releases(creates, upserted, commits, declared, listing, as_of)
    merged = stable(merge_releases(upserted, created.withColumn("path", F.lit("create"))).select(*FLAT_COLUMNS))
    patched, patch_rejects = patch_releases(merged, patches)
    create_rejects = check_create_requests(creates).where(~F.col("valid")).select(
        F.lit("create").alias("kind"), "request_seq", "product", "reason")
    rejects = (del_rejects.select(F.lit("delete").alias("kind"), "request_seq", "product", "reason")
               .unionByName(patch_rejects.select(F.lit("patch").alias("kind"), "request_seq", "product", "reason"))
               .unionByName(create_rejects))
    return finish(base, rechain(patched), rejects, publish_root)


def publish_snapshot(releases: DataFrame, root: str) -> DataFrame:
    """Validate and, only when no row breaks a rule, write the catalog as a new snapshot.

    Returns the rejections (one row per product, name and rule) or the rows written per
    (product, type).
    """
    violations = validate_catalog(releases)
    rows = flat(releases).select("product", "seq", "name", "type")
    if violations.limit(1).count() > 0:
        typed = violations.join(rows.distinct(), ["product", "seq", "name"], "left")
        return (typed.select("product", "type", "name", F.concat("field", F.lit(": "), "rule").alias("rule"))
                .distinct()
                .select("product", "type", "name", "rule", F.lit(None).cast("bigint").alias("rows"),
                        F.lit("rejected").alias("status")))
    src = releases if "version" in releases.columns else nested(releases)
    _, counts = write_snapshot(src, root)
    return counts.select("product", "type", F.lit(None).cast("string").alias("name"),
                         F.lit(None).cast("string").alias("rule"), "rows", F.lit("published").alias("status"))


def manage_manifests(releases: DataFrame, files: DataFrame, publish_root: str | None = None) -> ManageResult:
    """Merge hand-written manifests into the stored catalog, re-link end-of-life dates, complete dates.

    An item replaces the whole stored row of its name, at that row's place; new names follow the
    stored ones. ``seq`` becomes the place in the merged catalog, which chaining goes by where
    versions tie. Items that cannot be merged, and values of the wrong type, are rejects.
    """
    parsed = stable(parse_manifests(files))
    items, rejects = manifest_rows(parsed), manifest_rejects(parsed)
    unnamed = items.where(F.col("name").isNull()).select("path", "seq", F.lit("no_name").alias("reason"))
    merged = upsert_releases(releases, items).withColumn("seq", F.col("pos")).select(*FLAT_COLUMNS)
    return finish(flat(releases), rechain(merged), rejects.unionByName(unnamed), publish_root)


def sync_published_releases(releases: DataFrame, published: DataFrame, tags: DataFrame, declared: DataFrame,
                            listing: DataFrame, publish_root: str | None = None) -> ManageResult:
    """Add every published version that the stored catalog lacks, re-link end-of-life dates, complete dates.

    Drafts are skipped, and a minor whose tag has no commit is a reject. Stored releases are never
    replaced: a version counts as stored if a release has its name, or its type and version. Added
    majors get default maintenance dates, added minors their flavors. ``seq`` becomes the place in
    the new catalog, where added releases follow the stored ones by name; ``added`` marks them.
    """
    stored = stable(merge_releases(releases))
    tagged = tag_records(bootstrap_from_tags(published, tags)).where(F.col("released_ts").isNotNull())
    vs = flat_version_string()
    new = stable(tagged.withColumn("vs", vs)
                 .join(stored.select("product", "name"), ["product", "name"], "left_anti")
                 .join(stored.select("product", "type", vs.alias("vs")).distinct(), ["product", "type", "vs"], "left_anti")
                 .select(*FLAT_COLUMNS))
    no_commit = (F.col("type") == "minor") & F.col("commit").isNull()
    rejects = new.where(no_commit).select("product", F.substring("name", len("minor-") + 1, 1 << 30).alias("tag"),
                                          F.lit("no_commit").alias("reason"))
    minors = attach_flavors(new.where((F.col("type") == "minor") & ~no_commit), declared, listing).withColumns(
        {"flavors": F.col("found"), "source_repo": F.lit(True)})
    added = default_major_lifecycle(new).select(*FLAT_COLUMNS).unionByName(minors.select(*FLAT_COLUMNS))
    merged = stable(merge_releases(stored.select(*FLAT_COLUMNS), added.withColumn("path", F.col("name"))))
    placed = in_place(merged).withColumns({"seq": F.col("pos"), "added": F.col("source") == "file"})
    return finish(flat(releases), rechain(placed.select(*FLAT_COLUMNS, "added")), rejects, publish_root)


def publish_repaired_catalog(releases: DataFrame, publish_root: str | None = None) -> DataFrame:
    """Repair the catalog and publish every release that then breaks no rule.

    Build versions are repaired, each name keeps its last row, end-of-life dates are chained and
    pairs completed once, over all of them. Returns every release in flat form with its
    ``violations`` and a ``status``: 'published', or 'quarantined' for what was set aside and stored
    beside the snapshot. A row without a name after the repair cannot be told from others and is
    left out.
    """
    repaired = with_repaired_versions(releases).select(
        *[F.col({"name": "new_name", "patch": "new_patch"}.get(c, c)).alias(c) for c in FLAT_COLUMNS])
    checked = stable(rechain(stable(last_rows(repaired))).withColumn("violations", violated_fields()))
    checked = checked.withColumn("status", F.when(F.size("violations") == 0, "published").otherwise("quarantined"))
    if publish_root is not None:
        quarantined = checked.where("status = 'quarantined'")
        write_snapshot(nested(checked.where("status = 'published'")), publish_root, {"quarantined": quarantined})
    return checked


def preview_changes(*batch: DataFrame, as_of: int = C.DEFAULT_AS_OF) -> DataFrame:
    """Every release that ``apply_changes`` would create, delete or update with the same tables, and
    each field it would change, also by re-chaining and completing dates. Nothing is published."""
    return apply_changes(*batch, publish_root=None, as_of=as_of).diff


def request_batch_outcome(creates: DataFrame, patches: DataFrame, deletes: DataFrame, releases: DataFrame,
                          file_rows: DataFrame | None = None, as_of: int = C.DEFAULT_AS_OF) -> DataFrame:
    """One line per request of a batch: applied, or rejected with the reason.

    Requests are judged as ``apply_changes`` meets them: deletes against the stored catalog, patches
    against what deleting, merging the exchanged records and creating leave of it.
    """
    kept, deleted = delete_releases(releases, deletes)
    there = merge_releases(kept, None if file_rows is None else file_rows.select("path", *FLAT_COLUMNS)).select(*FLAT_COLUMNS)
    created = planned_releases(creates, there, as_of).select("product", "name")
    known = there.select("product", "name").unionByName(created)
    c = check_create_requests(creates).select(F.lit("create").alias("kind"), "request_seq", "product", "reason")
    p = check_patch_requests(patches, known).select(F.lit("patch").alias("kind"), "request_seq", "product", "reason")
    d = deletes.join(deleted.select("request_seq", "reason"), "request_seq", "left").select(
        F.lit("delete").alias("kind"), "request_seq", "product", "reason")
    out = c.unionByName(p).unionByName(d)
    return out.select("kind", "request_seq", "product",
                      F.when(F.col("reason").isNull(), "applied").otherwise("rejected").alias("outcome"), "reason")


# Cross-check SQL (DuckDB, tables as views) for the delete and patch modes.
def _complete_flat_sql(p: str) -> str:
    iso, ts = f"{p}_isodate", f"{p}_ts"
    parsed = (f"epoch(CASE WHEN regexp_full_match({iso}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
              f"THEN try_strptime({iso}, '%Y-%m-%d') WHEN regexp_full_match({iso}, "
              f"'[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}Z') "
              f"THEN try_strptime({iso}, '%Y-%m-%dT%H:%M:%SZ') END)")
    im, tm = f"COALESCE({iso}, '') = ''", f"COALESCE({ts}, 0) = 0"
    return (f"CASE WHEN {im} AND NOT {tm} THEN strftime(make_timestamp({ts} * 1000000), '%Y-%m-%d') ELSE {iso} END "
            f"AS {iso}, CASE WHEN {tm} AND NOT {im} AND {parsed} IS NOT NULL THEN CAST({parsed} AS BIGINT) "
            f"ELSE {ts} END AS {ts}")


def _rechain_sql(src: str, extra: str = "") -> str:
    """Rows of relation ``src`` (flat columns) with minors chained and pairs completed."""
    return f"""
WITH m AS (SELECT * FROM {src} WHERE type = 'minor'),
k AS (SELECT *, lead(released_isodate) OVER w AS n_iso, lead(released_ts) OVER w AS n_ts, lead(1) OVER w AS has_next
      FROM m WINDOW w AS (PARTITION BY product, major ORDER BY COALESCE(minor, -1), COALESCE(patch, -1), seq, name)),
p AS (SELECT product, major, min_by(eol_isodate, (seq, eol_isodate, eol_ts)) AS m_iso,
             min_by(eol_ts, (seq, eol_isodate, eol_ts)) AS m_ts
      FROM {src} WHERE type = 'major' AND major IS NOT NULL GROUP BY ALL),
c AS (SELECT k.* REPLACE (
        CASE WHEN k.major IS NULL THEN eol_isodate WHEN has_next = 1 THEN n_iso
             WHEN p.major IS NOT NULL THEN m_iso ELSE eol_isodate END AS eol_isodate,
        CASE WHEN k.major IS NULL THEN eol_ts WHEN has_next = 1 THEN n_ts
             WHEN p.major IS NOT NULL THEN m_ts ELSE eol_ts END AS eol_ts)
      FROM k LEFT JOIN p ON k.product = p.product AND k.major = p.major),
a AS (SELECT product, seq, name, type, released_isodate, released_ts, extended_isodate, extended_ts, eol_isodate, eol_ts
             {extra} FROM c
      UNION ALL SELECT product, seq, name, type, released_isodate, released_ts, extended_isodate, extended_ts,
             eol_isodate, eol_ts {extra} FROM {src} WHERE type <> 'minor')
SELECT product, seq, name, type, {", ".join(_complete_flat_sql(p) for p in ("released", "extended", "eol"))} {extra}
FROM a"""


_FLAT_SQL = """SELECT DISTINCT product, seq, name, type, version.major AS major, version.minor AS minor,
  version.patch AS patch, lifecycle.released.isodate AS released_isodate, lifecycle.released."timestamp" AS released_ts,
  lifecycle.extended.isodate AS extended_isodate, lifecycle.extended."timestamp" AS extended_ts,
  lifecycle.eol.isodate AS eol_isodate, lifecycle.eol."timestamp" AS eol_ts, git."commit" AS "commit",
  git.commit_short AS commit_short, github.release AS github_release, flavors, attributes.source_repo AS source_repo
FROM releases"""

MANAGE_DELETES_SQL = f"""
WITH base AS ({_FLAT_SQL}),
v AS (SELECT DISTINCT d.product, d.name FROM delete_requests d JOIN (SELECT DISTINCT product, name FROM base) n
      ON d.product = n.product AND d.name = n.name WHERE ({SPLIT_NAME_SQL.format('d.name')}) IS NULL),
kept AS (SELECT * FROM base b WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.product = b.product AND v.name = b.name))
SELECT * FROM ({_rechain_sql("kept")})
"""

PUBLISH_REPAIRED_CATALOG_SQL = f"""
WITH base AS ({_FLAT_SQL}),
fixed AS (SELECT b.* REPLACE (CASE WHEN build AND major >= 2017 THEN COALESCE(patch, 0) WHEN NOT build THEN patch END AS patch)
          FROM (SELECT *, COALESCE(type IN ('minor', 'nightly', 'dev') AND major IS NOT NULL, false) AS build FROM base) b),
named AS (SELECT * EXCLUDE (build) REPLACE (CASE WHEN build THEN type || '-' || major || '.' || COALESCE(minor, 0)
            || CASE WHEN major >= 2017 THEN '.' || patch ELSE '' END ELSE name END AS name) FROM fixed),
last AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product, name ORDER BY {TYPE_RANK_SQL} DESC,
           seq DESC) AS rn FROM named WHERE name IS NOT NULL) WHERE rn = 1),
chained AS ({_rechain_sql("last")}),
rows AS (SELECT l.* REPLACE (c.released_isodate AS released_isodate, c.released_ts AS released_ts,
           c.extended_isodate AS extended_isodate, c.extended_ts AS extended_ts, c.eol_isodate AS eol_isodate,
           c.eol_ts AS eol_ts) FROM last l JOIN chained c USING (product, name)),
releases AS (SELECT product, seq, name, type, {{'major': major, 'minor': minor, 'patch': patch}} AS version,
    {{'released': {{'isodate': released_isodate, 'timestamp': released_ts}},
      'extended': {{'isodate': extended_isodate, 'timestamp': extended_ts}},
      'eol': {{'isodate': eol_isodate, 'timestamp': eol_ts}}}} AS lifecycle,
    {{'commit': "commit", 'commit_short': commit_short}} AS git, {{'release': github_release}} AS github FROM rows),
bad AS (SELECT product, name, list_sort(list(field)) AS fields FROM ({VALIDATE_CATALOG_SQL}) GROUP BY ALL)
SELECT product, name, type, major, minor, patch, released_isodate, released_ts, extended_isodate, extended_ts,
       eol_isodate, eol_ts, COALESCE(fields, []) AS violations,
       CASE WHEN fields IS NULL THEN 'published' ELSE 'quarantined' END AS status
FROM rows LEFT JOIN bad USING (product, name)
"""

MANAGE_PATCHES_SQL = f"""
WITH base AS ({_FLAT_SQL}),
ok AS (SELECT request_seq FROM ({CHECK_PATCH_REQUESTS_SQL.replace("FROM releases", "FROM base")}) WHERE valid),
q AS (SELECT p.* FROM patch_requests p JOIN ok USING (request_seq)),
l AS (SELECT product, name,
        arg_max(released, request_seq) FILTER (WHERE released IS NOT NULL) AS p_released,
        arg_max(extended, request_seq) FILTER (WHERE extended IS NOT NULL) AS p_extended,
        arg_max(eol, request_seq) FILTER (WHERE eol IS NOT NULL) AS p_eol,
        arg_max("commit", request_seq) FILTER (WHERE "commit" IS NOT NULL) AS p_commit
      FROM q GROUP BY ALL),
t AS (SELECT b.*, l.p_released, l.p_extended, l.p_eol, l.p_commit,
        {REQUEST_TIME_SQL.format("l.p_released")} AS t_released, {REQUEST_TIME_SQL.format("l.p_extended")} AS t_extended,
        {REQUEST_TIME_SQL.format("l.p_eol")} AS t_eol
      FROM base b LEFT JOIN l ON b.product = l.product AND b.name = l.name),
patched AS (SELECT t.* REPLACE (
  CASE WHEN p_released IS NOT NULL THEN strftime(t_released, '%Y-%m-%d') ELSE released_isodate END AS released_isodate,
  CASE WHEN p_released IS NOT NULL THEN CAST(epoch(t_released) AS BIGINT) ELSE released_ts END AS released_ts,
  CASE WHEN p_extended IS NOT NULL THEN strftime(t_extended, '%Y-%m-%d') ELSE extended_isodate END AS extended_isodate,
  CASE WHEN p_extended IS NOT NULL THEN CAST(epoch(t_extended) AS BIGINT) ELSE extended_ts END AS extended_ts,
  CASE WHEN p_eol IS NOT NULL THEN strftime(t_eol, '%Y-%m-%d') ELSE eol_isodate END AS eol_isodate,
  CASE WHEN p_eol IS NOT NULL THEN CAST(epoch(t_eol) AS BIGINT) ELSE eol_ts END AS eol_ts,
  COALESCE(p_commit, "commit") AS "commit",
  CASE WHEN p_commit IS NOT NULL THEN left(p_commit, 8) ELSE commit_short END AS commit_short) FROM t)
SELECT * FROM ({_rechain_sql("patched", ', "commit", commit_short')})
"""
