"""Ready-to-run jobs over a folder of catalog tables.

Each function takes a SparkSession and the folder holding the tables as
``{folder}/{table}.parquet`` and returns the job's result as a DataFrame. Jobs that write
(snapshots, documents, streams) put their output in a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relcat import session
from relcat.operators import (analytics, artifacts, changes, filters, generate, history, lifecycle, lookups,
                              migrate, notes, ordering, quality, reports)
from relcat.functions.names import split_name
from relcat.operators.catalog import FLAT_COLUMNS, flat, nested
from relcat.plans import bootstrap, manage, query
from relcat.plans import migrate as migrate_plan
from relcat.sources import artifacts as listing_source
from relcat.sources import documents, json_catalog, snapshots, yaml_manifest
from relcat.streaming import artifacts as stream_artifacts
from relcat.streaming import commits as stream_commits
from relcat.streaming import patches as stream_patches
from relcat.streaming.common import StreamPaths
from relcat.tables import load


def _rel(spark, root):
    return load(spark, root, "releases")


def _listing(spark, root):
    return listing_source.list_artifacts(load(spark, root, "artifacts"))


def _json_rows(spark, root):
    rows, _ = json_catalog.read_json_catalog(load(spark, root, "catalog_files"))
    return rows


def _ids(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*cols)


# Sources and sinks

def read_json_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Exchanged JSON catalog documents as typed rows."""
    return _json_rows(spark, root)


def read_by_type(spark: SparkSession, root: str, types=("major", "minor")) -> DataFrame:
    """Only the requested types of the stored catalog, filtered where the table is read."""
    return flat(_rel(spark, root).where(filters.type_in(types))).select("product", "type", "seq", "name", "major", "minor", "patch")


def read_yaml_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the hand-written YAML manifests; timestamps a manifest leaves out stay empty."""
    rows, _ = yaml_manifest.read_yaml_manifests(load(spark, root, "catalog_files"))
    return rows.select("path", "product", "seq", "name", "type", "major", "released_isodate", "released_ts",
                       "extended_isodate", "extended_ts", "eol_isodate", "eol_ts")


def list_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """The artifact store listing parsed into flavor, version, short hash and extension per stored object."""
    return _listing(spark, root)


def write_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Store the catalog as a new type-partitioned snapshot and report the rows written per product and type."""
    _, counts = snapshots.write_snapshot(_rel(spark, root), session.new_folder(spark, "catalogs"))
    return counts


def export_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON envelope per product and type for exchange, records in stored order."""
    return documents.export_documents(_rel(spark, root), session.new_folder(spark, "documents"))


def export_yaml_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Write each product's whole catalog as one YAML document that people can edit."""
    return documents.export_yaml_catalog(_rel(spark, root), session.new_folder(spark, "documents"))


# Filters and projections

def filter_type(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows of the major and minor types."""
    return _ids(filters.filter_type(_rel(spark, root)), "product", "seq", "name", "type")


def filter_version(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows matching the version prefix 2017.0 (missing parts read as 0)."""
    return _ids(filters.filter_version(_rel(spark, root)), "product", "seq", "name", "type", "major", "minor", "patch")


def filter_active(spark: SparkSession, root: str) -> DataFrame:
    """Releases whose end of life lies after 2026-01-01."""
    return _ids(filters.filter_active(_rel(spark, root)), "product", "seq", "name", "type", "eol_ts")


def filter_archived(spark: SparkSession, root: str) -> DataFrame:
    """Releases whose end of life lies before 2026-01-01."""
    return _ids(filters.filter_archived(_rel(spark, root)), "product", "seq", "name", "type", "eol_ts")


def backfill_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Build rows with a commit, the rows a migration may repair."""
    return _ids(filters.backfill_candidates(_rel(spark, root)), "product", "seq", "name", "type")


def support_status_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every release labelled active, archived or unknown on 2026-01-01."""
    return filters.support_status(_rel(spark, root))


def report_fields(spark: SparkSession, root: str) -> DataFrame:
    """The flat text report with all twelve standard columns."""
    return reports.report_fields(_rel(spark, root))


def enriched_records(spark: SparkSession, root: str) -> DataFrame:
    """Nested release records with version string, image reference and per-flavor download map."""
    return reports.enriched_records(_rel(spark, root))


def derive_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Version string, canonical name, image reference and page URL of every release."""
    return reports.derive_identifiers(_rel(spark, root))


def flavor_urls(spark: SparkSession, root: str) -> DataFrame:
    """One row of download locations per release and distinct flavor."""
    return reports.flavor_urls(_rel(spark, root))


def lifecycle_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Milestone and task rows of majors, minors and next for a support-timeline chart."""
    return reports.lifecycle_timeline(_rel(spark, root))


# Names, tags and lookups

def split_release_names(spark: SparkSession, root: str) -> DataFrame:
    """Requested release names of patch and delete requests split into type and version parts."""
    def parsed(table: str, source: str) -> DataFrame:
        df = load(spark, root, table)
        return df.select(F.lit(source).alias("source"), "request_seq", "name", split_name("name").alias("p"))

    both = parsed("patch_requests", "patch").unionByName(parsed("delete_requests", "delete"))
    return both.select("source", "request_seq", "name", "p.type", "p.major", "p.minor", "p.patch", "p.reason")


def extract_tag_versions(spark: SparkSession, root: str) -> DataFrame:
    """Repository tags that are plain version numbers, with their parts."""
    return lookups.extract_tag_versions(load(spark, root, "tags"))


def resolve_tag_commits(spark: SparkSession, root: str) -> DataFrame:
    """Each published tag with its full and short commit, when exactly one commit matches."""
    out, _ = lookups.resolve_tag_commits(load(spark, root, "published"), load(spark, root, "tags"))
    return out


def commit_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each nightly's build commit: the newest main commit up to 06:00 UTC on its release day."""
    out, _ = lookups.commit_as_of(_rel(spark, root), load(spark, root, "commits"))
    return out


def attach_flavors(spark: SparkSession, root: str) -> DataFrame:
    """Each build's flavors: declared at its commit, else seen in the store, else none."""
    out = lookups.attach_flavors(_rel(spark, root), load(spark, root, "declared_flavors"), _listing(spark, root))
    return out.select("product", "seq", "name", F.col("found").alias("flavors"), "source")


def refresh_flavors(spark: SparkSession, root: str) -> DataFrame:
    """Migration candidates with their flavor list replaced when the lookup finds flavors."""
    out = lookups.refresh_flavors(_rel(spark, root), load(spark, root, "declared_flavors"), _listing(spark, root))
    return out.select("product", "seq", "name", F.col("new_flavors").alias("flavors"), "changed")


def inherit_major_eol(spark: SparkSession, root: str) -> DataFrame:
    """The last minor of each major with the end of life it takes from its major."""
    return lifecycle.inherit_major_eol(_rel(spark, root))


def chain_minor_eol(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct minor with its end of life after chaining within its major."""
    chained = lifecycle.chain_minor_eol(_rel(spark, root))
    return chained.select("product", "seq", "name", "major", "eol_isodate", "eol_ts")


def complete_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Every release with each lifecycle pair completed from its other member."""
    out = lifecycle.complete_lifecycle(_rel(spark, root))
    return out.select("product", "seq", "name", "released_isodate", "released_ts", "extended_isodate",
                      "extended_ts", "eol_isodate", "eol_ts")


def default_major_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Majors with extended maintenance and end of life defaulted to 6 and 9 months."""
    out = lifecycle.default_major_lifecycle(_rel(spark, root))
    return out.select("product", "seq", "name", "extended_isodate", "extended_ts", "eol_isodate", "eol_ts")


# Ordering and aggregation

def sort_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Every release with its rank in numeric version order within its product."""
    keys = flat(_rel(spark, root)).select("product", "seq", "name", "type", "major", "minor", "patch")
    return ordering.sort_by_version(keys).select("product", "pos", "seq", "name", "type")


def latest_release(spark: SparkSession, root: str) -> DataFrame:
    """Each product's highest release by version number."""
    return ordering.latest_release(_rel(spark, root))


def latest_per_major(spark: SparkSession, root: str) -> DataFrame:
    """Highest minor and patch within each major."""
    return ordering.latest_per_major(_rel(spark, root))


def first_major_release(spark: SparkSession, root: str) -> DataFrame:
    """Each product's earliest released major."""
    return ordering.first_major_release(_rel(spark, root))


def allocate_versions(spark: SparkSession, root: str) -> DataFrame:
    """Automatic versions for create requests that give none."""
    return generate.allocate_versions(load(spark, root, "create_requests"), _rel(spark, root))


# Changes

def union_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """Stored and exchanged catalog rows together, duplicates kept."""
    return changes.union_catalogs(_rel(spark, root), _json_rows(spark, root))


def upsert_releases(spark: SparkSession, root: str) -> DataFrame:
    """Exchanged records merged into the stored catalog by name (last writer wins); also stored as a new snapshot."""
    merged = session.stable(changes.upsert_releases(_rel(spark, root), _json_rows(spark, root)))
    snapshots.write_snapshot(nested(merged.select(*FLAT_COLUMNS)), session.new_folder(spark, "catalogs"))
    return merged.select("product", "name", "pos", "source", "src_path", "src_seq", "type")


def delete_releases(spark: SparkSession, root: str) -> DataFrame:
    """The catalog after valid delete requests."""
    kept, _ = changes.delete_releases(_rel(spark, root), load(spark, root, "delete_requests"))
    return kept.select("product", "seq", "name", "type")


def patch_releases(spark: SparkSession, root: str) -> DataFrame:
    """The catalog after valid patch requests, per field the latest value winning."""
    out, _ = changes.patch_releases(_rel(spark, root), load(spark, root, "patch_requests"))
    return out.select("product", "seq", "name", "released_isodate", "released_ts", "extended_isodate",
                      "extended_ts", "eol_isodate", "eol_ts", "commit", "commit_short")


def _diff_scope(spark, root):
    rel = flat(_rel(spark, root))
    rows = _json_rows(spark, root)
    scope = rows.select("product", "type").distinct()
    return rel.join(scope, ["product", "type"], "left_semi"), rows


def diff_keys(spark: SparkSession, root: str) -> DataFrame:
    """Release names created, deleted, updated or unchanged between stored and exchanged catalogs."""
    old, new = _diff_scope(spark, root)
    return changes.diff_keys(old, new)


def diff_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every changed field between stored and exchanged catalogs, old and new value."""
    old, new = _diff_scope(spark, root)
    return changes.diff_fields(old, new)


# Generation and migration

def nightly_calendar(spark: SparkSession, root: str) -> DataFrame:
    """One nightly per product and day up to 2026-12-31, each with its build commit; the
    nightlies are also upserted by name into the catalog, stored as a new snapshot."""
    rel = _rel(spark, root)
    calendar = session.stable(generate.nightly_calendar(rel, load(spark, root, "commits")))
    snapshots.write_snapshot(nested(generate.upsert_nightlies(rel, calendar)), session.new_folder(spark, "catalogs"))
    return calendar


def bootstrap_from_tags(spark: SparkSession, root: str) -> DataFrame:
    """Majors and minors built from published version tags."""
    return generate.bootstrap_from_tags(load(spark, root, "published"), load(spark, root, "tags"))


def create_releases(spark: SparkSession, root: str) -> DataFrame:
    """Full release records made from the valid create requests."""
    return generate.create_releases(load(spark, root, "create_requests"), _rel(spark, root),
                                    load(spark, root, "commits"), load(spark, root, "declared_flavors"),
                                    _listing(spark, root))


def migrate_versions(spark: SparkSession, root: str) -> DataFrame:
    """Build rows with repaired patch and rebuilt name, and the number of fixes. Names that the
    repair gives to several rows are stored as a report."""
    rel = _rel(spark, root)
    snapshots.write_reports(snapshots.new_snapshot_folder(session.new_folder(spark, "catalogs")),
                            {"clashes": migrate.repaired_name_clashes(rel)})
    out = migrate.migrate_versions(rel)
    return out.select("product", "seq", "name", "new_name", F.col("new_patch").alias("patch"), "fixes")


def backfill_source_repo(spark: SparkSession, root: str) -> DataFrame:
    """Migration candidates with the source-repository flag their version implies."""
    out = migrate.backfill_source_repo(_rel(spark, root))
    return out.select("product", "seq", "name", F.col("new_source_repo").alias("source_repo"), "changed")


def _migration(spark, root):
    return migrate.migrate(_rel(spark, root), load(spark, root, "declared_flavors"), _listing(spark, root))


def migration_summary(spark: SparkSession, root: str) -> DataFrame:
    """What a migration run sees and changes, per catalog file, product and overall."""
    return migrate.migration_summary(_migration(spark, root))


def migrate_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The migrated catalog (validated before it is written as a new snapshot)."""
    res = migrate_plan.migrate_catalog(_rel(spark, root), load(spark, root, "declared_flavors"),
                                       _listing(spark, root), session.new_folder(spark, "catalogs"))
    return res.catalog.select("product", "seq", "type", "name", "major", "minor", "patch", "source_repo", "flavors")


def migrate_one_version(spark: SparkSession, root: str, version: str = "2460.0.0", repair: bool = True) -> DataFrame:
    """The migrated catalog when only the builds of one version take new flavors and source-repo flags."""
    res = migrate_plan.migrate_catalog(_rel(spark, root), load(spark, root, "declared_flavors"), _listing(spark, root),
                                       session.new_folder(spark, "catalogs"), version, repair)
    return res.rows.select("product", "seq", "type", F.col("new_name").alias("name"), "major", "minor",
                           F.col("new_patch").alias("patch"), F.col("new_source_repo").alias("source_repo"),
                           F.col("new_flavors").alias("flavors"), F.col("candidate").alias("selected"))


# Quality

def validate_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every schema violation of every stored row."""
    return quality.validate_catalog(_rel(spark, root))


def check_create_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each create request, valid or with the first failing check."""
    return quality.check_create_requests(load(spark, root, "create_requests"))


def check_patch_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each patch request, valid or with the first failing check."""
    return quality.check_patch_requests(load(spark, root, "patch_requests"), _rel(spark, root))


def duplicate_release_keys(spark: SparkSession, root: str) -> DataFrame:
    """Names stored more than once per product, exact copies told from conflicts."""
    return quality.duplicate_release_keys(_rel(spark, root))


def lifecycle_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle oddities the schema allows: disagreeing pairs, dates out of order, zero times."""
    return quality.lifecycle_anomalies(_rel(spark, root))


def catalog_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per product, counts of violations by field and of lifecycle anomalies."""
    return quality.catalog_health_summary(_rel(spark, root))


# Pipelines

def query_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The default catalog query: maintained majors and minors, ranked by version, as a report."""
    return query.query_catalog(_rel(spark, root))


def query_documents(spark: SparkSession, root: str) -> DataFrame:
    """Maintained majors and minors with download links, one JSON document per product."""
    return query.query_documents(_rel(spark, root))


def query_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Support milestones and periods of maintained majors and minors, in version order."""
    return query.query_timeline(_rel(spark, root))


def latest_supported_minor(spark: SparkSession, root: str) -> DataFrame:
    """Each product's highest minor still maintained on 2026-01-01 after chaining."""
    return query.latest_supported_minor(_rel(spark, root))


_MANAGE_OUT = ("product", "seq", "name", "type", "released_isodate", "released_ts", "extended_isodate",
               "extended_ts", "eol_isodate", "eol_ts")


def manage_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Delete mode of the management job: the catalog after deletes, re-chaining and completion."""
    res = manage.manage_deletes(_rel(spark, root), load(spark, root, "delete_requests"),
                                session.new_folder(spark, "catalogs"))
    return res.catalog.select(*_MANAGE_OUT)


def manage_patches(spark: SparkSession, root: str) -> DataFrame:
    """Patch mode of the management job: the catalog after patches, re-chaining and completion."""
    res = manage.manage_patches(_rel(spark, root), load(spark, root, "patch_requests"),
                                session.new_folder(spark, "catalogs"))
    return res.catalog.select(*_MANAGE_OUT, "commit", "commit_short")


def manage_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Input mode of the management job: the catalog after merging hand-written manifests."""
    res = manage.manage_manifests(_rel(spark, root), load(spark, root, "catalog_files"),
                                  session.new_folder(spark, "catalogs"))
    return res.catalog.select(*[c for c in FLAT_COLUMNS if c != "seq"])


def sync_published_releases(spark: SparkSession, root: str) -> DataFrame:
    """The catalog after adding every published version that it lacks."""
    res = manage.sync_published_releases(
        _rel(spark, root), load(spark, root, "published"), load(spark, root, "tags"), load(spark, root, "declared_flavors"),
        _listing(spark, root), session.new_folder(spark, "catalogs"))
    return res.catalog.select(*[c for c in FLAT_COLUMNS if c != "seq"], "added")


def publish_repaired_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every release after repair, published or set aside with the fields that break a rule."""
    checked = manage.publish_repaired_catalog(_rel(spark, root), session.new_folder(spark, "catalogs"))
    return checked.select("product", "name", "type", "major", "minor", "patch", *_MANAGE_OUT[4:], "violations", "status")


def _batch(spark, root) -> tuple[DataFrame, ...]:
    return (_rel(spark, root), _json_rows(spark, root), load(spark, root, "patch_requests"),
            load(spark, root, "delete_requests"), load(spark, root, "create_requests"), load(spark, root, "commits"),
            load(spark, root, "declared_flavors"), _listing(spark, root))


def preview_changes(spark: SparkSession, root: str) -> DataFrame:
    """What a full management batch would change, field by field, before anything is published."""
    return manage.preview_changes(*_batch(spark, root))


def apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """One full management batch: deletes, upserts, creates and patches, then re-chained and completed."""
    res = manage.apply_changes(*_batch(spark, root), session.new_folder(spark, "catalogs"))
    return res.catalog.select(*_MANAGE_OUT, "commit", "commit_short", "flavors")


def publish_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Validate the catalog and write it as a snapshot only when no rule is broken."""
    return manage.publish_snapshot(_rel(spark, root), session.new_folder(spark, "catalogs"))


def request_batch_outcome(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per create, patch and delete request: applied or rejected with the reason."""
    return manage.request_batch_outcome(load(spark, root, "create_requests"), load(spark, root, "patch_requests"),
                                        load(spark, root, "delete_requests"), _rel(spark, root))


def bootstrap_catalog(spark: SparkSession, root: str) -> DataFrame:
    """A first catalog from tags, manifests and a nightly calendar, with chained end of life."""
    out = bootstrap.bootstrap_catalog(load(spark, root, "published"), load(spark, root, "tags"),
                                      load(spark, root, "catalog_files"), load(spark, root, "commits"))
    return out.select("product", "seq", "name", "type", "major", "minor", "patch", "released_isodate",
                      "released_ts", "extended_isodate", "extended_ts", "eol_isodate", "eol_ts", "commit")


# Analytics

def release_counts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Releases and stored rows per product, type and month of release."""
    return analytics.release_counts_by_month(_rel(spark, root))


def product_release_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per product: names per type, first and last release, latest version."""
    return analytics.product_release_summary(_rel(spark, root))


def active_majors_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Maintained majors per product at the start of every month."""
    return analytics.active_majors_by_month(_rel(spark, root))


def nightly_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days without a nightly between each product's first and last nightly."""
    return analytics.nightly_gaps(_rel(spark, root))


def stale_products(spark: SparkSession, root: str) -> DataFrame:
    """Products whose newest nightly is more than 14 days old on 2026-01-01."""
    return analytics.stale_products(_rel(spark, root))


def release_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Days between consecutive minors of a major, in version order."""
    return analytics.release_cadence(_rel(spark, root))


def orphan_minors(spark: SparkSession, root: str) -> DataFrame:
    """Minors whose major has no row."""
    return analytics.orphan_minors(_rel(spark, root))


def upcoming_eol(spark: SparkSession, root: str) -> DataFrame:
    """Releases reaching end of life within 90 days after 2026-01-01."""
    return analytics.upcoming_eol(_rel(spark, root))


def approx_distinct_flavors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct flavors and platforms per product."""
    return analytics.approx_distinct_flavors(_rel(spark, root))


def approx_commit_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 95th percentile of daily main-branch commits per product."""
    return analytics.approx_commit_rate_quantiles(load(spark, root, "commits"))


def support_windows(spark: SparkSession, root: str) -> DataFrame:
    """Validity interval of every major, minor and next, minors ending where chaining puts them."""
    return analytics.support_windows(_rel(spark, root))


def branch_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct commits per product, branch and month."""
    return analytics.branch_activity(load(spark, root, "commits"))


# Artifacts

def artifact_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per release, downloadable flavors with a stored manifest, image, or both."""
    return artifacts.artifact_coverage(_rel(spark, root), load(spark, root, "artifacts"))


def missing_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Listed downloadable flavors whose manifest or image is not stored."""
    return artifacts.missing_artifacts(_rel(spark, root), load(spark, root, "artifacts"))


def orphan_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Stored build folders no release lists, with object count and bytes."""
    return artifacts.orphan_artifacts(load(spark, root, "artifacts"), _rel(spark, root))


def reclaimable_storage(spark: SparkSession, root: str) -> DataFrame:
    """Stored build folders that only releases past their end of life list, and the bytes they hold."""
    return artifacts.reclaimable_storage(load(spark, root, "artifacts"), _rel(spark, root))


def artifact_storage_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Objects and bytes per product, platform and extension."""
    return artifacts.artifact_storage_by_platform(load(spark, root, "artifacts"))


def verified_download_links(spark: SparkSession, root: str) -> DataFrame:
    """Image download links flagged by whether the object is stored."""
    return artifacts.verified_download_links(_rel(spark, root), load(spark, root, "artifacts"))


def flavor_platform_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Releases and flavors per product, type, platform and architecture."""
    return artifacts.flavor_platform_matrix(_rel(spark, root))


def flavor_changes_between_minors(spark: SparkSession, root: str) -> DataFrame:
    """Flavors added and removed from each minor's predecessor."""
    return artifacts.flavor_changes_between_minors(_rel(spark, root))


def flavor_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """The first release in version order that shipped each flavor."""
    return artifacts.flavor_first_seen(_rel(spark, root))


# History

def tag_catalog_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Version tags without a catalog release and catalog versions without a tag."""
    return history.tag_catalog_reconcile(load(spark, root, "tags"), _rel(spark, root))


def tag_commit_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Minors whose stored commit is not their version tag's commit."""
    return history.tag_commit_mismatch(_rel(spark, root), load(spark, root, "tags"))


def commit_not_in_history(spark: SparkSession, root: str) -> DataFrame:
    """Build releases pointing at a commit the history does not hold."""
    return history.commit_not_in_history(_rel(spark, root), load(spark, root, "commits"))


def commits_between_releases(spark: SparkSession, root: str) -> DataFrame:
    """Main-branch commits landed between each minor and its predecessor."""
    return history.commits_between_releases(_rel(spark, root), load(spark, root, "commits"))


def changelog_entries(spark: SparkSession, root: str) -> DataFrame:
    """The commits, with subjects, that went into each minor since its predecessor."""
    return history.changelog_entries(_rel(spark, root), load(spark, root, "commits"))


def release_notes(spark: SparkSession, root: str) -> DataFrame:
    """Notes of every minor release: changes since its predecessor and where to download it; also
    written as one document per release."""
    found = notes.release_notes(_rel(spark, root), load(spark, root, "commits"), load(spark, root, "artifacts"))
    return notes.write_release_notes(found, session.new_folder(spark, "documents"))


def first_release_with_commit(spark: SparkSession, root: str) -> DataFrame:
    """For each commit, the earliest minor whose build contains it."""
    return history.first_release_with_commit(load(spark, root, "commits"), _rel(spark, root))


def branch_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Per branch, where it left main and how many commits only one of the two has."""
    return history.branch_divergence(load(spark, root, "commits"))


def release_commit_depth(spark: SparkSession, root: str) -> DataFrame:
    """Number of commits in each minor's history."""
    return history.release_commit_depth(_rel(spark, root), load(spark, root, "commits"))


# Streams

def _stream_paths(spark: SparkSession, name: str) -> StreamPaths:
    base = session.new_folder(spark, f"streams/{name}")
    return StreamPaths(checkpoint=f"{base}/checkpoint", table=f"{base}/table", rejects=f"{base}/rejects")


def ingest_commit_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the commit history into a deduplicated table that survives restarts."""
    schema = load(spark, root, "commits").schema
    return stream_commits.ingest_commit_stream(spark, root, "commits.parquet", schema,
                                               _stream_paths(spark, "commits"))


def stream_nightly_builds(spark: SparkSession, root: str) -> DataFrame:
    """Stream commits and keep each product's daily build commit up to date."""
    schema = load(spark, root, "commits").schema
    return stream_commits.stream_nightly_builds(spark, root, "commits.parquet", schema,
                                                _stream_paths(spark, "nightly_builds"))


def stream_artifact_index(spark: SparkSession, root: str) -> DataFrame:
    """Stream the store listing into an up-to-date index of build objects."""
    schema = load(spark, root, "artifacts").schema
    return stream_artifacts.stream_artifact_index(spark, root, "artifacts.parquet", schema,
                                                  _stream_paths(spark, "artifact_index"))


def stream_patch_requests(spark: SparkSession, root: str) -> DataFrame:
    """Stream patch requests into the catalog, each applied once across restarts."""
    schema = load(spark, root, "patch_requests").schema
    out = stream_patches.stream_patch_requests(spark, _rel(spark, root), root, "patch_requests.parquet", schema,
                                               _stream_paths(spark, "patch_requests"))
    return out.select("product", "seq", "name", "released_isodate", "released_ts", "extended_isodate",
                      "extended_ts", "eol_isodate", "eol_ts", "commit", "commit_short")
