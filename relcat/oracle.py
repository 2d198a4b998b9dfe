"""Cross-check SQL for the jobs whose result plain SQL can state, used to cross-check them.

Each statement runs in DuckDB over views named like the input tables. The statements live
beside the operators they check; this module only gathers them by job name.
"""

from __future__ import annotations

from relcat.operators import analytics, artifacts, changes, filters, lifecycle, lookups
from relcat.operators import migrate, ordering, quality, reports
from relcat.plans import manage, query
from relcat.sources import json_catalog
from relcat.streaming import commits as stream_commits

ORACLE_SQL: dict[str, str] = {
    "read_json_catalog": json_catalog.READ_JSON_CATALOG_SQL,
    "filter_type": filters.FILTER_TYPE_SQL,
    "filter_version": filters.FILTER_VERSION_SQL,
    "filter_active": filters.FILTER_ACTIVE_SQL,
    "filter_archived": filters.FILTER_ARCHIVED_SQL,
    "backfill_candidates": filters.BACKFILL_CANDIDATES_SQL,
    "support_status_as_of": filters.SUPPORT_STATUS_SQL,
    "report_fields": reports.REPORT_FIELDS_SQL,
    "derive_identifiers": reports.DERIVE_IDENTIFIERS_SQL,
    "flavor_urls": reports.FLAVOR_URLS_SQL,
    "lifecycle_timeline": reports.LIFECYCLE_TIMELINE_SQL,
    "split_release_names": quality.SPLIT_RELEASE_NAMES_SQL,
    "extract_tag_versions": lookups.EXTRACT_TAG_VERSIONS_SQL,
    "resolve_tag_commits": lookups.RESOLVE_TAG_COMMITS_SQL,
    "commit_as_of": lookups.COMMIT_AS_OF_SQL,
    "attach_flavors": lookups.ATTACH_FLAVORS_OUT_SQL,
    "refresh_flavors": lookups.REFRESH_FLAVORS_SQL,
    "complete_lifecycle": lifecycle.COMPLETE_LIFECYCLE_SQL,
    "default_major_lifecycle": lifecycle.DEFAULT_MAJOR_LIFECYCLE_SQL,
    "chain_minor_eol": lifecycle.CHAIN_MINOR_EOL_SQL,
    "inherit_major_eol": lifecycle.INHERIT_MAJOR_EOL_SQL,
    "migrate_versions": migrate.MIGRATE_VERSIONS_SQL,
    "backfill_source_repo": migrate.BACKFILL_SOURCE_REPO_SQL,
    "migrate_catalog": migrate.MIGRATE_CATALOG_SQL,
    "migration_summary": migrate.MIGRATION_SUMMARY_SQL,
    "validate_catalog": quality.VALIDATE_CATALOG_SQL,
    "check_create_requests": quality.CHECK_CREATE_REQUESTS_SQL,
    "check_patch_requests": quality.CHECK_PATCH_REQUESTS_SQL,
    "duplicate_release_keys": quality.DUPLICATE_RELEASE_KEYS_SQL,
    "lifecycle_anomalies": quality.LIFECYCLE_ANOMALIES_SQL,
    "catalog_health_summary": quality.CATALOG_HEALTH_SUMMARY_SQL,
    "sort_by_version": ordering.SORT_BY_VERSION_SQL,
    "latest_release": ordering.LATEST_RELEASE_SQL,
    "latest_per_major": ordering.LATEST_PER_MAJOR_SQL,
    "first_major_release": ordering.FIRST_MAJOR_RELEASE_SQL,
    "union_catalogs": changes.UNION_CATALOGS_SQL,
    "upsert_releases": changes.UPSERT_RELEASES_SQL,
    "delete_releases": changes.DELETE_RELEASES_SQL,
    "patch_releases": changes.PATCH_RELEASES_SQL,
    "diff_keys": changes.DIFF_KEYS_SQL,
    "diff_fields": changes.DIFF_FIELDS_SQL,
    "release_counts_by_month": analytics.RELEASE_COUNTS_BY_MONTH_SQL,
    "product_release_summary": analytics.PRODUCT_RELEASE_SUMMARY_SQL,
    "active_majors_by_month": analytics.ACTIVE_MAJORS_BY_MONTH_SQL,
    "nightly_gaps": analytics.NIGHTLY_GAPS_SQL,
    "stale_products": analytics.STALE_PRODUCTS_SQL,
    "release_cadence": analytics.RELEASE_CADENCE_SQL,
    "orphan_minors": analytics.ORPHAN_MINORS_SQL,
    "upcoming_eol": analytics.UPCOMING_EOL_SQL,
    "missing_artifacts": artifacts.MISSING_ARTIFACTS_SQL,
    "verified_download_links": artifacts.VERIFIED_DOWNLOAD_LINKS_SQL,
    "orphan_artifacts": artifacts.ORPHAN_ARTIFACTS_SQL,
    "artifact_storage_by_platform": artifacts.ARTIFACT_STORAGE_BY_PLATFORM_SQL,
    "flavor_platform_matrix": artifacts.FLAVOR_PLATFORM_MATRIX_SQL,
    "flavor_changes_between_minors": artifacts.FLAVOR_CHANGES_BETWEEN_MINORS_SQL,
    "flavor_first_seen": artifacts.FLAVOR_FIRST_SEEN_SQL,
    "query_catalog": query.QUERY_CATALOG_SQL,
    "latest_supported_minor": query.LATEST_SUPPORTED_MINOR_SQL,
    "query_timeline": query.QUERY_TIMELINE_SQL,
    "migrate_one_version": migrate.MIGRATE_ONE_VERSION_SQL,
    "publish_repaired_catalog": manage.PUBLISH_REPAIRED_CATALOG_SQL,
    "reclaimable_storage": artifacts.RECLAIMABLE_STORAGE_SQL,
    "manage_deletes": manage.MANAGE_DELETES_SQL,
    "manage_patches": manage.MANAGE_PATCHES_SQL,
    "ingest_commit_stream": stream_commits.INGEST_COMMIT_STREAM_SQL,
    "stream_nightly_builds": stream_commits.STREAM_NIGHTLY_BUILDS_SQL,
    "stream_patch_requests": changes.PATCH_RELEASES_SQL,
    "support_windows": analytics.SUPPORT_WINDOWS_SQL,
    "artifact_coverage": artifacts.ARTIFACT_COVERAGE_SQL,
    "branch_activity": analytics.BRANCH_ACTIVITY_SQL,
}

# Columns whose text is free-form and left out of the comparison.
FREE_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {"validate_catalog": ("rule",)}
