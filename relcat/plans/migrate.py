"""The migration job: repair stored build rows, summarise, check and write a new snapshot."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from relcat.operators.catalog import nested
from relcat.operators.migrate import migrate, migrated_catalog, migration_summary, repaired_name_clashes
from relcat.operators.quality import validate_catalog
from relcat.session import stable
from relcat.sources.snapshots import new_snapshot_folder, write_reports, write_snapshot


@dataclass
class MigrationResult:
    """The migrated ``catalog``, the same rows beside their stored values (``rows``), what the run
    counted and what it found wrong. ``published`` is the snapshot's folder if it was written."""

    catalog: DataFrame
    rows: DataFrame
    summary: DataFrame
    violations: DataFrame
    published: str | None = None
    reports: str | None = None


def migrate_catalog(releases: DataFrame, declared: DataFrame, listing: DataFrame, publish_root: str | None = None,
                    version: str | None = None, repair: bool = True) -> MigrationResult:
    """Repair version fields, backfill the source-repo flag and flavors of build rows; with a
    ``version`` only those of its builds, and without ``repair`` no version fields.

    The repaired catalog is validated (including the duplicate-name rule, since dropping a
    patch can give two rows one name) and written only when no row breaks a rule. Summary,
    violations and names that only the repair makes equal are stored either way.
    """
    rows = stable(migrate(releases, declared, listing, version, repair))
    catalog = migrated_catalog(rows)
    found = {"summary": migration_summary(rows), "violations": validate_catalog(catalog)}
    published = folder = None
    if publish_root is not None:
        folder = new_snapshot_folder(publish_root)
        clashes = {"clashes": repaired_name_clashes(releases)} if repair else {}
        found = write_reports(folder, found | clashes)
        found.pop("clashes", None)
        if found["violations"].isEmpty():
            published, _ = write_snapshot(nested(catalog), publish_root, folder=folder)
    return MigrationResult(catalog, rows, published=published, reports=folder, **found)
