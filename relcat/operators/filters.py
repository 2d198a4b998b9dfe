"""Row filters of the catalog query: by type, version prefix and end-of-life instant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relcat import config as C
from relcat.operators.catalog import flat


def parse_version_prefix(version: str) -> list[int]:
    """'M', 'M.m' or 'M.m.p' as integers; anything else is a caller error."""
    parts = version.split(".")
    if not 1 <= len(parts) <= 3 or not all(p.isdigit() for p in parts):
        raise ValueError(f"version must be one to three integers separated by dots: {version!r}")
    return [int(p) for p in parts]


def type_in(types: Sequence[str]) -> Column:
    types = list(types)
    return F.col("type").isin(types) if types else F.lit(False)


def version_matches(version: str) -> Column:
    """Prefix match; a row's missing minor or patch reads as 0, and next never matches."""
    parts = parse_version_prefix(version)
    cond = F.col("major").isNotNull() & (F.col("major") == parts[0])
    for name, value in zip(("minor", "patch"), parts[1:]):
        cond = cond & (F.coalesce(F.col(name), F.lit(0)) == value)
    return cond


def eol_known() -> Column:
    return F.col("eol_ts").isNotNull() & (F.col("eol_ts") != 0)


def is_active(as_of: int) -> Column:
    """End of life strictly after ``as_of``; a missing or zero end of life is never active."""
    return eol_known() & (F.col("eol_ts") > F.lit(as_of))


def is_archived(as_of: int) -> Column:
    """End of life strictly before ``as_of``; not the complement of ``is_active``."""
    return eol_known() & (F.col("eol_ts") < F.lit(as_of))


def filter_type(releases: DataFrame, types: Sequence[str] = ("major", "minor")) -> DataFrame:
    return flat(releases).where(type_in(types))


def filter_version(releases: DataFrame, version: str = "2017.0") -> DataFrame:
    return flat(releases).where(version_matches(version))


def filter_active(releases: DataFrame, as_of: int = C.DEFAULT_AS_OF) -> DataFrame:
    return flat(releases).where(is_active(as_of))


def filter_archived(releases: DataFrame, as_of: int = C.DEFAULT_AS_OF) -> DataFrame:
    return flat(releases).where(is_archived(as_of))


def support_status(releases: DataFrame, as_of: int = C.DEFAULT_AS_OF) -> DataFrame:
    """Every row labelled active, archived or unknown (missing, zero or equal end of life)."""
    status = (F.when(is_active(as_of), "active").when(is_archived(as_of), "archived")
              .otherwise("unknown"))
    return flat(releases).select("product", "seq", "name", "type", status.alias("status"))


def is_backfill_candidate(version: str | None = None, patch: str = "patch") -> Column:
    """Build rows with a commit; with a version, exactly that version (two parts: no patch).
    ``patch`` names the column with the rows' patch."""
    cond = (type_in(C.BUILD_TYPES) & F.col("commit").isNotNull() & (F.col("commit") != ""))
    if version is not None:
        parts = parse_version_prefix(version)
        if len(parts) < 2:
            raise ValueError("a candidate version needs two or three parts")
        cond = cond & (F.col("major") == parts[0]) & (F.col("minor") == parts[1])
        if len(parts) == 3:
            cond = cond & (F.col(patch) == parts[2])
        else:
            cond = cond & (F.col(patch).isNull() | (F.col(patch) == 0))
    return F.coalesce(cond, F.lit(False))


def backfill_candidates(releases: DataFrame, version: str | None = None) -> DataFrame:
    return flat(releases).where(is_backfill_candidate(version))


# Cross-check SQL (DuckDB, tables as views) stating the default results of the filters above.
_EOL = 'lifecycle.eol."timestamp"'

FILTER_TYPE_SQL = "SELECT product, seq, name, type FROM releases WHERE type IN ('major', 'minor')"

FILTER_VERSION_SQL = """
SELECT product, seq, name, type, version.major AS major, version.minor AS minor, version.patch AS patch
FROM releases WHERE version.major = 2017 AND COALESCE(version.minor, 0) = 0
"""

FILTER_ACTIVE_SQL = f"""
SELECT product, seq, name, type, {_EOL} AS eol_ts FROM releases
WHERE {_EOL} IS NOT NULL AND {_EOL} <> 0 AND {_EOL} > 1767225600
"""

FILTER_ARCHIVED_SQL = f"""
SELECT product, seq, name, type, {_EOL} AS eol_ts FROM releases
WHERE {_EOL} IS NOT NULL AND {_EOL} <> 0 AND {_EOL} < 1767225600
"""

SUPPORT_STATUS_SQL = f"""
SELECT product, seq, name, type,
       CASE WHEN {_EOL} <> 0 AND {_EOL} > 1767225600 THEN 'active'
            WHEN {_EOL} <> 0 AND {_EOL} < 1767225600 THEN 'archived'
            ELSE 'unknown' END AS status
FROM releases
"""

BACKFILL_CANDIDATES_SQL = """
SELECT product, seq, name, type FROM releases
WHERE type IN ('minor', 'nightly', 'dev') AND git."commit" IS NOT NULL AND git."commit" <> ''
"""
