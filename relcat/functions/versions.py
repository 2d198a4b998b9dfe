"""Version strings, type ranks and the two version orderings of the catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relcat import config as C


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def type_rank(t="type") -> Column:
    """Canonical type position: next 0, major 1, minor 2, nightly 3, dev 4, anything else 5."""
    t = _c(t)
    expr = F.when(t == C.RELEASE_TYPES[0], F.lit(0))
    for i, name in enumerate(C.RELEASE_TYPES[1:], start=1):
        expr = expr.when(t == name, F.lit(i))
    return expr.otherwise(F.lit(C.OTHER_TYPE_RANK))


def version_string(t="type", major="version.major", minor="version.minor",
                   patch="version.patch") -> Column:
    """'next' for next; the major for a major; else major.minor, plus .patch from major 2017.

    Missing minor and patch read as 0. A row without a major (other than next) has none.
    """
    t, major, minor, patch = _c(t), _c(major), _c(minor), _c(patch)
    build = F.concat(
        major.cast("string"), F.lit("."), F.coalesce(minor, F.lit(0)).cast("string"),
        F.when(major >= C.THREE_PART_MAJOR,
               F.concat(F.lit("."), F.coalesce(patch, F.lit(0)).cast("string"))).otherwise(F.lit("")),
    )
    return (F.when(t == "next", F.lit("next"))
            .when(major.isNull(), F.lit(None).cast("string"))
            .when(t == "major", major.cast("string"))
            .otherwise(build))


def canonical_name(t="type", vs: Column | None = None) -> Column:
    """'next' for next, else '{type}-{version string}'."""
    t = _c(t)
    vs = version_string(t) if vs is None else vs
    return F.when(t == "next", F.lit("next")).otherwise(F.concat(t, F.lit("-"), vs))


def sort_keys(t="type", major="version.major", minor="version.minor",
              patch="version.patch", seq="seq") -> list[Column]:
    """Ascending keys of the version order: next last, a missing part before 0, patch from 2017."""
    t, major, minor, patch, seq = _c(t), _c(major), _c(minor), _c(patch), _c(seq)
    return [
        major.isNull().cast("int"),
        F.coalesce(major, F.lit(0)),
        F.coalesce(minor, F.lit(-1)),
        F.when(major >= C.THREE_PART_MAJOR, F.coalesce(patch, F.lit(-1))).otherwise(F.lit(-1)),
        type_rank(t),
        seq,
    ]


def latest_key(t="type", major="version.major", minor="version.minor",
               patch="version.patch", seq="seq") -> Column:
    """A struct whose minimum is the highest release: next first, then version descending.

    Missing parts read as 0 and patch counts only from major 2017; rows without a major (other
    than next) come last; ties go to the lower type rank, then the lower seq.
    """
    t, major, minor, patch, seq = _c(t), _c(major), _c(minor), _c(patch), _c(seq)
    return F.struct(
        F.when(t == "next", 0).when(major.isNull(), 2).otherwise(1).alias("k0"),
        (-F.coalesce(major, F.lit(0))).alias("k1"),
        (-F.coalesce(minor, F.lit(0))).alias("k2"),
        F.when(major >= C.THREE_PART_MAJOR, -F.coalesce(patch, F.lit(0))).otherwise(F.lit(0)).alias("k3"),
        type_rank(t).alias("k4"),
        seq.alias("k5"),
    )


def chain_keys(minor="version.minor", patch="version.patch", seq="seq") -> list[Column]:
    """Order of minors within a major: minor, patch (missing parts -1), then stored position."""
    return [F.coalesce(_c(minor), F.lit(-1)), F.coalesce(_c(patch), F.lit(-1)), _c(seq)]


def source_repo_flag(major="version.major", minor="version.minor") -> Column:
    """True for versions built from the public source repository (1592.4 and later)."""
    m, n = F.coalesce(_c(major), F.lit(0)), F.coalesce(_c(minor), F.lit(0))
    since_major, since_minor = C.SOURCE_REPO_SINCE
    return (m > since_major) | ((m == since_major) & (n >= since_minor))


def parse_version_text(text) -> tuple[Column, Column, Column, Column]:
    """Split 'M', 'M.m' or 'M.m.p' (digits only) into (part count, major, minor, patch)."""
    text = _c(text)
    ok = text.rlike(r"^[0-9]+(\.[0-9]+){0,2}\z")
    parts = F.when(ok, F.split(text, r"\."))
    n = F.size(parts)

    def part(i: int) -> Column:
        return F.when(n > i, F.get(parts, i).try_cast("bigint"))

    return F.when(ok, n), part(0), part(1), part(2)
