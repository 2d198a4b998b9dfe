"""The flat working form of a catalog row and its way back to the stored, nested form.

Stored rows nest the version, lifecycle pairs, git and github sections. Most operators read a
handful of leaves, so they work on one flat row per release with these columns:

product, seq, name, type, major, minor, patch, released_isodate, released_ts,
extended_isodate, extended_ts, eol_isodate, eol_ts, commit, commit_short, github_release,
flavors, source_repo
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIRS = ("released", "extended", "eol")

FLAT_COLUMNS = (
    "product", "seq", "name", "type", "major", "minor", "patch",
    "released_isodate", "released_ts", "extended_isodate", "extended_ts",
    "eol_isodate", "eol_ts", "commit", "commit_short", "github_release", "flavors", "source_repo",
)

FLAT_SCHEMA = (
    "product string, seq bigint, name string, type string, major bigint, minor bigint, "
    "patch bigint, released_isodate string, released_ts bigint, extended_isodate string, "
    "extended_ts bigint, eol_isodate string, eol_ts bigint, commit string, commit_short string, "
    "github_release string, flavors array<string>, source_repo boolean"
)


def flat_columns() -> list[Column]:
    """Column expressions that read a stored releases row into the flat form."""
    cols = [F.col("product"), F.col("seq"), F.col("name"), F.col("type"),
            F.col("version.major").alias("major"), F.col("version.minor").alias("minor"),
            F.col("version.patch").alias("patch")]
    for p in PAIRS:
        cols += [F.col(f"lifecycle.{p}.isodate").alias(f"{p}_isodate"),
                 F.col(f"lifecycle.{p}.timestamp").alias(f"{p}_ts")]
    cols += [F.col("git.commit").alias("commit"), F.col("git.commit_short").alias("commit_short"),
             F.col("github.release").alias("github_release"), F.col("flavors"),
             F.col("attributes.source_repo").alias("source_repo")]
    return cols


def flat(releases: DataFrame) -> DataFrame:
    """Stored releases rows in flat form (already flat input passes through)."""
    if "version" not in releases.columns:
        return releases
    return releases.select(*flat_columns())


def pair(p: str) -> Column:
    """A lifecycle pair of a flat row as a struct, null when both members are null."""
    iso, ts = F.col(f"{p}_isodate"), F.col(f"{p}_ts")
    return F.when(iso.isNotNull() | ts.isNotNull(),
                  F.struct(iso.alias("isodate"), ts.alias("timestamp")))


def nested(df: DataFrame, **more: Column) -> DataFrame:
    """Flat rows back in the stored releases layout, with ``more`` columns; sections without any
    value are null."""
    def section(**members: Column) -> Column:
        cond = None
        for c in members.values():
            cond = c.isNotNull() if cond is None else (cond | c.isNotNull())
        return F.when(cond, F.struct(*[c.alias(k) for k, c in members.items()]))

    return df.select(
        "product", "seq", "name", "type",
        F.struct(F.col("major"), F.col("minor"), F.col("patch")).alias("version"),
        F.struct(*[pair(p).alias(p) for p in PAIRS]).alias("lifecycle"),
        section(commit=F.col("commit"), commit_short=F.col("commit_short")).alias("git"),
        section(release=F.col("github_release")).alias("github"),
        F.col("flavors"),
        section(source_repo=F.col("source_repo")).alias("attributes"),
        *[c.alias(name) for name, c in more.items()],
    )
