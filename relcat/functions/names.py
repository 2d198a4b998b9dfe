"""Parsing requested release names such as 'minor-1592.6' or 'next'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAMED_TYPES = ("major", "minor", "nightly", "dev")


def split_name(name) -> Column:
    """Struct {type, major, minor, patch, reason} of a release name.

    'next' is type next without parts. Otherwise the text before the first '-' must be a known
    type and the rest one to three '.'-separated digit groups; else reason names the first
    failing check: no_dash, unknown_type, too_many_parts, not_integer.
    """
    name = F.col(name) if isinstance(name, str) else name
    dash = F.instr(name, "-")
    left = F.substring_index(name, "-", 1)
    right = F.substring(name, dash + 1, 1 << 30)
    parts = F.split(right, r"\.")
    n = F.size(parts)
    digits = F.forall(parts, lambda p: p.rlike(r"^[0-9]+\z"))

    def part(i: int) -> Column:
        return F.when(n > i, F.get(parts, i).try_cast("bigint"))

    fits = F.forall(F.slice(parts, 1, 3), lambda p: p.try_cast("bigint").isNotNull())
    reason = (F.when(name == "next", F.lit(None).cast("string"))
              .when(name.isNull() | (dash == 0), F.lit("no_dash"))
              .when(~left.isin(*NAMED_TYPES), F.lit("unknown_type"))
              .when(n > 3, F.lit("too_many_parts"))
              .when(~digits | ~fits, F.lit("not_integer")))
    ok = reason.isNull() & (name != "next")
    return F.struct(
        F.when(name == "next", F.lit("next")).when(ok, left).alias("type"),
        F.when(ok, part(0)).alias("major"),
        F.when(ok, part(1)).alias("minor"),
        F.when(ok, part(2)).alias("patch"),
        reason.alias("reason"),
    )
