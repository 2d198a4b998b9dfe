"""Small catalogs built by the tests. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

RELEASE_SCHEMA = (
    "product string, seq bigint, name string, type string, "
    "version struct<major: bigint, minor: bigint, patch: bigint>, "
    "lifecycle struct<released: struct<isodate: string, timestamp: bigint>, "
    "extended: struct<isodate: string, timestamp: bigint>, eol: struct<isodate: string, timestamp: bigint>>, "
    "git struct<commit: string, commit_short: string>, github struct<release: string>, flavors array<string>, "
    "attributes struct<source_repo: boolean>"
)


def ts(day: str, clock: str = "00:00:00") -> int:
    d = dt.datetime.fromisoformat(f"{day}T{clock}").replace(tzinfo=dt.timezone.utc)
    return int(d.timestamp())


def moment(day: str | None, clock: str = "00:00:00", stamp: bool = True):
    if day is None:
        return None
    return (day, ts(day, clock) if stamp else None)


def release(name: str, seq: int = 0, product: str = "p", released=None, extended=None, eol=None,
            commit: str | None = None, short: str | None = None, flavors=None, source_repo=None,
            github: str | None = None, type_: str | None = None, version=None) -> tuple:
    """One stored releases row; version and type are read from the name unless given."""
    if type_ is None:
        type_ = "next" if name == "next" else name.split("-", 1)[0]
    if version is None:
        if name == "next":
            version = (None, None, None)
        else:
            parts = [int(x) for x in name.split("-", 1)[1].split(".")]
            version = tuple(parts + [None] * (3 - len(parts)))
    git = (commit, short) if commit is not None or short is not None else None
    return (product, seq, name, type_, version, (released, extended, eol), git,
            (github,) if github is not None else None, flavors,
            (source_repo,) if source_repo is not None else None)


def releases(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, RELEASE_SCHEMA)


def hexsha(i: int) -> str:
    return f"{i:040x}"
