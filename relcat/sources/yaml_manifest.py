"""Hand-written YAML release manifests as typed rows.

YAML has no Spark reader, so each manifest body is parsed by PyYAML inside a ``mapInPandas``
task; the documents arrive as rows of a table and are spread over the cluster like any other.
Missing timestamps stay missing here: completion is a separate step.
"""

from __future__ import annotations

import datetime as _dt
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relcat import config as C
from relcat.sources.json_catalog import MEMBERS

# Ship this module's parsing functions to executors by value, so that executors do not need
# the library installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUT_SCHEMA = (
    "path string, product string, seq bigint, name string, type string, major bigint, "
    "released_isodate string, released_ts bigint, extended_isodate string, extended_ts bigint, "
    "eol_isodate string, eol_ts bigint, minor bigint, patch bigint, commit string, commit_short string, "
    "github_release string, flavors array<string>, source_repo boolean, reason string"
)
ROW_COLUMNS = [c.split(" ")[0] for c in OUT_SCHEMA.split(", ")][:-1]


def _text(v):
    if isinstance(v, (_dt.datetime, _dt.date)):
        return v.isoformat()
    return v if isinstance(v, str) else None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None


def _bool(v):
    return v if isinstance(v, bool) else None


def _texts(v):
    return v if isinstance(v, list) and all(isinstance(x, str) for x in v) else None


READERS = {"string": _text, "bigint": _int, "boolean": _bool, "array<string>": _texts}


def _read_item(item: dict, members) -> tuple[dict, list[str]]:
    """The typed members of one item, and the paths of values and sections of the wrong type."""
    row, wrong = {}, []
    for name, path, kind, _ in members:
        value, steps = item, path[2:].split(".")
        for i, step in enumerate(steps):
            value = value.get(step)
            if i < len(steps) - 1 and not isinstance(value, dict):
                if value is not None:
                    wrong.append(".".join(steps[:i + 1]))
                value = None
                break
        row[name] = READERS[kind](value)
        if value is not None and row[name] is None and not (name == "major" and value == "next"):
            wrong.append(".".join(steps))
    return row, list(dict.fromkeys(wrong))


def _parse_body(path: str, product: str, body: str, types, members) -> list[dict]:
    """Item rows, which have no reason, and reject rows, which have one."""
    import yaml

    try:
        doc = yaml.safe_load(body) if body is not None else None
    except (yaml.YAMLError, ValueError):  # ValueError: a date that does not exist
        return [{"path": path, "product": product, "reason": "unparseable"}]
    items = doc.get("releases") if isinstance(doc, dict) else None
    if not isinstance(items, list) or not items:
        return [{"path": path, "product": product, "reason": "no_releases"}]
    out = []
    for i, item in enumerate(items):
        place = {"path": path, "product": product, "seq": i}
        kind = item.get("type") if isinstance(item, dict) else None
        if not isinstance(kind, str) or kind not in types:
            out.append({**place, "reason": "unknown_type"})
            continue
        row, wrong = _read_item(item, members)
        out.append({**place, **row})
        out += [{**place, "reason": f"wrong_type:{member}"} for member in wrong]
    return out


def _batch_parser(types: tuple, members: tuple, columns: list):
    """The per-partition parser; it carries its settings so that executors need nothing else."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, product, body in zip(pdf["path"], pdf["product"], pdf["body"]):
                rows.extend(_parse_body(path, product, body, types, members))
            yield pd.DataFrame({c: pd.Series([r.get(c) for r in rows], dtype=object)
                                for c in columns + ["reason"]})
    return parse


def parse_manifests(files: DataFrame) -> DataFrame:
    """Every '.yaml' document parsed: item rows and reject rows (``reason`` not null)."""
    docs = files.where(F.col("path").endswith(".yaml")).select("path", "product", "body")
    return docs.mapInPandas(_batch_parser(tuple(C.RELEASE_TYPES), MEMBERS, list(ROW_COLUMNS)), OUT_SCHEMA)


def manifest_rows(parsed: DataFrame) -> DataFrame:
    """The item rows among what ``parse_manifests`` gives."""
    return parsed.where(F.col("reason").isNull()).select(*ROW_COLUMNS)


def manifest_rejects(parsed: DataFrame) -> DataFrame:
    """(path, item position, reason) of files and items that could not be read, and of values of the
    wrong type, which read as null in their item's row."""
    return parsed.where(F.col("reason").isNotNull()).select("path", "seq", "reason")


def read_yaml_manifests(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of the YAML manifests."""
    parsed = parse_manifests(files)
    return manifest_rows(parsed), manifest_rejects(parsed)
