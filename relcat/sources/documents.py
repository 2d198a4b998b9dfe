"""Exchange documents: one JSON or YAML text for all releases of a product, or of one type.

A document is by nature one text, so one task assembles it; its size is that of one product's
releases. Records are written as text on the executors, without Python, and only the finished
texts are put in a row, in stored order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relcat.functions import versions as V
from relcat.operators.catalog import PAIRS, nested

#: Characters that a YAML reader takes for line breaks or refuses when they are not escaped.
YAML_UNSAFE = "[\\x7F-\\x9F\\x{2028}\\x{2029}\\x{FEFF}\\x{FFFE}\\x{FFFF}]"


def record_json(flavors: bool = True) -> Column:
    """Compact JSON of a stored row: name, type, version, lifecycle, git, github, flavors (unless
    left out), attributes, in that order.

    Null sections and members are omitted, while a section that is present but empty stays
    as ``{}``; next's major is written as "next".
    """
    major = (F.when(F.col("type") == "next", F.parse_json(F.lit('"next"')))
             .otherwise(F.col("version.major").cast("variant")))
    version = F.when(F.col("version").isNotNull(),
                     F.struct(major.alias("major"), F.col("version.minor").alias("minor"),
                              F.col("version.patch").alias("patch")))
    rec = F.struct(F.col("name"), F.col("type"), version.alias("version"), F.col("lifecycle"), F.col("git"),
                   F.col("github"), *[F.col("flavors")] * flavors, F.col("attributes"))
    return F.to_json(rec, {"ignoreNullFields": "true"})


def yaml_text(text: Column) -> Column:
    """A double-quoted YAML scalar, which every reader takes for text whatever it looks like."""
    json = F.to_json(F.struct(text.alias("t")))  # JSON text is YAML text but for a few characters
    quoted = F.substring(json, 6, F.length(json) - 6)
    escaped = F.array_join(F.transform(F.regexp_extract_all(quoted, F.lit("(?s)."), F.lit(0)), lambda c: F.when(
        c.rlike(YAML_UNSAFE), F.concat(F.lit("\\u"), F.lpad(F.hex(F.ascii(c)), 4, "0"))).otherwise(c)), "")
    return F.when(text.isNotNull(), F.when(quoted.rlike(YAML_UNSAFE), escaped).otherwise(quoted))


def _mapping(depth: int, members: dict[str, Column]) -> Column:
    """A YAML mapping of ``members``, whose values begin with what separates them from their key."""
    lines = F.array_compact(F.array(*[F.concat(F.lit("\n" + "  " * depth + key + ":"), value)
                                      for key, value in members.items()]))
    return F.when(F.size(lines) == 0, F.lit(" {}")).otherwise(F.array_join(lines, ""))


def record_yaml() -> Column:
    """A stored row as an item of a YAML list in block style, with the members of ``record_json``."""
    def scalar(value: Column) -> Column:
        return F.concat(F.lit(" "), value.cast("string"))

    def text(name: str) -> Column:
        return F.concat(F.lit(" "), yaml_text(F.col(name)))

    def section(name: str, depth: int, members: dict[str, Column]) -> Column:
        return F.when(F.col(name).isNotNull(), _mapping(depth, members))

    major = F.when(F.col("type") == "next", F.lit(' "next"')).otherwise(scalar(F.col("version.major")))
    items = F.transform("flavors", lambda f: F.concat(F.lit("\n  - "), F.coalesce(yaml_text(f), F.lit("null"))))
    record = _mapping(1, {
        "name": text("name"), "type": text("type"),
        "version": section("version", 2, {"major": major, "minor": scalar(F.col("version.minor")),
                                          "patch": scalar(F.col("version.patch"))}),
        "lifecycle": section("lifecycle", 2, {p: section(f"lifecycle.{p}", 3, {
            "isodate": text(f"lifecycle.{p}.isodate"), "timestamp": scalar(F.col(f"lifecycle.{p}.timestamp"))})
            for p in PAIRS}),
        "git": section("git", 2, {part: text(f"git.{part}") for part in ("commit", "commit_short")}),
        "github": section("github", 2, {"release": text("github.release")}),
        "flavors": F.when(F.size("flavors") > 0, F.array_join(items, "")).when(F.size("flavors") == 0, F.lit(" []")),
        "attributes": section("attributes", 2, {"source_repo": scalar(F.col("attributes.source_repo"))}),
    })
    # the first member stands on the line of the item's dash
    return F.when(F.startswith(record, F.lit("\n")), F.concat(F.lit("\n- "), F.substring(record, 4, 1 << 30))
                  ).otherwise(F.concat(F.lit("\n-"), record))


def documents(df: DataFrame, record: Column, keys: Sequence[str], order: Sequence[str | Column],
              frame: tuple[str, str, str] = ('{"releases":[', ",", "]}")) -> DataFrame:
    """(keys, body, rows): the ``record`` texts of all rows with the same ``keys`` in one document.

    ``frame`` is the text before, between and after the records. Rows that tie in ``order`` follow
    their texts.
    """
    keyed = df.select(*keys, F.struct(*[F.struct(o).alias(f"k{i}") for i, o in enumerate(order)],
                                      record.alias("text")).alias("r"))
    start, between, end = frame
    grouped = keyed.groupBy(*keys).agg(F.sort_array(F.collect_list("r")).alias("records"), F.count(F.lit(1)).alias("rows"))
    texts = F.array_join(F.transform("records", lambda r: r["text"]), between)
    return grouped.select(*keys, F.concat(F.lit(start), texts, F.lit(end)).alias("body"), "rows")


def envelopes(releases: DataFrame, by_type: bool = True) -> DataFrame:
    """(product, type, body, rows): each product's rows of one type as one JSON envelope, or with
    ``by_type`` false all of them, without the column type."""
    stored = releases if "version" in releases.columns else nested(releases)
    return documents(stored, record_json(), ["product", "type"] if by_type else ["product"],
                     [V.type_rank("type"), "seq"])


def yaml_documents(releases: DataFrame) -> DataFrame:
    """(product, body, rows): each product's whole catalog as one YAML document."""
    stored = releases if "version" in releases.columns else nested(releases)
    return documents(stored, record_yaml(), ["product"], [V.type_rank("type"), "seq"], ("releases:", "", "\n"))


def write_documents(docs: DataFrame, folder: str, dealt: bool = False) -> DataFrame:
    """Write every document as one text file, in folders named by its keys; return the documents.

    Documents are dealt to tasks by their keys first, unless they are ``dealt`` already.
    """
    keys = [c for c in docs.columns if c not in ("body", "rows")]
    rows = docs if dealt else docs.repartition(*keys)
    rows.select(*keys, "body").write.mode("errorifexists").partitionBy(*keys).text(folder)
    return docs


def export_documents(releases: DataFrame, folder: str, by_type: bool = True) -> DataFrame:
    """Write one JSON document per product and type, or per product, under ``folder``.

    Files land in ``{folder}/product=P/type=T/`` as a single text file each.
    """
    return write_documents(envelopes(releases, by_type), folder)


def export_yaml_catalog(releases: DataFrame, folder: str) -> DataFrame:
    """Write one YAML document per product under ``folder``, for people to edit."""
    return write_documents(yaml_documents(releases), folder)
