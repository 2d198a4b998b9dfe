"""Exchanged JSON catalog documents as typed rows.

A document is ``{"releases": [...]}`` or a bare array of records. Bodies are parsed on the
executors into VARIANT values, so every member's JSON type can be checked before it is read:
a number written as text reads as null and is reported, instead of being silently cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (output column, JSON path inside a record, Spark type, accepted variant type names)
MEMBERS = (
    ("name", "$.name", "string", ("STRING",)),
    ("type", "$.type", "string", ("STRING",)),
    ("major", "$.version.major", "bigint", ("BIGINT",)),
    ("minor", "$.version.minor", "bigint", ("BIGINT",)),
    ("patch", "$.version.patch", "bigint", ("BIGINT",)),
    ("released_isodate", "$.lifecycle.released.isodate", "string", ("STRING",)),
    ("released_ts", "$.lifecycle.released.timestamp", "bigint", ("BIGINT",)),
    ("extended_isodate", "$.lifecycle.extended.isodate", "string", ("STRING",)),
    ("extended_ts", "$.lifecycle.extended.timestamp", "bigint", ("BIGINT",)),
    ("eol_isodate", "$.lifecycle.eol.isodate", "string", ("STRING",)),
    ("eol_ts", "$.lifecycle.eol.timestamp", "bigint", ("BIGINT",)),
    ("commit", "$.git.commit", "string", ("STRING",)),
    ("commit_short", "$.git.commit_short", "string", ("STRING",)),
    ("github_release", "$.github.release", "string", ("STRING",)),
    ("flavors", "$.flavors", "array<string>", ("ARRAY<STRING>", "ARRAY<VOID>")),
    ("source_repo", "$.attributes.source_repo", "boolean", ("BOOLEAN",)),
)

# Sections that, when present and not null, must be JSON objects.
SECTIONS = ("$.version", "$.lifecycle", "$.lifecycle.released", "$.lifecycle.extended", "$.lifecycle.eol",
            "$.git", "$.github", "$.attributes")


def _member(rec: Column, path: str) -> Column:
    return F.try_variant_get(rec, path, "variant")


def _schema(v: Column) -> Column:
    return F.schema_of_variant(v)


def _typed(rec: Column, name: str, path: str, spark_type: str, accepted) -> tuple[Column, Column]:
    """(value, wrong-type flag) of one member; absent and JSON null read as null, no flag."""
    v = _member(rec, path)
    present = v.isNotNull() & ~F.is_variant_null(v)
    ok = _schema(v).isin(*accepted)
    if name == "major":
        ok = ok | (F.try_variant_get(v, "$", "string") == "next")
    value = F.when(present & _schema(v).isin(*accepted), F.try_variant_get(rec, path, spark_type))
    return value, present & ~ok


def parse_documents(files: DataFrame) -> DataFrame:
    """Documents with their parsed body (``doc``) and record array (``records``)."""
    doc = F.try_parse_json("body")
    base = files.select("path", "product", doc.alias("doc"))
    kind = _schema(F.col("doc"))
    records = (F.when(kind.startswith("ARRAY"), F.try_variant_get("doc", "$", "array<variant>"))
               .otherwise(F.try_variant_get("doc", "$.releases", "array<variant>")))
    has_key = F.try_variant_get("doc", "$.releases", "variant").isNotNull()
    return base.select("path", "product", "doc", records.alias("records"), kind.alias("kind"),
                       has_key.alias("has_key"))


def read_json_catalog(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of every '.json' document, plus rejects (path, seq, reason).

    A document without a 'releases' key gives no rows; one that does not parse gives one
    reject; a member of the wrong JSON type reads as null and gives a reject.
    """
    docs = parse_documents(files.where(F.col("path").endswith(".json")))
    bad_doc = docs.where(F.col("doc").isNull()).select(
        "path", F.lit(None).cast("bigint").alias("seq"), F.lit("unparseable").alias("reason"))
    bad_shape = docs.where(F.col("doc").isNotNull() & F.col("records").isNull()
                           & (F.col("has_key") | F.col("kind").startswith("ARRAY"))).select(
        "path", F.lit(None).cast("bigint").alias("seq"), F.lit("releases_not_an_array").alias("reason"))
    recs = docs.select("path", "product", F.posexplode("records").alias("seq", "rec"))
    cols, flags = [], []
    for name, path, spark_type, accepted in MEMBERS:
        value, wrong = _typed(F.col("rec"), name, path, spark_type, accepted)
        cols.append(value.alias(name))
        flags.append(F.when(wrong, F.lit(f"wrong_type:{path[2:]}")))
    for path in SECTIONS:
        v = _member(F.col("rec"), path)
        bad_section = v.isNotNull() & ~F.is_variant_null(v) & ~_schema(v).startswith("OBJECT")
        flags.append(F.when(bad_section, F.lit(f"wrong_type:{path[2:]}")))
    not_object = ~_schema(F.col("rec")).startswith("OBJECT")
    typed = recs.select("path", "product", F.col("seq").cast("bigint").alias("seq"), *cols,
                        F.array_compact(F.array(F.when(not_object, F.lit("not_an_object")), *flags)).alias("_why"))
    rows = typed.drop("_why")
    bad_members = typed.select("path", "seq", F.explode("_why").alias("reason"))
    return rows, bad_doc.unionByName(bad_shape).unionByName(bad_members)


# Cross-check SQL (DuckDB, tables as views): typed rows of the JSON documents.
def _member_sql(name: str, path: str, spark_type: str) -> str:
    kind = f"json_type(rec, '{path}')"
    if spark_type == "bigint":
        return f"CASE WHEN {kind} IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(rec, '{path}') AS BIGINT) END AS {name}"
    if spark_type == "boolean":
        return f"CASE WHEN {kind} = 'BOOLEAN' THEN CAST(json_extract(rec, '{path}') AS BOOLEAN) END AS {name}"
    if spark_type.startswith("array"):
        return f"CASE WHEN {kind} = 'ARRAY' THEN CAST(json_extract(rec, '{path}') AS VARCHAR[]) END AS {name}"
    return f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(rec, '{path}') END AS \"{name}\""


READ_JSON_CATALOG_SQL = f"""
WITH f AS (SELECT path, product, body FROM catalog_files WHERE ends_with(path, '.json') AND json_valid(body)),
d AS (SELECT path, product, CASE WHEN json_type(body) = 'ARRAY' THEN CAST(body AS JSON)
                                 ELSE json_extract(body, '$.releases') END AS recs FROM f),
e AS (SELECT path, product, recs, unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS i FROM d WHERE json_type(recs) = 'ARRAY'),
x AS (SELECT path, product, CAST(i AS BIGINT) AS seq, json_extract(recs, '$[' || i || ']') AS rec FROM e)
SELECT path, product, seq, {", ".join(_member_sql(n, p, t) for n, p, t, _ in MEMBERS)} FROM x
"""
