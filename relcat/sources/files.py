"""Catalog documents and artifact stores read straight from a file system.

The table-based readers take DataFrames shaped like ``catalog_files`` (path, product, body)
and ``artifacts`` (product, path, size_bytes, last_modified). These functions build those
DataFrames from folders, so the same operators work on files:

* documents laid out as ``catalogs/{product}/releases-{type}.json`` and
  ``manifests/{product}/*.yaml`` under one root, each file read whole by one task;
* documents written by ``export_documents`` (``product=P/type=T/`` folders), where a type
  filter prunes the folders that are read;
* an object store laid out as ``{product}/objects/...``, listed without reading contents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relcat.operators.filters import type_in


def _relative(path, root: str):
    """``path`` (a file URI or path) relative to the folder ``root``."""
    prefix = root.rstrip("/").removeprefix("file:") + "/"
    plain = F.regexp_replace(path, "^file:", "")
    return F.substring(plain, F.instr(plain, prefix) + len(prefix), 1 << 30)


def read_document_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, product, body) for every JSON catalog and YAML manifest under ``root``."""
    raw = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.{json,yaml}")
    rel = raw.select(_relative(F.col("_metadata.file_path"), root).alias("path"), F.col("value").alias("body"))
    return rel.select("path", F.split("path", "/").getItem(1).alias("product"), "body")


def read_exported_documents(spark: SparkSession, folder: str, types: Sequence[str] | None = None) -> DataFrame:
    """(path, product, type, body) of an ``export_documents`` folder, only the given types."""
    df = spark.read.text(folder)
    if types is not None:
        df = df.where(type_in(types))
    return df.select(F.concat(F.lit("catalogs/"), "product", F.lit("/releases-"), "type", F.lit(".json")).alias("path"),
                     "product", "type", F.col("value").alias("body"))


def list_store(spark: SparkSession, root: str) -> DataFrame:
    """(product, path, size_bytes, last_modified) of every object under ``{root}/{product}/``.

    Only file metadata is selected, so object contents are never read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
             .select("path", "length", "modificationTime"))
    rel = _relative(F.col("path"), root)
    return files.select(F.split(rel, "/").getItem(0).alias("product"),
                        F.regexp_replace(rel, "^[^/]*/", "").alias("path"),
                        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("last_modified"))
