"""Loading the input tables of a catalog folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relcat import session

TABLES = (
    "releases", "commits", "tags", "published", "declared_flavors", "artifacts",
    "create_requests", "patch_requests", "delete_requests", "catalog_files",
)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``.

    Loading also pins the session settings the operators rely on (UTC session time and
    adaptive execution, see ``relcat.session.configure``).
    """
    session.configure(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
