"""Streaming commit history: a deduplicated commit table and each day's build commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from relcat import config as C
from relcat.functions import dates as D
from relcat.operators.lookups import as_of_days, calendar_days
from relcat.streaming.common import (StreamPaths, batch_writer, file_stream, run_until_done, table_rows,
                                     with_trigger)

COMMIT_KEY = ["product", "branch", "commit"]


def start_commit_ingest(spark: SparkSession, source: str, glob: str, schema, paths: StreamPaths,
                        every: str | None = None, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start ingesting commit files into a table with one row per (product, branch, commit).

    Deduplication keeps every key ever seen in the state store (RocksDB), so a late or
    repeated row is recognised however old it is; nothing is dropped by a watermark. The
    Parquet sink commits each micro-batch through its own log, so a restart from the
    checkpoint neither loses nor repeats rows.
    """
    stream = file_stream(spark, source, glob, schema, files_per_trigger)
    writer = (stream.dropDuplicates(COMMIT_KEY)
              .select("product", "branch", "commit", "parent", "committed_at", "subject")
              .writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", paths.checkpoint))
    return with_trigger(writer, every).start(paths.table)


def ingest_commit_stream(spark: SparkSession, source: str, glob: str, schema, paths: StreamPaths,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Ingest everything available now, then return the deduplicated commit table."""
    run_until_done(start_commit_ingest(spark, source, glob, schema, paths, None, files_per_trigger))
    return spark.read.schema(schema).parquet(paths.table).select(
        "product", "branch", "commit", "parent", "committed_at", "subject")


def start_nightly_builds(spark: SparkSession, source: str, glob: str, schema, paths: StreamPaths,
                         every: str | None = None, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start maintaining each product's best main commit per build day as commits stream in.

    The stream keeps max(committed_at, commit) per (product, build day) in state and writes
    the keys each micro-batch changed; a late commit updates its own day, and every later
    day sees it through the running maximum computed when the table is read.
    """
    stream = file_stream(spark, source, glob, schema, files_per_trigger)
    daily = (stream.where(F.col("branch") == C.BUILD_BRANCH)
             .groupBy("product", D.build_day("committed_at").alias("day"))
             .agg(F.max(F.struct("committed_at", "commit")).alias("best")))
    writer = (daily.writeStream.outputMode("update").foreachBatch(batch_writer(paths.table))
              .option("checkpointLocation", paths.checkpoint))
    return with_trigger(writer, every).start()


def stream_nightly_builds(spark: SparkSession, source: str, glob: str, schema, paths: StreamPaths,
                          end: str = C.DEFAULT_CALENDAR_END, files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available now, then return each product's build commit per day."""
    run_until_done(start_nightly_builds(spark, source, glob, schema, paths, None, files_per_trigger))
    return nightly_builds_table(spark, paths.table, end)


def merge_daily(rows: DataFrame) -> DataFrame:
    """Stored daily rows merged to one best commit per (product, build day)."""
    return rows.groupBy("product", "day").agg(F.max("best").alias("best"))


def nightly_builds_table(spark: SparkSession, table: str, end: str = C.DEFAULT_CALENDAR_END) -> DataFrame:
    """Per product and day, from its first build day to ``end``, the as-of build commit."""
    stored = merge_daily(table_rows(spark, table))
    spans = stored.groupBy("product").agg(F.min("day").alias("first"))
    last = F.lit(end).cast("date")
    days = calendar_days(spans.where(F.col("first") <= last), F.col("first"), last)
    found = as_of_days(stored, days).where(F.col("best").isNotNull())
    return found.select("product", "day", F.col("best.commit").alias("commit"),
                        F.col("best.committed_at").alias("committed_at"))


# Cross-check SQL (DuckDB, tables as views): the final tables the streams converge to.
INGEST_COMMIT_STREAM_SQL = """
SELECT product, branch, "commit", any_value(parent) AS parent, any_value(committed_at) AS committed_at,
       any_value(subject) AS subject
FROM commits GROUP BY product, branch, "commit"
"""

STREAM_NIGHTLY_BUILDS_SQL = """
WITH c AS (SELECT product, committed_at, "commit" FROM commits WHERE branch = 'main'),
s AS (SELECT product, min(CAST(committed_at - INTERVAL 6 HOUR - INTERVAL 1 MICROSECOND AS DATE) + 1) AS first FROM c
      GROUP BY ALL),
d AS (SELECT product, CAST(unnest(generate_series(CAST(first AS TIMESTAMP), TIMESTAMP '2026-12-31', INTERVAL 1 DAY))
        AS DATE) AS day FROM s WHERE first <= DATE '2026-12-31'),
b AS (SELECT d.product, d.day, (SELECT (c.committed_at, c."commit") FROM c WHERE c.product = d.product
        AND c.committed_at <= CAST(CAST(d.day AS TIMESTAMP) + INTERVAL 6 HOUR AS TIMESTAMPTZ)
        ORDER BY c.committed_at DESC, c."commit" DESC LIMIT 1) AS best FROM d)
SELECT product, day, best[2] AS "commit", best[1] AS committed_at FROM b WHERE best IS NOT NULL
"""
