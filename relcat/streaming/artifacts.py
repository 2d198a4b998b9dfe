"""Streaming index of stored build objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from relcat.functions import flavors as FL
from relcat.sources.artifacts import classify, parsed_path
from relcat.streaming.common import StreamPaths, file_stream, run_until_done, table_rows, with_trigger

KEY = ["product", "path"]


def start_artifact_index(spark: SparkSession, source: str, glob: str, schema, paths: StreamPaths,
                         every: str | None = None, files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start keeping the parsed listing up to date as listing rows arrive.

    Qualifying paths keep their largest known size in state; each micro-batch writes the keys
    it changed to its own folder, and skipped paths go to the rejects folder. Reading the
    index merges the batches, so a replayed batch changes nothing.
    """
    stream = classify(file_stream(spark, source, glob, schema, files_per_trigger))
    index = (stream.where("qualifies").groupBy(*KEY).agg(F.max("size_bytes").alias("size_bytes")))

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{paths.table}/batch_id={batch_id}")

    def write_rejects(df: DataFrame, batch_id: int) -> None:
        df.select("product", "path").write.mode("overwrite").parquet(f"{paths.rejects}/batch_id={batch_id}")

    q1 = with_trigger(index.writeStream.outputMode("update").foreachBatch(write)
                      .option("checkpointLocation", paths.checkpoint + "/index"), every).start()
    q2 = with_trigger(stream.where(~F.col("qualifies")).writeStream.outputMode("append").foreachBatch(write_rejects)
                      .option("checkpointLocation", paths.checkpoint + "/rejects"), every).start()
    return [q1, q2]


def stream_artifact_index(spark: SparkSession, source: str, glob: str, schema, paths: StreamPaths,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Process every listing row available now, then return the index."""
    for q in start_artifact_index(spark, source, glob, schema, paths, None, files_per_trigger):
        run_until_done(q)
    return artifact_index_table(spark, paths.table)


def merge_index(rows: DataFrame) -> DataFrame:
    """Stored index rows merged to one row per (product, path) with the largest known size."""
    return rows.groupBy(*KEY).agg(F.max("size_bytes").alias("size_bytes"))


def artifact_index_table(spark: SparkSession, table: str) -> DataFrame:
    """The index: stored batches merged per (product, path), parsed into its parts."""
    merged = merge_index(table_rows(spark, table))
    p = parsed_path(F.col("path"))
    return merged.select("product", "path", p["flavor"].alias("flavor"), p["version_string"].alias("version_string"),
                         p["commit_short"].alias("commit_short"), p["ext"].alias("ext"),
                         FL.platform(p["flavor"]).alias("platform"), "size_bytes")
