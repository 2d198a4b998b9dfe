"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output tables."""
    checkpoint: str
    table: str
    rejects: str | None = None


def file_stream(spark: SparkSession, folder: str, glob: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet tables of ``folder`` matching ``glob`` as a stream, in file arrival order.

    A table is one file or a folder of files. Braces make any ``glob`` a pattern, which Spark
    looks up anew for every micro-batch and which may name a single file.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{{{glob}}}")


def batch_writer(path: str):
    """foreachBatch function writing each micro-batch to its own ``batch_id`` folder.

    Re-running a batch after a restart overwrites that batch's folder, so every batch is
    stored exactly once.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def with_trigger(writer, every: str | None):
    """Run once over everything available (``every`` None) or every ``every`` (e.g. '1 minute')."""
    return writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)


def run_until_done(query) -> None:
    """Wait for an available-now query to drain its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


COMPACTIONS = "_compactions"


def _last_compaction(spark: SparkSession, table: str):
    """(last batch id covered, folder) of the newest compaction of ``table``, or None."""
    try:
        log = spark.read.parquet(f"{table}/{COMPACTIONS}/log")
    except AnalysisException:
        return None
    row = log.agg(F.max(F.struct("upto", "folder")).alias("m")).select("m.upto", "m.folder").first()
    return None if row is None or row[0] is None else (row[0], row[1])


def table_rows(spark: SparkSession, table: str) -> DataFrame:
    """Rows of a batch-folder table: the newest compaction plus the batches written after it.

    Batch folders are partitions ``batch_id=N``; a filter on ``batch_id`` prunes the ones a
    compaction already covers.
    """
    batches = spark.read.parquet(table)
    last = _last_compaction(spark, table)
    if last is None:
        return batches.drop("batch_id")
    upto, folder = last
    later = batches.where(F.col("batch_id") > upto).drop("batch_id")
    return spark.read.schema(later.schema).parquet(folder).unionByName(later)


def compact(spark: SparkSession, table: str, merge) -> str:
    """Write ``merge(rows)`` of a batch-folder table as a compaction and log it.

    ``merge`` reduces the rows to the same content with fewer rows (for example a max per
    key). Later reads start from the compaction and skip the batches it covers. Nothing is
    deleted; the covered batch folders can be retired by the storage's retention rules.
    """
    upto = spark.read.parquet(table).agg(F.max("batch_id")).first()[0]
    if upto is None:
        raise ValueError(f"no batches to compact in {table}")
    batches = spark.read.parquet(table)
    covered = batches.where(F.col("batch_id") <= upto)
    last = _last_compaction(spark, table)
    if last is None:
        rows = covered.drop("batch_id")
    else:
        newer = covered.where(F.col("batch_id") > last[0]).drop("batch_id")
        rows = spark.read.schema(newer.schema).parquet(last[1]).unionByName(newer)
    folder = f"{table}/{COMPACTIONS}/upto-{upto}-{uuid.uuid4().hex[:8]}"
    merge(rows).write.mode("errorifexists").parquet(folder)
    spark.createDataFrame([(int(upto), folder)], "upto bigint, folder string").coalesce(1).write.mode(
        "append").parquet(f"{table}/{COMPACTIONS}/log")
    return folder
