"""Applying patch requests to the catalog as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from relcat.operators.changes import patch_releases
from relcat.operators.quality import check_patch_requests
from relcat.streaming.common import StreamPaths, file_stream, run_until_done, table_rows, with_trigger


def start_patch_requests(spark: SparkSession, releases: DataFrame, source: str, glob: str, schema,
                         paths: StreamPaths, every: str | None = None,
                         files_per_trigger: int | None = None) -> StreamingQuery:
    """Check each arriving batch of patch requests against the catalog and keep the valid
    ones; invalid requests go to the rejects folder as they arrive.

    The catalog is the stored releases patched by every accepted request; per field the
    value of the highest request_seq wins, whatever the arrival order, so replaying a batch
    after a restart changes nothing.
    """
    stream = file_stream(spark, source, glob, schema, files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.join(check_patch_requests(batch, releases), ["request_seq", "product"]).persist()
        checked.write.mode("overwrite").parquet(f"{paths.table}/batch_id={batch_id}")
        checked.where(~F.col("valid")).select("request_seq", "product", "name", "reason").write.mode(
            "overwrite").parquet(f"{paths.rejects}/batch_id={batch_id}")
        checked.unpersist()

    return with_trigger(stream.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint),
                        every).start()


def patched_catalog(spark: SparkSession, releases: DataFrame, schema, paths: StreamPaths) -> DataFrame:
    """The catalog patched by every request the stream has accepted so far."""
    accepted = table_rows(spark, paths.table).where("valid").select(*schema.fieldNames())
    patched, _ = patch_releases(releases, accepted)
    return patched


def stream_patch_requests(spark: SparkSession, releases: DataFrame, source: str, glob: str, schema,
                          paths: StreamPaths, files_per_trigger: int | None = None) -> DataFrame:
    """Apply every request available now, then return the patched catalog."""
    run_until_done(start_patch_requests(spark, releases, source, glob, schema, paths, None, files_per_trigger))
    return patched_catalog(spark, releases, schema, paths)
