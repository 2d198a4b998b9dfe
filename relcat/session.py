"""Session settings and the shared work folder."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the operators rely on: UTC session time, adaptive execution (runtime
    join choice, skew splitting, partition coalescing) and lenient JSON key handling."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # exchanged JSON documents may repeat a key; the last value wins, as in common JSON readers
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, snapshots and stream state.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the checkpoint folder
    already set on the SparkContext). Only a local session without either gets a fresh
    private folder; on a cluster one of them is required, because a machine-local folder
    would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="relcat-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, never reused folder under the work root for one run of one job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{work_root(spark)}/relcat/{kind}/{stamp}-{uuid.uuid4().hex[:8]}"


def stable(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used between the steps of long jobs, so that plans stay small and a lost executor
    re-reads the checkpoint instead of recomputing every earlier step.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
