"""Session helpers: shared storage for written tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library expects; builders of a session may apply them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def shared_root(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and written tables.

    This is the cluster's ``spark.checkpoint.dir``. A session in local mode, whose driver and tasks
    share one disk, may leave it unset: the folder ``_toonlake`` under the warehouse directory is
    used then. On a cluster a missing setting is an error, because no local folder can be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_toonlake"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of the job ``name``."""
    return f"{shared_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept on shared storage, so lost executors cost nothing."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`checkpointed`, but as compressed Parquet whose columns can be read singly."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
