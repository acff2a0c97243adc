"""Shared working folders for jobs that write intermediate or output tables.

Jobs that need scratch space (streaming state, published topic folders,
results tables) place it under the cluster's checkpoint folder, read from
the session (``spark.checkpoint.dir`` or the SparkContext's checkpoint
directory).  That folder is on shared storage, so every executor and a
restarted driver see the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` or the SparkContext's checkpoint
    directory.  In local mode, where driver and executor are one process, it
    defaults to a new temporary folder; on a cluster there is no default, as a
    folder that isn't shared would lose rows.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        getter = getattr(spark.sparkContext, "getCheckpointDir", None)
        root = getter() if getter else None
    if not root:
        if spark.sparkContext.master.split("[")[0] == "local":
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeflow-"))
            return str(spark.sparkContext.getCheckpointDir()).rstrip("/")
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return str(root).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder (not created yet)."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new work folder and read back, for rows that are costly to make and read more than once."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
