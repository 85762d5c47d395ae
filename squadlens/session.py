"""Where jobs put the files they write: the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster this must be a shared file system (HDFS, S3, ...), never a
    machine-local folder, so that lost executors do not lose written data.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/squadlens/{name}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Checkpoint a DataFrame to the shared checkpoint folder and return it.

    The result no longer depends on its inputs: it survives lost executors and
    stays fixed even if the inputs change afterwards.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
