"""Where jobs write: a fresh folder under the cluster's shared checkpoint directory.

The location comes from the session (`spark.checkpoint.dir`, or the
SparkContext's checkpoint directory). Each run takes a new, uniquely named
sub-folder, so reruns never overwrite or delete earlier output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the session.

    On a local master with none configured, a private temporary folder is set
    as the checkpoint directory; a cluster job without one is refused, since a
    machine-local folder is not visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="cratedig-")
        spark.sparkContext.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """The name of a new folder for one run of `job` under the shared directory."""
    return f"{shared_dir(spark)}/cratedig/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """The frame written to a new folder and read from there: nothing before it runs again, and its true size is known to later joins."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
