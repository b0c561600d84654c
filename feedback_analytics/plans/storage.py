"""Where jobs write their tables: a run folder under the session's checkpoint directory.

On a cluster `spark.checkpoint.dir` names a shared, durable folder (HDFS,
object storage); every written table and every streaming checkpoint lives
under it, never on a machine-local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; an error when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder for job outputs"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` (nothing is overwritten across runs)."""
    return f"{checkpoint_root(spark)}/feedback_analytics/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and read it back: later steps start from the files, whichever executor is lost."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
