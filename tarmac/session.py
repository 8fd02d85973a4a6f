"""Where jobs keep their checkpoints, topics and tables.

Streaming checkpoints and written tables must live on storage that every
executor and the driver share. The session names that place in
``spark.checkpoint.dir`` (or through ``SparkContext.setCheckpointDir``); jobs
create their own sub-folders below it. Only a session with a local master,
where driver and executors are one machine, falls back to a fresh temporary
folder when none is set; on a cluster an unset folder is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to storage that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tarmac/{job}-{uuid.uuid4().hex[:12]}"


def durable(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, so that lost executors cost no earlier work."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
