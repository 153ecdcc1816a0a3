"""Where a job writes the tables it makes when the caller names no folder.

On a cluster every written table must sit in storage that all executors and
the driver share, so the folder comes from the session's checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).  Only a
local-mode session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set to a fresh folder only in local mode."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nightsky-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and go on from the stored rows."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
