"""Published tables as complete versions, so that readers never see a half-written one.

Each publication writes its rows into a folder of its own.  Only when all of them are there does one more row in
the table's log name that folder, and readers go by the newest log entry.  A build that fails at any point has no
entry: readers keep the version they had, and nobody can restore the failed one.  Going back to an earlier
version is one more log entry.  No version is ever changed or deleted.

One job at a time may publish a table.  Any number may read it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "entry bigint, version int, folder string, published_at timestamp"


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table in the folder ``path``, or None when it is missing or empty; any other failure is raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def history(spark: SparkSession, dest: str) -> DataFrame | None:
    """Every publication and restoration of the table at ``dest``: the greatest ``entry`` is in force."""
    return read_stored(spark, f"{dest}/log", LOG_SCHEMA)


def _last(spark: SparkSession, dest: str, order: str, version: int | None = None):
    log = history(spark, dest)
    if log is not None and version is not None:
        log = log.where(F.col("version") == version)
    return None if log is None else log.orderBy(F.col(order).desc()).first()


def _enter(spark: SparkSession, dest: str, version: int, folder: str) -> None:
    last = _last(spark, dest, "entry")
    row = spark.range(1).select(
        F.lit(last["entry"] + 1 if last else 1).cast("long").alias("entry"), F.lit(version).alias("version"), F.lit(folder).alias("folder"), F.current_timestamp().alias("published_at")
    )
    row.coalesce(1).write.mode("append").parquet(f"{dest}/log")


def publish_version(df: DataFrame, dest: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of the table at ``dest``, make it the current one, and return it as stored."""
    spark = df.sparkSession
    last = _last(spark, dest, "version")
    version = last["version"] + 1 if last else 1
    folder = f"versions/{version}-{uuid.uuid4().hex}"
    df.write.partitionBy(*[partition_by] if partition_by else []).parquet(f"{dest}/{folder}")
    _enter(spark, dest, version, folder)
    return spark.read.schema(df.schema).parquet(f"{dest}/{folder}")


def current_version(spark: SparkSession, dest: str) -> int | None:
    """Number of the version that readers get, or None before the first publication."""
    last = _last(spark, dest, "entry")
    return last and last["version"]


def read_version(spark: SparkSession, dest: str, version: int | None = None, schema=None) -> DataFrame | None:
    """The given version of the table at ``dest``, by default the current one; None where there is none."""
    found = _last(spark, dest, "entry", version)
    return found and read_stored(spark, f"{dest}/{found['folder']}", schema)


def restore_version(spark: SparkSession, dest: str, version: int) -> DataFrame:
    """Make an earlier version the current one again.  One that was never completed is an error and changes nothing."""
    found = _last(spark, dest, "entry", version)
    if found is None:
        raise ValueError(f"{dest} has no version {version}")
    _enter(spark, dest, version, found["folder"])
    return read_version(spark, dest)
