"""Raw tables, read under declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightsky import schemas

#: Raw tables are partitioned by load, so that loads of every kind can follow each other in one table.
BATCH_COLUMN = "load_batch"
#: The load that a table starts with; streamed loads count from 0.
FIRST_LOAD = -1


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str | list[str], schema=None) -> DataFrame:
    """Parquet table(s) under a declared schema; a missing path fails here, before any write."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.parquet(*paths)


def scan_forecast(spark: SparkSession, src: str | list[str]) -> DataFrame:
    """Raw forecast rows: one per forecast item as loaded."""
    return read_table(spark, src, schemas.FORECAST_RAW)


def scan_celestial(spark: SparkSession, src: str | list[str]) -> DataFrame:
    """Raw position batches: one row per body, site and fetch."""
    return read_table(spark, src, schemas.POSITIONS_RAW)


def scan_landed(spark: SparkSession, src: str | list[str]) -> DataFrame:
    """Landed JSON lines of both feeds."""
    return read_table(spark, src, schemas.LANDED_RECORDS)


def scan_sync_jobs(spark: SparkSession, src: str | list[str]) -> DataFrame:
    """The loader's job log."""
    return read_table(spark, src, schemas.SYNC_JOBS)


class RawTables:
    """The project's raw tables inside one folder (``<dir>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def forecast(self) -> DataFrame:
        return scan_forecast(self.spark, self.path("forecast"))

    def celestial_bodies(self) -> DataFrame:
        return scan_celestial(self.spark, self.path("celestial_bodies"))

    def landed_records(self) -> DataFrame:
        return scan_landed(self.spark, self.path("landed_records"))

    def sync_jobs(self) -> DataFrame:
        return scan_sync_jobs(self.spark, self.path("sync_jobs"))
