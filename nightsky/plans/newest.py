"""The newest staged row of each key, kept between runs, so that a run stages only the raw files that are new.

Beside the rows lies the list of raw files they come from.  It is stored last: after a run that failed in between,
files are merged a second time, which changes nothing.  When a listed file is gone or was changed, or the settings
differ, everything is staged anew, so the rows always equal the newest ones of the whole raw table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightsky.config import DEFAULTS, Settings
from nightsky.operators import mart
from nightsky.plans import publish, versions

FILES_SCHEMA = "file string, changed_at bigint, settings string"


def keep_newest(
    raw: DataFrame, table_dir: str, stage: Callable[[DataFrame, Settings], DataFrame], key: list[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """The staged row with the greatest ``extracted_at`` per non-null key of the raw table ``raw``, as kept in ``table_dir``."""
    spark, file = raw.sparkSession, F.col("_metadata.file_path")
    changed_at = F.unix_micros("_metadata.file_modification_time")
    files = raw.select(file.alias("file"), changed_at.alias("changed_at"), F.lit(repr(settings)).alias("settings"))
    present = set(files.distinct().collect())  # one row per file
    listed = versions.read_version(spark, f"{table_dir}/files", schema=FILES_SCHEMA)
    merged = set() if listed is None else set(listed.collect())
    current = None
    if merged and merged <= present:
        current = versions.read_version(spark, f"{table_dir}/rows")
        if merged == present:
            return current
        raw = raw.where(file.isin([f["file"] for f in present - merged]))
    newest = publish.merge_newest(current, stage(raw, settings), key, keep_current=False)
    stored = versions.publish_version(newest, f"{table_dir}/rows")
    versions.publish_version(spark.createDataFrame(sorted(present), FILES_SCHEMA), f"{table_dir}/files")
    return stored


def newest_forecasts(forecast_raw: DataFrame, table_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """As :func:`nightsky.operators.mart.latest_forecasts`, kept in ``table_dir``."""
    return keep_newest(forecast_raw, table_dir, mart.staged_weather_issues, mart.WEATHER_KEY, settings)


def newest_positions(positions_raw: DataFrame, table_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """As :func:`nightsky.operators.mart.latest_positions`, kept in ``table_dir``."""
    return keep_newest(positions_raw, table_dir, mart.staged_position_fetches, mart.POSITION_KEY, settings)
