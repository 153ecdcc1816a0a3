"""Keeps a published observation table up to date at a cost that follows the new raw rows.

Beside the table lie the newest forecast of each slot and the newest position of each body, all three partitioned
by day.  New rows are merged into those first.  Every window depends on readings of one site and one 3-hour
bucket only, so the buckets and sites of the new rows say which windows to compute again.  Days without new rows
are not read, and days whose windows come out the same are not written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightsky import schemas
from nightsky.config import DEFAULTS, Settings
from nightsky.functions import timefns
from nightsky.operators import mart, quality
from nightsky.plans.publish import on_days, publish_table, touched_days, upsert_current
from nightsky.plans.versions import read_stored
from nightsky.plans.workspace import checkpointed


def read_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The published table, with its partition column ``observation_date``; empty before the first run."""
    table = read_stored(spark, f"{table_dir}/windows")
    return spark.createDataFrame([], schemas.MART_SCHEMA).withColumn("observation_date", F.to_date("observation_time")) if table is None else table


def refresh_changed_windows(
    spark: SparkSession, table_dir: str, forecast_batch: DataFrame, positions_batch: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bring the table in ``table_dir`` up to date with new raw rows; return the windows that were added or changed.

    The table equals a full build from the newest rows, whatever batches the rows came in and in which order.
    A run that failed halfway is repeated with the same batch.
    """
    weather = checkpointed(mart.staged_weather_issues(forecast_batch, settings))
    positions = checkpointed(mart.staged_position_fetches(positions_batch, settings))
    current_weather = upsert_current(
        spark, f"{table_dir}/forecasts", weather, mart.WEATHER_KEY, "forecast_timestamp", "forecast_date", keep_current=False
    )
    current_positions = upsert_current(
        spark, f"{table_dir}/positions", positions, mart.POSITION_KEY, "observation_timestamp", "observation_date", keep_current=False
    )

    bucket = lambda time: timefns.bucket_hours(F.col(time), settings.bucket_hours)
    touched = weather.select(bucket("forecast_timestamp").alias("_bucket"), F.col("location_name").alias("_site"))
    touched = touched.union(positions.select(bucket("observation_timestamp"), "location_name"))
    touched = checkpointed(touched.dropna().distinct())
    days = touched_days(touched.select(F.to_date("_bucket").alias("day")), "day")

    def same(time: str) -> Column:
        return (bucket(time) == F.col("_bucket")) & (F.col("location_name") == F.col("_site"))

    def on_touched(table: DataFrame, date_col: str, time: str) -> DataFrame:
        return on_days(table, date_col, days).join(touched, same(time), "left_semi").drop(date_col)

    new = checkpointed(
        mart.windows_from_current(
            on_touched(current_weather, "forecast_date", "forecast_timestamp"),
            on_touched(current_positions, "observation_date", "observation_timestamp"),
            settings,
        )
    )
    published = read_windows(spark, table_dir)
    changes = checkpointed(quality.window_changes(on_touched(published, "observation_date", "observation_time"), new))
    changed = touched_days(changes.select(F.to_date("observation_time").alias("day")), "day")
    if changed:
        date = F.to_date("observation_time").alias("observation_date")
        rest = on_days(published, "observation_date", changed).join(touched, same("observation_time"), "left_anti")
        rows = rest.select(*schemas.MART_COLUMNS, date).unionByName(on_days(new.select("*", date), "observation_date", changed))
        publish_table(checkpointed(rows), f"{table_dir}/windows", partition_by="observation_date", only_touched=True)
    return changes
