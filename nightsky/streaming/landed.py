"""Structured Streaming over the landing folder: load, keep current tables, raise alerts.

Landed lines arrive as Parquet files (the ``landed_records`` layout) in a
landing folder.  Each job reads that folder as a file stream with the declared
schema and processes what is new with ``trigger(availableNow=True)``, so a
scheduled run handles everything landed since the last one and stops.  The
stream's checkpoint records which files each micro-batch holds, so a restart
replays exactly the unfinished batch.

Every micro-batch writes idempotently, which turns Spark's at-least-once
``foreachBatch`` into exactly-once results:

* raw rows go to a partition named after the batch id, replaced with dynamic
  partition overwrite, so a replayed batch rewrites its own partition;
* keyed current tables are merged with "newest wins", which gives the same
  table when a batch is merged twice.

These jobs keep no state in the streaming state store: late lines may replace issues
of any age, so no watermark could ever expire state there.  The current
tables, partitioned by date, are the state, and a batch rewrites only the
dates it touches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightsky import schemas
from nightsky.config import DEFAULTS, FEEDS, Settings
from nightsky.operators import mart, staging
from nightsky.plans import newest, publish, versions
from nightsky.sources import landing
from nightsky.sources.raw import BATCH_COLUMN, scan_celestial, scan_forecast, table_path

CURRENT_FORECAST_SCHEMA = (
    "forecast_timestamp timestamp_ntz, location_name string, temperature float, humidity float, pressure float, "
    "cloud_coverage int, visibility_meters float, extracted_at timestamp"
)


def landed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of landed lines under the declared schema."""
    reader = spark.readStream.schema(schemas.LANDED_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_new(stream: DataFrame, handle, checkpoint_dir: str) -> None:
    """Process every landed file not yet processed, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, dest: str, batch_id: int) -> None:
    """Replace this batch's partition of ``dest``; other batches' rows stay."""
    publish.next_load(df.sparkSession, dest)  # fails where a table of another layout would lose its rows
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(dest)
    )


def raw_paths(raw_dir: str) -> dict[str, str]:
    return {
        "forecast": table_path(raw_dir, "forecast"),
        "celestial_bodies": table_path(raw_dir, "celestial_bodies"),
        "quarantine": table_path(raw_dir, "quarantine"),
    }


def load_batch(batch: DataFrame, batch_id: int, raw_dir: str) -> tuple[DataFrame, DataFrame]:
    """Append one micro-batch of landed lines to the raw tables and its bad lines to the quarantine.

    Returns the batch's loadable forecast and position rows as written (read back from its partitions).
    """
    paths = raw_paths(raw_dir)
    # Parsed once and cached for the three writes; lost blocks are recomputed from the batch's files.
    classified = landing.classify(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        forecast, positions = landing.forecast_rows(classified), landing.position_rows(classified)
        write_batch(forecast, paths["forecast"], batch_id)
        write_batch(positions, paths["celestial_bodies"], batch_id)
        write_batch(landing.quarantine_rows(classified), paths["quarantine"], batch_id)
    finally:
        classified.unpersist()
    return _batch_rows(paths["forecast"], batch_id, forecast), _batch_rows(paths["celestial_bodies"], batch_id, positions)


def _batch_rows(dest: str, batch_id: int, written: DataFrame) -> DataFrame:
    """The rows one batch wrote to ``dest``, read back from its partition (no second parse)."""
    session = written.sparkSession
    schema = T.StructType([*written.schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    table = versions.read_stored(session, dest, schema)
    if table is None:
        return session.createDataFrame([], written.schema)
    return table.where(F.col(BATCH_COLUMN) == F.lit(batch_id)).select(*written.columns)


def load_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per feed: rows in its raw table and lines in the quarantine."""
    paths = raw_paths(raw_dir)
    feeds = spark.createDataFrame([(f,) for f in FEEDS], "feed string")
    parts = []
    for feed in FEEDS:
        df = versions.read_stored(spark, paths[feed])
        if df is not None:
            parts.append(df.select(F.lit(feed).alias("feed")))
    out = feeds
    if parts:
        loaded = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        out = out.join(loaded.groupBy("feed").agg(F.count(F.lit(1)).alias("loaded_rows")), "feed", "left")
    else:
        out = out.withColumn("loaded_rows", F.lit(None).cast("long"))
    quarantine = versions.read_stored(spark, paths["quarantine"])
    if quarantine is not None:
        out = out.join(quarantine.groupBy("feed").agg(F.count(F.lit(1)).alias("quarantined_lines")), "feed", "left")
    else:
        out = out.withColumn("quarantined_lines", F.lit(None).cast("long"))
    return out.select(
        "feed",
        F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"),
        F.coalesce("quarantined_lines", F.lit(0)).cast("long").alias("quarantined_lines"),
    )


def stream_landed_to_raw(
    spark: SparkSession, landing_dir: str, raw_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Load every newly landed line exactly once into its raw table; report rows per feed."""
    run_new(
        landed_stream(spark, landing_dir, max_files_per_trigger),
        lambda batch, batch_id: load_batch(batch, batch_id, raw_dir),
        checkpoint_dir,
    )
    return load_summary(spark, raw_dir)


def read_raw(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, DataFrame]:
    """The raw tables the streaming loader writes, under the raw schemas."""
    paths = raw_paths(raw_dir)
    return scan_forecast(spark, paths["forecast"]), scan_celestial(spark, paths["celestial_bodies"])


def stream_latest_forecasts(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, settings: Settings = DEFAULTS,
) -> DataFrame:
    """Keep the newest issue per forecast slot and site as landed forecast lines arrive."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = landing.forecast_rows(landing.classify(batch.where(F.col("feed") == "forecast")))
        publish.upsert_current_forecasts(batch.sparkSession, table_dir, rows, settings)

    run_new(landed_stream(spark, landing_dir, max_files_per_trigger), merge, checkpoint_dir)
    table = versions.read_stored(spark, table_dir)
    if table is None:
        return spark.createDataFrame([], CURRENT_FORECAST_SCHEMA)
    return table.select(*mart.LATEST_FORECAST_COLUMNS)


def refresh_new_arrivals(
    spark: SparkSession, landing_dir: str, raw_dir: str, checkpoint_dir: str, published_dir: str,
    max_files_per_trigger: int | None = None, settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append new landed lines once, then publish the table from the newest row per key.

    The newest rows are kept in ``published_dir`` too, so raw rows are parsed in the first run after they arrive only.
    """
    stream_landed_to_raw(spark, landing_dir, raw_dir, checkpoint_dir, max_files_per_trigger)
    forecast, positions = read_raw(spark, raw_dir)
    weather = newest.newest_forecasts(forecast, f"{published_dir}/newest_forecasts", settings)
    current = newest.newest_positions(positions, f"{published_dir}/newest_positions", settings)
    windows = mart.order_windows(mart.windows_from_current(weather, current, settings))
    return versions.publish_version(windows, published_dir)


# Alerts.

ALERT_COLUMNS = (*schemas.MART_COLUMNS, "alerted_at")


def windows_with_arrival(current_weather: DataFrame, current_positions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Observation windows from current tables, with ``alerted_at``: the newest arrival behind each row.

    The arrival of a row is the latest ``extracted_at`` of its position and of
    the forecast, Moon and Sun readings that the row was made from.
    """
    weather = current_weather.withColumnRenamed("extracted_at", "forecast_extracted_at")
    hourly = staging.hourly_weather(weather, carry=("forecast_timestamp", "forecast_extracted_at"))
    arrivals = ("extracted_at", "forecast_extracted_at", "moon_extracted_at", "sun_extracted_at")
    windows = mart.build_windows(current_positions, hourly, settings, carry=arrivals, one_per_bucket=True)
    return windows.select(*schemas.MART_COLUMNS, F.greatest(*arrivals).alias("alerted_at"))


def stream_high_score_alerts(
    spark: SparkSession, landing_dir: str, work_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, settings: Settings = DEFAULTS,
) -> DataFrame:
    """Keep the windows currently scoring above the threshold as forecasts and positions land.

    Per micro-batch: load the lines into the raw tables, merge them into the
    current forecast and position tables, then rebuild the windows of only the
    dates the batch touched and replace those date partitions.  A date's
    window count never shrinks (keys are only added or replaced), so every
    touched date is rewritten and a window that fell to the threshold or
    below disappears from the alerts.
    """
    raw_dir = f"{work_dir}/raw"
    weather_dir, positions_dir = f"{work_dir}/current_forecasts", f"{work_dir}/current_positions"
    windows_dir = f"{work_dir}/current_windows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        forecast, positions = load_batch(batch, batch_id, raw_dir)
        staged_weather = mart.staged_weather_issues(forecast, settings)
        staged_positions = mart.staged_position_fetches(positions, settings)
        current_weather = publish.upsert_current(
            session, weather_dir, staged_weather, mart.WEATHER_KEY, "forecast_timestamp", "forecast_date"
        )
        current_positions = publish.upsert_current(
            session, positions_dir, staged_positions, mart.POSITION_KEY, "observation_timestamp", "observation_date"
        )
        days = sorted(
            set(publish.touched_days(staged_weather.select(F.to_date("forecast_timestamp").alias("d")), "d"))
            | set(publish.touched_days(staged_positions.select(F.to_date("observation_timestamp").alias("d")), "d"))
        )
        # Read the merged current tables on the touched days only: a literal day list prunes their partitions.
        weather_on = publish.on_days(current_weather, "forecast_date", days).drop("forecast_date")
        positions_on = publish.on_days(current_positions, "observation_date", days).drop("observation_date")
        rebuilt = windows_with_arrival(weather_on, positions_on, settings).withColumn(
            "observation_date", F.to_date("observation_time")
        )
        existing = versions.read_stored(session, windows_dir)
        publish.publish_table(rebuilt, windows_dir, partition_by="observation_date", only_touched=existing is not None)

    run_new(landed_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint_dir)
    current = versions.read_stored(spark, windows_dir)
    if current is None:
        return spark.createDataFrame([], schemas.MART_SCHEMA).withColumn("alerted_at", F.lit(None).cast("timestamp"))
    high = F.col("observation_score") > F.lit(float(settings.high_score_threshold))
    return current.where(high).select(*ALERT_COLUMNS)
