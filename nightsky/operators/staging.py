"""Staging: typed, localised, name-normalised rows of both raw feeds.

Both stagers keep every row (repeats included) and fail the job on values
they cannot read, so a bad feed stops a rebuild instead of silently shrinking
the published table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightsky import schemas
from nightsky.config import DEFAULTS, Settings
from nightsky.functions import jsonread, labels, timefns


def stamp_loaded_at(at: datetime | None = None) -> Column:
    """The run's load time: the query's current time, or a fixed instant when given."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def stage_weather(
    raw: DataFrame,
    settings: Settings = DEFAULTS,
    loaded_at: datetime | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One staged forecast per raw row: local slot time, canonical site, typed measures.

    ``carry`` appends raw columns (such as ``extracted_at``) after the staged
    ones, for jobs that need to know which issue a row came from.
    """
    parsed = raw.select(
        F.col("dt_txt"),
        F.col("ubicacion"),
        jsonread.parse(F.col("main"), schemas.MAIN_JSON, "main").alias("_main"),
        jsonread.parse(F.col("clouds"), schemas.CLOUDS_JSON, "clouds").alias("_clouds"),
        F.col("visibility"),
        *[F.col(c) for c in carry],
    )
    return parsed.select(
        timefns.utc_text_to_local(F.col("dt_txt"), settings).alias("forecast_timestamp"),
        labels.canonical_location(F.col("ubicacion"), settings).alias("location_name"),
        jsonread.number(F.col("_main.temp"), "float", "main.temp").alias("temperature"),
        jsonread.number(F.col("_main.humidity"), "float", "main.humidity").alias("humidity"),
        jsonread.number(F.col("_main.pressure"), "float", "main.pressure").alias("pressure"),
        jsonread.rounded_int(F.col("_clouds.all"), "clouds.all").alias("cloud_coverage"),
        F.col("visibility").cast("float").alias("visibility_meters"),
        stamp_loaded_at(loaded_at).alias("loaded_at"),
        *[F.col(c) for c in carry],
    )


def exclude_body(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drops rows of the observer's own planet (exact id) and rows with no body id."""
    return raw.where(F.col("planet_id") != F.lit(settings.earth))


def stage_positions(
    raw: DataFrame,
    settings: Settings = DEFAULTS,
    loaded_at: datetime | None = None,
    carry: tuple[str, ...] = (),
    instant: str | None = None,
) -> DataFrame:
    """One staged row per cell of every non-Earth batch.

    ``instant`` names a column to add that holds the position's time as an instant.

    The Earth filter runs on the raw column, so Catalyst pushes it into the
    Parquet scan before any JSON is parsed; the site is cleaned once per batch,
    before the cells are exploded.
    """
    batches = exclude_body(raw, settings).select(
        F.col("planet_id"),
        labels.canonical_location(F.col("ubicacion"), settings).alias("location_name"),
        F.explode(jsonread.parse(F.col("cells"), schemas.CELLS_JSON, "cells")).alias("cell"),
        *[F.col(c) for c in carry],
    )
    horizontal = "cell.position.horizontal"
    return batches.select(
        F.col("planet_id"),
        F.col("location_name"),
        timefns.offset_text_to_local(F.col("cell.date"), settings).alias("observation_timestamp"),
        jsonread.number(F.col(f"{horizontal}.altitude.degrees"), "float", "altitude").alias("altitude"),
        jsonread.number(F.col(f"{horizontal}.azimuth.degrees"), "float", "azimuth").alias("azimuth"),
        labels.upper_label(F.col("cell.position.constellation.name")).alias("constellation_name"),
        jsonread.number(F.col("cell.extraInfo.phase.fraction"), "float", "phase fraction").alias("moon_phase_fraction"),
        F.col("cell.extraInfo.phase.string").alias("moon_phase_name"),
        stamp_loaded_at(loaded_at).alias("loaded_at"),
        *[F.col(c) for c in carry],
        *([timefns.parse_instant_text(F.col("cell.date")).alias(instant)] if instant else []),
    )


def hourly_weather(weather: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Staged forecasts keyed by local hour; nothing averaged, filled or deduplicated."""
    return weather.select(
        timefns.truncate_to_hour(F.col("forecast_timestamp")).alias("forecast_hour"),
        "location_name", "cloud_coverage", "visibility_meters", "temperature", "humidity",
        *carry,
    )


def with_bucket(positions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Adds ``forecast_window_hour``: the position's local time floored to its 3-hour bucket."""
    return positions.withColumn(
        "forecast_window_hour", timefns.bucket_hours(F.col("observation_timestamp"), settings.bucket_hours)
    )


def body_rows(df: DataFrame, body: str, cols: dict[str, str]) -> DataFrame:
    """One body's rows as a lookup keyed by (bucket, site); no deduplication."""
    return df.where(F.col("planet_id") == F.lit(body)).select(
        "forecast_window_hour", "location_name", *[F.col(src).alias(dst) for src, dst in cols.items()]
    )


POSITIONS_WITH_MOON_COLUMNS = (
    "observation_timestamp", "forecast_window_hour", "location_name", "planet_id", "altitude", "azimuth",
    "constellation_name", "moon_phase_fraction", "moon_phase_name", "current_moon_phase",
    "current_moon_phase_name",
)


def attach_moon_phase(positions: DataFrame, settings: Settings = DEFAULTS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Left join of every bucketed position to every Moon row of its bucket and site.

    Repeated Moon rows multiply rows, exactly as a relational left join does;
    the Moon rows join themselves too.
    """
    moon_cols = {"moon_phase_fraction": "current_moon_phase", "moon_phase_name": "current_moon_phase_name"}
    if "extracted_at" in carry:
        moon_cols["extracted_at"] = "moon_extracted_at"
    moon = body_rows(positions, settings.moon, moon_cols)
    extra = [c for c in carry] + (["moon_extracted_at"] if "extracted_at" in carry else [])
    return positions.join(moon, ["forecast_window_hour", "location_name"], "left").select(
        *POSITIONS_WITH_MOON_COLUMNS, *extra
    )


def positions_with_moon(positions: DataFrame, settings: Settings = DEFAULTS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Staged positions with their 3-hour bucket and the Moon's phase seen in it."""
    return attach_moon_phase(with_bucket(positions, settings), settings, carry)
