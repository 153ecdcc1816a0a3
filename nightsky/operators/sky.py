"""Sky calendars from the staged positions alone, whatever the weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightsky.config import DEFAULTS, Settings
from nightsky.functions import timefns
from nightsky.operators import mart, staging


def moon_phase_calendar(positions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Moon phase per (site, local day): mean, least and greatest fraction and the phase names."""
    moon = positions.where(
        (F.col("planet_id") == settings.moon)
        & F.col("location_name").isNotNull() & F.col("observation_timestamp").isNotNull()
    )
    return moon.groupBy(
        "location_name", timefns.local_date(F.col("observation_timestamp")).alias("local_date")
    ).agg(
        F.avg("moon_phase_fraction").cast("double").alias("mean_fraction"),
        F.min("moon_phase_fraction").alias("min_fraction"),
        F.max("moon_phase_fraction").alias("max_fraction"),
        # A handful of phase names per day: bounded, not growing with rows.
        F.array_sort(F.collect_set("moon_phase_name")).alias("phase_names"),
    )


def dark_sky_hours(positions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per (site, night): Sun positions, those at or below the dark limit, and the first and last dark time."""
    sun = positions.where(
        (F.col("planet_id") == settings.sun)
        & F.col("location_name").isNotNull() & F.col("observation_timestamp").isNotNull()
        & F.col("altitude").isNotNull()
    )
    t = F.col("observation_timestamp")
    dark_t = F.when(F.col("altitude") <= F.lit(settings.max_sun), t)
    return sun.groupBy("location_name", timefns.night_date(t).alias("night_date")).agg(
        F.count_distinct(t).alias("sun_positions"),
        F.count_distinct(dark_t).alias("dark_positions"),
        F.min(dark_t).alias("first_dark"),
        F.max(dark_t).alias("last_dark"),
    )


def body_visibility_hours(positions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per (body, site, night): distinct positions, and those high and dark enough to observe.

    Daylight is reduced to one flag per (site, bucket) before the join, so
    the Sun side has at most one row per key and the join cannot fan out.
    A bucket with no Sun row counts as dark.  Moon duplicates of a position
    do not change distinct times, so the positions are used once each.
    """
    keys = ["forecast_window_hour", "location_name"]
    bucketed = staging.with_bucket(positions, settings)
    daylight = (
        bucketed.where(F.col("planet_id") == settings.sun)
        .groupBy(*keys)
        .agg(F.max(F.col("altitude") > F.lit(settings.max_sun)).alias("_day"))
    )
    bodies = bucketed.where(
        F.col("planet_id").isNotNull() & F.col("location_name").isNotNull()
        & F.col("observation_timestamp").isNotNull()
        & ~F.col("planet_id").isin(settings.sun, settings.earth)
    )
    t = F.col("observation_timestamp")
    ok = (F.col("altitude") >= F.lit(settings.min_altitude)) & ~F.coalesce(F.col("_day"), F.lit(False))
    seen = F.when(ok, t)
    return (
        bodies.join(daylight, keys, "left")
        .groupBy("planet_id", "location_name", timefns.night_date(t).alias("night_date"))
        .agg(
            F.count_distinct(t).alias("positions"),
            F.count_distinct(seen).alias("observable"),
            F.min(seen).alias("first_observable"),
            F.max(seen).alias("last_observable"),
        )
    )


def constellation_calendar(positions: DataFrame) -> DataFrame:
    """Per (body, local day): the constellations it passes through and its position count."""
    rows = positions.where(F.col("planet_id").isNotNull() & F.col("observation_timestamp").isNotNull())
    return rows.groupBy(
        "planet_id", timefns.local_date(F.col("observation_timestamp")).alias("local_date")
    ).agg(
        F.array_sort(F.collect_set("constellation_name")).alias("constellations"),
        F.count(F.lit(1)).alias("positions"),
    )


def separation_degrees(altitude_a: Column, azimuth_a: Column, altitude_b: Column, azimuth_b: Column) -> Column:
    """Great-circle angle between two directions; the haversine form stays exact for close ones."""
    up_a, up_b = F.radians(altitude_a.cast("double")), F.radians(altitude_b.cast("double"))
    turn = F.radians(azimuth_a.cast("double") - azimuth_b.cast("double"))
    half = F.pow(F.sin((up_a - up_b) / 2), 2) + F.cos(up_a) * F.cos(up_b) * F.pow(F.sin(turn / 2), 2)
    return F.degrees(2 * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))


def body_conjunctions(positions_raw: DataFrame, max_separation: float = 10.0, settings: Settings = DEFAULTS) -> DataFrame:
    """Per (site, night, pair of bodies): the closest they come in a dark sky, with both well above the horizon.

    Body ids are compared without case and edge white space.  The newest fetch
    counts, so a site and time holds each body once and the self-join yields at
    most one row per pair.  A bucket with no Sun row counts as dark.
    """
    body = F.regexp_replace(F.lower("planet_id"), r"^\s+|\s+$", "")
    latest = staging.with_bucket(mart.latest_positions(positions_raw.withColumn("planet_id", body), settings), settings)
    keys = ["location_name", "forecast_window_hour"]
    daylight = latest.where((F.col("planet_id") == settings.sun) & (F.col("altitude") > settings.max_sun)).select(*keys).distinct()
    high = latest.where((F.col("planet_id") != settings.sun) & (F.col("altitude") >= settings.min_altitude))
    high = high.join(daylight, keys, "left_anti").select("location_name", "observation_timestamp", "planet_id", "altitude", "azimuth")
    a, b = high.alias("a"), high.alias("b")
    together = a.join(b, ["location_name", "observation_timestamp"]).where("a.planet_id < b.planet_id")
    apart = separation_degrees(F.col("a.altitude"), F.col("a.azimuth"), F.col("b.altitude"), F.col("b.azimuth"))
    pairs = together.select(
        "location_name", timefns.night_date(F.col("observation_timestamp")).alias("night_date"),
        F.col("a.planet_id").alias("body_a"), F.col("b.planet_id").alias("body_b"),
        F.struct(
            apart.alias("separation"), F.col("observation_timestamp").alias("closest_time"),
            F.col("a.altitude").alias("altitude_a"), F.col("b.altitude").alias("altitude_b"),
        ).alias("meeting"),
    ).where(F.col("meeting.separation") <= max_separation)
    closest = pairs.groupBy("location_name", "night_date", "body_a", "body_b").agg(F.min("meeting").alias("m"))
    return closest.select(
        "location_name", "night_date", "body_a", "body_b", "m.closest_time", "m.separation", "m.altitude_a", "m.altitude_b"
    )
