"""The observation table: positions joined to weather, Moon and Sun, then scored.

Every join here is an equi-join on (3-hour bucket, site).  The four inputs are
each hash-partitioned once on that key and the joins are chained on it, so the
whole build costs one shuffle per input and no re-shuffle between joins.  No
side is broadcast by force: all of them grow with sites x time, and AQE is free
to pick a broadcast at run time when a side turns out small.

Repeated Moon, Sun or forecast rows multiply output rows, as relational joins
do; :mod:`nightsky.operators.quality` reports such fan-out instead of hiding it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightsky import schemas
from nightsky.config import DEFAULTS, Settings
from nightsky.functions import scoring, timefns
from nightsky.operators import staging

KEYS = ["forecast_window_hour", "location_name"]
MART_KEY = ["planet_id", "location_name", "observation_time"]
WINDOW_COLUMNS = (
    "observation_time", "location_name", "planet_id", "constellation_name", "altitude", "azimuth",
    "cloud_coverage", "visibility_meters", "temperature", "humidity",
    "current_moon_phase", "current_moon_phase_name", "sun_altitude",
)


def weather_lookup(
    hourly: DataFrame, floor_to_bucket: bool = False, settings: Settings = DEFAULTS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Hourly forecasts keyed by the bucket they join.

    By default the key is the forecast hour itself, so only forecasts on a
    local 00, 03, ... 21 hour match a bucket (true at UTC-3, never at UTC-4).
    ``floor_to_bucket`` floors the hour to its bucket as well, so forecasts
    match on days at either offset.
    """
    hour = F.col("forecast_hour")
    key = timefns.bucket_hours(hour, settings.bucket_hours) if floor_to_bucket else hour
    return hourly.select(
        key.alias("forecast_window_hour"), "location_name", "cloud_coverage", "visibility_meters",
        "temperature", "humidity", *[c for c in carry if c in hourly.columns],
    )


def with_score(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Adds ``observation_score`` and ``visibility_category``."""
    score = scoring.observation_score(
        F.col("altitude"), F.col("visibility_meters"), F.col("cloud_coverage"), F.col("planet_id"),
        F.col("sun_altitude"), settings,
    )
    return df.withColumn("observation_score", score).withColumn(
        "visibility_category", scoring.band_score(F.col("observation_score"), settings)
    )


def readings_per_bucket(df: DataFrame, time_col: str, cols: list[str], name: str) -> DataFrame:
    """Per (bucket, site): all readings as one list, from rows that are unique per site and time.

    A bucket spans three hours of one site, so its list is as long as the feed is fine, not as the table.
    """
    reading = F.struct(F.col(time_col).alias("at"), *[F.col(c) for c in cols])
    return df.groupBy(*KEYS).agg(F.collect_list(reading).alias(name))


def nearest_reading(readings: str, to: str, cols: list[str]) -> Column:
    """The reading nearest in time to column ``to``, the earlier one on a tie; NULL without readings."""
    def ranked(x: Column) -> Column:
        away = F.abs(F.timestamp_diff("MICROSECOND", x["at"], F.col(to)))
        return F.struct(away.alias("away"), x["at"].alias("at"), *[x[c].alias(c) for c in cols])

    return F.array_min(F.transform(readings, ranked))


def join_windows(
    positions: DataFrame,
    hourly: DataFrame,
    settings: Settings = DEFAULTS,
    floor_weather: bool = False,
    carry: tuple[str, ...] = (),
    one_per_bucket: bool = False,
) -> DataFrame:
    """Unscored windows: staged positions x weather x Moon x Sun on (bucket, site).

    The weather join is inner and runs first, so positions without a forecast
    are dropped before the Moon and Sun lookups.  The lookups are left joins:
    every Moon row of the bucket copies its phase onto each position, and the
    Sun lookup is taken from the Moon-joined rows, so a bucket with ``m`` Moon
    rows sees each Sun row ``max(m, 1)`` times.  The join order changes no
    result, because every join is on the same key of the positions.

    ``one_per_bucket`` takes only the forecast, Moon and Sun reading nearest in
    local time to the position, so each position gives at most one row even
    when several readings fall in its bucket.  Both inputs must then be unique
    per key, and ``hourly`` must carry ``forecast_timestamp``.  ``carry`` may
    name ``moon_extracted_at`` and ``sun_extracted_at`` in this case.
    """
    bucketed = staging.with_bucket(positions, settings)
    moon_cols = {"moon_phase_fraction": "current_moon_phase", "moon_phase_name": "current_moon_phase_name"}
    sun_cols = {"altitude": "sun_altitude"}
    weather = weather_lookup(hourly, floor_weather, settings, carry)
    if one_per_bucket:
        return _nearest_windows(bucketed, hourly, weather, moon_cols, sun_cols, settings, floor_weather, carry)
    moon = staging.body_rows(bucketed, settings.moon, moon_cols)
    sun = staging.body_rows(bucketed, settings.sun, sun_cols).join(moon.select(*KEYS), KEYS, "left")
    return (
        bucketed.join(weather, KEYS, "inner")
        .join(moon, KEYS, "left")
        .join(sun, KEYS, "left")
        .withColumnRenamed("observation_timestamp", "observation_time")
        .select(*WINDOW_COLUMNS, *carry)
    )


def _nearest_windows(
    bucketed: DataFrame, hourly: DataFrame, weather: DataFrame, moon_cols: dict[str, str], sun_cols: dict[str, str],
    settings: Settings, floor_weather: bool, carry: tuple[str, ...],
) -> DataFrame:
    """Unscored windows from the forecast, Moon and Sun reading nearest to each position."""
    def body(name: str, cols: dict[str, str]) -> tuple[DataFrame, list[str]]:
        if f"{name}_extracted_at" in carry:
            cols = cols | {"extracted_at": f"{name}_extracted_at"}
        rows = bucketed.where(F.col("planet_id") == F.lit(getattr(settings, name)))
        rows = rows.select(*KEYS, "observation_timestamp", *[F.col(a).alias(b) for a, b in cols.items()])
        return readings_per_bucket(rows, "observation_timestamp", [*cols.values()], f"_{name}"), [*cols.values()]

    measures = [c for c in weather.columns if c not in KEYS]
    forecasts = weather_lookup(hourly, floor_weather, settings, ("forecast_timestamp", *carry))
    moon, moon_values = body("moon", moon_cols)
    sun, sun_values = body("sun", sun_cols)
    joined = (
        bucketed.join(readings_per_bucket(forecasts, "forecast_timestamp", measures, "_weather"), KEYS, "inner")
        .join(moon, KEYS, "left")
        .join(sun, KEYS, "left")
    )
    values = {"_weather": measures, "_moon": moon_values, "_sun": sun_values}
    own = [c for c in bucketed.columns if c not in sum(values.values(), [])]
    nearest = joined.select(*own, *[nearest_reading(n, "observation_timestamp", c).alias(n) for n, c in values.items()])
    return nearest.select(
        *own, *[F.col(f"{n}.{c}").alias(c) for n, cols in values.items() for c in cols]
    ).withColumnRenamed("observation_timestamp", "observation_time").select(*WINDOW_COLUMNS, *carry)


def build_windows(
    positions: DataFrame,
    hourly: DataFrame,
    settings: Settings = DEFAULTS,
    floor_weather: bool = False,
    carry: tuple[str, ...] = (),
    one_per_bucket: bool = False,
) -> DataFrame:
    """Scored observation table from staged positions and hourly weather."""
    scored = with_score(join_windows(positions, hourly, settings, floor_weather, carry, one_per_bucket), settings)
    return scored.select(*schemas.MART_COLUMNS, *carry)


def observation_windows(
    forecast_raw: DataFrame,
    positions_raw: DataFrame,
    settings: Settings = DEFAULTS,
    floor_weather: bool = False,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """The published observation table, from the two raw feeds."""
    weather = staging.hourly_weather(staging.stage_weather(forecast_raw, settings, loaded_at))
    positions = staging.stage_positions(positions_raw, settings, loaded_at)
    return build_windows(positions, weather, settings, floor_weather)


def order_windows(mart: DataFrame) -> DataFrame:
    """Published order: time ascending, best score first, nulls last for both."""
    return mart.orderBy(F.asc_nulls_last("observation_time"), F.desc_nulls_last("observation_score"))


# Newest row per key.


def newest_per_key(df: DataFrame, key: list[str], order_col: str, pick: str = "newest", then: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null key: the row with the greatest (or least) ``order_col``.

    Runs as a hash aggregate of ``max(struct(order_col, rest...))``, which Spark
    pre-aggregates on the map side, so a key repeated millions of times costs
    one partial row per partition before the shuffle.  Ties on ``order_col``
    are broken by ``then`` and the remaining columns, which makes the pick deterministic and
    lets exact repeats count once.
    """
    rest = [*then, *(c for c in df.columns if c not in (*key, order_col, *then))]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in rest])
    agg = F.max(packed) if pick == "newest" else F.min(packed)
    kept = df.dropna(how="any", subset=key).groupBy(*key).agg(agg.alias("_row"))
    return kept.select(*[F.col(c) for c in key], *[F.col(f"_row.{c}").alias(c) for c in [order_col, *rest]]).select(
        *df.columns
    )


LATEST_FORECAST_COLUMNS = (
    "forecast_timestamp", "location_name", "temperature", "humidity", "pressure", "cloud_coverage",
    "visibility_meters", "extracted_at",
)
LATEST_POSITION_COLUMNS = (
    "planet_id", "location_name", "observation_timestamp", "altitude", "azimuth", "constellation_name",
    "moon_phase_fraction", "moon_phase_name", "extracted_at",
)
WEATHER_KEY = ["forecast_timestamp", "location_name"]
POSITION_KEY = ["planet_id", "location_name", "observation_timestamp"]


def staged_weather_issues(forecast_raw: DataFrame, settings: Settings = DEFAULTS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Staged forecasts with the raw ``extracted_at`` of their issue, and further raw columns to ``carry``."""
    staged = staging.stage_weather(forecast_raw, settings, carry=("extracted_at", *carry))
    return staged.select(*LATEST_FORECAST_COLUMNS, *carry)


def staged_position_fetches(positions_raw: DataFrame, settings: Settings = DEFAULTS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Staged positions with the raw ``extracted_at`` of their fetch, and further raw columns to ``carry``."""
    staged = staging.stage_positions(positions_raw, settings, carry=("extracted_at", *carry))
    return staged.select(*LATEST_POSITION_COLUMNS, *carry)


def latest_forecasts(
    forecast_raw: DataFrame, settings: Settings = DEFAULTS, pick: str = "newest", then: tuple[str, ...] = ()
) -> DataFrame:
    """The newest issue per (forecast_timestamp, location_name); ``pick="oldest"`` keeps the first.

    Raw columns in ``then`` decide between issues of the same instant.
    """
    issues = staged_weather_issues(forecast_raw, settings, then)
    return newest_per_key(issues, WEATHER_KEY, "extracted_at", pick, then).drop(*then)


def latest_positions(positions_raw: DataFrame, settings: Settings = DEFAULTS, then: tuple[str, ...] = ()) -> DataFrame:
    """The newest fetch per (planet_id, location_name, observation_timestamp); ``then`` as for forecasts."""
    fetches = staged_position_fetches(positions_raw, settings, then)
    return newest_per_key(fetches, POSITION_KEY, "extracted_at", then=then).drop(*then)


def windows_from_current(
    current_weather: DataFrame, current_positions: DataFrame, settings: Settings = DEFAULTS, carry=()
) -> DataFrame:
    """Observation table from one row per forecast key and one per position key.

    Lookups take the nearest reading (see :func:`join_windows`), so the result
    has one row per (planet_id, location_name, observation_time).
    """
    hourly = staging.hourly_weather(current_weather, carry=("forecast_timestamp", *carry))
    return build_windows(current_positions, hourly, settings, carry=carry, one_per_bucket=True)


def observation_windows_latest(
    forecast_raw: DataFrame, positions_raw: DataFrame, settings: Settings = DEFAULTS, then: tuple[str, ...] = ()
) -> DataFrame:
    """Observation table with one row per (planet_id, location_name, observation_time).

    Raw columns in ``then`` decide between readings of the same instant.
    """
    weather = latest_forecasts(forecast_raw, settings, then=then)
    return windows_from_current(weather, latest_positions(positions_raw, settings, then), settings)


# Score explanations and what-if scoring.


BREAKDOWN_COLUMNS = (
    "observation_time", "location_name", "planet_id", "altitude", "cloud_coverage", "visibility_meters",
    "sun_altitude", "altitude_score", "visibility_score", "cloud_score", "weighted_score", "gate",
    "observation_score",
)


def score_breakdown(mart: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each window's component scores, ungated weighted score and the gate that fired."""
    alt = scoring.altitude_score(F.col("altitude"))
    vis = scoring.visibility_score(F.col("visibility_meters"))
    cloud_pts = scoring.cloud_score(F.col("cloud_coverage"))
    gate = scoring.gate(F.col("altitude"), F.col("cloud_coverage"), F.col("planet_id"), F.col("sun_altitude"), settings)
    return mart.select(
        "observation_time", "location_name", "planet_id", "altitude", "cloud_coverage", "visibility_meters",
        "sun_altitude",
        alt.alias("altitude_score"),
        vis.alias("visibility_score"),
        cloud_pts.cast("float").alias("cloud_score"),
        scoring.weighted_score(alt, vis, cloud_pts, settings).alias("weighted_score"),
        gate.alias("gate"),
    ).withColumn("observation_score", scoring.gate_score(F.col("gate"), F.col("weighted_score")))


def rescore(mart: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The table's score and category next to those under ``settings``."""
    score = scoring.observation_score(
        F.col("altitude"), F.col("visibility_meters"), F.col("cloud_coverage"), F.col("planet_id"),
        F.col("sun_altitude"), settings,
    )
    return mart.select(
        "observation_time", "location_name", "planet_id", "observation_score", "visibility_category",
        score.alias("score"),
    ).withColumn("category", scoring.band_score(F.col("score"), settings))


def high_score_windows(mart: DataFrame, threshold: float = DEFAULTS.high_score_threshold) -> DataFrame:
    """Rows scoring strictly above ``threshold``; NULL scores are left out."""
    return mart.where(F.col("observation_score") > F.lit(float(threshold)))


def count_high_scores(mart: DataFrame, threshold: float = DEFAULTS.high_score_threshold) -> DataFrame:
    """One row: how many windows score strictly above ``threshold`` (0 on an empty table)."""
    hit: Column = F.col("observation_score") > F.lit(float(threshold))
    return mart.agg(F.count(F.when(hit, F.lit(1))).alias("high_score_windows"))
