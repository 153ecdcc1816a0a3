"""Jobs over instants instead of local buckets: weather at a position's own time, and when bodies rise and set.

Positions come every few hours, so both fill in what lies between two readings.  Instants know no clock changes,
so every day has its weather and no night has a doubled hour.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightsky.config import DEFAULTS, Settings
from nightsky.functions import timefns
from nightsky.operators import mart, staging

TRACK = ["planet_id", "location_name"]
MEASURES = ("cloud_coverage", "visibility_meters", "temperature", "humidity")


def newest_positions(positions_raw: DataFrame, settings: Settings = DEFAULTS, valid: Column | None = None) -> DataFrame:
    """The newest fetch of each body, site and instant (``position_time``), of those rows where ``valid`` holds."""
    staged = staging.stage_positions(positions_raw, settings, carry=("extracted_at",), instant="position_time")
    staged = staged.select(*TRACK, "position_time", "extracted_at", "altitude", "azimuth")
    return mart.newest_per_key(staged if valid is None else staged.where(valid), [*TRACK, "position_time"], "extracted_at")


def newest_slots(forecast_raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The newest forecast of each site and instant (``slot``)."""
    staged = staging.stage_weather(forecast_raw, settings, carry=("extracted_at", "dt_txt"))
    staged = staged.select("location_name", timefns.utc_text_to_instant(F.col("dt_txt")).alias("slot"), "extracted_at", *MEASURES)
    return mart.newest_per_key(staged, ["location_name", "slot"], "extracted_at")


def _utc_day(instant: str) -> Column:
    return F.to_date(timefns.instant_to_utc_wall(F.col(instant)))


def weather_at_position_time(
    forecast_raw: DataFrame, positions_raw: DataFrame, max_span_hours: float = 6, settings: Settings = DEFAULTS
) -> DataFrame:
    """Each position with the weather interpolated between the forecasts before and after it.

    ``slot_before`` and ``slot_after`` are those forecasts' instants, null where there is none.  When they lie
    more than ``max_span_hours`` apart, or one is missing, the measures are null and the row stays.

    A site's forecasts are gathered by UTC day (a few slots each), together with the last one of earlier days and
    the first one of later days.  Positions then meet one small list each in an equi-join by site and day.
    """
    positions = newest_positions(positions_raw, settings).withColumn("_day", _utc_day("position_time"))
    slot = F.struct("slot", *[F.col(m).cast("double").alias(m) for m in MEASURES])
    days = newest_slots(forecast_raw, settings).groupBy("location_name", _utc_day("slot").alias("_day")).agg(F.collect_list(slot).alias("_slots"))
    asked = positions.select("location_name", "_day").distinct()
    days = asked.join(days, ["location_name", "_day"], "full")
    by_day = Window.partitionBy("location_name").orderBy("_day")
    earlier = F.last(F.array_max("_slots"), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    later = F.first(F.array_min("_slots"), ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing))
    near = F.concat(F.array(earlier), F.coalesce("_slots", F.array().cast(days.schema["_slots"].dataType)), F.array(later))
    days = days.select("location_name", "_day", F.array_compact(near).alias("_near"))

    rows = positions.join(days, ["location_name", "_day"], "left")
    before = F.array_max(F.filter("_near", lambda s: s["slot"] <= F.col("position_time")))
    after = F.array_min(F.filter("_near", lambda s: s["slot"] >= F.col("position_time")))
    rows = rows.select(*TRACK, "position_time", before.alias("_before"), after.alias("_after"))
    span = F.unix_micros("_after.slot") - F.unix_micros("_before.slot")
    passed = (F.unix_micros("position_time") - F.unix_micros("_before.slot")) / F.greatest(span, F.lit(1))

    def between(measure: str) -> Column:
        a, b = F.col(f"_before.{measure}"), F.col(f"_after.{measure}")
        # Rounding must not carry a value past either forecast.
        value = F.least(F.greatest(a + (b - a) * passed, F.least(a, b)), F.greatest(a, b))
        return F.when((span <= int(max_span_hours * 3_600_000_000)) & a.isNotNull() & b.isNotNull(), value).alias(measure)

    return rows.select(*TRACK, "position_time", F.col("_before.slot").alias("slot_before"), F.col("_after.slot").alias("slot_after"), *map(between, MEASURES))


def _to_minute(micros: Column) -> Column:
    return F.timestamp_micros((F.floor(micros / 60_000_000 + 0.5) * 60_000_000).cast("long"))


def rise_and_set_times(positions_raw: DataFrame, max_gap_hours: float = 3, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per pass of a body over a site's horizon: when it rises, stands highest and sets.

    Between neighbouring positions at most ``max_gap_hours`` apart, a body moves along the great circle at
    constant speed.  On that arc the sine of its altitude is ``top * cos(angle - peak)``, which gives crossings
    of the horizon and the highest point directly.  Wider gaps break the track: a pass that begins or ends there
    has no ``rise_time`` or ``set_time``.  ``after_position`` is the last position at or before the pass's start.
    """
    valid = F.col("altitude").between(-90, 90) & F.col("azimuth").isNotNull()
    order = Window.partitionBy(*TRACK).orderBy("position_time")
    reading = F.struct("position_time", "altitude", "azimuth")
    rows = newest_positions(positions_raw, settings, valid).select(*TRACK, reading.alias("p"), F.lead(reading).over(order).alias("q"))
    start, length = F.unix_micros("p.position_time"), F.unix_micros("q.position_time") - F.unix_micros("p.position_time")
    joined = F.coalesce(length <= int(max_gap_hours * 3_600_000_000), F.lit(False))
    a, b = F.radians(F.col("p.altitude").cast("double")), F.radians(F.col("q.altitude").cast("double"))
    turn = F.radians(F.col("q.azimuth").cast("double") - F.col("p.azimuth").cast("double"))
    cosine = F.sin(a) * F.sin(b) + F.cos(a) * F.cos(b) * F.cos(turn)
    rows = rows.select(
        *TRACK, F.col("p.position_time").alias("at"), F.col("p.altitude").cast("double").alias("altitude"), start.alias("start"), length.alias("length"), joined.alias("joined"),
        (F.col("p.altitude") > 0).alias("up"), (joined & (F.col("q.altitude") > 0)).alias("up_next"), F.sin(a).alias("low"), F.sin(b).alias("high"),
        F.when(joined, F.acos(F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0)))).alias("arc"),
    )
    moves = F.col("arc") > 1e-9
    slope = F.when(moves, (F.col("high") - F.col("low") * F.cos("arc")) / F.greatest(F.sin("arc"), F.lit(1e-12))).otherwise(0.0)
    rows = rows.withColumn("slope", slope).withColumn("peak", F.atan2("slope", "low"))
    peaks = F.coalesce(moves & (F.col("peak") > 0) & (F.col("peak") < F.col("arc")), F.lit(False))

    def crossing(angle: Column) -> Column:
        """The time of an angle on the arc; one just before its start, by rounding, is the start."""
        around = F.pmod(angle, F.lit(2 * math.pi))
        on_arc = F.when(around > math.pi + F.col("arc") / 2, 0.0).otherwise(F.least(around, F.col("arc")))
        return F.col("start") + F.when(moves, on_arc / F.col("arc")).otherwise(0.0) * F.col("length")

    rises = F.col("joined") & ~F.col("up") & (F.col("up_next") | peaks)
    sets = F.col("joined") & ~F.col("up_next") & (F.col("up") | peaks)
    top = F.struct(F.degrees(F.asin(F.least(F.sqrt(F.col("low") * F.col("low") + F.col("slope") * F.col("slope")), F.lit(1.0)))).alias("altitude"), (-F.col("start") - F.col("peak") / F.col("arc") * F.col("length")).alias("minus"))
    own = F.struct("altitude", (-F.col("start").cast("double")).alias("minus"))
    rows = rows.select(
        *TRACK, "at", "up", rises.alias("rises"), F.coalesce(F.lag("joined").over(Window.partitionBy(*TRACK).orderBy("at")), F.lit(False)).alias("follows"),
        F.when(rises, crossing(F.col("peak") - math.pi / 2)).alias("rise"), F.when(sets, crossing(F.col("peak") + math.pi / 2)).alias("set"),
        F.greatest(F.when(F.col("up"), own), F.when(peaks, top)).alias("highest"),
    )
    begins = (F.col("rises") | (F.col("up") & ~F.col("follows"))).cast("int")
    rows = rows.withColumn("pass", F.sum(begins).over(Window.partitionBy(*TRACK).orderBy("at"))).where("up or rises")
    passes = rows.groupBy(*TRACK, "pass").agg(F.min("at").alias("after_position"), F.min("rise").alias("rise"), F.max("highest").alias("highest"), F.max("set").alias("set"))
    return passes.select(
        *TRACK, "after_position", _to_minute(F.col("rise")).alias("rise_time"), _to_minute(-F.col("highest.minus")).alias("highest_time"),
        F.col("highest.altitude").alias("highest_altitude"), _to_minute(F.col("set")).alias("set_time"),
    )
