"""One row per window on the night clocks go back, and the plan made from such rows.  All readings are made up."""

from __future__ import annotations

import datetime as dt
from nightsky.operators import mart
from nightsky.streaming import landed
from tests.builders import cell, forecast_df, forecast_row, position_row, positions_df

EARLY, LATE = "2024-03-24T00:30:00Z", "2024-03-24T03:30:00Z"  # 21:30 and 23:30 local, both in the 21:00 bucket


def _at(hour):
    return dt.datetime(2024, 3, 20, hour, tzinfo=dt.timezone.utc)


def _feeds(spark):
    forecasts = [
        forecast_row("2024-03-24 00:00:00", cloud=0, extracted_at=_at(5)),
        forecast_row("2024-03-24 00:00:00", cloud=90, extracted_at=_at(1)),
    ]
    positions = [
        position_row("mars", [cell(EARLY, 60), cell(LATE, 60)], extracted_at=_at(2)),
        position_row("sun", [cell(EARLY, -5)], extracted_at=_at(3)),
        position_row("sun", [cell(LATE, -40)], extracted_at=_at(9)),
        position_row("moon", [cell(EARLY, 10, phase=(0.2, "New")), cell(LATE, 40, phase=(0.3, "New"))], extracted_at=_at(4)),
    ]
    return forecast_df(spark, forecasts), positions_df(spark, positions)


def test_each_position_takes_the_nearest_readings(spark):
    rows = mart.observation_windows_latest(*_feeds(spark)).where("planet_id = 'mars'").orderBy("observation_time").collect()
    assert [(r["observation_time"].hour, r["sun_altitude"], round(r["current_moon_phase"], 1)) for r in rows] == [
        (21, -5.0, 0.2), (23, -40.0, 0.3)
    ]
    assert [r["observation_score"] > 0 for r in rows] == [False, True]


def test_alerts_carry_the_newest_contributing_arrival(spark):
    forecast, positions = _feeds(spark)
    rows = landed.windows_with_arrival(mart.latest_forecasts(forecast), mart.latest_positions(positions))
    rows = rows.where("planet_id = 'mars'").selectExpr("hour(observation_time) h", "unix_seconds(alerted_at) t").collect()
    assert {r["h"]: r["t"] for r in rows} == {21: _at(5).timestamp(), 23: _at(9).timestamp()}
