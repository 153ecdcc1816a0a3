"""Each declared assertion fails on a dirty input built here; landed lines are classified by reason."""

from __future__ import annotations

import datetime as dt

from nightsky import schemas
from nightsky.operators import quality

WEATHER = ("forecast_timestamp timestamp_ntz, location_name string, temperature float, humidity float, "
           "pressure float, cloud_coverage int, visibility_meters float, loaded_at timestamp")
POSITIONS = ("planet_id string, location_name string, observation_timestamp timestamp_ntz, altitude float, "
             "azimuth float, constellation_name string, moon_phase_fraction float, moon_phase_name string, "
             "loaded_at timestamp")
T = dt.datetime(2024, 1, 16, 0, 0)


def _mart_row(**over):
    row = dict(observation_time=T, location_name="a", planet_id="mars", constellation_name="ORION", altitude=40.0,
               azimuth=1.0, cloud_coverage=10, visibility_meters=10000.0, temperature=25.0, humidity=50.0,
               current_moon_phase=0.5, current_moon_phase_name="Full", sun_altitude=-30.0,
               observation_score=80.0, visibility_category="Excelente")
    row.update(over)
    return tuple(row[c] for c in schemas.MART_COLUMNS)


def _report(spark, weather, positions, mart):
    w = spark.createDataFrame(weather, WEATHER)
    p = spark.createDataFrame(positions, POSITIONS)
    m = spark.createDataFrame(mart, schemas.MART_SCHEMA)
    return {r["assertion"]: r["failures"] for r in quality.data_quality_report(w, p, m).collect()}


def test_clean_layers_pass(spark):
    got = _report(
        spark,
        [(T, "a", 25.0, 50.0, 1010.0, 10, 10000.0, None)],
        [("mars", "a", T, 40.0, 1.0, "ORION", None, None, None)],
        [_mart_row()],
    )
    assert got == {n: 0 for n in range(1, 16)}


def test_dirty_layers_fail_each_assertion(spark):
    weather = [(None, "a", 25.0, 50.0, 1010.0, 120, 1.0, None), (T, None, 25.0, 50.0, 1010.0, -1, 1.0, None)]
    positions = [("mars", None, None, 95.0, 1.0, "X", None, None, None), (None, "a", T, -91.0, 1.0, "X", None, None, None)]
    mart = [
        _mart_row(), _mart_row(),
        _mart_row(observation_time=None, planet_id="venus"),
        _mart_row(observation_score=130.0, visibility_category="Great", humidity=101.0, planet_id="moon"),
        _mart_row(location_name=None, planet_id=None),
    ]
    got = _report(spark, weather, positions, mart)
    assert got == {1: 1, 2: 2, 3: 1, 4: 1, 5: 2, 6: 1, 7: 1, 8: 1, 9: 0, 10: 1, 11: 1, 12: 1, 13: 1, 14: 1, 15: 1}


def test_empty_table_fails_row_count(spark):
    got = _report(spark, [], [], [])
    assert got[9] == 1 and sum(v for k, v in got.items() if k != 9) == 0


def _landed(spark, lines):
    """Landed lines from (landing_id, feed, minute of landing, record)."""
    t = dt.datetime(2024, 1, 16, tzinfo=dt.timezone.utc)
    rows = [(i, feed, f"file{i}", 1, t + dt.timedelta(minutes=m), record) for i, feed, m, record in lines]
    return spark.createDataFrame(rows, schemas.LANDED_RECORDS)


def _parsing_filters(df, capsys):
    """The plan's filter conditions that parse landed lines."""
    df.explain("formatted")
    return [line for line in capsys.readouterr().out.splitlines() if line.startswith("Condition") and "parseJson" in line]
