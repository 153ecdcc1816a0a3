"""Conjunctions, feed gaps, column profiles and runs over a published table, on made-up readings."""

from __future__ import annotations

import datetime as dt

import pytest

from nightsky.operators import quality, sky
from nightsky.plans import publish
from nightsky.sources.raw import table_path
from tests.builders import LOADED, cell, forecast_df, forecast_row, position_row, positions_df

NIGHT, LATER, DAY = "2024-01-16T01:30:00Z", "2024-01-16T02:00:00Z", "2024-01-16T15:30:00Z"


def test_conjunctions_keep_the_closest_dark_meeting(spark):
    positions = [
        position_row(" Mars", [cell(NIGHT, 40, 100), cell(LATER, 40, 100), cell(DAY, 40, 100)]),
        position_row("mars", [cell(NIGHT, 80, 100)], extracted_at=LOADED - dt.timedelta(days=1)),
        position_row("venus", [cell(NIGHT, 45, 100), cell(LATER, 43, 100), cell(DAY, 40, 100)]),
        position_row("saturn", [cell(NIGHT, 9, 100), cell(LATER, None, 100)]),
        position_row("jupiter", [cell(NIGHT, 40, 359), cell(LATER, 80, 280)]),
        position_row("moon", [cell(NIGHT, 40, 1)]),
        position_row("sun", [cell(NIGHT, -40, 100), cell(DAY, 40, 100)]),
        position_row("Earth", [cell(NIGHT, 40, 100)]),
    ]
    rows = {(r["body_a"], r["body_b"]): r for r in sky.body_conjunctions(positions_df(spark, positions)).collect()}
    assert set(rows) == {("mars", "venus"), ("jupiter", "moon")}
    best = rows["mars", "venus"]
    assert best["night_date"] == dt.date(2024, 1, 15) and best["closest_time"] == dt.datetime(2024, 1, 15, 23, 0)
    assert best["separation"] == pytest.approx(3.0) and (best["altitude_a"], best["altitude_b"]) == (40.0, 43.0)
    # Two degrees of azimuth at 40 degrees of altitude, across north.
    assert rows["jupiter", "moon"]["separation"] == pytest.approx(1.532, abs=1e-3)


def test_column_profile_counts_nulls_and_distinct_values(spark):
    table = spark.createDataFrame([(1.5, "b"), (10.0, None), (1.5, "a"), (None, None)], "x double, y string")
    assert [tuple(r) for r in quality.column_profile(table).collect()] == [("x", 4, 1, 2, "1.5", "10.0"), ("y", 4, 2, 2, "a", "b")]
    assert [tuple(r) for r in quality.column_profile(table.limit(0)).collect()] == [("x", 0, 0, 0, None, None), ("y", 0, 0, 0, None, None)]


def _raw(spark, folder):
    forecast_df(spark, [forecast_row("2024-01-16 00:00:00", humidity=101)]).write.parquet(table_path(folder, "forecast"))
    positions_df(spark, [position_row("mars", [cell(NIGHT, 40)]), position_row("venus", [cell(NIGHT, 50)])]).write.parquet(table_path(folder, "celestial_bodies"))
    return folder


def test_dashboard_tables_come_from_one_published_copy(spark, tmp_path):
    raw = _raw(spark, f"{tmp_path}/raw")
    for _ in range(2):
        rows = publish.publish_dashboard(spark, raw, f"{tmp_path}/out", k=1).collect()
        assert {r["table_name"]: r["row_count"] for r in rows} == {"rank_targets": 1, "weather_outlook": 1, "sky_trajectory": 2}
    assert {r["first_time"].minute for r in rows if r["table_name"] == "sky_trajectory"} == {30}


def test_checks_read_the_published_copy_and_leave_it(spark, tmp_path):
    raw, published = _raw(spark, f"{tmp_path}/raw"), f"{tmp_path}/published"
    with pytest.raises(FileNotFoundError):
        publish.check_published(spark, raw, published)
    stored = publish.rebuild_mart(spark, raw, published, checks=False)
    before = sorted(map(str, stored.collect()))
    forecast_df(spark, []).write.mode("overwrite").parquet(table_path(raw, "forecast"))
    failed = publish.check_published(spark, raw, published).where("not passed").collect()
    assert [(r["assertion"], r["failures"]) for r in failed] == [(13, 2)]
    with pytest.raises(publish.DataQualityError):
        publish.check_published(spark, raw, published, fail_run=True)
    assert sorted(map(str, publish.read_published(spark, published).collect())) == before
