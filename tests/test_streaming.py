"""Streaming loads over a landing folder: exactly once across restarts, same rows as the batch loads."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from nightsky import schemas
from nightsky.config import DEFAULTS
from nightsky.operators import mart
from nightsky.plans import publish
from nightsky.streaming import landed
from tests.builders import cell

T0 = datetime(2024, 1, 16, 12, 0, tzinfo=timezone.utc)


def _forecast_line(dt_txt, cloud, site="San_Cosme"):
    return json.dumps({
        "dt_txt": dt_txt, "ubicacion": site, "main": {"temp": 24.5, "humidity": 70, "pressure": 1012},
        "clouds": {"all": cloud}, "visibility": 10000, "dt": 1705363200, "weather": [], "pop": 0.1,
    })


def _position_line(planet, cells, site="San_Cosme"):
    return json.dumps({"planet_id": planet, "ubicacion": site, "cells": cells})


def landed_lines():
    """Made-up landed lines of both feeds, with a re-issue, a replay and unreadable lines."""
    when = "2024-01-16T01:00:00Z"
    records = [
        ("forecast", _forecast_line("2024-01-16 00:00:00", 10)),
        ("celestial_bodies", _position_line("mars", [cell(when, 50.0)])),
        ("celestial_bodies", _position_line("moon", [cell(when, 20.0, phase=(0.4, "Waxing"))])),
        ("celestial_bodies", _position_line("sun", [cell(when, -40.0)])),
        ("forecast", "{not json"),
        ("forecast", _forecast_line("2024-01-16 00:00:00", 70)),
        ("forecast", _forecast_line("2024-01-16 00:00:00", 70)),
        ("celestial_bodies", "[1, 2]"),
        ("forecast", json.dumps({"dt_txt": 5, "ubicacion": "San_Cosme"})),
    ]
    return [
        (i + 1, feed, f"landing/{feed}/{i // 3}.jsonl", i % 3 + 1, T0 + timedelta(minutes=i), rec)
        for i, (feed, rec) in enumerate(records)
    ]


def _land(spark, landing_dir, rows):
    spark.createDataFrame(rows, schemas.LANDED_RECORDS).write.mode("append").parquet(landing_dir)


def test_streaming_current_forecast_keeps_the_newest_issue(spark, tmp_path):
    rows = landed_lines()
    landing_dir, table, ck = str(tmp_path / "landing"), str(tmp_path / "current"), str(tmp_path / "ck")
    _land(spark, landing_dir, rows[:5])
    landed.stream_latest_forecasts(spark, landing_dir, table, ck)
    _land(spark, landing_dir, rows[5:])
    current = landed.stream_latest_forecasts(spark, landing_dir, table, ck)
    assert current.columns == list(mart.LATEST_FORECAST_COLUMNS)
    (row,) = current.collect()
    assert row["cloud_coverage"] == 70
    assert row["extracted_at"].minute == 6


def test_a_refresh_stages_only_raw_rows_it_has_not_seen(spark, tmp_path, monkeypatch):
    staged, stage = [], mart.staged_position_fetches

    def counted(raw, *args):
        staged.append(raw.count())
        return stage(raw, *args)

    def refresh(settings=DEFAULTS):
        paths = [str(tmp_path / name) for name in ("landing", "raw", "checkpoint", "published")]
        with monkeypatch.context() as patched:
            patched.setattr(mart, "staged_position_fetches", counted)
            got = landed.refresh_new_arrivals(spark, *paths, settings=settings)
        want = mart.observation_windows_latest(*landed.read_raw(spark, paths[1]), settings)
        assert Counter(got.collect()) == Counter(want.collect())
        return got.count()

    lines = landed_lines()
    _land(spark, str(tmp_path / "landing"), lines[:4])
    assert refresh() == 3
    venus = _position_line("venus", [cell("2024-01-16T01:00:00Z", 30.0)])
    _land(spark, str(tmp_path / "landing"), [*lines[4:], (99, "celestial_bodies", "landing/y.jsonl", 1, lines[-1][4], venus)])
    assert refresh() == refresh() == 4
    assert staged == [3, 1]

    # Raw rows that are taken back leave the published table, and other settings apply to all rows.
    positions = landed.raw_paths(str(tmp_path / "raw"))["celestial_bodies"]
    kept = landed.read_raw(spark, str(tmp_path / "raw"))[1].where("planet_id != 'mars'").localCheckpoint()
    publish.start_raw_table(kept, positions)
    assert refresh() == 3
    assert refresh(DEFAULTS.with_overrides(earth="venus")) == 2
    assert staged == [3, 1, 3, 3]


def test_alerts_follow_the_newest_issue(spark, tmp_path):
    rows = landed_lines()
    landing_dir, work, ck = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "ck")
    _land(spark, landing_dir, rows[:4])
    first = landed.stream_high_score_alerts(spark, landing_dir, work, ck)
    assert sorted(r["planet_id"] for r in first.collect()) == ["mars"]
    _land(spark, landing_dir, rows[4:])
    after = landed.stream_high_score_alerts(spark, landing_dir, work, ck)
    assert after.where(F.col("planet_id") == "mars").count() == 0


def test_streamed_lines_are_added_to_a_loaded_table(spark, tmp_path):
    rows = landed_lines()
    landing_dir, raw_dir = str(tmp_path / "landing"), str(tmp_path / "raw")
    _land(spark, landing_dir, rows)
    publish.load_landed(spark, landing_dir, raw_dir)
    for _ in range(2):
        landed.stream_landed_to_raw(spark, landing_dir, raw_dir, str(tmp_path / "ck"))
        assert [table.count() for table in landed.read_raw(spark, raw_dir)] == [6, 6]


def test_only_a_missing_table_reads_as_none(spark, tmp_path):
    assert publish.read_published(spark, str(tmp_path / "none")) is None
    spark.range(1).write.parquet(str(tmp_path / "table"))
    with pytest.raises(Exception, match="unknown"):
        publish.read_published(spark, f"unknown://{tmp_path}/table")
