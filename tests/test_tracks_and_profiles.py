"""Weather at a position's instant, passes over the horizon, and profiles from stored summaries, on made-up readings."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from nightsky.operators import tracks
from tests.builders import LOADED, cell, forecast_df, forecast_row, position_row, positions_df

UTC = timezone.utc


def iso(t):
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def test_weather_equals_brute_force(spark):
    pick = random.Random(3)
    start = datetime(2024, 3, 22, tzinfo=UTC)  # clocks change on the 24th
    slots = {start + timedelta(hours=3 * i): pick.randrange(101) for i in range(40) if pick.random() < 0.7}
    forecasts = [forecast_row(t.strftime("%Y-%m-%d %H:%M:%S"), cloud=c, temp=c / 2) for t, c in slots.items()]
    forecasts += [forecast_row(min(slots).strftime("%Y-%m-%d %H:%M:%S"), cloud=1, extracted_at=LOADED - timedelta(days=1)), forecast_row(None)]
    times = [start + timedelta(minutes=pick.randrange(-600, 9000)) for _ in range(60)] + [*slots][:3]
    positions = [position_row("mars", [cell(iso(t), 40.0)]) for t in times] + [position_row("mars", [cell(iso(times[0]), 40.0)], site="elsewhere")]
    found = tracks.weather_at_position_time(forecast_df(spark, forecasts), positions_df(spark, positions)).collect()
    assert len(found) == len(set(times)) + 1
    for row in found:
        if row["location_name"] == "elsewhere":
            assert row["slot_before"] is row["slot_after"] is row["cloud_coverage"] is None
            continue
        t = row["position_time"].astimezone(UTC)
        before, after = max((s for s in slots if s <= t), default=None), min((s for s in slots if s >= t), default=None)
        assert [x and x.astimezone(UTC) for x in (row["slot_before"], row["slot_after"])] == [before, after]
        if before and after and after - before <= timedelta(hours=6):
            share = (t - before) / (after - before) if after > before else 0
            want = slots[before] + (slots[after] - slots[before]) * share
            assert row["cloud_coverage"] == pytest.approx(want) and row["temperature"] == pytest.approx(want / 2)
        else:
            assert row["cloud_coverage"] is row["humidity"] is None


def direction(hours: float, latitude: float = -27.0):
    """Altitude and azimuth of a body on the celestial equator, so many hours after it stood highest."""
    turn, place = math.radians(15 * hours), math.radians(latitude)
    north, east, up = -math.sin(place) * math.cos(turn), -math.sin(turn), math.cos(place) * math.cos(turn)
    return math.degrees(math.asin(up)), math.degrees(math.atan2(east, north)) % 360


def test_passes_match_the_true_track(spark):
    top = datetime(2024, 1, 16, 16, 10, tzinfo=UTC)
    start = datetime(2024, 1, 15, 21, 30, tzinfo=UTC)

    def track(body, steps):
        times = [start + timedelta(hours=3 * i) for i in steps]
        return position_row(body, [cell(iso(t), *direction((t - top).total_seconds() / 3600)) for t in times])

    rows = [track("mars", range(17)), track("venus", [*range(7), *range(8, 10)]), position_row("moon", [cell(iso(top), 12.5), cell(iso(top + timedelta(hours=9)), -5.0)])]
    rows += [position_row("mars", [cell(iso(top), 90.5)]), position_row("mars", [cell(iso(start), -80.0)], extracted_at=LOADED - timedelta(days=1))]
    found = tracks.rise_and_set_times(positions_df(spark, rows)).orderBy("planet_id", "after_position").collect()
    got = [(r["planet_id"], *(r[c] and r[c].astimezone(UTC) for c in ("after_position", "rise_time", "highest_time", "set_time"))) for r in found]
    hour = lambda n: timedelta(hours=n)
    day = hour(24)
    at = lambda i: start + hour(3 * i)
    assert got == [
        ("mars", at(0), None, at(0), top - day + hour(6)),
        ("mars", at(4), top - hour(6), top, top + hour(6)),
        ("mars", at(12), top + day - hour(6), top + day, None),
        ("moon", top, None, top, None),
        ("venus", at(0), None, at(0), top - day + hour(6)),
        ("venus", at(4), top - hour(6), at(6), None),
        ("venus", at(8), None, at(8), top + hour(6)),
    ]
    highest = {(r["planet_id"], r["after_position"].astimezone(UTC)): r["highest_altitude"] for r in found}
    assert highest["mars", at(4)] == pytest.approx(63, abs=1e-3) and highest["moon", top] == 12.5
