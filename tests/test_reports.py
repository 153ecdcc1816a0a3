"""Dashboards and summaries equal a brute-force computation over the collected observation table."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from nightsky.plans import jobs

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(spark, tables):
    return [r.asDict() for r in jobs.observation_windows(spark, tables).collect()]


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def _desc(v):
    return (v is None, -(v or 0.0))


def _nulls_last(v):
    return (v is None, v if v is not None else "")


def test_rank_targets_is_top_k_per_site_and_hour(spark, tables):
    k = 3
    groups = defaultdict(list)
    for r in _rows(spark, tables):
        groups[(r["location_name"], _hour(r["observation_time"]))].append(r)
    want = set()
    for (site, hour), rows in groups.items():
        rows.sort(key=lambda r: (_desc(r["observation_score"]), _nulls_last(r["planet_id"]), r["observation_time"]))
        for i, r in enumerate(rows[:k], start=1):
            want.add((site, hour, i, r["planet_id"], r["observation_time"]))
    got = {
        (r["location_name"], r["observation_hour"], r["rank"], r["planet_id"], r["observation_time"])
        for r in jobs.rank_targets(spark, tables, k).collect()
    }
    assert got == want


def test_weather_outlook_means(spark, tables):
    groups = defaultdict(list)
    for r in _rows(spark, tables):
        groups[(r["location_name"], _hour(r["observation_time"]))].append(r)
    got = {(r["location_name"], r["observation_hour"]): r for r in jobs.weather_outlook(spark, tables).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        clouds = [r["cloud_coverage"] for r in rows if r["cloud_coverage"] is not None]
        assert got[key]["windows"] == len(rows)
        if clouds:
            assert got[key]["avg_cloud_coverage"] == pytest.approx(sum(clouds) / len(clouds))


def test_best_window_per_night(spark, tables):
    best = {}
    counts = defaultdict(int)
    for r in _rows(spark, tables):
        if None in (r["location_name"], r["planet_id"], r["observation_time"], r["observation_score"]):
            continue
        key = (r["location_name"], r["planet_id"], (r["observation_time"] - timedelta(hours=12)).date())
        counts[key] += 1
        cand = (-r["observation_score"], r["observation_time"])
        if key not in best or cand < best[key]:
            best[key] = cand
    got = {
        (r["location_name"], r["planet_id"], r["night_date"]): r
        for r in jobs.best_window_per_night(spark, tables).collect()
    }
    assert got.keys() == best.keys()
    for key, (neg, t) in best.items():
        assert got[key]["observation_time"] == t
        assert math.isclose(got[key]["observation_score"], -neg, rel_tol=1e-6)
        assert got[key]["windows"] == counts[key]


def test_high_score_count_matches_rows(spark, tables):
    rows = _rows(spark, tables)
    want = sum(1 for r in rows if r["observation_score"] is not None and r["observation_score"] > 75)
    assert jobs.high_score_count(spark, tables).first()["high_score_windows"] == want
    assert jobs.high_score_windows(spark, tables).count() == want


def test_site_ranking_orders_by_mean_score(spark, tables):
    got = sorted(jobs.site_ranking(spark, tables).collect(), key=lambda r: r["site_rank"])
    means = [r["mean_score"] for r in got]
    assert means == sorted(means, key=lambda m: (m is None, -(m or 0.0)))
    assert got[0]["site_rank"] == 1


def test_site_ranking_has_no_window_over_all_sites(spark, tables, capfd):
    jobs.site_ranking(spark, tables).explain()
    windows = [line for line in capfd.readouterr().out.splitlines() if "Window [" in line]
    assert windows and all("[_part#" in line for line in windows)


def test_moon_interference_brute_force(spark, tables):
    rows = _rows(spark, tables)

    def bucket(t):
        return t.replace(hour=t.hour - t.hour % 3, minute=0, second=0, microsecond=0)

    moon_alt = {}
    for r in rows:
        if r["planet_id"] == "moon" and r["altitude"] is not None and r["location_name"] is not None:
            key = (r["location_name"], bucket(r["observation_time"]))
            moon_alt[key] = max(moon_alt.get(key, r["altitude"]), r["altitude"])
    want = Counter()
    for r in rows:
        if r["planet_id"] in ("moon", "sun") or r["planet_id"] is None:
            continue
        if r["observation_score"] is None or r["observation_score"] <= 50:
            continue
        if r["current_moon_phase"] is None or r["current_moon_phase"] <= 0.5:
            continue
        alt = moon_alt.get((r["location_name"], bucket(r["observation_time"])))
        if alt is not None and alt > 0:
            want[(r["observation_time"], r["location_name"], r["planet_id"])] += 1
    got = Counter(
        (r["observation_time"], r["location_name"], r["planet_id"])
        for r in jobs.moon_interference(spark, tables).collect()
    )
    assert got == want
