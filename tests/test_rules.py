"""The scoring, time, site-name and fan-out rules on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightsky.functions import labels, scoring, timefns
from nightsky.operators import mart, staging
from tests.builders import cell, forecast_df, forecast_row, position_row, positions_df

SCORING_CASES = [
    # body, altitude, cloud, visibility, sun altitude, score, category
    ("mars", 45.0, 20, 10000.0, -30.0, 77.0, "Excelente"),
    ("mars", 30.0, 50, 10000.0, -30.0, 60.0, "Bueno"),
    ("mars", 30.0, 80, 5000.0, -30.0, 33.0, "Pobre"),
    ("mars", 30.0, 81, 5000.0, -30.0, 0.0, "No Recomendado"),
    ("mars", 10.0, 0, 10000.0, -30.0, 73.333, "Bueno"),
    ("mars", 9.75, 0, 10000.0, -30.0, 0.0, "No Recomendado"),
    ("mars", 45.0, 20, 10000.0, -12.0, 77.0, "Excelente"),
    ("mars", 45.0, 20, 10000.0, -11.75, 0.0, "No Recomendado"),
    ("sun", 60.0, 0, 10000.0, 60.0, 90.0, "Excelente"),
    ("mars", 45.0, 20, 10000.0, None, 77.0, "Excelente"),
    ("mars", 45.0, 20, None, -30.0, None, "No Recomendado"),
    ("mars", 5.0, 20, None, -30.0, 0.0, "No Recomendado"),
    ("mars", 12.0, 80, 1000.0, -30.0, 15.0, "No Recomendado"),
    ("mars", 90.0, 0, 20000.0, -30.0, 130.0, "Excelente"),
]

SCORE_INPUT = T.StructType([
    T.StructField("planet_id", T.StringType()),
    T.StructField("altitude", T.FloatType()),
    T.StructField("cloud_coverage", T.IntegerType()),
    T.StructField("visibility_meters", T.FloatType()),
    T.StructField("sun_altitude", T.FloatType()),
])


def test_scores_and_categories(spark):
    df = spark.createDataFrame([c[:5] for c in SCORING_CASES], SCORE_INPUT)
    got = mart.with_score(df).select("observation_score", "visibility_category").collect()
    for case, row in zip(SCORING_CASES, got):
        want_score, want_cat = case[5], case[6]
        if want_score is None:
            assert row["observation_score"] is None, case
        else:
            assert row["observation_score"] == pytest.approx(want_score, abs=1e-3), case
        assert row["visibility_category"] == want_cat, case


def test_band_edges_are_strict(spark):
    df = spark.createDataFrame([(75.0,), (50.0,), (25.0,), (75.01,), (None,)], "s float")
    got = [r[0] for r in df.select(scoring.band_score(F.col("s"))).collect()]
    assert got == ["Bueno", "Pobre", "No Recomendado", "Excelente", "No Recomendado"]


def test_more_cloud_never_raises_a_score(spark):
    rows = [("mars", float(a), c, 8000.0, -30.0) for a in (15, 45, 80) for c in range(0, 101, 5)]
    scored = mart.with_score(spark.createDataFrame(rows, SCORE_INPUT)).collect()
    by_alt = {}
    for r in scored:
        by_alt.setdefault(r["altitude"], []).append((r["cloud_coverage"], r["observation_score"]))
    for series in by_alt.values():
        scores = [s for _, s in sorted(series)]
        assert all(a >= b for a, b in zip(scores, scores[1:]))
        assert all(0.0 <= s <= 100.0 for s in scores)


def test_time_conversion_and_buckets(spark):
    df = spark.createDataFrame(
        [("2024-01-16 00:00:00", "2024-01-15T23:59:59-03:00"), ("2024-07-15 03:00:00", "2024-07-15T03:00:00Z"),
         ("2024-01-16 00:00:00", "2024-01-16T03:00:00Z")],
        "dt_txt string, cell string",
    )
    out = df.select(
        timefns.utc_text_to_local(F.col("dt_txt")).alias("f"),
        timefns.offset_text_to_local(F.col("cell")).alias("c"),
    ).select("f", "c", timefns.truncate_to_hour(F.col("f")).alias("fh"), timefns.bucket_hours(F.col("c")).alias("cb"))
    rows = out.collect()
    assert rows[0]["f"] == dt.datetime(2024, 1, 15, 21, 0)
    assert rows[0]["c"] == dt.datetime(2024, 1, 15, 23, 59, 59)
    assert rows[0]["cb"] == rows[0]["fh"] == dt.datetime(2024, 1, 15, 21, 0)
    assert rows[1]["f"] == dt.datetime(2024, 7, 14, 23, 0)
    assert rows[1]["cb"] == dt.datetime(2024, 7, 14, 21, 0)
    assert rows[2]["c"] == dt.datetime(2024, 1, 16, 0, 0)


def test_times_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-03-24T02:30:00Z",), ("2024-03-24T03:30:00Z",)], "cell string")
    expr = timefns.offset_text_to_local(F.col("cell")).alias("c")
    before = [r[0] for r in df.select(expr).collect()]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Asuncion")
        after = [r[0] for r in df.select(expr).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after == [dt.datetime(2024, 3, 23, 23, 30), dt.datetime(2024, 3, 23, 23, 30)]


@pytest.mark.parametrize("raw,want", [
    ("San_Cosme_MUCI", "planetario san cosmos muci"),
    ("_MBARACAYU_", "reserva natural mbaracayu"),
    ("San_Cosme", "planetario san cosme y damian"),
    ("Mbaracayú", "mbaracayú"),
    ("_Cerro_Cora", "cerro cora"),
    (None, None),
])
def test_site_names(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "u string")
    assert df.select(labels.canonical_location(F.col("u"))).first()[0] == want


@pytest.mark.parametrize("moons,suns,forecasts,rows", [
    (1, 1, 1, 1), (0, 0, 1, 1), (1, 1, 0, 0), (1, 1, 2, 2), (2, 0, 1, 2), (2, 1, 1, 4), (2, 2, 1, 8),
])
def test_fan_out(spark, moons, suns, forecasts, rows):
    when = "2024-01-16T01:00:00Z"
    positions = [position_row("mars", [cell(when, 40.0)])]
    positions += [position_row("moon", [cell(when, 20.0, phase=(0.5, "First Quarter"))]) for _ in range(moons)]
    positions += [position_row("sun", [cell(when, -40.0)]) for _ in range(suns)]
    weather = [forecast_row("2024-01-16 00:00:00") for _ in range(forecasts)]
    out = mart.observation_windows(forecast_df(spark, weather or [forecast_row("2024-01-17 00:00:00")]),
                                   positions_df(spark, positions))
    assert out.where(F.col("planet_id") == "mars").count() == rows


def test_json_filters_and_numbers(spark):
    positions = positions_df(spark, [
        position_row("mars", [cell("2024-01-16T01:00:00Z", "45.5"), cell("2024-01-16T01:30:00Z", 45.5)]),
        position_row("earth", [cell("2024-01-16T01:00:00Z", 10.0)]),
        position_row("Earth", [cell("2024-01-16T01:00:00Z", 10.0)]),
        position_row(None, [cell("2024-01-16T01:00:00Z", 10.0)]),
        position_row("venus", []),
    ])
    staged = staging.stage_positions(positions).collect()
    assert sorted(r["planet_id"] for r in staged) == ["Earth", "mars", "mars"]
    mars = [r for r in staged if r["planet_id"] == "mars"]
    assert {r["altitude"] for r in mars} == {45.5}
    assert all(r["moon_phase_fraction"] is None and r["moon_phase_name"] is None for r in staged)


def test_bad_numbers_fail_staging(spark):
    positions = positions_df(spark, [position_row("mars", [cell("2024-01-16T01:00:00Z", "high")])])
    with pytest.raises(Exception):
        staging.stage_positions(positions).collect()
