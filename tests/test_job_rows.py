"""Rows of the jobs over one folder of small made-up tables, with the values worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from nightsky import schemas
from nightsky.config import DEFAULTS
from nightsky.plans import jobs
from tests.builders import LOADED, cell, forecast_df, forecast_row, position_row, positions_df

# 01:00 UTC is 22:00 the day before at the sites, in the bucket that starts at 21:00.
WHEN, LOCAL, BUCKET, DAY = "2024-01-16T01:00:00Z", datetime(2024, 1, 15, 22), datetime(2024, 1, 15, 21), date(2024, 1, 15)
BODIES = ("mars", "moon", "sun", "venus")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    landed = [(1, "forecast", "a", 1, LOADED, '{"dt": 1}'), (2, "forecast", "a", 2, LOADED, '{"dt": 2}'), (3, "forecast", "b", 1, LOADED + timedelta(hours=1), '{"dt": 1}')]
    sync = [(1, "forecast", "failed", LOADED, LOADED, None, "a"), (2, "forecast", "succeeded", LOADED + timedelta(hours=1), LOADED, 2, "a")]
    for name, rows in {
        "forecast": forecast_df(spark, [forecast_row("2024-01-16 00:00:00"), forecast_row("2024-01-17 00:00:00", site=None)]),
        "celestial_bodies": positions_df(spark, [
            position_row("mars", [cell(WHEN, "45.00")]), position_row("venus", [cell(WHEN, 5.0)]), position_row("earth", [cell(WHEN, 50.0)]),
            position_row("moon", [cell(WHEN, 20.0, phase=(0.5, "Waxing"))]), position_row("sun", [cell(WHEN, -40.0)]), position_row("mars", []),
        ]),
        "landed_records": spark.createDataFrame(landed, schemas.LANDED_RECORDS),
        "sync_jobs": spark.createDataFrame(sync, schemas.SYNC_JOBS),
    }.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


# Job, columns to compare, and their rows.  Mars scores 0.3 * 50 + 0.3 * 100 + 0.4 * 80 = 77, the Moon less as it stands lower.
EXPECTED = [
    (jobs.hourly_weather, "forecast_hour cloud_coverage temperature humidity", [(BUCKET, 20, 25.0, 60.0), (BUCKET + timedelta(days=1), 20, 25.0, 60.0)]),
    (jobs.positions_with_moon, "planet_id forecast_window_hour current_moon_phase current_moon_phase_name", [(b, BUCKET, 0.5, "Waxing") for b in BODIES]),
    (jobs.observation_windows_any_offset, "planet_id observation_time cloud_coverage", [(b, LOCAL, 20) for b in BODIES]),
    (jobs.score_breakdown, "planet_id gate", [("mars", None), ("moon", None), ("sun", "altitude"), ("venus", "altitude")]),
    (jobs.gate_summary, "local_date windows altitude_gated cloud_gated daylight_gated null_scores scored", [(DAY, 4, 2, 0, 0, 0, 2)]),
    (jobs.moon_phase_calendar, "local_date mean_fraction min_fraction max_fraction phase_names", [(DAY, 0.5, 0.5, 0.5, ["Waxing"])]),
    (jobs.dark_sky_hours, "night_date sun_positions dark_positions first_dark last_dark", [(DAY, 1, 1, LOCAL, LOCAL)]),
    (jobs.body_visibility_hours, "planet_id night_date positions", [(b, DAY, 1) for b in ("mars", "moon", "venus")]),
    (jobs.constellation_calendar, "planet_id local_date constellations positions", [(b, DAY, ["ORION"], 1) for b in BODIES]),
    (jobs.late_position_batches, "batch_date batches late_batches", [(date(2024, 1, 16), 5, 5)]),
    (jobs.forecast_coverage, "local_date slots forecast_rows reissued_slots", [(DAY, 1, 1, 0)]),
    (jobs.raw_feed_freshness, "feed raw_rows newest_slot", [("celestial_bodies", 6, datetime(2024, 1, 16, 1)), ("forecast", 2, datetime(2024, 1, 17))]),
    (jobs.site_name_mapping, "ubicacion label in_forecast in_positions", [("San_Cosme", "san cosme", True, True)]),
    (jobs.forecast_revisions, "forecast_timestamp", []),
    (jobs.unmatched_positions, "local_date positions unmatched matched_share", [(DAY, 4, 0, 1.0)]),
    (jobs.fanout_diagnostics, "forecast_window_hour positions moon_rows sun_rows forecast_rows mart_rows", [(BUCKET, 4, 1, 1, 1, 4)]),
    (jobs.night_assumed_windows, "local_date", []),
    (jobs.null_violations, "assertion null_rows", [(n, int(n == 3)) for n in (1, 3, 4, 6, 7, 10, 14, 15)]),
    (jobs.range_violations, "assertion", []),
    (jobs.row_count_check, "relation row_count nonempty", [("obt_observation_windows", 4, True), ("stg_celestial_bodies", 4, True), ("stg_weather", 2, True)]),
    (jobs.unknown_categories, "visibility_category", []),
    (jobs.nightly_site_summary, "night_date windows excelente bueno pobre no_recomendado max_score excellent_bodies", [(DAY, 4, 1, 1, 0, 2, 77.0, ["mars"])]),
    (jobs.good_window_runs, "planet_id run_start run_end buckets", [("mars", BUCKET, BUCKET, 1), ("moon", BUCKET, BUCKET, 1)]),
    (jobs.site_join_coverage, "forecast_rows position_rows forecast_spellings position_spellings joinable", [(1, 6, 1, 1, True)]),
    (jobs.landing_replays, "landing_id file_path first_landing_id first_file_path", [(3, "b", 1, "a")]),
    (jobs.sync_job_outcomes, "file_path attempts failed_attempts final_status succeeded", [("a", 2, 1, "succeeded", True)]),
    (jobs.landing_reconciliation, "file_path landed_lines emitted has_job matches", [("a", 2, 2, True, True), ("b", 1, None, False, None)]),
]


@pytest.mark.parametrize(("job", "columns", "rows"), EXPECTED, ids=[job.__name__ for job, _, _ in EXPECTED])
def test_rows(spark, tables, job, columns, rows):
    found = job(spark, tables).select(*columns.split()).collect()
    assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)


def test_published_order(spark, tables):
    assert [r["planet_id"] for r in jobs.ordered_windows(spark, tables).collect()][:2] == ["mars", "moon"]


def test_score_quantiles(spark, tables):
    assert [tuple(r)[1:] for r in jobs.score_quantiles_by_site(spark, tables).collect()] == [(4, 0.0, 77.0)]


def test_scores_under_other_weights(spark, tables):
    altitude_only = DEFAULTS.with_overrides(w_altitude=1.0, w_visibility=0.0, w_cloud=0.0, min_altitude=0.0)
    found = {r["planet_id"]: r for r in jobs.rescore_with_weights(spark, tables, altitude_only).collect()}
    assert {body: round(r["score"], 2) for body, r in found.items()} == {"mars": 50.0, "moon": 22.22, "venus": 5.56, "sun": 0.0}
    assert found["mars"]["category"] == "Pobre" and found["mars"]["visibility_category"] == "Excelente"
