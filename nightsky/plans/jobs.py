"""Ready-to-run jobs over a folder of raw tables.

Each job takes a ``SparkSession`` and the folder holding the raw Parquet
tables (``forecast``, ``celestial_bodies``, ``landed_records``,
``sync_jobs``) and returns a lazy ``DataFrame``; nothing runs until the caller
writes or collects it.  Jobs are thin compositions of the operators in
:mod:`nightsky.operators` and :mod:`nightsky.sources`, so the same logic is
available to callers who already hold DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightsky.config import DEFAULTS
from nightsky.operators import feeds, mart, quality, reports, sky, staging, tracks
from nightsky.plans import archive, profiles, publish, workspace
from nightsky.sources import landing
from nightsky.sources.raw import RawTables


def _raw(spark: SparkSession, tables_dir: str) -> RawTables:
    return RawTables(spark, tables_dir)


def _staged_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_weather(_raw(spark, tables_dir).forecast())


def _staged_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_positions(_raw(spark, tables_dir).celestial_bodies())


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.hourly_weather(_staged_weather(spark, tables_dir))


def _windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return mart.observation_windows(raw.forecast(), raw.celestial_bodies())


def _stored_windows(spark: SparkSession, windows: DataFrame) -> DataFrame:
    """A stored copy for jobs that read the table several times, so that it is built once."""
    return publish.publish_table(windows, workspace.run_dir(spark, "observation_windows"))


# Staging and the observation table.


def stage_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, localised, name-normalised forecast rows."""
    return _staged_weather(spark, tables_dir)


def stage_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed, localised row per non-Earth position cell."""
    return _staged_positions(spark, tables_dir)


def hourly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged forecasts keyed by local hour, with the columns the observation table uses."""
    return _hourly(spark, tables_dir)


def positions_with_moon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged positions with their 3-hour bucket and the Moon phase of that bucket and site."""
    return staging.positions_with_moon(_staged_positions(spark, tables_dir))


def observation_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored observation table (every non-Earth position x forecast x Moon x Sun)."""
    return _windows(spark, tables_dir)


def observation_windows_any_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation table with forecasts floored to the 3-hour bucket too, so UTC-4 days match."""
    raw = _raw(spark, tables_dir)
    return mart.observation_windows(raw.forecast(), raw.celestial_bodies(), floor_weather=True)


def ordered_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation table in published order: time ascending, best score first."""
    return mart.order_windows(_windows(spark, tables_dir))


def latest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest issued forecast per site and slot."""
    return mart.latest_forecasts(_raw(spark, tables_dir).forecast())


def latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest fetched position per body, site and time."""
    return mart.latest_positions(_raw(spark, tables_dir).celestial_bodies())


def observation_windows_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation table from the newest forecast and position per key: one row per window."""
    raw = _raw(spark, tables_dir)
    return mart.observation_windows_latest(raw.forecast(), raw.celestial_bodies())


def observing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and night, the best body of each 3-hour bucket in time order."""
    return reports.observing_plan(observation_windows_latest(spark, tables_dir))


def score_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component scores, ungated score and firing gate of every window."""
    return mart.score_breakdown(_windows(spark, tables_dir))


def rescore_with_weights(spark: SparkSession, tables_dir: str, settings=DEFAULTS) -> DataFrame:
    """Every window's score and category recomputed under ``settings``."""
    return mart.rescore(_windows(spark, tables_dir), settings)


def high_score_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows scoring strictly above the excellence threshold."""
    return mart.high_score_windows(_windows(spark, tables_dir))


def high_score_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many windows score strictly above the excellence threshold."""
    return mart.count_high_scores(_windows(spark, tables_dir))


# Quality.


def _layers(spark: SparkSession, tables_dir: str):
    raw = _raw(spark, tables_dir)
    weather = staging.stage_weather(raw.forecast())
    positions = staging.stage_positions(raw.celestial_bodies())
    windows = mart.build_windows(positions, staging.hourly_weather(weather))
    return weather, positions, windows


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen declared assertions over both staged layers and the observation table, which is stored first."""
    weather, positions, windows = _layers(spark, tables_dir)
    return quality.data_quality_report(weather, positions, _stored_windows(spark, windows))


def null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts behind every not-null assertion."""
    return quality.null_violations(*_layers(spark, tables_dir))


def range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged or published value outside its declared range."""
    return quality.range_violations(*_layers(spark, tables_dir))


def row_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the staged layers and the observation table, flagging empty ones."""
    return quality.row_count_check(*_layers(spark, tables_dir))


def unknown_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visibility categories outside the four accepted labels."""
    return quality.unknown_categories(_windows(spark, tables_dir))


def mart_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (body, site, time) that occurs more than once in the observation table."""
    return quality.mart_duplicate_keys(_windows(spark, tables_dir))


def mart_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, distinct values and range of each column of the observation table, which is stored first."""
    return quality.mart_column_profile(_stored_windows(spark, _windows(spark, tables_dir)))


# Dashboards and reports.


def rank_targets(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` bodies per site and hour."""
    return reports.rank_targets(_windows(spark, tables_dir), k)


def weather_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cloud, temperature and humidity per site and hour."""
    return reports.weather_outlook(_windows(spark, tables_dir))


def sky_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each body's path per site, time by time."""
    return reports.sky_trajectory(_windows(spark, tables_dir))


def best_window_per_night(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best time per site, body and night."""
    return reports.best_window_per_night(_windows(spark, tables_dir))


def nightly_site_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and night: windows per category, best score, excellent bodies."""
    return reports.nightly_site_summary(_windows(spark, tables_dir))


def site_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites ranked by mean score and share of excellent windows."""
    return reports.site_ranking(_windows(spark, tables_dir))


def score_quantiles_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of scores per site."""
    return reports.score_quantiles_by_site(_windows(spark, tables_dir))


def good_window_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of good buckets per body and site."""
    return reports.good_window_runs(_windows(spark, tables_dir))


def night_assumed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows scored without any Sun position, per site and local day."""
    return reports.night_assumed_windows(_windows(spark, tables_dir))


def gate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why windows score zero, per site and local day."""
    return reports.gate_summary(mart.score_breakdown(_windows(spark, tables_dir)))


def fanout_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions, Moon, Sun and forecast rows per site and bucket, and the rows they make."""
    return reports.fanout_diagnostics(_staged_positions(spark, tables_dir), _hourly(spark, tables_dir))


def unmatched_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions the weather join loses, per site and local day."""
    return reports.unmatched_positions(_staged_positions(spark, tables_dir), _hourly(spark, tables_dir))


def moon_interference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good windows of other bodies while a bright Moon is up in the same bucket."""
    return reports.moon_interference(_windows(spark, tables_dir))


# Sky calendars.


def moon_phase_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moon phase per site and local day."""
    return sky.moon_phase_calendar(_staged_positions(spark, tables_dir))


def dark_sky_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dark Sun positions per site and night."""
    return sky.dark_sky_hours(_staged_positions(spark, tables_dir))


def body_visibility_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High and dark positions per body, site and night."""
    return sky.body_visibility_hours(_staged_positions(spark, tables_dir))


def constellation_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constellations each body passes through per local day."""
    return sky.constellation_calendar(_staged_positions(spark, tables_dir))


def body_conjunctions(spark: SparkSession, tables_dir: str, max_separation: float = 10.0) -> DataFrame:
    """Nights on which two bodies stand close together in a dark sky, and when they are closest."""
    return sky.body_conjunctions(_raw(spark, tables_dir).celestial_bodies(), max_separation)


# Raw-feed diagnostics.


def site_name_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw site spelling with its cleaned label and canonical site."""
    raw = _raw(spark, tables_dir)
    return feeds.site_name_mapping(raw.forecast(), raw.celestial_bodies())


def site_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical sites and whether both feeds carry them."""
    raw = _raw(spark, tables_dir)
    return feeds.site_join_coverage(raw.forecast(), raw.celestial_bodies())


def late_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts fetched after their slot began, per site and local day."""
    return feeds.late_forecasts(_raw(spark, tables_dir).forecast())


def late_position_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position batches fetched after their day ended, per site and day."""
    return feeds.late_position_batches(_raw(spark, tables_dir).celestial_bodies())


def forecast_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast slots and re-issued slots per site and local day."""
    return feeds.forecast_coverage(_raw(spark, tables_dir).forecast())


def weather_at_position_time(spark: SparkSession, tables_dir: str, max_span: float = 6) -> DataFrame:
    """Each position with the weather at its own instant, between forecasts at most ``max_span`` hours apart."""
    raw = _raw(spark, tables_dir)
    return tracks.weather_at_position_time(raw.forecast(), raw.celestial_bodies(), max_span)


def rise_and_set_times(spark: SparkSession, tables_dir: str, max_gap: float = 3) -> DataFrame:
    """When each body rises, stands highest and sets at each site, from positions at most ``max_gap`` hours apart."""
    return tracks.rise_and_set_times(_raw(spark, tables_dir).celestial_bodies(), max_gap)


def quality_profile_for_dates(spark: SparkSession, tables_dir: str, from_date: str = "2024-02-01", to_date: str = "2024-02-29") -> DataFrame:
    """Profile of the observation table's measures over a span of dates, from summaries stored per date."""
    dest = workspace.run_dir(spark, "date_summaries")
    profiles.store_summaries(_windows(spark, tables_dir), dest)
    return profiles.profile_for_dates(spark, dest, from_date, to_date)


def missing_data_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time ranges in which a site has data in one feed only, to be fetched again for the other."""
    raw = _raw(spark, tables_dir)
    return feeds.missing_data_ranges(raw.forecast(), raw.celestial_bodies())


def raw_feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and newest fetch of each raw feed."""
    raw = _raw(spark, tables_dir)
    return feeds.raw_feed_freshness(raw.forecast(), raw.celestial_bodies())


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How re-issued forecasts changed between first and latest issue."""
    return feeds.forecast_revisions(_raw(spark, tables_dir).forecast())


def position_refetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much refetched positions disagree."""
    return feeds.position_refetch_changes(_raw(spark, tables_dir).celestial_bodies())


def revision_category_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose category changed between first and latest forecast issue."""
    raw = _raw(spark, tables_dir)
    return feeds.revision_category_changes(raw.forecast(), raw.celestial_bodies())


def forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far earlier forecast issues miss the latest issue, by lead time."""
    return feeds.forecast_skill(_raw(spark, tables_dir).forecast())


def raw_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw values that would make staging fail."""
    raw = _raw(spark, tables_dir)
    return feeds.raw_parse_errors(raw.forecast(), raw.celestial_bodies())


# Landing and loader audits.


def ingest_forecast_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed forecast lines into a new raw table; unreadable lines go to the quarantine beside it."""
    run = workspace.run_dir(spark, "forecast_load")
    return publish.load_landed(spark, _raw(spark, tables_dir).path("landed_records"), run, ("forecast",))[0]


def ingest_positions_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed position lines into a new raw table; unreadable lines go to the quarantine beside it."""
    run = workspace.run_dir(spark, "positions_load")
    return publish.load_landed(spark, _raw(spark, tables_dir).path("landed_records"), run, ("celestial_bodies",))[0]


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that cannot be loaded, with the reason."""
    return landing.landing_quarantine(_raw(spark, tables_dir).landed_records())


def landing_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines repeating a line landed before."""
    return landing.landing_replays(_raw(spark, tables_dir).landed_records())


def landing_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeclared top-level fields in landed lines."""
    return landing.landing_schema_drift(_raw(spark, tables_dir).landed_records())


def sync_job_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loader attempts and final status per landing file."""
    return landing.sync_job_outcomes(_raw(spark, tables_dir).sync_jobs())


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per landing file against what its succeeded jobs emitted."""
    raw = _raw(spark, tables_dir)
    return landing.landing_reconciliation(raw.landed_records(), raw.sync_jobs())


# Publishing runs.  Each writes into a new folder under the session's shared
# checkpoint folder; the raw tables in ``tables_dir`` are only read.


def rebuild_mart(spark: SparkSession, tables_dir: str, checks: bool = True) -> DataFrame:
    """Rebuild and publish the observation table from the raw tables, then run the assertions."""
    published = workspace.run_dir(spark, "observation_windows")
    return publish.rebuild_mart(spark, tables_dir, published, checks=checks)


def publish_dashboard(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Publish the observation table once and write the ranking, weather and trajectory tables from it."""
    return publish.publish_dashboard(spark, tables_dir, workspace.run_dir(spark, "dashboard"), k)


def archive_superseded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the raw tables into rows that still count and an archive of replaced ones; report both per fetching date."""
    raw = _raw(spark, tables_dir)
    return archive.archive_superseded(spark, raw.forecast(), raw.celestial_bodies(), workspace.run_dir(spark, "archive"))


def full_refresh_run(
    spark: SparkSession, tables_dir: str, extract: bool = True, transform: bool = True, tests: bool = True,
    published_dir: str | None = None,
) -> DataFrame:
    """Load the landed lines into fresh raw tables, publish, check and count high scores.

    ``published_dir`` names the published table to replace or, without a transform, to check.
    """
    run = workspace.run_dir(spark, "full_refresh")
    raw_dir = f"{run}/raw" if extract else tables_dir
    return publish.full_refresh_run(
        spark, _raw(spark, tables_dir).path("landed_records"), raw_dir,
        published_dir or f"{run}/observation_windows", f"{run}/reports",
        extract=extract, transform=transform, tests=tests,
    )
