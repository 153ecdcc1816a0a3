"""Publishing runs: write the observation table and keep keyed current tables up to date.

Every run builds its whole plan lazily first, so a missing input fails while
the plan is analysed, before anything is written.  Tables that a run replaces
whole are published as versions (:mod:`nightsky.plans.versions`), so a failed
build leaves the old table in place; read them with :func:`read_published`.  A
table kept by date is partitioned by that date and only the touched partitions
are replaced (dynamic partition overwrite), so an incremental run rewrites
days, not the whole history.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightsky import schemas
from nightsky.config import DEFAULTS, FEEDS, Settings
from nightsky.operators import mart, quality, reports, staging
from nightsky.plans import versions, workspace
from nightsky.plans.versions import publish_version, read_stored
from nightsky.sources import landing
from nightsky.sources.raw import BATCH_COLUMN, FIRST_LOAD, RawTables, scan_landed, table_path


class DataQualityError(RuntimeError):
    """Raised after publishing when any declared assertion fails."""

    def __init__(self, failed: list[tuple[int, str, str, int]]):
        self.failed = failed
        listed = "; ".join(f"#{n} {rel}.{name}: {count} failing rows" for n, rel, name, count in failed)
        super().__init__(f"{len(failed)} data-quality assertion(s) failed: {listed}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a layer under a name without storing it; later layers may read it by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, dest: str, partition_by: str | None = None, only_touched: bool = False) -> DataFrame:
    """Write ``df`` to ``dest`` (replacing it) and return the stored copy as read back.

    With ``partition_by`` the table is partitioned on that column; with
    ``only_touched`` only the partitions present in ``df`` are replaced.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if only_touched:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(dest)
    return df.sparkSession.read.schema(df.schema).parquet(dest)


def read_published(spark: SparkSession, dest: str, schema=None) -> DataFrame | None:
    """The table published at ``dest`` as it is now, or None when there is none; any other failure is raised."""
    current = versions.read_version(spark, dest, schema=schema)
    return versions.read_stored(spark, dest, schema) if current is None else current


def start_raw_table(rows: DataFrame, dest: str) -> DataFrame:
    """Replace the raw table at ``dest`` with ``rows``; later loads can be added to it."""
    first = rows.drop(BATCH_COLUMN).withColumn(BATCH_COLUMN, F.lit(FIRST_LOAD).cast("long"))
    return publish_table(first, dest, partition_by=BATCH_COLUMN).drop(BATCH_COLUMN)


def next_load(spark: SparkSession, dest: str) -> int:
    """Number of the next load appended to the raw table at ``dest``: batch loads count down from ``FIRST_LOAD``.

    Fails for a table that is not partitioned by load, since Spark would no longer read its files beside the new ones.
    """
    table = read_stored(spark, dest)
    if table is None:
        return FIRST_LOAD
    if BATCH_COLUMN not in table.columns:
        raise ValueError(f"{dest} is not partitioned by {BATCH_COLUMN}; rewrite it with start_raw_table first")
    return min(table.agg(F.min(BATCH_COLUMN)).first()[0] or 0, 0) - 1


def add_to_raw_table(rows: DataFrame, dest: str) -> DataFrame:
    """Add ``rows`` to the raw table at ``dest`` as one more load; return the whole table."""
    load = next_load(rows.sparkSession, dest)
    numbered = rows.drop(BATCH_COLUMN).withColumn(BATCH_COLUMN, F.lit(load).cast("long"))
    return publish_table(numbered, dest, partition_by=BATCH_COLUMN, only_touched=True).drop(BATCH_COLUMN)


def failed_assertions(weather: DataFrame, positions: DataFrame, published: DataFrame) -> list[tuple[int, str, str, int]]:
    """The failing rows of the fifteen assertions; the report has fifteen rows, so it is collected."""
    report = quality.data_quality_report(weather, positions, published).where(~F.col("passed"))
    return sorted(
        (r["assertion"], r["relation"], r["check_name"], r["failures"]) for r in report.collect()
    )


def check_published(
    spark: SparkSession, raw_dir: str, published_dir: str, fail_run: bool = False, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test-only run: the fifteen assertions over the raw tables as they are and the table stored at ``published_dir``.

    Nothing is rebuilt or changed.  A missing published table is an error; with ``fail_run`` a failed
    assertion raises :class:`DataQualityError` after all of them were evaluated.
    """
    published = read_published(spark, published_dir)
    if published is None:
        raise FileNotFoundError(f"no published table at {published_dir}")
    weather, positions = _staged_layers(RawTables(spark, raw_dir), settings, None)
    if fail_run and (failed := failed_assertions(weather, positions, published)):
        raise DataQualityError(failed)
    return quality.data_quality_report(weather, positions, published, settings)


def publish_dashboard(spark: SparkSession, raw_dir: str, dest: str, k: int = 3) -> DataFrame:
    """Publish the observation table once under ``dest`` and write the three dashboard tables from that copy.

    Each of the four tables becomes a new version.  Returns per (table, site) the rows stored and the times they span.
    """
    published = rebuild_mart(spark, raw_dir, f"{dest}/observation_windows", checks=False)
    tables = {
        "rank_targets": (reports.rank_targets(published, k), "observation_hour"),
        "weather_outlook": (reports.weather_outlook(published), "observation_hour"),
        "sky_trajectory": (reports.sky_trajectory(published), "observation_time"),
    }
    stored = []
    for name, (rows, time) in tables.items():
        counted = publish_version(rows, f"{dest}/{name}").groupBy(F.lit(name).alias("table_name"), "location_name")
        stored.append(counted.agg(F.count(F.lit(1)).alias("row_count"), F.min(time).alias("first_time"), F.max(time).alias("last_time")))
    return reduce(DataFrame.union, stored)


def _staged_layers(raw: RawTables, settings: Settings, loaded_at: datetime | None):
    weather = staging.stage_weather(raw.forecast(), settings, loaded_at)
    positions = staging.stage_positions(raw.celestial_bodies(), settings, loaded_at)
    return weather, positions


def rebuild_mart(
    spark: SparkSession,
    raw_dir: str,
    published_dir: str,
    checks: bool = True,
    settings: Settings = DEFAULTS,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Transform-only run: rebuild the observation table from the raw tables in ``raw_dir``.

    The table is written in published order (a range-partitioned sort, so
    each file covers a time range) and becomes the current version of the
    table at ``published_dir``; a build that fails leaves the old one.  With ``checks`` the fifteen assertions run over the published copy
    afterwards and a failure raises :class:`DataQualityError`; the new table
    stays published either way.
    """
    weather, positions = _staged_layers(RawTables(spark, raw_dir), settings, loaded_at)
    # The staged positions feed the table four times (positions, Moon, Sun, Moon keys) and the checks once;
    # caching them for this run parses the raw batches once instead of five times.
    positions = positions.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        windows = mart.order_windows(mart.build_windows(positions, staging.hourly_weather(weather), settings))
        published = publish_version(windows, published_dir)
        if checks:
            failed = failed_assertions(weather, positions, published)
            if failed:
                raise DataQualityError(failed)
    finally:
        positions.unpersist()
    return published


def load_landed(
    spark: SparkSession, landed_src: str | list[str], raw_dir: str, feeds: tuple[str, ...] = FEEDS, append: bool = False
) -> list[DataFrame]:
    """Load landed lines into the raw tables of ``feeds``; unreadable lines go to the ``quarantine`` table.

    The tables in ``raw_dir`` are replaced, or added to with ``append``.  Each
    feed's table is written in turn and returned as read back, whole.
    """
    write = add_to_raw_table if append else start_raw_table
    lines = scan_landed(spark, landed_src)
    if set(feeds) != set(FEEDS):
        lines = lines.where(F.col("feed").isin(*feeds))
    # Each line is parsed once; the classified lines feed every write, so they are cached for this load.
    classified = landing.classify(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loaded = [write(landing.LOADERS[feed](classified), table_path(raw_dir, feed)) for feed in feeds]
        write(landing.quarantine_rows(classified), table_path(raw_dir, "quarantine"))
    finally:
        classified.unpersist()
    return loaded


REPORT_SCHEMA = "published_rows bigint, high_score_windows bigint, failed_assertions int"


def full_refresh_run(
    spark: SparkSession,
    landed_src: str | list[str],
    raw_dir: str,
    published_dir: str,
    report_dir: str,
    extract: bool = True,
    transform: bool = True,
    tests: bool = True,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Scheduled run: load landed lines, rebuild and publish, check, count high scores.

    ``extract`` replaces the raw tables in ``raw_dir`` with the landed loads;
    off, the raw tables already there are used.  ``transform`` publishes the
    observation table as :func:`rebuild_mart` does; off, the one in
    ``published_dir`` stays.  ``tests`` runs the assertions over the published
    table.  Every input is looked up before the first write.

    Adds a one-row report to ``report_dir`` and returns it: published rows
    (null without a transform), high-score windows (null without a transform
    or after a failed assertion) and failed assertions (null without tests).
    A failed assertion raises :class:`DataQualityError` after that.
    """
    raw = RawTables(spark, raw_dir)
    if extract:
        scan_landed(spark, landed_src)
    elif transform or tests:
        _staged_layers(raw, settings, None)
    if tests and not transform and read_published(spark, published_dir) is None:
        raise FileNotFoundError(f"no published table at {published_dir}")

    if extract:
        load_landed(spark, landed_src, raw_dir)
    rows = high = n_failed = None
    failed = []
    if transform:
        rebuild_mart(spark, raw_dir, published_dir, checks=False, settings=settings)
    published = read_published(spark, published_dir, schemas.MART_SCHEMA) if transform or tests else None
    if tests:
        failed = failed_assertions(*_staged_layers(raw, settings, None), published)
        n_failed = len(failed)
    if transform:
        scores_high = F.col("observation_score") > F.lit(float(settings.high_score_threshold))
        rows, high = published.agg(F.count(F.lit(1)), F.count_if(scores_high)).first()
    report = spark.createDataFrame([(rows, None if failed else high, n_failed)], REPORT_SCHEMA)
    report.write.mode("append").parquet(report_dir)
    if failed:
        raise DataQualityError(failed)
    return report


# Rebuilding only the touched dates.


def touched_dates(forecast_raw: DataFrame, positions_raw: DataFrame, since: datetime, settings: Settings = DEFAULTS) -> DataFrame:
    """Local dates of forecasts and position cells in raw rows with ``extracted_at > since``."""
    new = F.col("extracted_at") > F.lit(since)
    weather = staging.stage_weather(forecast_raw.where(new), settings)
    positions = staging.stage_positions(positions_raw.where(new), settings)
    return (
        weather.select(F.to_date("forecast_timestamp").alias("observation_date"))
        .unionByName(positions.select(F.to_date("observation_timestamp").alias("observation_date")))
        .where(F.col("observation_date").isNotNull())
        .distinct()
    )


def windows_on_dates(
    forecast_raw: DataFrame, positions_raw: DataFrame, dates: DataFrame | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Observation windows (with ``observation_date``) whose date is in ``dates``; all dates when None.

    Every row of a window shares its date with the position, the forecast
    hour and the Moon and Sun rows of its bucket, so both staged inputs are cut
    to the dates before the joins and the result is exact.
    """
    weather = staging.hourly_weather(staging.stage_weather(forecast_raw, settings))
    positions = staging.stage_positions(positions_raw, settings)
    if dates is not None:
        weather = weather.join(dates, F.to_date(weather["forecast_hour"]) == dates["observation_date"], "left_semi")
        positions = positions.join(
            dates, F.to_date(positions["observation_timestamp"]) == dates["observation_date"], "left_semi"
        )
    windows = mart.build_windows(positions, weather, settings)
    return windows.withColumn("observation_date", F.to_date("observation_time"))


def rebuild_mart_dates(
    spark: SparkSession, raw_dir: str, published_dir: str, since: datetime | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace only the dates touched by raw rows newer than ``since`` in the date-partitioned table.

    With ``since=None`` (or nothing published yet) every date is rebuilt.
    The touched dates are a small table (one row per calendar day), which the
    semi-joins may broadcast; nothing is collected to the driver.
    """
    raw = RawTables(spark, raw_dir)
    forecast, positions = raw.forecast(), raw.celestial_bodies()
    existing = read_stored(spark, published_dir)
    dates = None if since is None or existing is None else touched_dates(forecast, positions, since, settings)
    rows = windows_on_dates(forecast, positions, dates, settings)
    return publish_table(rows, published_dir, partition_by="observation_date", only_touched=dates is not None)


# Keyed current tables.


def merge_newest(
    current: DataFrame | None, batch: DataFrame, key: list[str], order_col: str = "extracted_at", keep_current: bool = True
) -> DataFrame:
    """Per non-null key, the row with the greatest ``order_col`` over ``current`` and ``batch``.

    On equal ``order_col`` the current row wins, then the batch's own tie rule
    of :func:`nightsky.operators.mart.newest_per_key` applies.  Without
    ``keep_current`` only that rule applies, so batches may come in any order.
    """
    cols = batch.columns
    if not keep_current:
        rows = batch if current is None else current.select(*cols).unionByName(batch)
        return mart.newest_per_key(rows, key, order_col)
    tagged = batch.select(*cols, F.lit(0).alias("_current"))
    if current is not None:
        tagged = current.select(*cols, F.lit(1).alias("_current")).unionByName(tagged)
    rest = [c for c in cols if c not in key and c != order_col]
    packed = F.struct(F.col(order_col), F.col("_current"), *[F.col(c) for c in rest])
    kept = tagged.dropna(how="any", subset=key).groupBy(*key).agg(F.max(packed).alias("_row"))
    return kept.select(*[F.col(c) for c in key], *[F.col(f"_row.{c}").alias(c) for c in [order_col, *rest]]).select(*cols)


def touched_days(df: DataFrame, date_col: str) -> list:
    """The distinct calendar days in ``df``: at most one value per day the data spans, so it is collected."""
    return sorted(r[0] for r in df.select(date_col).where(F.col(date_col).isNotNull()).distinct().collect())


def on_days(table: DataFrame, date_col: str, days: list) -> DataFrame:
    """Rows of a table partitioned by ``date_col`` on the given days; a literal list prunes partitions at planning."""
    return table.where(F.col(date_col).isin(days)) if days else table.where(F.lit(False))


def upsert_current(
    spark: SparkSession, table_dir: str, batch: DataFrame, key: list[str], date_of: str, date_col: str, keep_current: bool = True
) -> DataFrame:
    """Merge ``batch`` into the keyed table at ``table_dir``, partitioned by ``date_col``.

    Only the partitions of dates present in the batch are read, merged and
    rewritten; the merged rows are checkpointed to the shared folder first, so
    the rewrite no longer depends on the files it replaces.  Returns the whole
    table as read back, with its partition column.
    """
    workspace.shared_dir(spark)
    batch = batch.dropna(how="any", subset=key).withColumn(date_col, F.to_date(date_of))
    existing = read_stored(spark, table_dir)
    current = None
    if existing is not None:
        current = on_days(existing, date_col, touched_days(batch, date_col)).select(*batch.columns)
    merged = merge_newest(current, batch, key, keep_current=keep_current).checkpoint(eager=True)
    return publish_table(merged, table_dir, partition_by=date_col, only_touched=existing is not None)


def upsert_current_forecasts(spark: SparkSession, table_dir: str, forecast_batch: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Merge a batch of raw forecast rows into the current-forecast table: newer issues replace older."""
    staged = mart.staged_weather_issues(forecast_batch, settings)
    table = upsert_current(spark, table_dir, staged, mart.WEATHER_KEY, "forecast_timestamp", "forecast_date")
    return table.drop("forecast_date")


def upsert_current_positions(spark: SparkSession, table_dir: str, positions_batch: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Merge a batch of raw celestial_bodies rows into the current-position table: newer fetches replace older."""
    staged = mart.staged_position_fetches(positions_batch, settings)
    table = upsert_current(spark, table_dir, staged, mart.POSITION_KEY, "observation_timestamp", "observation_date")
    return table.drop("observation_date")
