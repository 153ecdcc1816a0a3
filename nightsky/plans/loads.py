"""Recurring loads into the raw tables that remember what they hold, and taking a bad file back.

Rows loaded here keep the id of their landed line and its file.  A later run looks those up instead of trusting a
separate list, so a run that failed between two tables loads exactly what is missing, and lines that were taken
back can be loaded again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightsky import schemas
from nightsky.config import DEFAULTS, FEEDS, Settings
from nightsky.functions import timefns
from nightsky.operators import mart, quality
from nightsky.plans import publish
from nightsky.plans.versions import publish_version, read_stored
from nightsky.plans.workspace import checkpointed
from nightsky.sources import landing
from nightsky.sources.raw import BATCH_COLUMN, scan_landed, table_path

_RAW = {"forecast": schemas.FORECAST_RAW, "celestial_bodies": schemas.POSITIONS_RAW}
_ORIGIN = T.StructType().add("landing_id", "long").add("file_path", "string").add(BATCH_COLUMN, "long")
_QUARANTINE = T.StructType().add("landing_id", "long").add("feed", "string").add("landed_at", "timestamp").add(BATCH_COLUMN, "long")


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    table = read_stored(spark, path, schema)
    return spark.createDataFrame([], schema) if table is None else table


def raw_with_origin(spark: SparkSession, raw_dir: str, feed: str) -> DataFrame:
    """A raw table with the landed line and file of each row; both are null for rows that were not loaded here."""
    return _stored(spark, table_path(raw_dir, feed), T.StructType([*_RAW[feed], *_ORIGIN]))


def _per_day(rows: DataFrame, feed: Column, time: str, name: str) -> DataFrame:
    """Rows per feed and UTC date, as one of the report's counts."""
    day = F.to_date(timefns.instant_to_utc_wall(F.col(time)))
    counts = [(F.count("*") if c == name else F.lit(0).cast("long")).alias(c) for c in ("existing_rows", "appended_rows", "table_rows", "quarantined_lines")]
    return rows.groupBy(feed.alias("feed"), day.alias("extracted_date")).agg(*counts)


def append_landed(spark: SparkSession, landed_src: str | list[str], raw_dir: str) -> DataFrame:
    """Append every landed line that no earlier run has loaded; new lines that cannot be loaded go to the quarantine.

    Returns per feed and UTC date of ``extracted_at``: rows before the run, rows it added, rows in the stored
    table afterwards, and lines it set aside.  Existing rows stay as they are.
    """
    lines = scan_landed(spark, landed_src)
    first, last = lines.agg(F.min("landed_at"), F.max("landed_at")).first()
    classified = landing.classify(lines).persist(StorageLevel.MEMORY_AND_DISK)
    counts = []

    def add(rows: DataFrame, path: str, known: DataFrame, time: str) -> Column:
        """Append the rows whose line is not in ``known``; the condition on the load that holds them."""
        # Loaded rows carry the time their line landed, so only that span of the table is searched.
        known = known.where(F.col(time).between(F.lit(first), F.lit(last)) & F.col("landing_id").isNotNull())
        load = publish.next_load(spark, path)
        publish.add_to_raw_table(rows.join(known.select("landing_id"), "landing_id", "left_anti"), path)
        return F.col(BATCH_COLUMN) == load

    try:
        for feed in FEEDS:
            path, before = table_path(raw_dir, feed), raw_with_origin(spark, raw_dir, feed)
            counts.append(checkpointed(_per_day(before, F.lit(feed), "extracted_at", "existing_rows")))
            added = add(landing.LOADERS[feed](classified, ("file_path",)), path, before, "extracted_at")
            after = raw_with_origin(spark, raw_dir, feed)
            counts.append(_per_day(after.where(added), F.lit(feed), "extracted_at", "appended_rows"))
            counts.append(_per_day(after, F.lit(feed), "extracted_at", "table_rows"))
        path = table_path(raw_dir, "quarantine")
        added = add(landing.quarantine_rows(classified, ("landed_at",)), path, _stored(spark, path, _QUARANTINE), "landed_at")
        counts.append(_per_day(_stored(spark, path, _QUARANTINE).where(added), F.col("feed"), "landed_at", "quarantined_lines"))
    finally:
        classified.unpersist()
    report = counts[0]
    for more in counts[1:]:
        report = report.unionByName(more)
    # Stored, because the next run changes the tables that it was counted from.
    return checkpointed(report.groupBy("feed", "extracted_date").agg(*[F.sum(c).alias(c) for c in report.columns[2:]]))


def publish_latest(spark: SparkSession, raw_dir: str, published_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Publish the observation table from the newest raw rows; of equally new ones the line landed last counts."""
    forecast, positions = (raw_with_origin(spark, raw_dir, feed) for feed in FEEDS)
    windows = mart.observation_windows_latest(forecast, positions, settings, then=("landing_id",))
    return publish_version(mart.order_windows(windows), published_dir)


def _remove_file(spark: SparkSession, raw_dir: str, feed: str, file_path: str) -> bool:
    """Rewrite the loads that hold rows of the file without them; other loads are not touched."""
    table, path = raw_with_origin(spark, raw_dir, feed), table_path(raw_dir, feed)
    loads = lambda rows: {r[0] for r in rows.select(BATCH_COLUMN).distinct().collect()}  # one number per load
    held = loads(table.where(F.col("file_path") == file_path))
    if held:
        kept = checkpointed(table.where(F.col(BATCH_COLUMN).isin(*held) & ~F.col("file_path").eqNullSafe(F.lit(file_path))))
        publish.publish_table(kept, path, partition_by=BATCH_COLUMN, only_touched=True)
        for load in held - loads(kept):
            # A load without rows left is replaced by an empty file, as an overwrite by partition would skip it.
            kept.where("false").drop(BATCH_COLUMN).write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={load}")
    return bool(held)


def withdraw_file(spark: SparkSession, raw_dir: str, published_dir: str, file_path: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Remove a landing file's rows from the raw tables, publish again, and return the windows that this changed.

    Rows that the file had superseded count again.  A path that holds no rows changes nothing.  The old table
    stays restorable, and :func:`append_landed` can load the same lines again.
    """
    before = publish.read_published(spark, published_dir)
    if before is None:
        raise FileNotFoundError(f"no published table at {published_dir}")
    removed = [_remove_file(spark, raw_dir, feed, file_path) for feed in FEEDS]
    after = publish_latest(spark, raw_dir, published_dir, settings) if any(removed) else before
    return quality.window_changes(before, after)
