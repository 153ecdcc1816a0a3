"""Keeps the raw tables small: rows that newer fetches have replaced move to an archive.

Each run publishes, per feed, one complete version that holds the kept and the newly archived rows in partitions of
their own.  Both come into force together, so a run that fails halfway loses no row and archives none twice.  Equal
rows are stored once with their number of ``copies``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightsky.config import DEFAULTS, FEEDS, Settings
from nightsky.functions import timefns
from nightsky.operators import mart
from nightsky.plans.versions import history, publish_version, read_version

#: What stages a feed's raw rows, and the key under which a newer row replaces an older one.
_STAGED = {
    "forecast": (mart.staged_weather_issues, mart.WEATHER_KEY),
    "celestial_bodies": (mart.staged_position_fetches, mart.POSITION_KEY),
}

#: Read back without a schema, the partition column is text.
_ARCHIVED = "cast(archived as boolean)"


def _digest(raw: DataFrame) -> Column:
    """The same for rows equal in every column; instants count in microseconds, which JSON text would cut off."""
    return F.unhex(F.sha2(F.to_json(F.struct(*(F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in raw.dtypes))), 256))


def mark_superseded(raw: DataFrame, feed: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each distinct row of a raw table with ``archived`` and ``copies``.

    A row is archived when it stages at least one row and a later fetch has each of those.  So a batch with one
    current position stays whole, and so does a row without a site or time.  Of equal rows that stay, one is
    kept and the others are archived.
    """
    stage, key = _STAGED[feed]
    rows = raw.withColumn("_row", _digest(raw))
    staged = stage(rows, settings, carry=("_row",)).select(*key, "extracted_at", "_row")
    newest = staged.dropna(subset=key).groupBy(*key).agg(F.max("extracted_at").alias("_newest"))
    replaced = F.coalesce(F.col("_newest") > F.col("extracted_at"), F.lit(False))
    superseded = staged.join(newest, key, "left").groupBy("_row").agg(F.min(replaced).alias("_superseded"))
    # Grouped and joined on the same digest, so the wide rows are shuffled once.
    distinct = rows.groupBy("_row").agg(F.any_value(F.struct(*raw.columns)).alias("row"), F.count("*").alias("n"))
    kept = F.when(F.col("_superseded"), 0).otherwise(1).cast("long")
    parts = [F.struct(F.lit(False).alias("archived"), kept.alias("copies")), F.struct(F.lit(True).alias("archived"), (F.col("n") - kept).alias("copies"))]
    return distinct.join(superseded, "_row", "left").select("row.*", F.inline(F.array(*parts))).where("copies > 0")


def kept_rows(spark: SparkSession, dest: str, feed: str) -> DataFrame:
    """The raw table that the last run left, for the next jobs to read."""
    return read_version(spark, f"{dest}/{feed}").where(f"not {_ARCHIVED}").drop("archived", "copies")


def archived_rows(spark: SparkSession, dest: str, feed: str) -> DataFrame:
    """Every row that any run has archived, with its number of ``copies``; a row archived in two runs comes twice."""
    runs = [r["version"] for r in history(spark, f"{dest}/{feed}").select("version").distinct().collect()]
    return reduce(DataFrame.unionByName, (read_version(spark, f"{dest}/{feed}", run).where(_ARCHIVED).drop("archived") for run in sorted(runs)))


def archive_superseded(spark: SparkSession, forecast: DataFrame, positions: DataFrame, dest: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Split both raw tables into kept and archived rows under ``dest``; return the rows per feed and UTC date of fetching.

    The newest observation windows are the same from the kept rows as from all rows.  Later runs take
    :func:`kept_rows` together with what has been loaded since.
    """
    reports = []
    for feed, raw in zip(FEEDS, (forecast, positions), strict=True):
        stored = publish_version(mark_superseded(raw, feed, settings), f"{dest}/{feed}", partition_by="archived")
        day = F.to_date(timefns.instant_to_utc_wall(F.col("extracted_at"))).alias("extracted_date")
        count = lambda which: F.sum(F.when(which, F.col("copies")).otherwise(0)).alias
        archived = F.col("archived")
        reports.append(
            stored.groupBy(F.lit(feed).alias("feed"), day).agg(
                F.sum("copies").alias("rows_before"), count(~archived)("kept_rows"), count(archived)("archived_rows")
            )
        )
    return reports[0].unionByName(reports[1])
