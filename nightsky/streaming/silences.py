"""Alerts for sites whose feed stops delivering.

Each micro-batch continues from the last report of every site, which the micro-batch before it stored beside the
stream's checkpoint.  An alert is raised once any line has landed more than ``max_silence`` after that report; the
site's next report closes it.  What a micro-batch raises or closes is written under its batch id, so a batch that
runs again after a failure replaces its own rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightsky.config import DEFAULTS, Settings
from nightsky.functions import labels
from nightsky.plans import publish, versions
from nightsky.sources import landing
from nightsky.sources.raw import BATCH_COLUMN
from nightsky.streaming import landed

LAST_REPORTS_SCHEMA = "feed string, location_name string, reported bigint, alerted boolean"
CHANGES_SCHEMA = "feed string, location_name string, last_report bigint, resumed bigint"


def site_reports(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``feed``, ``location_name`` and ``landed_at`` of each landed line; the site is null unless the line can be loaded."""
    site = labels.canonical_location(F.variant_get("_v", "$.ubicacion", "string"), settings)
    return landing.classify(lines).where("landed_at is not null").select("feed", site.alias("location_name"), "landed_at")


def follow_reports(reports: DataFrame, before: DataFrame, max_silence: timedelta) -> tuple[DataFrame, DataFrame]:
    """The alerts that ``reports`` raise or close after the last reports ``before``, and each site's last report since.

    Instants are in microseconds.  Reports without a site only tell how far the feeds have come.
    """
    longest = F.lit(max_silence // timedelta(microseconds=1))
    clock = F.lit(reports.agg(F.max("reported")).first()[0]).cast("long")
    known = before.unionByName(reports.where("location_name is not null").withColumn("alerted", F.lit(False)))
    # A replayed line can repeat the last report; the one that has raised its alert then counts.
    known = known.groupBy("feed", "location_name", "reported").agg(F.max("alerted").alias("alerted"))
    by_time = Window.partitionBy("feed", "location_name").orderBy("reported")
    spans = known.withColumn("resumed", F.lead("reported").over(by_time))
    silent = F.coalesce("resumed", clock) - F.col("reported") > longest
    changes = spans.where(silent & (F.col("resumed").isNotNull() | ~F.col("alerted")))
    last = spans.where("resumed is null").withColumn("alerted", F.col("alerted") | F.coalesce(silent, F.lit(False)))
    return changes.select("feed", "location_name", F.col("reported").alias("last_report"), "resumed"), last.drop("resumed")


def stream_silent_sites(
    spark: SparkSession, landing_dir: str, alerts_dir: str, checkpoint_dir: str,
    max_silence: timedelta = timedelta(hours=24), settings: Settings = DEFAULTS,
) -> DataFrame:
    """Follow newly landed lines; return every silence so far, with ``resumed_at`` null while it lasts.

    A feed is silent when lines have landed more than ``max_silence`` after its site's last report, whichever site or
    feed they belong to and whether or not they can be loaded.  Lines must be delivered in order of ``landed_at``, in
    any order within one delivery.
    """

    def last_reports(batch_id: int) -> str:
        # Two places in turn: a batch that runs again still finds what the one before it stored.
        return f"{checkpoint_dir}/last_reports/{batch_id % 2}"

    def follow(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id:
            before = session.read.schema(LAST_REPORTS_SCHEMA).parquet(last_reports(batch_id - 1))
        else:
            before = session.createDataFrame([], LAST_REPORTS_SCHEMA)
        # One landing file has many lines of one site and instant.
        reports = site_reports(batch, settings).select("feed", "location_name", F.unix_micros("landed_at").alias("reported"))
        reports = reports.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changes, last = follow_reports(reports, before, max_silence)
            landed.write_batch(changes, alerts_dir, batch_id)
            publish.publish_table(last, last_reports(batch_id))
        finally:
            reports.unpersist()

    landed.run_new(landed.landed_stream(spark, landing_dir), follow, checkpoint_dir)
    return silences(spark, alerts_dir, max_silence)


def silences(spark: SparkSession, alerts_dir: str, max_silence: timedelta) -> DataFrame:
    """One row per silence from what the stream has written: a closing row completes the one that raised the alert."""
    written = versions.read_stored(spark, alerts_dir, f"{CHANGES_SCHEMA}, {BATCH_COLUMN} bigint")
    if written is None:
        written = spark.createDataFrame([], CHANGES_SCHEMA)
    last, longest = F.col("last_report"), max_silence // timedelta(microseconds=1)
    return written.groupBy("feed", "location_name", "last_report").agg(F.max("resumed").alias("resumed")).select(
        "feed", "location_name",
        F.timestamp_micros(last).alias("last_report_at"),
        F.timestamp_micros(last + F.lit(longest)).alias("alerted_at"),
        F.timestamp_micros("resumed").alias("resumed_at"),
    )
