"""Publishing runs: rebuild, full refresh, date-wise rebuild and keyed merges."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from nightsky import schemas
from nightsky.operators import mart
from nightsky.plans import jobs, publish
from tests.builders import forecast_df, forecast_row

SMALL = "sf0.001"


def bag(df, cols=None):
    return Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


@pytest.fixture
def tables(data_root):
    return os.path.join(data_root, SMALL)


def test_rebuild_publishes_the_observation_table(spark, tables, tmp_path):
    dest = str(tmp_path / "published")
    published = publish.rebuild_mart(spark, tables, dest, checks=False)
    assert published.columns == list(schemas.MART_COLUMNS)
    want = jobs.observation_windows(spark, tables)
    assert bag(published) == bag(want)
    again = publish.rebuild_mart(spark, tables, dest, checks=False)
    assert bag(again) == bag(want)


def test_rebuild_with_checks_raises_after_publishing(spark, tables, tmp_path):
    dest = str(tmp_path / "published")
    with pytest.raises(publish.DataQualityError) as err:
        publish.rebuild_mart(spark, tables, dest)
    assert 8 in [f[0] for f in err.value.failed]
    assert publish.read_published(spark, dest).count() == jobs.observation_windows(spark, tables).count()


def test_missing_input_fails_before_writing(spark, tmp_path):
    dest = tmp_path / "published"
    with pytest.raises(Exception):
        publish.rebuild_mart(spark, str(tmp_path / "no_such_tables"), str(dest), checks=False)
    assert not dest.exists()


def test_full_refresh_switches(spark, tables, tmp_path, monkeypatch):
    source = os.path.join(tables, "landed_records.parquet")
    raw_dir, dest, reports = (str(tmp_path / x) for x in ("raw", "published", "reports"))
    failed = [(8, "table", "unique", 1)]
    monkeypatch.setattr(publish, "failed_assertions", lambda *layers: failed)

    def run(**switches):
        return publish.full_refresh_run(spark, source, raw_dir, dest, reports, **switches).first()

    with pytest.raises(FileNotFoundError):
        run(transform=False)
    assert not os.path.exists(raw_dir) and not os.path.exists(reports)
    row = run(tests=False)
    loaded = publish.read_published(spark, dest)
    rows, high = loaded.count(), loaded.where(F.col("observation_score") > 75).count()
    assert tuple(row) == (rows, high, None)
    with pytest.raises(publish.DataQualityError):
        run(extract=False)
    assert sorted(map(tuple, spark.read.parquet(reports).collect()), key=str) == [(rows, high, None), (rows, None, 1)]
    failed.clear()
    for extract in (True, False):
        assert tuple(run(extract=extract)) == (rows, high, 0)
        assert tuple(run(extract=extract, transform=False)) == (None, None, 0)
        assert tuple(run(extract=extract, transform=False, tests=False)) == (None, None, None)


def test_date_wise_rebuild_replaces_only_touched_dates(spark, tables, tmp_path):
    dest = str(tmp_path / "by_date")
    full = publish.rebuild_mart_dates(spark, tables, dest, since=None)
    want = jobs.observation_windows(spark, tables).withColumn("observation_date", F.to_date("observation_time"))
    assert bag(full, want.columns) == bag(want)
    newest = spark.read.parquet(os.path.join(tables, "forecast.parquet")).agg(F.max("extracted_at")).first()[0]
    again = publish.rebuild_mart_dates(spark, tables, dest, since=newest)
    assert bag(again, want.columns) == bag(want)


def test_merge_keeps_newest_and_current_on_ties(spark, tmp_path):
    early = datetime(2024, 1, 1, tzinfo=timezone.utc)
    late = datetime(2024, 1, 2, tzinfo=timezone.utc)
    table = str(tmp_path / "current")
    first = forecast_df(spark, [
        forecast_row("2024-01-16 00:00:00", cloud=10, extracted_at=early),
        forecast_row("2024-01-16 03:00:00", cloud=20, extracted_at=late),
        forecast_row(None, cloud=99, extracted_at=late),
    ])
    publish.upsert_current_forecasts(spark, table, first)
    second = forecast_df(spark, [
        forecast_row("2024-01-16 00:00:00", cloud=30, extracted_at=late),
        forecast_row("2024-01-16 03:00:00", cloud=40, extracted_at=late),
        forecast_row("2024-01-16 03:00:00", cloud=50, extracted_at=early),
        forecast_row("2024-01-17 00:00:00", cloud=60, extracted_at=early),
    ])
    current = publish.upsert_current_forecasts(spark, table, second)
    got = {(str(r["forecast_timestamp"]), r["cloud_coverage"]) for r in current.collect()}
    assert got == {("2024-01-15 21:00:00", 30), ("2024-01-16 00:00:00", 20), ("2024-01-16 21:00:00", 60)}
    assert current.columns == list(mart.LATEST_FORECAST_COLUMNS)
    before = bag(current)
    merged_twice = publish.upsert_current_forecasts(spark, table, second)
    assert bag(merged_twice) == before
