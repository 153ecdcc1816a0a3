"""Complete versions of a published table, loads that add each line once, withdrawn files, and refreshes by change."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from nightsky import schemas
from nightsky.operators import mart
from nightsky.plans import loads, publish, refresh, versions
from nightsky.sources.raw import table_path
from tests.builders import cell, forecast_df, forecast_row, position_row, positions_df
from tests.test_streaming import _forecast_line, _position_line

T0 = datetime(2024, 1, 16, 12, 0, tzinfo=timezone.utc)
NIGHT = "2024-01-16T01:00:00Z"


def bag(df, cols=None):
    return Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_readers_keep_a_complete_version(spark, tmp_path):
    dest = str(tmp_path / "table")
    numbers = spark.range(0, 100, 1, 4)
    broken = numbers.select(F.when(F.col("id") == 99, F.raise_error(F.lit("cannot read this value"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="cannot read"):
        versions.publish_version(broken, dest)
    assert publish.read_published(spark, dest) is None
    versions.publish_version(numbers, dest)
    with pytest.raises(Exception, match="cannot read"):
        versions.publish_version(broken, dest)
    assert publish.read_published(spark, dest).count() == 100
    versions.publish_version(numbers.limit(7), dest)
    assert (publish.read_published(spark, dest).count(), versions.current_version(spark, dest)) == (7, 2)
    assert versions.restore_version(spark, dest, 1).count() == 100
    with pytest.raises(ValueError):
        versions.restore_version(spark, dest, 3)
    assert (publish.read_published(spark, dest).count(), versions.current_version(spark, dest)) == (100, 1)
    versions.publish_version(numbers.limit(3), dest)
    assert (versions.current_version(spark, dest), versions.read_version(spark, dest, 2).count()) == (3, 7)


def landed(spark, lines):
    """Made-up landed lines from (feed, file, record), one a minute."""
    rows = [(i, feed, file, i, T0 + timedelta(minutes=i), record) for i, feed, file, record in lines]
    return spark.createDataFrame(rows, schemas.LANDED_RECORDS)


LINES = [
    (1, "forecast", "a", _forecast_line("2024-01-16 00:00:00", 10)),
    (2, "celestial_bodies", "b", _position_line("mars", [cell(NIGHT, 50.0)])),
    (3, "forecast", "c", _forecast_line("2024-01-16 00:00:00", 70)),
    (4, "celestial_bodies", "c", _position_line("venus", [cell(NIGHT, 40.0)])),
    (5, "forecast", "c", "{not json"),
    (6, "forecast", "d", _forecast_line("2024-01-16 00:00:00", 70)),
]


def test_each_line_is_appended_once(spark, tmp_path):
    whole, half, raw = (str(tmp_path / x) for x in ("whole", "half", "raw"))
    landed(spark, LINES).write.parquet(whole)
    landed(spark, LINES[:3]).write.parquet(half)
    stored = forecast_df(spark, [forecast_row("2024-01-01 00:00:00", extracted_at=T0)] * 2)
    publish.start_raw_table(stored, table_path(raw, "forecast"))
    report = lambda src: {(r["feed"], str(r["extracted_date"])): tuple(r)[2:] for r in loads.append_landed(spark, src, raw).collect()}
    forecast, bodies = ("forecast", "2024-01-16"), ("celestial_bodies", "2024-01-16")
    assert report(half) == {forecast: (2, 2, 4, 0), bodies: (0, 1, 1, 0)}
    assert report(whole) == {forecast: (4, 1, 5, 1), bodies: (1, 1, 2, 0)}
    assert report(whole) == {forecast: (5, 0, 5, 0), bodies: (2, 0, 2, 0)}
    assert bag(loads.raw_with_origin(spark, raw, "forecast"), ["landing_id", "file_path"]) == {(None, None): 2, (1, "a"): 1, (3, "c"): 1, (6, "d"): 1}


def test_a_withdrawn_file_uncovers_what_it_superseded(spark, tmp_path):
    src, raw, dest = (str(tmp_path / x) for x in ("landed", "raw", "published"))
    landed(spark, LINES[:5]).write.parquet(src)
    loads.append_landed(spark, src, raw)
    old = bag(loads.publish_latest(spark, raw, dest))
    assert loads.withdraw_file(spark, raw, dest, "never landed").count() == 0 and versions.current_version(spark, dest) == 1
    got = {r["planet_id"]: r for r in loads.withdraw_file(spark, raw, dest, "c").collect()}
    assert {k: r["change"] for k, r in got.items()} == {"mars": "changed", "venus": "removed"}
    assert got["mars"]["old_score"] < got["mars"]["new_score"] and got["venus"]["new_category"] is None
    assert publish.read_published(spark, dest).select("planet_id", "cloud_coverage").collect() == [("mars", 10)]
    # File b was one load's only position file: nothing of it is left.
    assert [r["change"] for r in loads.withdraw_file(spark, raw, dest, "b").collect()] == ["removed"]
    assert loads.raw_with_origin(spark, raw, "celestial_bodies").count() == 0
    loads.append_landed(spark, src, raw)
    assert bag(loads.publish_latest(spark, raw, dest)) == old


def _feeds(spark):
    """Made-up readings of four days with re-issued forecasts, refetched positions, repeats and ties."""
    forecasts, positions = [], []
    for day in range(16, 20):
        for issue, cloud in enumerate((10, 50, 30)):
            at = T0 + timedelta(hours=(issue * 7 + day) % 5)
            forecasts.append(forecast_row(f"2024-01-{day} 00:00:00", cloud=cloud + day, extracted_at=at))
            time = f"2024-01-{day}T01:00:00Z"
            positions += [position_row(body, [cell(time, 20.0 + issue + day)], extracted_at=at) for body in ("mars", "sun")]
    forecasts += [forecasts[0], forecast_row("2024-01-16 00:00:00", cloud=99, extracted_at=forecasts[0][-1]), forecast_row(None)]
    return forecast_df(spark, forecasts), positions_df(spark, positions)


def test_refresh_equals_a_full_build_in_any_order(spark, tmp_path):
    forecast, positions = _feeds(spark)
    want = bag(mart.observation_windows_latest(forecast, positions))
    late = F.hour("extracted_at") % 2 == 0
    for name, parts in {"early first": (~late, late), "late first": (late, ~late)}.items():
        table = str(tmp_path / name)
        first = refresh.refresh_changed_windows(spark, table, forecast.where(parts[0]), positions.where(parts[0]))
        old = bag(refresh.read_windows(spark, table), schemas.MART_COLUMNS)
        assert bag(first, ["change"]) == {("added",): sum(old.values())}
        changes = refresh.refresh_changed_windows(spark, table, forecast.where(parts[1]), positions.where(parts[1]))
        assert bag(refresh.read_windows(spark, table), schemas.MART_COLUMNS) == want
        assert changes.count() == len(want.keys() - old.keys())
    again = refresh.refresh_changed_windows(spark, table, forecast.limit(3), positions.limit(3))
    assert again.count() == 0


def test_refresh_leaves_other_days_alone(spark, tmp_path):
    table = str(tmp_path / "table")
    forecast, positions = _feeds(spark)
    refresh.refresh_changed_windows(spark, table, forecast, positions)
    files = lambda: {str(r[0]): r[1] for r in refresh.read_windows(spark, table).select("observation_date", "_metadata.file_path").distinct().collect()}
    before = files()
    new = forecast_df(spark, [forecast_row("2024-01-17 00:00:00", cloud=0, extracted_at=T0 + timedelta(days=1))])
    changes = refresh.refresh_changed_windows(spark, table, new, positions.limit(0)).collect()
    assert {r["planet_id"] for r in changes} == {"mars", "sun"} and {r["change"] for r in changes} == {"changed"}
    after = files()
    assert {day for day in before if before[day] != after[day]} == {"2024-01-16"}
