"""Archiving of replaced raw rows: what goes, what stays, and that nothing published changes."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest

from nightsky.operators import mart
from nightsky.plans import archive
from nightsky.sources.raw import RawTables
from tests.builders import LOADED, cell, forecast_df, forecast_row, position_row, positions_df

LATER = LOADED + timedelta(days=1)


def bag(rows):
    return Counter(tuple(r) for r in rows.collect())


def stored(*rows):
    """Rows as Spark returns them, with instants in the session's time zone (UTC)."""
    return Counter(tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row) for row in rows)


def test_only_fully_replaced_rows_are_archived(spark, tmp_path):
    slot, one, two = "2024-01-16 00:00:00", cell("2024-01-16T01:00:00Z", 50.0), cell("2024-01-16T04:00:00Z", 60.0)
    old, new, unnamed = forecast_row(slot), forecast_row(slot, site="san cosme ", cloud=70, extracted_at=LATER), forecast_row(slot, site=None)
    half_current, replaced = position_row("mars", [one, two]), position_row("moon", [one])
    newer = [position_row("mars", [one], extracted_at=LATER), position_row("moon", [one, two], extracted_at=LATER)]
    staying = [half_current, position_row("earth", [one]), position_row("earth", [one], extracted_at=LATER), position_row("sun", []), *newer]
    forecast, positions = forecast_df(spark, [old, old, new, new, new, unnamed]), positions_df(spark, [replaced, *staying])
    report = archive.archive_superseded(spark, forecast, positions, str(tmp_path))
    assert {(r["feed"], r["extracted_date"].day): tuple(r)[2:] for r in report.collect()} == {
        ("forecast", 20): (3, 1, 2), ("forecast", 21): (3, 1, 2), ("celestial_bodies", 20): (4, 3, 1), ("celestial_bodies", 21): (3, 3, 0),
    }
    assert bag(archive.kept_rows(spark, str(tmp_path), "forecast")) == stored(new, unnamed)
    assert bag(archive.archived_rows(spark, str(tmp_path), "forecast")) == stored((*old, 2), (*new, 2))
    assert bag(archive.kept_rows(spark, str(tmp_path), "celestial_bodies")) == stored(*staying)
    assert bag(archive.archived_rows(spark, str(tmp_path), "celestial_bodies")) == stored((*replaced, 1))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nothing_is_lost_and_the_newest_windows_stay(spark, tmp_path, data_root, folder):
    raw, dest = RawTables(spark, f"{data_root}/{folder}"), str(tmp_path)
    before = {"forecast": raw.forecast(), "celestial_bodies": raw.celestial_bodies()}
    report = archive.archive_superseded(spark, *before.values(), dest).collect()
    assert all(r["rows_before"] == r["kept_rows"] + r["archived_rows"] for r in report) and sum(r["archived_rows"] for r in report) > 0
    after = {feed: archive.kept_rows(spark, dest, feed) for feed in before}
    for feed, rows in before.items():
        together = bag(after[feed])
        for *row, copies in archive.archived_rows(spark, dest, feed).collect():
            together[tuple(row)] += copies
        assert str(sorted(together.items(), key=str)) == str(sorted(bag(rows).items(), key=str))
    assert len({str(sorted(map(str, mart.observation_windows_latest(*t.values()).collect()))) for t in (before, after)}) == 1
    again = archive.archive_superseded(spark, *after.values(), dest).collect()
    assert sum(r["archived_rows"] for r in again) == 0 and sum(r["kept_rows"] for r in again) == sum(r["kept_rows"] for r in report)
