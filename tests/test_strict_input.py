"""Unreadable raw values fail staging and are listed beforehand; landed lines load or are quarantined.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from nightsky import schemas
from nightsky.operators import staging
from nightsky.plans import publish
from tests.builders import LOADED

GOOD = {"dt_txt": "2024-01-16 00:00:00", "main": '{"temp": "24.5"}', "clouds": '{"all": 12.5}'}
BAD_FORECASTS = [
    ("main", "", "main"), ("main", "{bad", "main"), ("main", '{"temp": 1} junk', "main"), ("main", "[1]", "main"),
    ("main", '{"temp": 1}, {"temp": 2}', "main"), ("main", '{"temp": "NaN"}', "main.temp"),
    ("main", '{"humidity": "1.5d"}', "main.humidity"), ("clouds", '{"all": "many"}', "clouds.all"),
    ("clouds", "7", "clouds"), ("clouds", '{"all": 1e12}', "clouds.all"), ("dt_txt", "2024", "dt_txt"),
    ("dt_txt", "2024-01-16T03:00:00-03:00", "dt_txt"),
]
BAD_CELLS = [
    ("[{bad", "cells"), ('{"date": null}', "cells"), ("[] junk", "cells"), ('[{"date": "2024-01-15"}]', "cells.date"),
    ('[{"date": "2024-01-15T00:30:00"}]', "cells.date"),
    ('[{"position": {"horizontal": {"altitude": {"degrees": "high"}}}}]', "cells.altitude.degrees"),
]


def _forecast(spark, **over):
    row = GOOD | over
    return spark.createDataFrame(
        [(row["dt_txt"], "x", row["main"], row["clouds"], 1.0, 0, "[]", 0.0, LOADED)], schemas.FORECAST_RAW
    )


def _positions(spark, cells):
    return spark.createDataFrame([("mars", "x", cells, LOADED)], schemas.POSITIONS_RAW)


LINES = [
    ("forecast", '{"dt": 1705363200, "visibility": 10, "main": {"temp": 1}}', None),
    ("forecast", '{"dt": 99999999999999999999}', "wrong_type"),
    ("forecast", '{"dt_txt": "a"} junk', "not_json"),
    ("forecast", '{"dt_txt": "a", "dt_txt": "b"}', "wrong_type"),
    ("forecast", "12", "not_object"),
    ("forecast", "null", "not_object"),
    ("forecast", "{'dt_txt': 'a'}", "not_json"),
    ("forecast", None, "empty"),
    ("celestial_bodies", '{"planet_id": "mars", "cells": []}', None),
]


def test_appending_to_a_table_of_another_layout_fails(spark, tmp_path):
    dest = str(tmp_path / "plain")
    _forecast(spark).write.parquet(dest)
    with pytest.raises(ValueError):
        publish.add_to_raw_table(_forecast(spark), dest)
    assert spark.read.parquet(dest).count() == 1
