"""Small raw feeds built inside the tests (made-up sites, bodies and readings)."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from nightsky import schemas

LOADED = datetime(2024, 1, 20, 12, 0, tzinfo=timezone.utc)


def forecast_row(dt_txt, site="San_Cosme", temp=25.0, humidity=60, pressure=1010, cloud=20, visibility=10000.0,
                 extracted_at=LOADED):
    main = json.dumps({"temp": temp, "humidity": humidity, "pressure": pressure})
    return (dt_txt, site, main, json.dumps({"all": cloud}), visibility, 0, "[]", 0.0, extracted_at)


def cell(date, altitude, azimuth=180.0, constellation="Orion", phase=None):
    c = {
        "date": date,
        "position": {
            "horizontal": {"altitude": {"degrees": altitude}, "azimuth": {"degrees": azimuth}},
            "constellation": {"name": constellation},
        },
    }
    if phase is not None:
        c["extraInfo"] = {"phase": {"fraction": phase[0], "string": phase[1]}}
    return c


def position_row(planet_id, cells, site="San_Cosme", extracted_at=LOADED):
    return (planet_id, site, json.dumps(cells), extracted_at)


def forecast_df(spark, rows):
    return spark.createDataFrame(rows, schemas.FORECAST_RAW)


def positions_df(spark, rows):
    return spark.createDataFrame(rows, schemas.POSITIONS_RAW)
