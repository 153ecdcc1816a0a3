"""Declared schemas: raw tables, landed lines and the JSON inside them.

JSON leaves are declared as strings on purpose.  Numbers arrive both bare and
quoted (``24.5`` and ``"24.5"``); a string leaf captures either as text, and a
later cast turns it into a number, so both spellings read the same.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields.items()])


FORECAST_RAW = _struct(
    dt_txt=S,
    ubicacion=S,
    main=S,
    clouds=S,
    visibility=T.DoubleType(),
    dt=T.LongType(),
    weather=S,
    pop=T.DoubleType(),
    extracted_at=T.TimestampType(),
)

POSITIONS_RAW = _struct(
    planet_id=S,
    ubicacion=S,
    cells=S,
    extracted_at=T.TimestampType(),
)

LANDED_RECORDS = _struct(
    landing_id=T.LongType(),
    feed=S,
    file_path=S,
    line_number=T.LongType(),
    landed_at=T.TimestampType(),
    record=S,
)

SYNC_JOBS = _struct(
    job_id=T.LongType(),
    connection=S,
    status=S,
    started_at=T.TimestampType(),
    ended_at=T.TimestampType(),
    records_emitted=T.LongType(),
    file_path=S,
)

# JSON in forecast.main and forecast.clouds: only the fields staging reads.
MAIN_JSON = _struct(temp=S, humidity=S, pressure=S)
CLOUDS_JSON = _struct(all=S)

# One element of celestial_bodies.cells, pruned to the paths staging reads.
CELL_JSON = _struct(
    date=S,
    position=_struct(
        horizontal=_struct(
            altitude=_struct(degrees=S),
            azimuth=_struct(degrees=S),
        ),
        constellation=_struct(name=S),
    ),
    extraInfo=_struct(phase=_struct(fraction=S, string=S)),
)
CELLS_JSON = T.ArrayType(CELL_JSON, True)

# Staged and published layouts, in column order.
STAGED_WEATHER_COLUMNS = (
    "forecast_timestamp", "location_name", "temperature", "humidity", "pressure",
    "cloud_coverage", "visibility_meters", "loaded_at",
)
STAGED_POSITION_COLUMNS = (
    "planet_id", "location_name", "observation_timestamp", "altitude", "azimuth",
    "constellation_name", "moon_phase_fraction", "moon_phase_name", "loaded_at",
)
HOURLY_WEATHER_COLUMNS = (
    "forecast_hour", "location_name", "cloud_coverage", "visibility_meters", "temperature", "humidity",
)
MART_COLUMNS = (
    "observation_time", "location_name", "planet_id", "constellation_name", "altitude", "azimuth",
    "cloud_coverage", "visibility_meters", "temperature", "humidity", "current_moon_phase",
    "current_moon_phase_name", "sun_altitude", "observation_score", "visibility_category",
)

_MART_TYPES = {
    "observation_time": T.TimestampNTZType(), "location_name": S, "planet_id": S, "constellation_name": S,
    "cloud_coverage": T.IntegerType(), "current_moon_phase_name": S, "visibility_category": S,
}
# The published observation table; every other column is a 32-bit float.
MART_SCHEMA = T.StructType([T.StructField(c, _MART_TYPES.get(c, T.FloatType()), True) for c in MART_COLUMNS])
