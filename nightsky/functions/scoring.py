"""The observation score: component scores, weighted sum, gates and bands.

The arithmetic reproduces 32-bit float evaluation: each quotient and product is
rounded back to ``float`` and the weights are float literals, except the cloud
term, which is an integer times a decimal weight and stays exact until it is
added.  Computing an operation in double and rounding once to float gives the
correctly rounded float result, so this matches a float engine bit for bit.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightsky.config import DEFAULTS, Settings


def _f(value: float) -> Column:
    return F.lit(float(value)).cast("float")


def altitude_score(altitude: Column) -> Column:
    """(degrees / 90) * 100, unclamped."""
    return ((altitude / F.lit(90.0)).cast("float") * _f(100.0)).cast("float")


def visibility_score(visibility: Column) -> Column:
    """Metres / 100, unclamped (10 000 m gives 100)."""
    return (visibility / F.lit(100.0)).cast("float")


def cloud_score(cloud: Column) -> Column:
    """100 - cloud cover percent, unclamped."""
    return F.lit(100) - cloud


def weighted_score(alt_score: Column, vis_score: Column, cloud_pts: Column, settings: Settings = DEFAULTS) -> Column:
    """w_alt * altitude + w_vis * visibility + w_cloud * cloud, added left to right; NULL if any term is."""
    a = (alt_score * _f(settings.w_altitude)).cast("float")
    v = (vis_score * _f(settings.w_visibility)).cast("float")
    weight = Decimal(repr(settings.w_cloud))
    c = (cloud_pts.cast("decimal(12,0)") * F.lit(weight)).cast("float")
    return ((a + v).cast("float") + c).cast("float")


def gate(altitude: Column, cloud: Column, planet_id: Column, sun_altitude: Column, settings: Settings = DEFAULTS) -> Column:
    """Name of the first gate that forces a zero score, or NULL.

    A test on NULL never fires and every threshold is strict; the Sun is
    exempt from the daylight gate.
    """
    return (
        F.when(altitude < F.lit(settings.min_altitude), F.lit("altitude"))
        .when(cloud > F.lit(settings.max_cloud), F.lit("cloud"))
        .when((planet_id != F.lit(settings.sun)) & (sun_altitude > F.lit(settings.max_sun)), F.lit("daylight"))
    )


def gate_score(gate_name: Column, score: Column) -> Column:
    """Zero (as float) when a gate fired, else the weighted score."""
    return F.when(gate_name.isNotNull(), _f(0.0)).otherwise(score).cast("float")


def band_score(score: Column, settings: Settings = DEFAULTS) -> Column:
    """Category label: strictly above a band gets its label; NULL or below all gets the default."""
    expr = None
    for bound, label in settings.bands:
        test = score > F.lit(bound)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return F.lit(settings.default_category) if expr is None else expr.otherwise(F.lit(settings.default_category))


def observation_score(altitude, visibility, cloud, planet_id, sun_altitude, settings: Settings = DEFAULTS) -> Column:
    """The gated, weighted score of one window."""
    weighted = weighted_score(altitude_score(altitude), visibility_score(visibility), cloud_score(cloud), settings)
    return gate_score(gate(altitude, cloud, planet_id, sun_altitude, settings), weighted)
