"""Local-time helpers that never depend on the session time zone.

Every local time is a ``timestamp_ntz`` wall time in the sites' zone.  Instants
are moved to UTC wall time through their epoch microseconds and only then
converted with ``convert_timezone``, which works on wall times alone; hours are
floored with ``make_timestamp_ntz`` rather than ``date_trunc`` (which returns a
zoned timestamp and would shift values around the session zone's DST gaps).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightsky.config import DEFAULTS, Settings

UTC_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_NTZ_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def fail_unless(ok: Column, message: Column, value: Column) -> Column:
    """``value`` where ``ok`` holds, otherwise end the job with ``message``.

    Used where the data contract says bad input must fail the run rather than
    be dropped.  ``raise_error`` is evaluated on executors, so the check costs
    nothing beyond the expression itself.
    """
    return F.when(ok | ok.isNull(), value).otherwise(F.raise_error(message))


def parse_utc_text(col: Column, what: str = "dt_txt") -> Column:
    """Zoneless ``yyyy-MM-dd HH:mm:ss`` text read as a wall time; bad text fails the job."""
    parsed = col.try_cast("timestamp_ntz")
    ok = col.isNull() | is_utc_text(col)
    return fail_unless(ok, F.concat(F.lit(f"unreadable {what}: "), col), parsed)


def utc_text_to_local(col: Column, settings: Settings = DEFAULTS) -> Column:
    """UTC wall-time text -> local wall time (``2024-01-16 00:00:00`` -> ``2024-01-15 21:00:00``)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(settings.time_zone), parse_utc_text(col))


def instant_to_utc_wall(ts: Column) -> Column:
    """An instant (``timestamp``) as its UTC wall time, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_NTZ_EPOCH))


# An ISO date and time with an explicit UTC offset: ``Z``, ``+hh:mm``, ``-hhmm`` or ``-hh``.
INSTANT_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def is_instant_text(col: Column) -> Column:
    """Text naming an instant with an explicit offset (NULL for NULL input)."""
    return col.try_cast("timestamp").isNotNull() & F.trim(col).rlike(INSTANT_TEXT)


def parse_instant_text(col: Column, what: str = "date") -> Column:
    """ISO text with an offset (``Z``, ``-03:00``) read as an instant; bad text fails the job.

    Text without an offset would be read in the session time zone, so it is
    rejected like any other unreadable value.
    """
    parsed = col.try_cast("timestamp")
    ok = col.isNull() | is_instant_text(col)
    return fail_unless(ok, F.concat(F.lit(f"unreadable {what}: "), col), parsed)


def is_utc_text(col: Column) -> Column:
    """Text naming a wall time as ``yyyy-MM-dd HH:mm:ss`` (NULL for NULL input)."""
    return col.try_cast("timestamp_ntz").isNotNull() & col.rlike(UTC_TEXT)


def offset_text_to_local(col: Column, settings: Settings = DEFAULTS) -> Column:
    """Offset-bearing instant text -> local wall time, honouring the offset."""
    utc_wall = instant_to_utc_wall(parse_instant_text(col))
    return F.convert_timezone(F.lit("UTC"), F.lit(settings.time_zone), utc_wall)


def utc_wall_to_instant(wall: Column) -> Column:
    """A UTC wall time (``timestamp_ntz``) as the instant it names."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), wall))


def local_to_instant(wall: Column, settings: Settings = DEFAULTS) -> Column:
    """Local wall time -> instant (the earlier instant inside a repeated hour)."""
    return utc_wall_to_instant(F.convert_timezone(F.lit(settings.time_zone), F.lit("UTC"), wall))


def utc_text_to_instant(col: Column) -> Column:
    """Zoneless UTC text -> instant (``timestamp``)."""
    return utc_wall_to_instant(parse_utc_text(col))


def truncate_to_hour(col: Column) -> Column:
    """Wall time with minutes, seconds and fractions set to zero."""
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))


def bucket_hours(col: Column, n: int = DEFAULTS.bucket_hours) -> Column:
    """Wall time floored to the hour ``h - h % n`` of its own day (00, 03, ... 21 for n=3)."""
    hour = F.hour(col)
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.dayofmonth(col), hour - hour % F.lit(n), F.lit(0), F.lit(0)
    )


def night_date(col: Column) -> Column:
    """Date a noon-to-noon night starts on: the date of the time minus 12 hours."""
    return F.to_date(F.timestamp_add("HOUR", F.lit(-12), col))


def local_date(col: Column) -> Column:
    """Calendar date of a wall time."""
    return F.to_date(col)
