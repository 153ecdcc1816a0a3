"""Strict reads of JSON text columns.

Staging must fail on unreadable input instead of silently dropping it.  JSON
parsers stop at the end of the first value, so ``{"temp": 1} junk`` would pass;
every text is therefore read as the only element of a list inside an object
that ends in a marker.  Leaves are strings and are cast afterwards, so quoted
and bare numbers read alike.

The same reading is offered without failing (``try_*``), for the pre-flight
report of values that would break a rebuild.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightsky.functions.timefns import fail_unless

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
NUMBER = r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?)$"


def _wrapped(col: Column, kind: T.DataType) -> Column:
    schema = T.StructType([T.StructField("value", T.ArrayType(kind)), T.StructField("end", T.StringType())])
    return F.from_json(F.concat(F.lit('{"value":['), col, F.lit('],"end":"end"}')), schema, _STRICT)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _is_one_value(read: Column) -> Column:
    return (F.size(read["value"]) == 1) & (read["end"] == "end")


def try_parse(col: Column, kind: T.DataType) -> Column:
    """Text holding exactly one JSON value of this kind -> the value; anything else -> NULL."""
    return once(_wrapped(col, kind), lambda read: F.when(_is_one_value(read), read["value"][0]))


def is_json(col: Column) -> Column:
    """Whether text is exactly one valid JSON value; false for NULL."""
    return once(_wrapped(col, T.StringType()), lambda read: F.coalesce(_is_one_value(read), F.lit(False)))


def is_absent(col: Column) -> Column:
    """SQL NULL or JSON ``null``."""
    return col.isNull() | col.rlike(r"^\s*null\s*$")


def parse(col: Column, kind: T.DataType, what: str) -> Column:
    """JSON text -> value of this kind; SQL NULL or JSON ``null`` -> NULL; anything else fails the job."""
    message = F.concat(F.lit(f"unreadable {what}: "), col)
    return once(try_parse(col, kind), lambda value: fail_unless(value.isNotNull() | is_absent(col), message, value))


def try_number(col: Column, dtype: str) -> Column:
    """Text holding a JSON number that fits ``dtype`` -> the number; other text -> NULL."""
    return F.when(F.trim(col).rlike(NUMBER), col.try_cast(dtype))


def number(col: Column, dtype: str, what: str) -> Column:
    """Text holding a number -> ``dtype``; NULL stays NULL; other text fails the job."""
    value = try_number(col, dtype)
    return fail_unless(col.isNull() | value.isNotNull(), F.concat(F.lit(f"non-numeric {what}: "), col), value)


def try_rounded_int(col: Column) -> Column:
    """Numeric text -> integer, halves rounded away from zero (``12.5`` -> 13); other text -> NULL."""
    return try_number(col, "decimal(38,0)").try_cast("int")


def rounded_int(col: Column, what: str) -> Column:
    """As :func:`try_rounded_int`, but text that is no number fails the job."""
    value = try_rounded_int(col)
    return fail_unless(col.isNull() | value.isNotNull(), F.concat(F.lit(f"non-numeric {what}: "), col), value)
