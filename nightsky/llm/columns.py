"""Column helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
#: A table of at most this many short rows is broadcast; a larger one is joined by shuffle.
BROADCAST_ROWS = 1_000_000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


#: Running values are worked out in blocks of this many, so a long array is never copied once per element.
BLOCK = 128


def blocks(values: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` elements, in order; an empty one gives one empty block."""
    starts = lambda v: F.sequence(F.lit(0), F.floor((F.greatest(F.size(v), F.lit(1)) - 1) / BLOCK).cast("int"))
    return let(values, lambda v: F.transform(starts(v), lambda b: F.slice(v, b * BLOCK + 1, F.lit(BLOCK))))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, ``combine`` over it and all before it (``combine`` as a sum or a maximum)."""
    longer = lambda done, x: F.concat(done, F.array(F.coalesce(combine(F.try_element_at(done, F.lit(-1)), x), x)))
    along = lambda some: F.aggregate(some, F.array().cast("array<bigint>"), longer)

    def joined(parts: Column) -> Column:
        before = along(F.transform(parts, lambda p: F.try_element_at(p, F.lit(-1))))
        carry = lambda ends: F.transform(parts, lambda p, i: F.transform(p, lambda x: F.when(i == 0, x).otherwise(combine(F.get(ends, i - 1), x))))
        return F.flatten(let(before, carry))

    return let(F.transform(blocks(values), along), joined)


def broadcast_if_small(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``rows`` has at most ``most`` rows; pass stored rows, as it counts them."""
    return F.broadcast(rows) if rows.count() <= most else rows


def look_up(rows: DataFrame, table: DataFrame, key: str, times: str, most: int = BROADCAST_ROWS) -> DataFrame:
    """Left join of ``rows`` to a stored ``table`` with one row per ``key``, however often ``rows`` has a key.

    ``times`` is the column of ``table`` that says how often.  A table of more than ``most`` rows is joined by
    shuffle, except for keys that hold over a thousandth of all rows: there are at most a thousand of those,
    so they are broadcast and their rows stay where they are.
    """
    if table.count() <= most:
        return rows.join(F.broadcast(table), key, "left")
    often = F.col(times) > rows.count() / 1000
    hot = F.broadcast(table.where(often))
    rest = rows.join(hot.select(key), key, "left_anti").join(table.where(~often), key, "left")
    return rows.join(hot, key).unionByName(rest)


def is_held_out(id_column: str = "doc_id") -> Column:
    """A fixed fifth of all ids, kept out of training; a null id is never held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))
