"""Data-quality checks on the staged layers and the observation table.

Each check returns the rows that violate it, so an empty result is a pass.
The suite evaluates all fifteen declared assertions with one aggregate pass
per relation (conditional counts), plus one grouped pass for the unique-key
check, and reports a row per assertion.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightsky import config, schemas
from nightsky.config import DEFAULTS, Settings
from nightsky.operators.mart import MART_KEY

W, P, M = config.WEATHER_RELATION, config.POSITIONS_RELATION, config.MART_RELATION


# Single checks, each returning violating rows.


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_between(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose ``col`` lies outside the inclusive range; NULL passes."""
    return df.where(~F.col(col).between(lo, hi))


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """One row per distinct non-null value outside ``values``, with its row count."""
    return df.where(~F.col(col).isin(list(values))).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def check_unique_key(df: DataFrame, cols) -> DataFrame:
    """One row per key occurring more than once; keys that are wholly NULL are skipped.

    NULL parts of a partly-null key compare equal, as in a GROUP BY.  The
    count is a hash aggregate with map-side combine, so a hot key costs one
    partial row per partition.
    """
    cols = list(cols)
    return (
        df.dropna(how="all", subset=cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def check_row_count(df: DataFrame, lo: int = 1, hi: int | None = None) -> DataFrame:
    """One row holding the row count when it falls outside [lo, hi], else no row."""
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    bad = F.col("row_count") < lo
    if hi is not None:
        bad = bad | (F.col("row_count") > hi)
    return counted.where(bad)


# The declared suite.


@dataclass(frozen=True)
class Assertion:
    number: int
    relation: str
    kind: str  # not_null, between, accepted_values, unique, row_count
    columns: tuple[str, ...]
    lo: float | None = None
    hi: float | None = None

    @property
    def check_name(self) -> str:
        cols = "_".join(self.columns)
        if self.kind == "between":
            return f"between_{cols}_{self.lo:g}_{self.hi:g}"
        if self.kind == "row_count":
            return "row_count_at_least_1"
        return f"{self.kind}_{cols}" if cols else self.kind


SUITE: tuple[Assertion, ...] = (
    Assertion(1, W, "not_null", ("forecast_timestamp",)),
    Assertion(2, W, "between", ("cloud_coverage",), 0, 100),
    Assertion(3, W, "not_null", ("location_name",)),
    Assertion(4, P, "not_null", ("observation_timestamp",)),
    Assertion(5, P, "between", ("altitude",), -90, 90),
    Assertion(6, P, "not_null", ("planet_id",)),
    Assertion(7, P, "not_null", ("location_name",)),
    Assertion(8, M, "unique", tuple(MART_KEY)),
    Assertion(9, M, "row_count", ()),
    Assertion(10, M, "not_null", ("observation_time",)),
    Assertion(11, M, "between", ("observation_score",), 0, 100),
    Assertion(12, M, "accepted_values", ("visibility_category",)),
    Assertion(13, M, "between", ("humidity",), 0, 100),
    Assertion(14, M, "not_null", ("location_name",)),
    Assertion(15, M, "not_null", ("planet_id",)),
)

REPORT_SCHEMA = "assertion int, relation string, check_name string, failures bigint, passed boolean"


def _violation(a: Assertion, settings: Settings) -> Column:
    c = F.col(a.columns[0]) if a.columns else None
    if a.kind == "not_null":
        return c.isNull()
    if a.kind == "between":
        return ~c.between(a.lo, a.hi)
    if a.kind == "accepted_values":
        return ~c.isin(list(settings.categories))
    raise ValueError(a.kind)


def _relation_counts(df: DataFrame, assertions, settings: Settings) -> DataFrame:
    """One aggregate pass computing every row-level assertion of one relation."""
    aggs = []
    for a in assertions:
        if a.kind in ("not_null", "between"):
            aggs.append(F.count_if(_violation(a, settings)).alias(f"a{a.number}"))
        elif a.kind == "accepted_values":
            col = F.col(a.columns[0])
            aggs.append(F.count_distinct(F.when(_violation(a, settings), col)).alias(f"a{a.number}"))
        elif a.kind == "row_count":
            aggs.append(F.when(F.count(F.lit(1)) < 1, F.lit(1)).otherwise(F.lit(0)).cast("long").alias(f"a{a.number}"))
    row = df.agg(*aggs)
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a.number).alias("assertion"),
                        F.col(f"a{a.number}").cast("long").alias("failures"),
                    )
                    for a in assertions
                ]
            )
        ).alias("r")
    ).select("r.*")


def data_quality_report(
    weather: DataFrame, positions: DataFrame, mart: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The fifteen assertions as (assertion, relation, check_name, failures, passed)."""
    frames = {W: weather, P: positions, M: mart}
    parts = []
    for relation, df in frames.items():
        row_level = [a for a in SUITE if a.relation == relation and a.kind != "unique"]
        parts.append(_relation_counts(df, row_level, settings))
    for a in SUITE:
        if a.kind == "unique":
            dups = check_unique_key(frames[a.relation], a.columns).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(dups.select(F.lit(a.number).alias("assertion"), F.col("failures").cast("long")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    meta = counts.sparkSession.createDataFrame(
        [(a.number, a.relation, a.check_name) for a in SUITE], "assertion int, relation string, check_name string"
    )
    # The assertion list has fifteen rows; broadcasting it avoids a shuffle of the counts.
    return (
        F.broadcast(meta)
        .join(counts, "assertion", "left")
        .select(
            "assertion", "relation", "check_name",
            F.coalesce(F.col("failures"), F.lit(0).cast("long")).alias("failures"),
        )
        .withColumn("passed", F.col("failures") == 0)
    )


NOT_NULL_ASSERTIONS = [a for a in SUITE if a.kind == "not_null"]
RANGE_ASSERTIONS = [a for a in SUITE if a.kind == "between"]


def null_violations(weather: DataFrame, positions: DataFrame, mart: DataFrame) -> DataFrame:
    """Null rows behind each not-null assertion, one row per assertion, zeros included."""
    frames = {W: weather, P: positions, M: mart}
    parts = []
    for relation, df in frames.items():
        mine = [a for a in NOT_NULL_ASSERTIONS if a.relation == relation]
        row = df.agg(*[F.count_if(F.col(a.columns[0]).isNull()).alias(f"a{a.number}") for a in mine])
        parts.append(
            row.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(a.number).alias("assertion"),
                                F.lit(relation).alias("relation"),
                                F.lit(a.columns[0]).alias("column_name"),
                                F.col(f"a{a.number}").cast("long").alias("null_rows"),
                            )
                            for a in mine
                        ]
                    )
                )
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def range_violations(weather: DataFrame, positions: DataFrame, mart: DataFrame) -> DataFrame:
    """Every value outside its inclusive range, one row per (check, violating row)."""
    frames = {W: weather, P: positions, M: mart}
    out = None
    for relation, df in frames.items():
        mine = [a for a in RANGE_ASSERTIONS if a.relation == relation]
        if not mine:
            continue
        # One scan per relation: every range check of the relation becomes an
        # array element, NULL when it passes, and the failures are exploded.
        hits = F.array(
            *[
                F.when(
                    ~F.col(a.columns[0]).between(a.lo, a.hi),
                    F.struct(
                        F.lit(a.number).alias("assertion"),
                        F.lit(relation).alias("relation"),
                        F.lit(a.columns[0]).alias("column_name"),
                        F.col(a.columns[0]).cast("double").alias("value"),
                    ),
                )
                for a in mine
            ]
        )
        part = df.select(F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("v")).select("v.*")
        out = part if out is None else out.unionByName(part)
    return out


def unknown_categories(mart: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Distinct non-null categories outside the accepted labels, with their row counts."""
    return check_accepted_values(mart, "visibility_category", settings.categories)


def row_count_check(weather: DataFrame, positions: DataFrame, mart: DataFrame) -> DataFrame:
    """Rows of each staged layer and of the observation table, flagging empty ones."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation"), "row_count")
        for name, df in ((W, weather), (P, positions), (M, mart))
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("nonempty", F.col("row_count") >= 1)


def mart_duplicate_keys(mart: DataFrame) -> DataFrame:
    """Every (planet_id, location_name, observation_time) present more than once."""
    return check_unique_key(mart, MART_KEY).select(*MART_KEY, "copies")


# Profiling and diffs of the published table.


def _as_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, exact distinct non-null values, least and greatest as text.

    Every column is counted by value first, combined on the map side, so no row
    is copied once per column.  Pass a stored table: each column's branch then
    reads that column only.  Least and greatest are taken on the typed values
    and only then written as text, so numbers order as numbers.
    """
    parts = []
    for field in df.schema.fields:
        value = F.col(field.name)
        counted = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("times"))
        parts.append(counted.agg(
            F.lit(field.name).alias("column_name"),
            F.coalesce(F.sum("times"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("times"))), F.lit(0)).cast("long").alias("nulls"),
            F.count("value").alias("distinct_values"),
            _as_text(F.min("value"), field.dataType).alias("min_value"),
            _as_text(F.max("value"), field.dataType).alias("max_value"),
        ))
    return reduce(DataFrame.union, parts)


def mart_column_profile(mart: DataFrame) -> DataFrame:
    """Column profile of the observation table, in its column order."""
    return column_profile(mart.select(*schemas.MART_COLUMNS))


def table_diff(old: DataFrame, new: DataFrame, columns) -> DataFrame:
    """Rows whose number of copies differs between two tables, with both counts.

    Both sides are counted per distinct row (map-side combined), tagged and
    unioned, and the counts are summed per row in one more aggregate, which
    compares NULLs as equal and needs no join on nullable keys.
    """
    cols = list(columns)
    tagged = old.select(*cols, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*cols, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    counted = tagged.groupBy(*cols).agg(
        F.sum("_old").cast("long").alias("old_copies"), F.sum("_new").cast("long").alias("new_copies")
    )
    return counted.where(F.col("old_copies") != F.col("new_copies"))


def rebuild_diff(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of the observation table that appeared or disappeared since the last publish."""
    return table_diff(previous, current, schemas.MART_COLUMNS)


def window_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What happened to each window between two tables that are unique by body, site and time.

    ``change`` is ``added``, ``removed`` or ``changed``: any column differs, nulls being equal to nulls.
    """
    values = [c for c in schemas.MART_COLUMNS if c not in MART_KEY]
    side = lambda df, name: df.select(*MART_KEY, F.struct(*values).alias(name))
    both = side(old, "_old").join(side(new, "_new"), MART_KEY, "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    shown = {"observation_score": "score", "visibility_category": "category"}
    return both.select(*MART_KEY, change.alias("change"), *[F.col(f"_{x}.{c}").alias(f"{x}_{name}") for x in ("old", "new") for c, name in shown.items()])
