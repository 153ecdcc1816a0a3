"""Mixes sources to target weights by words, in whole documents, with repeats where a source is short.

Every document has a hash key that acts as its place in a random order of its source.  Word counts are summed
per key range, prefix sums over those ranges show in which range a source's budget runs out, and only the
documents of that range are sorted to find the exact cut.  What a document contributes then follows from its
own key and one small row per source, so texts are never shuffled and a source may hold any share of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightsky.llm.columns import WORD, broadcast_if_small
from nightsky.plans.workspace import checkpointed

#: Key ranges per source are 2**RANGE_BITS.
RANGE_BITS = 12


def _weigh(sources: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target``: the budget by weight, held at the source's limit, the excess reshared."""
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))
    sources = sources.withColumn("limit", max_repeats * F.col("source_size")).withColumn("level", F.col("limit") / F.col("weight"))
    order = Window.orderBy("level", F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(Window.partitionBy())
    fair = (budget - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(rest)
    sources = sources.withColumn("fair", fair).withColumn("turn", F.row_number().over(order))
    # The first source, by level, that its fair share does not fill sets the share of all later ones.
    level = F.min(F.when(F.col("fair") < F.col("level"), F.struct("turn", "fair"))).over(Window.partitionBy())["fair"]
    target = F.least(F.col("limit").cast("double"), F.coalesce(level * F.col("weight"), F.col("limit").cast("double")))
    return sources.select("source", "source_size", target.alias("target"))


def _key(id_column: str, text: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), id_column, text)


def plan_mix(sized: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int) -> DataFrame:
    """Per ``source``: ``source_size``, ``target``, full ``epochs`` and the ``cut`` key of the last, partial one."""
    part = F.shiftrightunsigned("key", 64 - RANGE_BITS)
    sized = sized.withColumn("part", part)
    parts = checkpointed(sized.groupBy("source", "part").agg(F.sum("size").alias("part_size")))
    sources = _weigh(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, share, max_repeats)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = checkpointed(sources.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    last = parts.alias("p").join(sources.alias("s"), F.expr("p.source <=> s.source"))
    last = last.where("before < rest and before + part_size >= rest").select("s.source", "part", "before", "rest")
    inside = sized.alias("d").join(F.broadcast(last.alias("l")), F.expr("d.source <=> l.source and d.part = l.part"))
    inside = inside.select("d.source", "d.part", "key", "size", "before", "rest")
    place = _place(F.col("key"))
    order = Window.partitionBy("source", "part").orderBy(place, "size")
    total = F.col("before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    cuts = inside.withColumn("total", total).where("2 * total - size <= 2 * rest").groupBy("source").agg(F.max(place).alias("cut"))
    # Where no document of the range is taken, the cut lies before it.  There is no key before the first range: no cut.
    edge = last.select("source", F.when(F.col("part") > 0, _place(F.shiftleft(F.col("part"), 64 - RANGE_BITS)) - 1).alias("edge"))
    cuts = edge.alias("e").join(cuts.alias("c"), F.expr("e.source <=> c.source"), "left").select("e.source", F.coalesce("cut", "edge").alias("cut"))
    return checkpointed(
        sources.alias("s").join(cuts.alias("c"), F.expr("s.source <=> c.source"), "left").select("s.source", "source_size", "target", "epochs", "cut")
    )


def _place(key: Column) -> Column:
    """The key as a number that sorts like its bits read without a sign."""
    return key.bitwiseXOR(F.lit(-(1 << 63)))


def _repeats(key: Column) -> Column:
    return F.col("epochs") + F.when(_place(key) <= F.col("cut"), 1).otherwise(0)


def _sized(documents: DataFrame, id_column: str, text: str, source: str, seed: int) -> DataFrame:
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    return checkpointed(documents.select(F.col(id_column), F.col(source).alias("source"), size.alias("size"), _key(id_column, text, seed).alias("key")))


def mixed_sizes(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2, seed: int = 17,
) -> DataFrame:
    """Per row: its id, ``size`` in words, ``source_size``, ``target`` of its source, and words ``taken``.

    Sources in code-point order, null last, take ``weights`` in turn.  Together they get ``share`` times all
    words, none more than ``max_repeats`` times its own.  A document is taken whole, and once more or less
    than its neighbours in the order, so a source's sum misses its target by half a document at most.
    Repeated rows (same id and text) share a key and are taken alike: together they count as one document.
    Null and empty texts have size 0.  Reruns agree.
    """
    sized = _sized(documents, id_column, text, source, seed)
    plan = broadcast_if_small(plan_mix(sized, weights, share, max_repeats))
    rows = sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
    taken = F.col("size") * _repeats(F.col("key"))
    return rows.select(id_column, "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2, seed: int = 17,
) -> DataFrame:
    """The documents that the mix takes, all columns, with ``repeats``: how often each one is to be read.

    A ``repeats`` column that the documents already have is replaced.
    """
    plan = broadcast_if_small(plan_mix(_sized(documents, id_column, text, source, seed), weights, share, max_repeats))
    rows = documents.drop("repeats").select(F.struct("*").alias("row"), F.col(source).alias("_source"), _key(id_column, text, seed).alias("_key"))
    rows = rows.join(plan, F.col("_source").eqNullSafe(F.col("source")))
    return rows.select("row.*", _repeats(F.col("_key")).alias("repeats")).where("repeats > 0")
