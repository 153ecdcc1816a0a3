"""Draws the documents that look most like a target collection, by importance resampling over hashed n-grams.

Words and short runs of words fall into a fixed number of buckets by their CRC-32.  How much more frequent a
bucket is in the target than in the documents is its gain, and a document's weight is the sum of the gains of
its n-grams.  Random noise of the Gumbel distribution turns "the highest scores" into a draw without
replacement in which a document's chance follows its weight.

Texts are handled as bytes: one table lower-cases A-Z and turns every separator into a space, and an n-gram's
checksum goes on from that of its beginning, so no n-gram is ever put together as text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightsky.llm.bytewords import word_pieces
from nightsky.llm.columns import broadcast_if_small
from nightsky.plans.workspace import checkpointed

#: Lower-cases A-Z, keeps digits and every byte of other characters, and makes all other ASCII a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def feature_counts(text: str | None, longest: int) -> tuple[int, Counter]:
    """Number of words of a text, and how often it has each n-gram of up to ``longest`` words, by checksum."""
    found: Counter = Counter()
    total = 0
    for words, known in word_pieces(text, WORD_BYTES, longest - 1):
        total += len(words) - known
        codes = [*map(crc32, words)]
        found.update(codes[known:])
        for size in range(2, longest + 1):
            codes = [crc32(b" " + word, code) for code, word in zip(codes, words[size - 1 :])]
            found.update(codes[max(known - size + 1, 0) :])
    return total, found


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> dict[int, int]:
    """How many n-grams of all texts fall into each bucket; at most ``buckets`` numbers come back."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                for code, times in feature_counts(value.as_py(), longest)[1].items():
                    totals[code % buckets] += times
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int64()), pa.array(totals.values(), pa.int64())], names=["bucket", "times"])

    counted = texts.select(text).mapInArrow(count, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times"))
    return {r["bucket"]: r["times"] for r in counted.collect()}


def bucket_gains(raw: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """Per bucket, thousandths of the log of its share in the target over its share in the documents, smoothed by one."""
    raw_total, target_total = (float(sum(x.values()) + buckets) for x in (raw, target))
    ratio = lambda b: (target.get(b, 0) + 1) * raw_total / ((raw.get(b, 0) + 1) * target_total)
    return [math.floor(1000 * math.log(ratio(b))) for b in range(buckets)]


def _ranked(rows: DataFrame, order: list) -> DataFrame:
    """Add ``rank``, counting from 1 in ``order``: a sort over all tasks, plus the rows of the tasks before."""
    placed = checkpointed(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = sorted((r["part"], r["count"]) for r in placed.groupBy(part.alias("part")).count().collect())  # one per task
    before, starts = 0, []
    for number, size in sizes:
        starts.append((number, before))
        before += size
    starts = placed.sparkSession.createDataFrame(starts, "_part long, _before long")
    ranked = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return ranked.withColumn("rank", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).drop("_part", "_before", "_at")


def importance_scores(
    documents: DataFrame, target: DataFrame, id_column: str = "doc_id", text: str = "text", target_text: str = "text",
    longest: int = 1, buckets: int = 10_000, min_words: int = 20, percent: int = 10, seed: int = 2024,
) -> DataFrame:
    """Per row of ``documents``: its id, ``n_features``, ``weight``, ``score``, and its ``rank`` in the draw.

    Of the documents with at least ``min_words`` words, ``percent`` hundredths (rounded down) are drawn, the
    highest scores first and the smaller id on a tie; all others have a null rank.  Null, empty and blank
    texts have no features and weigh 0.  Repeated rows have equal scores and are drawn one by one.  An empty
    target or an empty table works like any other.  Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(documents, text, longest, buckets), bucket_counts(target, target_text, longest, buckets), buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                words, found = feature_counts(value.as_py(), longest)
                rows.append((words, found.total(), sum(gains[code % buckets] * times for code, times in found.items())))
            numbers = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers], names=schema.names)

    schema = documents.select(id_column).schema.add("_words", "long").add("n_features", "long").add("weight", "long")
    rows = documents.select(id_column, text).mapInArrow(weigh, schema)
    drawn_by = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(drawn_by, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    rows = checkpointed(rows.withColumn("score", (F.col("weight") + noise).cast("long")))
    enough = F.col("_words") >= min_words
    draw = percent * rows.where(enough).count() // 100
    ranked = _ranked(rows.where(enough), [F.col("score").desc(), F.col(id_column).asc_nulls_last()])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank")))
    every = ranked.unionByName(rows.where(~enough).withColumn("rank", F.lit(None).cast("long")))
    return every.select(id_column, "n_features", "weight", "score", "rank")


def resampled(documents: DataFrame, target: DataFrame, id_column: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The drawn documents, all columns; ``settings`` are those of :func:`importance_scores`.

    Of repeated ids, all rows come when any was drawn.
    """
    drawn = importance_scores(documents, target, id_column, text, **settings).where("rank is not null")
    ids = checkpointed(drawn.select(F.col(id_column).alias("_drawn")).distinct())
    return documents.join(broadcast_if_small(ids), F.col(id_column).eqNullSafe(F.col("_drawn")), "left_semi")
