"""Near-duplicate documents by SimHash: similar texts have fingerprints that differ in few bits.

A fingerprint is cut into blocks.  Two fingerprints with at most ``MOST_BITS`` differing bits have at least
``SHARED_BLOCKS`` blocks in common (the pigeonhole principle), so joining on every choice of that many blocks
finds all close pairs, and counting the differing bits drops the others.

Equal fingerprints are one node throughout, so copies never meet in a join.  Where very many different
fingerprints share their blocks, as variants of one page do, pairs would grow with the square of their number.
Those are matched on the values one bit away from them instead: two fingerprints differ in at most two bits
exactly when they have such a value in common, and no value lies next to more than 65 of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nightsky.llm.bytewords import word_pieces
from nightsky.llm.columns import look_up
from nightsky.llm.components import connected_components
from nightsky.plans.workspace import checkpointed

MOST_BITS = 2
BLOCKS, SHARED_BLOCKS = 5, 3
#: Fingerprints that share their blocks are compared in pairs up to this many.
CROWDED = 64
HASH_SEED = 42
_LOWER = bytes(range(256)).lower()


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit number: each bit as in most of its shingles' hashes, 0 on a tie."""
    ones, total, words = np.zeros(64, dtype=np.int64), 0, []
    for words, _ in word_pieces(text, _LOWER, shingle_words - 1):
        runs = zip(*(words[i:] for i in range(shingle_words)))
        hashes = np.array([xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if words and not total:
        return int(np.uint64(xxh64_intdigest(b" ".join(words), HASH_SEED)).view(np.int64))
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def with_fingerprints(documents: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Each row's id and the ``fingerprint`` of its text, as a number."""
    schema = documents.select(id_column).schema.add("fingerprint", "long")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(value.as_py(), shingle_words) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=schema.names)

    return documents.select(id_column, text).mapInArrow(mark, schema)


def _block_masks() -> list[int]:
    """A mask, as a signed number, for every choice of ``SHARED_BLOCKS`` blocks."""
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def close_links(fingerprints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` between different values of ``fingerprint`` with at most ``MOST_BITS`` differing bits.

    ``fingerprints`` has each value once.  All close pairs are linked directly, or by way of a third value
    close to both where more than ``crowded`` values share their blocks.
    """
    blocks = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(_block_masks())]
    keyed = fingerprints.select("fingerprint", F.explode(F.array(*blocks)).alias("block"))
    sizes = keyed.groupBy("block").agg(F.count("*").alias("members")).where("members > 1")
    shared = checkpointed(keyed.join(sizes, "block"))
    few = shared.where(F.col("members") <= crowded)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS
    pairs = few.select("block", F.col("fingerprint").alias("a")).join(few.select("block", F.col("fingerprint").alias("b")), "block")
    pairs = pairs.where((F.col("a") < F.col("b")) & near).select("a", "b")

    many = shared.where(F.col("members") > crowded).select("fingerprint").distinct()
    flips = [F.col("fingerprint").bitwiseXOR(F.lit((1 << i) - (1 << 64 if i == 63 else 0))) for i in range(64)]
    beside = many.select("fingerprint", F.explode(F.array("fingerprint", *flips)).alias("value"))
    groups = beside.groupBy("value").agg(F.collect_list("fingerprint").alias("around")).where("size(around) > 1")
    stars = groups.select(F.array_min("around").alias("a"), F.explode("around").alias("b")).where("a != b")
    return pairs.union(stars).distinct()


def fingerprint_classes(documents: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Each row's id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``: the smallest id it is linked to.

    A-Z are lower-cased.  A text shorter than a shingle is one shingle.  Null, empty and blank texts have
    fingerprint zero and are linked like any other, so they are one class.  Repeated rows all come back with
    the same class.  A null id is never the smallest; a class of null ids only has a null ``component_id``.
    Other columns are not read.
    """
    rows = checkpointed(with_fingerprints(documents, id_column, text, shingle_words))
    values = checkpointed(rows.groupBy("fingerprint").agg(F.min(id_column).alias("_first"), F.count("*").alias("_rows")))
    classes = connected_components(close_links(values)).withColumnRenamed("node", "fingerprint")
    linked = checkpointed(values.join(classes, "fingerprint"))
    smallest = linked.groupBy("component").agg(F.min("_first").alias("component_id"))
    linked = linked.join(smallest, "component").select("fingerprint", "component_id", "_rows")
    copies = values.where("_rows > 1").join(linked, "fingerprint", "left_anti").select("fingerprint", F.col("_first").alias("component_id"), "_rows")
    found = look_up(rows, checkpointed(linked.union(copies).withColumn("_known", F.lit(True))), "fingerprint", "_rows")
    own = F.when(F.col("_known"), F.col("component_id")).otherwise(F.col(id_column))
    return found.select(id_column, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), own.alias("component_id"))


def one_per_fingerprint_class(documents: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """The rows of ``documents``, all columns, whose id is the smallest of its class; rows without an id are left out."""
    first = fingerprint_classes(documents, id_column, text, shingle_words).where(F.col(id_column) == F.col("component_id"))
    first = checkpointed(first.select(F.col(id_column).alias("_first")).distinct())
    return documents.join(first, F.col(id_column) == F.col("_first"), "left_semi")
