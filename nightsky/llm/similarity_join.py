"""Exact similarity join of texts on the Jaccard similarity of their word shingles, and its classes.

The join is size-aware.  Two sets with a Jaccard similarity of at least t differ in few shingles, so they
must share a large part of themselves unchanged:

* Small sets enumerate their subsets of fixed sizes.  Two similar small sets have a common subset.
* Large sets are cut into blocks by shingle hash.  A set that fills more blocks than shingles can differ has at
  least one filled block in common with each similar set.  Sets that fill fewer are also cut into smaller blocks.
  An inverted list per block content holds the sets that have it, and the join scans only lists with several
  sets.  Empty blocks have no list, since unrelated sets share them.

``small_set_limit`` puts the boundary where enumerating subsets stops being cheaper than scanning lists.
A block holds several shingles, so a passage that many texts share rarely fills one, and lists stay short.

Texts with equal sets are one node throughout.  Each list first links its members to its best connected one.
Only members that are still in different classes are then compared with each other, in blocks of bounded
size, so a large group of near copies yields links in proportion to its members.  Every link is checked on
the whole sets.  No text, list or partner is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightsky.llm import wordhash
from nightsky.llm.columns import broadcast_if_small
from nightsky.llm.components import connected_components
from nightsky.plans.workspace import checkpointed

#: Bits of a sketch: the power of two above twice the set's size, within these bounds.
LEAST_SKETCH_BITS, MOST_SKETCH_BITS = 512, 32_768
BLOCK_ROWS = 1000
TASK_ROWS = 50_000
#: Signatures that several texts have are broadcast up to this many (8 bytes each), and joined by shuffle beyond.
BROADCAST_SIGNATURES = 4_000_000
#: Cost of scanning one inverted-list entry, in subset signatures written.
SCAN_COST = 4
#: How often the blocks of a size class are halved for sets that fill too few of them.
HALVINGS = 3
#: Signatures are stored and shuffled by the billion, so they are kept short.  Two that meet by chance cost one comparison.
SIGNATURE_BITS = 44
_CLASS_GROWTH = 1.5


def most_different(size_a, size_b, percent: int):
    """Shingles that sets of these sizes can differ in when their similarity is at least ``percent``."""
    return (size_a + size_b) * (100 - percent) // (100 + percent)


def list_blocks(largest: int, percent: int) -> tuple[int, int]:
    """Blocks for sets of up to ``largest`` shingles, and how many of those may be empty before smaller ones are needed."""
    differing = most_different(largest, largest, percent)
    spare = 3 + differing // 6
    return differing + 1 + spare, spare


@cache
def small_set_limit(percent: int) -> int:
    """Largest set size for which enumerating subsets costs less than scanning inverted lists."""
    size = 1
    while True:
        removable = (size + 1) * (100 - percent) // 100
        subsets = sum(comb(size + 1, k) for k in range(removable + 1))
        if subsets > SCAN_COST * list_blocks(size + 1, percent)[0]:
            return size
        size += 1


@cache
def list_classes(size: int, percent: int) -> tuple[tuple[int, int, int], ...]:
    """Size classes that a set of ``size`` is listed in, each with its blocks and the empty ones allowed.

    A class serves the pairs whose larger set falls in it, so a set is also listed in the class above when
    a similar larger set can be there.
    """
    found, low, number = [], small_set_limit(percent) + 1, 0
    while 100 * size >= percent * low:
        high = int(low * _CLASS_GROWTH)
        if size <= high:
            found.append((number, *list_blocks(high, percent)))
        low, number = high + 1, number + 1
    return tuple(found)


@cache
def _blocks(number: int, blocks: int, halved: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of a size class meet once they are halved ``halved`` times, and a code for each block."""
    blocks <<= halved
    edges = np.array([(i << 64) // blocks for i in range(1, blocks)], dtype=np.uint64)
    return edges, wordhash.mix(np.arange(blocks, dtype=np.uint64) + np.uint64((number + 1 << 32) + (halved << 28)))


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a sorted shingle set; any two sets that are similar enough have one in common."""
    size = len(shingles)
    values = wordhash.mix(shingles + np.uint64(1))
    found = []
    if size <= small_set_limit(percent):
        total = values.sum()
        for removed in range(size * (100 - percent) // 100 + 1):
            picks = np.array(list(combinations(range(size), removed)), dtype=np.int64)
            found.append(total - values[picks].sum(axis=1, dtype=np.uint64))
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    for number, blocks, spare in list_classes(size, percent):
        for halved in range(HALVINGS + 1):
            edges, codes = _blocks(number, blocks, halved)
            cuts = np.zeros(len(codes) + 1, dtype=np.int64)
            cuts[1:-1], cuts[-1] = np.searchsorted(shingles, edges), size
            filled = cuts[1:] > cuts[:-1]
            found.append((sums[cuts[1:]] - sums[cuts[:-1]] + codes)[filled])
            if np.count_nonzero(filled) >= blocks - spare:
                break
        else:  # similar sets have at least a shingle in common
            found.append(values + np.uint64(number + 1))
    return wordhash.mix(np.concatenate(found)) >> np.uint64(64 - SIGNATURE_BITS)


def sketch(shingles: np.ndarray) -> bytes:
    """Parity of the shingles per hash slot: two sketches never differ in more bits than the sets in shingles."""
    bits = min(max(LEAST_SKETCH_BITS, 1 << (2 * len(shingles)).bit_length()), MOST_SKETCH_BITS)
    slots = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((slots & 1).astype(bool)).tobytes()


class Sketches:
    """Sketches of several lengths that can be compared: halves of a longer one combine into a shorter one."""

    def __init__(self, sketches: list[bytes]):
        self.lengths = np.array([len(x) for x in sketches], dtype=np.int64)
        self.levels: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        longer, rows = np.zeros((0, 0), dtype=np.uint64), np.zeros(0, dtype=np.int64)
        length = self.lengths.max(initial=0)
        while length >= self.lengths.min(initial=1 << 62):
            own = np.flatnonzero(self.lengths == length)
            half = longer.shape[1] // 2
            folded = (longer[:, :half] ^ longer[:, half:]).reshape(-1, length // 8)
            longer = np.concatenate((folded, np.frombuffer(b"".join(sketches[i] for i in own), dtype=np.uint64).reshape(len(own), length // 8)))
            rows = np.concatenate((rows, own))
            place = np.full(len(sketches), -1)
            place[rows] = np.arange(len(rows))
            self.levels[length] = (longer, place)
            length //= 2

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bits in which sketches ``a[i]`` and ``b[i]`` differ."""
        level, found = np.minimum(self.lengths[a], self.lengths[b]), np.zeros(len(a), dtype=np.int64)
        for length in np.unique(level):
            bits, place = self.levels[length]
            here = np.flatnonzero(level == length)
            found[here] = np.bitwise_count(bits[place[a[here]]] ^ bits[place[b[here]]]).sum(axis=1, dtype=np.int64)
        return found


def _digest(shingles: np.ndarray) -> int:
    return int(wordhash.mix(wordhash.mix(shingles + np.uint64(7)).sum(keepdims=True)).view(np.int64)[0])


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, _, data, offsets in wordhash.text_slices(column):
        words = wordhash.hash_words(data, offsets)
        every = wordhash.runs(words.hashes, size)
        for text in range(len(offsets) - 1):
            yield wordhash.shingle_set(words, every, text, size)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in arrays]))).astype(np.int32)
    values = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def signed_sets(documents: DataFrame, text: str, keep: list[str], size: int, percent: int) -> DataFrame:
    """``keep``, the text's key, the size and digest of its shingle set, signatures and sketch, per row."""
    rows = documents.select(*keep, F.xxhash64(text).alias("_text_key"), F.col(text).alias("_text"))
    schema = T.StructType([rows.schema[c] for c in [*keep, "_text_key"]])
    schema = schema.add("_size", "long").add("_node", "long").add("_signatures", T.ArrayType(T.LongType())).add("_sketch", "binary")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, signed, sketches = [], [], [], []
            for shingles in _sets(batch.column("_text"), size):
                some = len(shingles) > 0
                sizes.append(len(shingles))
                nodes.append(_digest(shingles) if some else None)
                signed.append(signatures(shingles, percent) if some else np.zeros(0, dtype=np.uint64))
                sketches.append(sketch(shingles) if some else None)
            columns = [batch.column(c) for c in [*keep, "_text_key"]]
            columns += [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), _lists(signed), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(sign, schema)


def _whole_sets(documents: DataFrame, text: str, nodes: DataFrame, size: int) -> DataFrame:
    """The shingle set of each node, from one of its texts; ``nodes`` has their ``_text_key``."""
    keys = broadcast_if_small(nodes.select("_text_key"))
    texts = documents.select(F.xxhash64(text).alias("_text_key"), F.col(text).alias("_text"))
    texts = texts.join(keys, "_text_key", "left_semi")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for shingles in _sets(batch.column("_text"), size):
                if len(shingles):
                    found[_digest(shingles)] = shingles
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), _lists([*found.values()])], names=["_node", "_set"])

    return texts.mapInArrow(shingle, "_node long, _set array<bigint>").dropDuplicates(["_node"])


def _maybe_similar(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sizes and sketches allow them to be similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("_node").alias(side), F.struct("_size", "_sketch").alias(f"_{side}")), side)
    small, large = F.least("_a._size", "_b._size"), F.greatest("_a._size", "_b._size")
    pairs = pairs.where(100 * small >= percent * large)
    pairs = pairs.select("a", "b", *(F.col(f"_{x}.{c}").alias(f"{c}_{x}") for c in ("_size", "_sketch") for x in ("a", "b")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, n = np.arange(batch.num_rows), batch.num_rows
            sketches = Sketches(batch.column("_sketch_a").to_pylist() + batch.column("_sketch_b").to_pylist())
            most = most_different(batch.column("_size_a").to_numpy(), batch.column("_size_b").to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(sketches.apart(a, a + n) <= most))

    return pairs.mapInArrow(compare, "a long, b long")


def _similar(pairs: DataFrame, documents: DataFrame, text: str, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are similar enough; only texts of such pairs are read again."""
    pairs = checkpointed(pairs)
    asked = pairs.select(F.explode(F.array("a", "b")).alias("_node")).distinct()
    sets = checkpointed(_whole_sets(documents, text, checkpointed(nodes.join(asked, "_node", "left_semi").select("_text_key")), size))
    both = pairs.join(sets.select(F.col("_node").alias("b"), F.col("_set").alias("_set_b")), "b")
    both = both.join(sets.select(F.col("_node").alias("a"), F.col("_set").alias("_set_a")), "a")
    common = F.size(F.array_intersect("_set_a", "_set_b"))
    return both.where(100 * common >= percent * (F.size("_set_a") + F.size("_set_b") - common)).select("a", "b")


def compare_blocks(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Pairs of different classes in the same block pair of a list whose sketches allow them to be similar."""
    rows = rows.sort_values(["_signature", "_low", "_high"], kind="stable")
    group = rows.groupby(["_signature", "_low", "_high"], sort=False).ngroup().to_numpy()
    block, within = rows["_block"].to_numpy(), (rows["_low"] == rows["_high"]).to_numpy()
    node, label, size = (rows[c].to_numpy() for c in ("_node", "_class", "_size"))
    sketches = Sketches([*rows["_sketch"]])
    found = [np.zeros((0, 2), dtype=np.int64)]
    here, step = np.arange(len(rows)), 1
    while True:
        here = here[here + step < len(rows)]
        here = here[group[here] == group[here + step]]
        if not len(here):
            break
        there = here + step
        open_ = (label[here] != label[there]) & (within[here] | (block[here] != block[there]))
        open_ &= 100 * np.minimum(size[here], size[there]) >= percent * np.maximum(size[here], size[there])
        for part in np.array_split(np.flatnonzero(open_), 1 + open_.sum() // 20_000):
            a, b = here[part], there[part]
            near = sketches.apart(a, b) <= most_different(size[a], size[b], percent)
            found.append(np.column_stack((node[a[near]], node[b[near]])))
        step += 1
    pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def _open_pairs(shared: DataFrame, nodes: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that share a signature, are in different classes, and may be similar by their sketches."""
    label = classes.select(F.col("node").alias("_node"), F.col("component").alias("_class"))
    rows = shared.select("_signature", "_node").join(label, "_node", "left").withColumn("_class", F.coalesce("_class", "_node"))
    mixed = rows.groupBy("_signature").agg(F.min("_class").alias("_first"), F.max("_class").alias("_last"), F.count("*").alias("_members"))
    mixed = mixed.where("_first < _last").select("_signature", F.ceil(F.col("_members") / BLOCK_ROWS).alias("_blocks"))
    rows = checkpointed(rows.join(mixed, "_signature").withColumn("_block", F.pmod(F.xxhash64("_node"), "_blocks")))
    tasks = max(1, rows.agg(F.sum("_blocks")).first()[0] or 0) // TASK_ROWS + 1
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    rows = rows.withColumn("_other", other).select(
        "_signature", "_node", "_class", "_block", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high")
    )
    rows = rows.join(nodes.select("_node", "_size", "_sketch"), "_node")
    rows = rows.withColumn("_task", F.pmod(F.xxhash64("_signature", "_low", "_high"), F.lit(tasks)))
    return rows.groupBy("_task").applyInPandas(lambda x: compare_blocks(x, percent), "a long, b long").distinct()


def _different_lists(shared: DataFrame) -> DataFrame:
    """The entries ``(_signature, _node)`` of one of the lists with the same members; ``_times`` says how many there are.

    Texts with a passage in common share a list for each block of it.  A second list of the same texts adds no pair.
    """
    members = shared.groupBy("_signature").agg(
        F.count("*").alias("_members"), F.bit_xor("_node").alias("_nodes"), F.bit_xor(F.xxhash64("_node")).alias("_hashes")
    )
    lists = members.groupBy("_members", "_nodes", "_hashes").agg(F.min("_signature").alias("_signature"), F.count("*").alias("_times"))
    lists = checkpointed(lists.select("_signature", "_times"))
    return shared.join(broadcast_if_small(lists, BROADCAST_SIGNATURES // 2), "_signature")


def _classes(documents: DataFrame, id_column: str, text: str, shingle_words: int, percent: int) -> DataFrame:
    """Per row: its id, ``_text_key``, ``n_shingles`` and ``_class``, which is null for texts without shingles."""
    signed = signed_sets(documents, text, [id_column], shingle_words, percent)
    signed = checkpointed(signed.withColumn("_row", F.monotonically_increasing_id()))
    copies = checkpointed(signed.where("_node is not null").groupBy("_node").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows")).where("_rows > 1"))
    single = signed.where("_node is not null").join(broadcast_if_small(copies), "_node", "left").where("_first is null or _first = _row")
    entries = single.select("_node", F.explode(F.array_distinct("_signatures")).alias("_signature"))
    lists = checkpointed(entries.groupBy("_signature").agg(F.count("*").alias("_nodes")).where("_nodes > 1").select("_signature"))
    shared = checkpointed(entries.join(broadcast_if_small(lists, BROADCAST_SIGNATURES), "_signature"))
    shared = checkpointed(_different_lists(shared))

    weight = checkpointed(shared.groupBy("_node").agg(F.sum("_times").alias("_lists")))
    hubs = shared.join(weight, "_node").groupBy("_signature").agg(F.max(F.struct("_lists", "_node")).alias("_hub"))
    stars = shared.join(hubs, "_signature").where("_node != _hub._node").select(F.col("_hub._node").alias("a"), F.col("_node").alias("b"))
    nodes = signed.select("_node", "_text_key", "_size", "_sketch").join(broadcast_if_small(weight.select("_node")), "_node")
    nodes = checkpointed(nodes.dropDuplicates(["_node"]))
    verify = lambda pairs: checkpointed(_similar(pairs, documents, text, nodes, shingle_words, percent))
    links = verify(_maybe_similar(stars.distinct(), nodes, percent))
    classes = checkpointed(connected_components(links))
    more = verify(_open_pairs(shared, nodes, classes, percent))
    if not more.isEmpty():
        classes = connected_components(links.union(more))

    label = classes.select(F.col("node").alias("_node"), F.col("component").alias("_class"))
    rows = signed.select(id_column, "_text_key", F.col("_size").alias("n_shingles"), "_node").join(label, "_node", "left")
    return rows.withColumn("_class", F.coalesce("_class", "_node")).drop("_node")


def similarity_classes(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Each row's id, ``n_shingles`` and ``component_id``: the smallest id among the texts it is linked to.

    Two texts are linked when the Jaccard similarity of their sets of ``shingle_words``-word shingles is at
    least ``percent`` hundredths; classes are the connected components of all links.  A-Z are lower-cased.

    A text shorter than a shingle is one shingle.  Null, empty and blank texts have no shingles and are
    linked with nothing: their ``component_id`` is their own id.  Repeated rows are all returned, with the
    same class.  A null id is never the smallest; a class of null ids only has a null ``component_id``.
    Other columns are not read.
    """
    rows = _classes(documents, id_column, text, shingle_words, percent)
    smallest = rows.where("_class is not null").groupBy("_class").agg(F.min(id_column).alias("component_id"))
    rows = rows.join(smallest, "_class", "left")
    own = F.when(F.col("_class").isNull(), F.col(id_column)).otherwise(F.col("component_id"))
    return rows.select(id_column, "n_shingles", own.alias("component_id"))


def one_per_class(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """The rows of ``documents``, all columns, without all but one document of each class of similar texts.

    The one with the smallest id stays, a null id being the last choice; of repeated rows one stays.  Null,
    empty and blank texts are in no class and all stay.
    """
    rows = _classes(documents, id_column, text, shingle_words, percent).where("_class is not null")
    rows = checkpointed(rows.select("_class", F.struct(F.col(id_column).isNull().alias("last"), id_column, "_text_key").alias("_row")))
    classes = rows.groupBy("_class").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows")).where("_rows > 1")
    members = rows.join(classes, "_class").select(F.xxhash64(f"_row.{id_column}", "_row._text_key").alias("_key"), (F.col("_row") == F.col("_first")).alias("_stays"))
    members = checkpointed(members.groupBy("_key").agg(F.max("_stays").alias("_stays"), F.count("*").alias("_copies")).where("not _stays or _copies > 1"))
    keyed = documents.select(F.struct("*").alias("row"), F.xxhash64(F.col(id_column), F.xxhash64(text)).alias("_key"))
    kept = keyed.join(broadcast_if_small(members), "_key", "left").where("_stays is null or _stays")
    single = kept.where("_copies is null")
    repeated = kept.where("_copies is not null").dropDuplicates(["_key"])
    return single.union(repeated).select("row.*")
