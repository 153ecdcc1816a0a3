"""Finds passages of test items in training texts, edited and paraphrased copies included.

A text that shares any run of ``SEED_WORDS`` words with an item is compared around that spot.  Where too few
of the item's words occur there at all, as after a common phrase, no alignment can reach the least score and
none is tried.  The rest is aligned by Smith-Waterman over words, where a changed, missing or extra word costs
a little and the rest of the passage still scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightsky.llm import wordhash

SEED_WORDS = 4
#: Test items searched in one pass over the texts; more items take more passes.
ITEMS_PER_PASS = 20_000
#: Least alignment score in matching words: this share of the item, and this many words or the whole item.
MIN_SHARE, MIN_WORDS = 0.5, 8
#: A passage of this many matching words is a leak, however long its item is.
ENOUGH_WORDS = 50
_MISMATCH, _GAP = 0.5, 0.5
_PAIRS_AT_ONCE = 2_000
#: Marks per pair for the words that occur around a spot; words that share a mark only let more pairs through.
_MARKS = 1 << 10


@dataclass(frozen=True)
class Items:
    """Word hashes of test items and their runs of words: run ``i`` is at ``place[i]`` of item ``item[i]``."""

    ids: list
    words: list[np.ndarray]
    runs: np.ndarray
    item: np.ndarray
    place: np.ndarray


def hash_items(ids: list, texts: list[str | None]) -> Items:
    """Hash the items; one with fewer than ``SEED_WORDS`` words has no run and is only found as a whole text."""
    words, runs, item, place = [], [], [], []
    for i, text in enumerate(texts):
        data, offsets = wordhash.text_buffers(pa.array([text], pa.string()))
        words.append(wordhash.hash_words(data, offsets).hashes)
        own = wordhash.runs(words[-1], SEED_WORDS)
        runs.append(own)
        item.append(np.full(len(own), i))
        place.append(np.arange(len(own)))
    runs, item, place = (np.concatenate(x) for x in (runs, item, place))
    order = np.argsort(runs, kind="stable")
    return Items(ids, words, runs[order], item[order], place[order])


def align(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best Smith-Waterman score of an item against each row of word hashes; a matching word scores 1."""
    slope = _GAP * np.arange(windows.shape[1] + 1)
    row, best = np.zeros((len(windows), windows.shape[1] + 1)), np.zeros(len(windows))
    for word in item:
        now = np.maximum(row - _GAP, 0)
        now[:, 1:] = np.maximum(now[:, 1:], row[:, :-1] + np.where(windows == word, 1.0, -_MISMATCH))
        row = np.maximum.accumulate(now + slope, axis=1) - slope
        best = np.maximum(best, row.max(axis=1))
    return best


def _seed_spots(hashes: np.ndarray, first: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the texts have a seed: run position, text, and place of the first equal entry in ``seeds``."""
    every = wordhash.runs(hashes, SEED_WORDS)
    spots = np.searchsorted(seeds, every)
    at = np.flatnonzero(np.append(seeds, 0)[spots] == every) if len(seeds) else np.zeros(0, np.int64)
    text = np.searchsorted(first, at, side="right") - 1
    inside = at + SEED_WORDS <= first[text + 1]
    return at[inside], text[inside], spots[at[inside]]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of the ranges that begin at ``starts``, and the range that each belongs to."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), np.repeat(np.arange(len(sizes)), sizes)


def _least_score(size: np.ndarray | int) -> np.ndarray | float:
    """The alignment score, in words, from which an item of ``size`` words counts as found."""
    return np.maximum(np.minimum(MIN_SHARE * size, ENOUGH_WORDS), np.minimum(MIN_WORDS, size))


def _can_score(found: np.ndarray, words: wordhash.Words, items: Items, length: np.ndarray) -> np.ndarray:
    """Which rows of item, text and part have enough of the item's words around that part, in any order."""
    bits, first = np.uint64(_MARKS - 1), np.cumsum(length) - length
    marks, item_marks = (words.hashes & bits).astype(np.int64), (np.concatenate(items.words) & bits).astype(np.int64)
    enough = np.zeros(len(found), dtype=bool)
    for part in range(0, len(found), _PAIRS_AT_ONCE):
        item, text, begin = found[part : part + _PAIRS_AT_ONCE].T
        size, slack = length[item], 2 + length[item] // 4
        start = np.maximum(begin * size - slack, words.first[text])
        stop = np.minimum(begin * size + 2 * size + slack, words.first[text + 1])
        near, pair = _ranges(start, np.maximum(stop - start, 0))
        occurs = np.zeros((len(item), _MARKS), dtype=bool)
        occurs[pair, marks[near]] = True
        own, pair = _ranges(first[item], size)
        enough[part : part + len(item)] = np.bincount(pair, occurs[pair, item_marks[own]], len(item)) >= _least_score(size)
    return enough


def search(texts: pa.Array, items: Items) -> Iterator[tuple[int, int, float]]:
    """Row, item number and score of every item found in a text column, each pair once."""
    length = np.array([len(x) for x in items.words], dtype=np.int64)
    short: dict[bytes, list[int]] = {}
    for number in np.flatnonzero((length > 0) & (length < SEED_WORDS)):
        short.setdefault(items.words[number].tobytes(), []).append(int(number))
    for row, _, data, offsets in wordhash.text_slices(texts):
        words = wordhash.hash_words(data, offsets)
        for brief in np.flatnonzero(np.diff(words.first) < SEED_WORDS) if short else ():
            for number in short.get(words.hashes[words.first[brief] : words.first[brief + 1]].tobytes(), ()):
                yield row + int(brief), number, 1.0
        at, text, spot = _seed_spots(words.hashes, words.first, items.runs)
        entry, hit = _ranges(spot, np.searchsorted(items.runs, items.runs[spot], side="right") - spot)
        item = items.item[entry]
        begin = (at[hit] - items.place[entry]) // length[item]
        found = np.unique(np.column_stack((item, text[hit], begin)), axis=0)
        found = found[_can_score(found, words, items, length)]
        best: dict[tuple[int, int], float] = {}
        for number in np.unique(found[:, 0]):
            own, size = found[found[:, 0] == number], len(items.words[number])
            slack = 2 + size // 4
            for part in range(0, len(own), _PAIRS_AT_ONCE):
                some = own[part : part + _PAIRS_AT_ONCE]
                spread = some[:, 2:] * size - slack + np.arange(2 * size + 2 * slack)
                inside = (spread >= words.first[some[:, 1]][:, None]) & (spread < words.first[some[:, 1] + 1][:, None])
                windows = np.where(inside, words.hashes[np.clip(spread, 0, len(words.hashes) - 1)], np.uint64(0))
                for (_, text_number, _), score in zip(some, align(items.words[number], windows), strict=True):
                    if score >= _least_score(size):
                        key = (row + int(text_number), int(number))
                        best[key] = max(best.get(key, 0.0), float(score) / size)
        for (where, number), score in sorted(best.items()):
            yield where, number, score


def _passes(benchmark: DataFrame, item_id: str, item_text: str) -> Iterator[Items]:
    rows = benchmark.select(item_id, item_text).toLocalIterator()
    while block := [*islice(rows, ITEMS_PER_PASS)]:
        yield hash_items([r[0] for r in block], [r[1] for r in block])


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``id_column``, ``item_id`` and ``score`` (share of the item that aligns) for each item found in a text.

    Null and empty texts hold nothing.  Items of fewer than ``SEED_WORDS`` words are everyday phrases: they are
    found only in texts that say nothing else.
    Repeated rows are each reported, and an item that stands twice in one text is reported once, at its best.
    """
    schema = documents.select(id_column).schema.add("item_id", benchmark.schema[item_id].dataType).add("score", "double")
    found = documents.sparkSession.createDataFrame([], schema)
    for items in _passes(benchmark, item_id, item_text):

        def match(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [*search(batch.column(1), items)]
                ids = batch.column(0).take(pa.array([h[0] for h in hits], pa.int64()))
                columns = [ids, pa.array([items.ids[h[1]] for h in hits]), pa.array([h[2] for h in hits], pa.float64())]
                if hits:
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        found = found.union(documents.select(id_column, text).mapInArrow(match, schema))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``documents``, all columns, whose text holds no test item."""
    for items in _passes(benchmark, item_id, item_text):

        def keep(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[row for row, _, _ in search(batch.column(text), items)]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents
