"""Language identification with one Bloom filter for all languages, stored in slices.

Slot ``i`` of the filter holds a bitmask: bit ``l`` is set when some n-gram of language ``l`` hashes there.  It
has as many 64-bit words as the languages need.
Combining the slots of an n-gram with AND gives every language that contains it in one look-up.  A text's
count per language is the number of its n-grams with that language's bit.  As a full filter says yes too
often, each count is corrected for the language's share of false positives before the largest one wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from nightsky.llm import wordhash

#: Texts per language that the filter is built from; with more, a hash of the text picks about this many.
TRAINING_TEXTS = 1_500
#: With fewer training texts than this, a language keeps its rare n-grams too; with more, they are mostly noise.
FEW_TEXTS = 100
#: Added to each language's number of n-grams, so that those of a short text do not seem frequent.
EXTRA_NGRAMS = 10_000
NGRAM_BYTES = 5
SLOTS = 1 << 21
UNKNOWN = "und"
_SALTS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_LETTER = np.arange(256, dtype=np.uint64)
_LETTER[wordhash.NOT_LETTER] = 32
_LETTER[65:91] = _LETTER[97:123]


@dataclass(frozen=True)
class LanguageFilter:
    """Language names by bit, the bit-sliced filter (64 languages a row), and each language's share of false positives."""

    languages: list[str]
    slots: np.ndarray
    false_share: np.ndarray


def ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The n-gram that starts at each byte of some texts, as a number; each text is followed by blanks.

    ASCII case is ignored and other signs are blanks.
    """
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = np.arange(len(data)) + text * (NGRAM_BYTES - 1)
    letters = np.full(len(data) + (len(offsets) - 1) * (NGRAM_BYTES - 1), 32, dtype=np.uint64)
    letters[place] = _LETTER[data]
    grams = np.zeros(len(data), dtype=np.uint64)
    for i in range(NGRAM_BYTES):
        grams = (grams << np.uint64(8)) | letters[place + i]
    return grams


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    shift = np.uint64(64 - (SLOTS.bit_length() - 1))
    return [(wordhash.mix(grams * salt) >> shift).astype(np.int64) for salt in _SALTS]


def _has(masks: np.ndarray, language: int) -> np.ndarray:
    """1 for each mask with the bit of a language, else 0."""
    return (masks[language // 64] >> np.uint64(language % 64)) & np.uint64(1)


def fit_languages(documents: DataFrame, text: str = "text", lang: str = "lang", min_share: float = 0.2) -> LanguageFilter:
    """Build the filter from texts with a known language; null texts and languages are left out.

    An n-gram belongs to a language when it is at least ``min_share`` times as frequent there as in the
    language where it is most frequent, so passages in another language do not spoil the filter.
    """
    known = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter([], np.zeros((0, SLOTS), np.uint64), np.zeros(0))
    number = {name: i for i, name in enumerate(languages)}
    # Only large languages are thinned out, so the map stays short.
    large = [F.lit(x) for name in languages if sizes[name] > TRAINING_TEXTS for x in (name, TRAINING_TEXTS / sizes[name])]
    share = F.coalesce(F.create_map(*large)[F.col("lang")], F.lit(1.0)) if large else F.lit(1.0)
    picked = known.where(F.pmod(F.xxhash64(F.lit("language"), "text"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").to_pylist()
            for row, _, data, offsets in wordhash.text_slices(batch.column("text")):
                grams = ngrams(data, offsets)
                owner = np.array([number[names[row + i]] for i in range(len(offsets) - 1)], dtype=np.int64)
                owner = np.repeat(owner, np.diff(offsets))
                for bit in np.unique(owner):
                    own, times = np.unique(grams[owner == bit], return_counts=True)
                    columns = [pa.array(np.full(len(own), bit)), pa.array(own.view(np.int64)), pa.array(times)]
                    yield pa.RecordBatch.from_arrays(columns, names=["bit", "gram", "times"])

    counts = picked.mapInArrow(count, "bit long, gram long, times long").groupBy("gram", "bit").agg(F.sum("times").alias("times"))
    few = [number[name] for name in languages if sizes[name] < FEW_TEXTS]
    table = counts.where((F.col("times") > 2) | F.col("bit").isin(few)).toArrow()
    gram, bit, times = (table[c].to_numpy() for c in ("gram", "bit", "times"))
    rate = times / (np.bincount(bit, times, len(languages)) + EXTRA_NGRAMS)[bit]
    _, group = np.unique(gram, return_inverse=True)
    top = np.zeros(group.max(initial=-1) + 1)
    np.maximum.at(top, group, rate)
    member = rate >= min_share * top[group]
    slots = np.zeros((-(-len(languages) // 64), SLOTS), dtype=np.uint64)
    mask = np.uint64(1) << (bit[member] % 64).astype(np.uint64)
    for places in _slots(gram[member].view(np.uint64)):
        np.bitwise_or.at(slots, (bit[member] // 64, places), mask)
    full = np.array([_has(slots, i).mean() for i in range(len(languages))])
    return LanguageFilter(languages, slots, full ** len(_SALTS))


def identify(texts: pa.Array, model: LanguageFilter) -> tuple[list[str], np.ndarray]:
    """The language of each text and its corrected share of the text's n-grams."""
    names: list[str] = []
    scores = []
    for row, end, data, offsets in wordhash.text_slices(texts):
        n = end - row
        best, score = np.full(n, -1), np.zeros(n)
        lettered = np.add.reduceat(np.append(~wordhash.NOT_LETTER[data], 0), offsets[:-1]) > 0
        lettered &= np.diff(offsets) > 0
        ascii_letters = np.add.reduceat(np.append(~wordhash.NOT_LETTER[data] & (data < 128), 0), offsets[:-1]) > 0
        for i in np.flatnonzero(lettered & ~ascii_letters):
            lettered[i] = any(c.isalpha() for c in data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8"))
        if model.languages and n:
            first, second = _slots(ngrams(data, offsets))
            masks = np.pad(model.slots[:, first] & model.slots[:, second], ((0, 0), (0, 1)))
            length = np.maximum(np.diff(offsets), 1)
            counts = np.stack([np.add.reduceat(_has(masks, i), offsets[:-1]) for i in range(len(model.languages))]).astype(float)
            counts = (counts - length * model.false_share[:, None]) / (1 - model.false_share[:, None])
            best, score = counts.argmax(axis=0), np.clip(counts.max(axis=0) / length, 0, 1)
        names += [model.languages[b] if ok and b >= 0 else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
        scores.append(np.where(lettered, score, 0.0))
    return names, np.concatenate(scores) if scores else np.zeros(0)


def language(text: str | Column, model: LanguageFilter) -> Column:
    """``lang`` and ``score`` (0 to 1) of a whole text; null texts and texts without a letter are ``und``, 0.

    Ties go to the language that comes first by name.  A filter built from no text calls everything ``und``.
    """

    @arrow_udf("lang string, score double")
    def find(texts: pa.Array) -> pa.Array:
        names, scores = identify(texts, model)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return find(text)
