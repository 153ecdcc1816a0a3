"""Toxicity scores for texts and their sentences, learned from labels of whole texts only.

A text is a bag of sentences, and it is toxic when at least one of them is (multiple-instance learning).
Each sentence has a probability from a logistic model of its words and their beginnings (so that endings
not seen in training still count); noisy-or combines them into the
probability of the text: ``1 - product(1 - p)``.  Training fits the sentence model through that formula, so
no sentence ever needs a label, and the trained model points at the sentences that made a text toxic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from nightsky.llm import wordhash
from nightsky.plans.workspace import checkpointed

#: Labelled texts that the model is fitted on; with more labels, a hash of the id picks about this many.
TRAINING_TEXTS = 8_000
#: At most so many words and beginnings are used, the most telling ones.
MAX_WORDS = 50_000
MIN_TEXTS_PER_WORD = 3
MIN_CLASS_GAP = 5.0
#: Score of an average text in which no sentence has a known word.
PLAIN_SCORE = 0.002
_STEPS, _RATE, _DECAY = 200, 0.1, 1e-6
_BEGINNINGS = (4, 5)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] = _LOWER[97:123]
_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[[10, 33, 46, 63]] = True


@dataclass(frozen=True)
class ToxicityModel:
    """What hashed words and beginnings (sorted) say about a text.

    ``weights`` add to ``bias``, the log-odds of a sentence without any of them.  Words that are found in more
    clean texts than toxic ones have no weight; their ``hints`` are the share of toxic texts among those.
    """

    words: np.ndarray
    weights: np.ndarray
    hints: np.ndarray
    bias: float


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[wordhash.Words, np.ndarray, np.ndarray]:
    """The words of some texts, the text of each word, and a sentence number that rises along all texts."""
    words = wordhash.hash_words(data, offsets, wordhash.NOT_LETTER)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    return words, text, np.cumsum(_ENDS_SENTENCE[data])[words.starts] + text if len(data) else text


def _features(data: np.ndarray, words: wordhash.Words) -> np.ndarray:
    """Per word its hash, then the hash of each beginning in bytes; a shorter word repeats its own hash."""
    found = [words.hashes]
    for size in _BEGINNINGS:
        code = np.full(len(words.starts), size, dtype=np.uint64)
        for i in range(size):
            code = (code << np.uint64(8)) | _LOWER[data[np.minimum(words.starts + i, len(data) - 1)]]
        found.append(np.where(words.stops - words.starts > size, wordhash.mix(code), words.hashes))
    return np.concatenate(found)


def _known(data: np.ndarray, words: wordhash.Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words have a feature in the sorted ``vocabulary``, and its place there."""
    screen = np.zeros(1 << 20, dtype=bool)
    screen[vocabulary >> np.uint64(44)] = True
    features = _features(data, words)
    maybe = np.flatnonzero(screen[features >> np.uint64(44)])
    spots = np.searchsorted(vocabulary, features[maybe])
    same = np.append(vocabulary, 0)[spots] == features[maybe]
    return maybe[same] % max(len(words.starts), 1), spots[same]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per feature, the texts of a slice that have it and how many of those are toxic."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for row, _, data, offsets in wordhash.text_slices(batch.column("text")):
            words, text, _ = _sentences(data, offsets)
            features, owner = _features(data, words), np.tile(text + row, 1 + len(_BEGINNINGS))
            order = np.lexsort((owner, features))
            features, owner = features[order], owner[order]
            once = np.append(True, (features[1:] != features[:-1]) | (owner[1:] != owner[:-1]))[: len(features)]
            found, place = np.unique(features[once], return_inverse=True)
            counts = np.bincount(place, minlength=len(found)), np.bincount(place, toxic[owner[once]], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *map(pa.array, counts)], names=["word", "n", "n_toxic"])


def _text_hits(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text: ``toxic``, its number of ``sentences``, and ``hits``: sentence times vocabulary size plus word."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in wordhash.text_slices(batch.column("text")):
                words, text, sentence = _sentences(data, offsets)
                firsts = np.flatnonzero(np.diff(sentence, prepend=-1))
                hit, spots = _known(data, words, vocabulary)
                pairs = np.unique((np.searchsorted(firsts, hit, side="right") - 1) * len(vocabulary) + spots)
                cuts = np.searchsorted(text[firsts][pairs // len(vocabulary)], np.arange(end - row + 1))
                hits = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(pairs, pa.int64()))
                sentences = pa.array(np.bincount(text[firsts], minlength=end - row), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(row, end - row), sentences, hits], names=["toxic", "sentences", "hits"])

    return find


def fit_noisy_or(texts: pd.DataFrame, words: int) -> pd.DataFrame:
    """Fit a weight for each of ``words`` vocabulary words to the rows of :func:`_text_hits`; the last one is the bias."""
    toxic, sentence_count = texts["toxic"].to_numpy(dtype=float), texts["sentences"].to_numpy(dtype=float)
    text = np.repeat(np.arange(len(texts)), texts["hits"].map(len))
    hits = np.concatenate([*texts["hits"], np.zeros(0, np.int64)]).astype(np.int64)
    keys, row = np.unique(text << 40 | hits // words, return_inverse=True)
    column, owner = hits % words, keys >> 40
    plain = sentence_count - np.bincount(owner, minlength=len(texts))

    bias = np.log(PLAIN_SCORE / max(sentence_count.mean(), 1))
    balance = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    values, mean, square = np.outer((-bias, 0, 0), np.ones(words))  # at first, any chosen word may make a text toxic
    for step in range(1, _STEPS + 1):
        score = bias + np.bincount(row, values[column], len(keys))
        none = -np.bincount(owner, np.logaddexp(0, score), len(texts)) - plain * np.logaddexp(0, bias)
        slope = balance * np.where(toxic == 1, -np.exp(none) / np.maximum(-np.expm1(none), 1e-9), 1.0)
        pull = slope[owner] / (1 + np.exp(-score))
        gradient = np.bincount(column, pull[row], words) + _DECAY * values
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values = values - _RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return pd.DataFrame({"place": range(words + 1), "weight": np.append(values, bias)})


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Train on the labelled ``documents``; ``labels`` has ``id_column`` and ``toxic`` (0 or 1).

    Rows without an id, text or label are left out, and a text counts as toxic when any of its labels says
    so.  Without labels of both kinds, every text gets a score next to the only label seen (0 if none).

    Spark counts the words of all training texts and picks the telling ones.  Only where those occur goes to
    the one task that fits their weights, so its memory does not follow the length of the texts.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy(F.col(id_column).alias("_id")).agg(F.max("toxic").alias("toxic"))
    share = min(1.0, TRAINING_TEXTS / max(known.count(), 1))
    picked = lambda column: F.pmod(F.xxhash64(F.lit("toxicity"), column), F.lit(1 << 20)) < share * (1 << 20)
    texts = documents.select(F.col(id_column).alias("_id"), F.col(text).alias("text")).where(picked(F.col("_id")) & F.col("text").isNotNull())
    texts = texts.join(known.where(picked(F.col("_id"))), "_id").groupBy("text").agg(F.max("toxic").cast("double").alias("toxic"))
    texts = checkpointed(texts)
    total, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    if not 0 < toxic < total:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0), 20.0 if total and toxic == total else -20.0)

    average = toxic / total
    counts = texts.mapInArrow(_count_features, "word long, n long, n_toxic long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    gap = (F.col("n_toxic") - F.col("n") * average) / F.sqrt(F.col("n") * average * (1 - average))
    telling = counts.where((F.col("n") >= MIN_TEXTS_PER_WORD) & (gap >= MIN_CLASS_GAP)).orderBy(gap.desc(), "word").limit(MAX_WORDS).toPandas()
    words = telling["word"].to_numpy(dtype=np.int64).view(np.uint64)
    telling = telling.iloc[np.argsort(words)]
    words, chance = np.sort(words), (telling["n_toxic"] / telling["n"]).to_numpy(dtype=float)
    mostly = chance >= 0.5
    weights, bias = np.zeros(len(words)), -20.0
    if mostly.any():
        hits = texts.mapInArrow(_text_hits(words[mostly]), "toxic double, sentences long, hits array<bigint>")
        fitted = hits.groupBy().applyInPandas(lambda x: fit_noisy_or(x, int(mostly.sum())), "place long, weight double").toPandas()
        fitted = fitted.sort_values("place")["weight"].to_numpy()
        weights[mostly], bias = fitted[:-1], float(fitted[-1])
    return ToxicityModel(words, weights, np.where(mostly, 0.0, chance), bias)


def score_texts(texts: pa.Array, model: ToxicityModel, offending: float = 0.5) -> pa.Array:
    """Per text: ``score`` and the ``sentences`` with a probability of at least ``offending``, in order.

    All sentences without a known word count as one, and others with what their words add to that, so a text
    does not become toxic by its length.  A text scores at least its strongest hint, which is below one half.
    """
    schema = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    scores, found = [], []
    for _, _, data, offsets in wordhash.text_slices(texts):
        words, text, sentence = _sentences(data, offsets)
        n = len(offsets) - 1
        hit, spots = _known(data, words, model.words)
        hint, size = np.zeros(n), max(len(model.words), 1)
        np.maximum.at(hint, text[hit], model.hints[spots])
        firsts = np.flatnonzero(np.diff(sentence, prepend=-1))
        number = np.searchsorted(firsts, hit, side="right") - 1
        single = np.unique(number * size + spots)
        with_words, row = np.unique(single // size, return_inverse=True)
        odds = model.bias + np.bincount(row, model.weights[single % size], len(with_words))
        owner = text[firsts][with_words]
        plain = np.logaddexp(0, model.bias)
        none = -np.bincount(owner, np.maximum(np.logaddexp(0, odds) - plain, 0), n) - plain * (np.diff(words.first) > 0)
        scores.append(np.maximum(-np.expm1(none), hint))
        spans: list[list] = [[] for _ in range(n)]
        chance = 1 / (1 + np.exp(-odds))
        for at in np.flatnonzero(chance >= offending):
            first = firsts[with_words[at]]
            last = firsts[with_words[at] + 1] - 1 if with_words[at] + 1 < len(firsts) else len(text) - 1
            head = offsets[owner[at]]
            start, end = (int(((data[head:x] & 0xC0) != 0x80).sum()) for x in (words.starts[first], words.stops[last]))
            spans[owner[at]].append({"start": start, "end": end, "score": float(chance[at])})
        found.extend(spans)
    score = pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())
    return pa.StructArray.from_arrays([score, pa.array(found, pa.list_(schema))], names=["score", "sentences"])


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """``score`` of a whole text (0 to 1) and its offending ``sentences``: code-point spans with their score.

    Null texts, empty ones and texts without letters have no sentence and score 0.
    """

    @arrow_udf("score double, sentences array<struct<start: bigint, end: bigint, score: double>>")
    def score(texts: pa.Array) -> pa.Array:
        return score_texts(texts, model)

    return score(text)
