"""Importance resampling against a plain count of all n-grams."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from nightsky.llm import bytewords, resampling
from tests.llm.samples import documents, odd_documents, prose


def features(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, longest, buckets, min_words, percent):
    bucket = lambda feature: crc32(feature.encode()) % buckets
    raw = Counter(bucket(f) for _, t in rows for f in features(t, longest)[1])
    aim = Counter(bucket(f) for t in target for f in features(t, longest)[1])
    raw_total, aim_total = raw.total() + buckets, aim.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * raw_total / ((raw[b] + 1) * aim_total)))
    found = []
    for i, text in rows:
        words, own = features(text, longest)
        weight = sum(gain(bucket(f)) for f in own)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        found.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    able = sorted((r for r in found if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = Counter((r[0], r[3], place) for place, r in enumerate(able[: percent * len(able) // 100], 1))
    return Counter(r[:4] for r in found), ranks


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_and_draw_equal_plain_counts(spark, longest, monkeypatch):
    monkeypatch.setattr(bytewords, "PIECE_BYTES", 50)
    rows = odd_documents(spark).union(odd_documents(spark).where("doc_id = 7"))
    target = documents(spark, [prose("aim", 50), "ÄB ab-c d", None, ""])
    settings = {"longest": longest, "buckets": 97, "min_words": 5, "percent": 40}
    got = resampling.importance_scores(rows, target, **settings).collect()
    texts = [(r["doc_id"], r["text"]) for r in rows.collect()]
    want, ranks = expected(texts, [r["text"] for r in target.collect()], **settings)
    assert Counter((r["doc_id"], r["n_features"], r["weight"], r["score"]) for r in got) == want
    assert Counter((r["doc_id"], r["score"], r["rank"]) for r in got if r["rank"]) == ranks


def test_draw_prefers_texts_like_the_target(spark):
    rows = documents(spark, [prose(i, 60) if i % 10 else "zebra quagga okapi " * 20 for i in range(200)])
    drawn = resampling.resampled(rows, documents(spark, ["okapi zebra quagga"] * 30))
    assert {r["doc_id"] for r in drawn.collect()} == set(range(0, 200, 10))
    assert drawn.columns == rows.columns
    assert resampling.resampled(rows.limit(0), rows).count() == 0
