"""Source mixing: targets against a direct computation, and what is really taken."""

from __future__ import annotations

from collections import defaultdict

import pytest

from nightsky.llm import mixing
from nightsky.llm.mixing import mixed_documents, mixed_sizes
from tests.llm.samples import SCHEMA, odd_documents, prose


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Fill sources in proportion to their weights until the budget is gone, closing each at its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    found, left, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        fair = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if fair * weight[s] > most * sizes[s]}
        for s in over or open_:
            found[s] = most * sizes[s] if over else fair * weight[s]
        left -= sum(found[s] for s in over)
        open_ -= over or open_
    return found


@pytest.mark.parametrize("counts", [{"a": 300, "b": 50, "c": 40}, {"a": 10, "b": 400, "c": 30, "d": 60, None: 90}, {"a": 5}, {"a": 3, "b": 500}])
def test_each_source_meets_its_target(spark, counts):
    rows = [(i, prose(i, 1 + i * 7 % 50), "en", s, 0) for s, n in counts.items() for i in range(n)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mixed_sizes(table).collect()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for _, text, _, source, _ in rows:
        size[source] += len(text.split())
    assert len(set(size.values())) == len(size)  # so that a row's source_size names its source
    for row in found:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        taken[row["source_size"]] += row["taken"]
        target[row["source_size"]] = row["target"]
    for source, want in targets(size).items():
        assert target[size[source]] == pytest.approx(want)
        assert abs(taken[size[source]] - want) <= 50
    assert sorted(map(str, mixed_sizes(table.repartition(3)).collect())) == sorted(map(str, found))


def test_documents_repeat_as_their_words_are_taken(spark):
    rows = spark.createDataFrame([(i, prose(i, 20), "en", "ab"[i % 2], 0) for i in range(200)], SCHEMA)
    repeats = {r["doc_id"]: r["repeats"] for r in mixed_documents(rows).collect()}
    assert {r["doc_id"]: r["taken"] // 20 for r in mixed_sizes(rows).collect() if r["taken"]} == repeats


def test_no_document_fits_in_the_first_range(spark, monkeypatch):
    # Each source has one document and a target below half of it; half of the keys are in the first of two ranges.
    monkeypatch.setattr(mixing, "RANGE_BITS", 1)
    rows = spark.createDataFrame([(i, "word " * 10, "en", f"s{i}", 0) for i in range(30)], SCHEMA)
    found = mixed_sizes(rows, weights=(1,), share=0.4).collect()
    assert len(found) == 30 and {r["taken"] for r in found} == {0}


def test_odd_rows(spark):
    rows = odd_documents(spark)
    found = mixed_sizes(rows).collect()
    assert len(found) == rows.count()
    assert all(r["size"] == r["taken"] == 0 for r in found if r["doc_id"] in (3, 5, 6))
    assert mixed_documents(rows).columns == [*(c for c in rows.columns if c != "repeats"), "repeats"]
    assert mixed_documents(rows).count() > 0
    assert mixed_sizes(rows.limit(0)).count() == mixed_documents(rows.limit(0)).count() == 0
