"""Benchmark leaks: alignment against a plain Smith-Waterman, and copies that are found however edited."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from nightsky.llm import decontamination
from tests.llm.samples import documents, edited, odd_documents, prose

ITEMS = "item_id long, text string"


def smith_waterman(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1))
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (1 if a[i - 1] == b[j - 1] else -0.5), table[i - 1, j] - 0.5, table[i, j - 1] - 0.5)
    return table.max()


def test_alignment_score():
    pick = np.random.default_rng(3)
    item, windows = pick.integers(1, 5, 12).astype(np.uint64), pick.integers(1, 5, (40, 25)).astype(np.uint64)
    assert np.allclose(decontamination.align(item, windows), [smith_waterman(item, w) for w in windows])


def test_copies_are_found_and_clean_texts_are_not(spark):
    items = spark.createDataFrame([(i, prose(f"item {i}", 30)) for i in range(5)] + [(9, None), (10, ""), (11, "too short")], ITEMS)
    texts = [prose(f"text {i}", 300) for i in range(20)]
    leaks = {1: 0, 4: 1, 7: 2, 9: 3}
    for doc, item in leaks.items():
        copy = edited(prose(f"item {item}", 30), doc // 2, doc)
        texts[doc] = f"{texts[doc][:700]} {copy.upper() if doc == 1 else copy} {texts[doc][700:]}"
    rows = documents(spark, [*texts, prose("item 4", 30)])
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find_leaks(rows, items).collect()}
    assert set(found) == {*leaks.items(), (20, 4)} and found[20, 4] == 1
    assert {r["doc_id"] for r in decontamination.without_leaks(rows, items).collect()} == set(range(20)) - set(leaks)


@pytest.mark.parametrize("exact", [0, 3])
@pytest.mark.parametrize(("size", "changes"), [(20, 3), (38, 7)])
def test_each_edited_copy_is_found_beside_any_number_of_exact_ones(spark, size, changes, exact):
    items = [(i, prose(f"item {i}", size)) for i in range(40)]
    copies = [(i, edited(text, changes, i)) for i, text in items] + items * exact
    rows = documents(spark, [f"{prose(f'head {n}', 50)} {copy} {prose(f'tail {n}', 50)}" for n, (_, copy) in enumerate(copies)])
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(rows, spark.createDataFrame(items, ITEMS)).collect()}
    assert found == {(n, item) for n, (item, _) in enumerate(copies)}


def test_verbatim_part_of_a_short_item(spark):
    item = prose("item", 20)
    rows = documents(spark, [f"{prose('head', 50)} {' '.join(item.split()[:11])} {prose('tail', 50)}"])
    assert decontamination.find_leaks(rows, spark.createDataFrame([(1, item)], ITEMS)).count() == 1


def test_long_passage_of_a_longer_item(spark):
    item = prose("item", 250)
    rows = documents(spark, [f"{prose('head', 50)} {' '.join(item.split()[start : start + 100])} {prose('tail', 50)}" for start in (0, 70, 150)])
    found = decontamination.find_leaks(rows, spark.createDataFrame([(1, item)], ITEMS)).collect()
    assert sorted(r["doc_id"] for r in found) == [0, 1, 2] and all(0.4 <= r["score"] < 0.5 for r in found)


def test_short_items_are_found_as_whole_texts():
    items = decontamination.hash_items([7, 8, 9], ["Too short", "yes", prose("item", 30)])
    texts = pa.array(["too  SHORT", "it is too short", "yes", None, "", f"well {prose('item', 30)}"])
    assert [*decontamination.search(texts, items)] == [(0, 0, 1.0), (2, 1, 1.0), (5, 2, 1.0)]


def test_odd_rows(spark):
    rows, items = odd_documents(spark), spark.createDataFrame([(1, prose(1, 40)), (None, prose(1, 40)), (2, None)], ITEMS)
    found = sorted((r["doc_id"], r["item_id"] or 0) for r in decontamination.find_leaks(rows, items).collect())
    assert found == [(1, 0), (1, 0), (1, 1), (1, 1), (2, 0), (2, 1)]
    kept = decontamination.without_leaks(rows, items)
    assert kept.columns == rows.columns and kept.count() == rows.count() - 3
    assert decontamination.find_leaks(rows, items.limit(0)).count() == decontamination.find_leaks(rows.limit(0), items).count() == 0
    assert decontamination.without_leaks(rows, items.limit(0)).count() == rows.count()
