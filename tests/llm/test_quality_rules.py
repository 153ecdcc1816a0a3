"""Quality measures against plain Python, and a cascade whose order never changes its outcome."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from nightsky.llm import quality_rules
from tests.llm.samples import documents, odd_documents, prose

TEXTS = [
    None, "", " \n ", "a b c d e f", "a b c d e a b c d e", "x " * 11, "x x x x x x", "l\nl\n\nl \nl\n \n", "#$% a | b <c> 😀 é",
    prose(1, 60), prose(2, 12) + "\n" + prose(2, 12) + " " + prose(3, 30), "SHOUT " * 3 + "AND SO ON FOR TEN WORDS OR MORE THAN THAT",
]


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures(spark):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for row in quality_rules.quality_report(documents(spark, TEXTS)).collect():
        expected = measures(TEXTS[row["doc_id"]])
        assert tuple(row[n] for n in names) == expected, TEXTS[row["doc_id"]]
        assert row["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (row["kept"] and row["base_failed"])


def test_any_order_keeps_the_same_texts(spark):
    rows = documents(spark, [t or "" for t in TEXTS])
    orders = [*permutations(quality_rules.RULES)][::29]
    kept = rows.select(*(quality_rules.passes(F.col("text"), [*order]).alias(f"k{i}") for i, order in enumerate(orders))).collect()
    assert all(len(set(row)) == 1 for row in kept) and len(set(kept)) > 1


def test_every_rule_is_ordered(spark):
    found = quality_rules.order_rules(documents(spark, ["short"] * 20))
    assert sorted(r.name for r in found) == sorted(r.name for r in quality_rules.RULES)


def test_odd_rows(spark):
    rows = odd_documents(spark)
    found = quality_rules.quality_report(rows).collect()
    assert len(found) == rows.count()
    assert {r["kept"] for r in found if r["doc_id"] in (3, 5, 6, 8, 9)} == {False}
    assert all(r["kept"] for r in found if r["doc_id"] in (1, 2, 7))
    assert quality_rules.quality_report(rows.limit(0)).count() == 0
