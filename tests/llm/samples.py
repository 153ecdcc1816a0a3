"""Small tables of made-up texts that several tests of the text operators share."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "si", "to") for b in ("dal", "fen", "gor", "lin", "mus", "pit", "rov", "zem")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
#: The same table with columns named like those that the operators compute.
CLASHING = SCHEMA + ", _key string, repeats string, score string, spans string, epochs string, target string, size string, row string"


def prose(seed, words: int) -> str:
    pick = random.Random(f"prose {seed}")
    return " ".join(pick.choice(WORDS) for _ in range(words))


def edited(text: str, changes: int, seed) -> str:
    """``text`` with some words replaced."""
    pick, words = random.Random(f"edit {seed}"), text.split(" ")
    for i in pick.sample(range(len(words)), changes):
        words[i] = pick.choice(WORDS) + "x"
    return " ".join(words)


def documents(spark, texts, source="web"):
    """One document per text; the id is its place."""
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def odd_documents(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows, and clashing column names."""
    long = prose("long", 30_000)
    rows = [
        (1, prose(1, 40), "en", "web", 1), (1, prose(1, 40), "en", "web", 1), (2, prose(1, 40), "en", None, 1), (3, None, None, None, None),
        (None, None, None, None, None), (None, prose(4, 20), "en", "web", 2), (5, "", "en", "web", 0), (6, " \n\t ", "en", "news", 4),
        (7, long, "en", "news", len(long)), (8, "…", None, "news", 1), (9, "one", "en", "", 3),
    ]
    return spark.createDataFrame([(*r, *(f"kept {i}",) * 8) for i, r in enumerate(rows)], CLASHING)
