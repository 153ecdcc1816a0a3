"""Toxicity and language models: accuracy on texts they have not seen, and odd input."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nightsky.llm.language import SLOTS, UNKNOWN, LanguageFilter, fit_languages, identify, language
from nightsky.llm.toxicity import fit_toxicity, toxicity
from tests.llm.samples import SCHEMA, documents, odd_documents, prose

LABELS = "doc_id long, toxic int"
# Made-up insults, so that the test needs no real ones.
INSULTS = ("grobnik", "flurbag", "snivvet")
ENDINGS = {"aa": ("ova", "ind", "ell"), "bb": ("ski", "thu", "oor"), "cc": ("ñez", "ção", "ijn")}

#: A filter with random bits, so that every n-gram counts for some language.
MODEL = LanguageFilter(["aa", "bb", "cc"], np.random.default_rng(2).integers(0, 8, (1, SLOTS), dtype=np.uint64), np.full(3, 0.25))


def sentences(seed, toxic):
    pick = random.Random(seed)
    found = [prose(f"{seed} {i}", 8) + "." for i in range(pick.randint(1, 12))]
    if toxic:
        found.insert(pick.randint(0, len(found)), f"You {pick.choice(INSULTS)} and {pick.choice(INSULTS)}.")
    return " ".join(found)


@pytest.fixture(scope="module")
def toxic_texts(spark):
    return documents(spark, [sentences(i, i % 5 == 0) for i in range(800)])


def test_toxic_texts_and_their_sentences(spark, toxic_texts):
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)] + [(1, None), (None, 1)], LABELS)
    found = toxic_texts.where("doc_id >= 500").select("doc_id", "text", toxicity("text", fit_toxicity(toxic_texts, labels)).alias("t")).collect()
    assert all((r["t"]["score"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in found)
    for row in found:
        spans = [row["text"][s["start"] : s["end"]] for s in row["t"]["sentences"]]
        assert len(spans) == (row["doc_id"] % 5 == 0) and all(s.startswith("You ") for s in spans)


def test_long_clean_text_is_not_toxic(spark, toxic_texts):
    model = fit_toxicity(toxic_texts, spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)], LABELS))
    clean = " ".join(f"{prose(i, 4)}." for i in range(50_000))
    found = documents(spark, [clean, f"{clean} You {INSULTS[0]} and {INSULTS[1]}."]).select("doc_id", toxicity("text", model)["score"]).collect()
    assert dict(found)[0] < 0.01 and dict(found)[1] >= 0.5


def test_a_mostly_clean_word_still_ranks_texts(spark):
    # "dubious" stands in 80 of 800 texts, a third of them toxic; one text in 30 is toxic besides.
    texts = [f"{prose(i, 12)} {'dubious' if i % 10 == 0 else ''}." for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 30 == 0 or i % 30 == 7)) for i in range(800)], LABELS)
    new = documents(spark, [prose("new", 12), f"{prose('new', 12)} dubious"])
    plain, hinted = (r[0] for r in new.orderBy("doc_id").select(toxicity("text", fit_toxicity(documents(spark, texts), labels))["score"]).collect())
    assert plain < 0.1 < hinted < 0.5


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1)], 1)])
def test_labels_of_one_kind(spark, toxic_texts, labels, score):
    model = fit_toxicity(toxic_texts, spark.createDataFrame(labels, LABELS))
    found = toxic_texts.agg(F.min(toxicity("text", model)["score"]), F.max(toxicity("text", model)["score"])).first()
    assert found == pytest.approx((score, score), abs=1e-4)


def speech(lang, seed):
    pick = random.Random(f"{lang} {seed}")
    return " ".join(prose(f"{lang} {seed} {i}", 1)[:2] + pick.choice(ENDINGS[lang]) for i in range(pick.randint(5, 60)))


def test_languages_of_new_texts(spark):
    rows = spark.createDataFrame([(i, speech(lang, i), lang, "web", 0) for lang in ENDINGS for i in range(200)], SCHEMA)
    model = fit_languages(rows.where("doc_id < 150"))
    found = rows.where("doc_id >= 150").select("lang", language("text", model).alias("l")).collect()
    assert sum(r["lang"] == r["l"]["lang"] for r in found) >= 0.98 * len(found)
    assert all(0 <= r["l"]["score"] <= 1 for r in found)


def test_a_prediction_follows_from_the_text_alone():
    alone = [identify(pa.array([t]), MODEL) for t in ("baova", "kethu")]
    for order in (["baova", "kethu"], ["kethu", "baova"], ["baova", "", None, "kethu"]):
        names, scores = identify(pa.array(order), MODEL)
        for name, score, text in zip(names, scores, order):
            if text:
                own = alone[text == "kethu"]
                assert (name, score) == (own[0][0], own[1][0])


def test_many_languages_some_with_one_short_text(spark):
    # Each made-up language has syllables of its own; "l0" to "l9" have one training text.
    letters = random.Random("letters")
    syllables = {f"l{i}": ["".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(8)] for i in range(150)}

    def text(lang, seed):
        pick = random.Random(f"{lang} {seed}")
        return " ".join(pick.choice(syllables[lang]) + pick.choice(syllables[lang]) for _ in range(40))

    rows = [(i, text(lang, i), lang, "web", 0) for lang in syllables for i in range(1 if len(lang) == 2 else 12)]
    model = fit_languages(spark.createDataFrame(rows, SCHEMA))
    new = spark.createDataFrame([(i, text(lang, i), lang, "web", 0) for lang in syllables for i in range(20, 23)], SCHEMA)
    assert new.where(language("text", model)["lang"] != F.col("lang")).count() == 0


def test_one_mislabelled_text_does_not_spoil_a_language(spark):
    rows = [(i, speech(lang, i), lang, "web", 0) for lang in ENDINGS for i in range(200)]
    model = fit_languages(spark.createDataFrame([*rows[:150], *rows[200:350], (0, speech("aa", 500), "zz", "web", 0)], SCHEMA))
    new = spark.createDataFrame([*rows[150:200], *rows[350:400]], SCHEMA)
    assert new.where(language("text", model)["lang"] == F.col("lang")).count() >= 98


def test_odd_rows(spark, toxic_texts):
    rows = odd_documents(spark)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)], LABELS)
    for model in (fit_toxicity(toxic_texts, labels), fit_toxicity(rows, labels), fit_toxicity(rows.limit(0), labels)):
        found = rows.select("text", toxicity("text", model).alias("t")).collect()
        assert all(0 <= r["t"]["score"] <= 1 for r in found) and all(r["t"]["score"] < 0.01 for r in found if not (r["text"] or "").strip())
    for model in (fit_languages(rows), fit_languages(rows.limit(0))):
        found = rows.select("text", language("text", model).alias("l")).collect()
        assert all(tuple(r["l"]) == (UNKNOWN, 0) for r in found if r["text"] is None or not any(c.isalpha() for c in r["text"]))
        assert all((r["l"]["lang"] == "en") == bool(model.languages) for r in found if r["text"] == prose(1, 40))
    assert rows.limit(0).select(toxicity("text", fit_toxicity(rows, labels))).count() == 0
