"""The whole corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.samples import documents, edited, odd_documents, prose
from tests.llm.test_models import LABELS, sentences

LEAK = prose("item", 30)
ITEMS = "item_id long, text string"


def write(folder, **tables):
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tmp_path):
    copied = prose("copied", 100)
    texts = [sentences(i, i % 5 == 0) for i in range(600)] + [copied, edited(copied, 1, 1), f"{prose(1, 50)} {LEAK}", f"{prose(2, 50)} a@example.org"]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], LABELS)
    folder = write(tmp_path, documents=documents(spark, texts), labels=labels, benchmark=spark.createDataFrame([(1, LEAK)], ITEMS))
    mixed = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    # One source may be read twice at most, so every document that stays is taken once or twice.
    assert set(mixed) == {*(i for i in range(600) if i % 5), 600, 603}
    assert "@" not in mixed[603]["text"] and mixed[603]["n_chars"] == len(mixed[603]["text"])
    assert {r["repeats"] for r in mixed.values()} == {1, 2}


def test_odd_and_empty_documents(spark, tmp_path):
    items, labels = spark.createDataFrame([(1, LEAK)], ITEMS), spark.createDataFrame([(1, 0)], LABELS)
    odd = odd_documents(spark)
    folder = write(tmp_path / "odd", documents=odd, labels=labels, benchmark=items)
    assert 0 < corpus_pipeline.run(spark, folder).count() <= odd.count()
    folder = write(tmp_path / "none", documents=odd.limit(0), labels=labels.limit(0), benchmark=items.limit(0))
    assert corpus_pipeline.run(spark, folder).count() == 0
