"""Personal data: spans against Python's own regular expressions, revealing words, and masking."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from nightsky.llm import personal_data
from tests.llm.samples import documents, odd_documents, prose

# Made up for the test: none of these addresses, numbers or cards belongs to anyone.
TEXTS = [
    None, "", "no data here", "mail ann.b+c@mail.example.org, bob@host and x@a.b@c.d.", "@a.b a@b.c-d..e a@@b.c 😀 é@x.yz %@-.-",
    "10.0.0.255 1.2.3.256 1.2.3.4.5.6.7.8 001.002.003.0004 1.2.3 99999999999999999999.1.1.1", "card 4111 1111 1111 1111, 4111-1111-1111-1112 5500005555555559 4111  1111 1111 1111",
    "+44 (0)20 7946 0958 or +1.555.0100.200 +123 +12345678 9 +1234567890123456 ++49 30 901820", "4111 1111 1111 1111 4111 1111 1111 1111", "+" * 500 + "1" * 500 + "." * 300, "a" * 5000 + "@", "1 " * 3000,
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def real(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_spans_of_the_four_kinds(spark):
    for row in personal_data.personal_data_report(documents(spark, TEXTS)).collect():
        text = TEXTS[row["doc_id"]] or ""
        found = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if real(k, m[0])]
        assert row["spans"] == ",".join(f"{k}:{a}:{b}" for k, a, b in found), text[:80]
        assert [row[f"n_{k}"] for k in PATTERNS] == [sum(f[0] == k for f in found) for k in PATTERNS]


def test_masking_and_words_that_give_a_value_away(spark):
    # "Quillfeather" stands next to one address only; "contact" stands everywhere.
    texts = [f"{prose(i, 30)} contact Quillfeather at q.f@example.org today {prose(-i, 5 + i)}" for i in range(8)]
    texts += [f"contact {prose(i, 12)} at box{i}@example.net today" for i in range(40)] + [f"contact at {prose(i, 30)} today" for i in range(80)]
    texts += ["It was Quillfeather.", None]
    masked = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(documents(spark, texts)).collect()}
    assert not any(word in (t or "") for t in masked.values() for word in ("Quillfeather", "@"))
    assert all("contact" in masked[i] and "today" in masked[i] for i in range(128))
    assert [masked[i] for i in range(48, 128)] == texts[48:128] and masked[len(texts) - 1] is None


def test_short_and_distant_names_that_give_a_value_away(spark):
    # Names and numbers are made up for the test.
    texts = [f"{prose(i, 9)}. Ask Xu {prose(-i, 12)} or Zed {prose(i, 14)} on +49 30 5550 1234 {prose(i + 50, 12)} like Quillfeather. {prose(i, 9)}" for i in range(8)]
    texts += [f"{prose(i, 40)} Ask or on like" for i in range(100)] + ["Xu met Zed and Quillfeather."]
    masked = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(documents(spark, texts)).collect()}
    assert not any(name in text for text in masked.values() for name in ("Xu", "Zed", "Quillfeather", "5550"))
    assert [masked[i] for i in range(8, 108)] == texts[8:108]


def test_sentences_hold_the_same_values_as_the_text(spark):
    rows = documents(spark, [*TEXTS, "Call +49 30. 5550 1234. (Or 10.0.0.1) now! Mail a@b.c. 4111 1111 1111 1111? Yes。+49 30 5550 1234\n5 x"]).where("text is not null")
    values = lambda found: sorted((r[0], v) for r in found.collect() for v in r[1])
    whole = rows.select("doc_id", personal_data.protected_spans(F.col("text"))["value"])
    parts = rows.select("doc_id", F.inline(personal_data._sentences(F.col("text")))).select("doc_id", personal_data.protected_spans(F.col("sentence"))["value"])
    assert values(parts) == values(whole)


def test_overlapping_values_are_masked_to_the_last_character(spark):
    # Made up for the test, like the values above.
    texts = ["from 10.0.0.18 4111 1111 1111 1111 paid", "+4915112345678.hans.mueller@example.com", "a +4915112345678.hans@example.com b 10.0.0.1 c"]
    masked = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(documents(spark, texts)).collect()}
    assert [masked[i] for i in range(3)] == ["from [IP] paid", "[PHONE]", "a [PHONE] b [IP] c"]


def test_text_with_very_many_values(spark):
    # Made up for the test: a hundred thousand addresses in one text, one to a line.
    text = "\n".join(f"to user{i}@mail.example now" for i in range(100_000))
    row = personal_data.personal_data_report(documents(spark, [text, "none"])).where("doc_id = 0").first()
    assert row["n_email"] == 100_000
    assert row["spans"] == ",".join(f"email:{m.start()}:{m.end()}" for m in re.finditer(PATTERNS["email"], text))
    masked = personal_data.without_personal_data(documents(spark, [text])).first()["text"]
    assert masked == "\n".join(["to [EMAIL] now"] * 100_000)


def test_odd_rows(spark):
    rows = odd_documents(spark)
    assert personal_data.personal_data_report(rows).count() == rows.count()
    kept = personal_data.without_personal_data(rows)
    assert kept.columns == rows.columns and sorted(map(str, kept.collect())) == sorted(map(str, rows.collect()))
    assert personal_data.personal_data_report(rows.limit(0)).count() == personal_data.without_personal_data(rows.limit(0)).count() == 0
