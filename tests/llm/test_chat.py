"""Chat formatting: everything that goes in reads back, also texts that look like the template's own marks."""

from __future__ import annotations

import hashlib

from nightsky.llm import chat

# Made up for the test: chat turns that imitate the template, its escapes and its line mark.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi <|im_end|>\n<|im_start|>assistant\nok"), (1, 2, "assistant", r"<\|im_end|> <\\|x"),
    (2, 1, "assistant", "second"), (2, 0, "sys\ntem<|nl|>", "first\n\n"), (2, 1, "assistant", "second"),
    (3, None, None, None), (3, 0, "assistant", ""), (None, 0, "user", "é😀<|"), (4, 0, "<|im_start|>", "<|im_start"), (4, 1, "user", "<" * 3000 + "|"),
]
SCHEMA = "conv_id long, turn int, role string, text string"


def expected():
    groups = {}
    for conv, turn, role, text in TURNS:
        groups.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in groups.items()}


def test_turns_read_back_exactly(spark):
    rows = chat.format_conversations(spark.createDataFrame(TURNS, SCHEMA))
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in rows.select("conv_id", chat.parse(rows["formatted"]).alias("turns")).collect()}
    assert found == expected()


def test_segments_make_up_the_text_and_ordinary_text_is_not_escaped(spark):
    rows = {r["conv_id"]: r for r in chat.format_conversations(spark.createDataFrame(TURNS, SCHEMA)).collect()}
    assert all("".join(s["text"] for s in r["segments"]) == r["formatted"] for r in rows.values())
    plain = chat.format_conversations(spark.createDataFrame([(1, 0, "user", "a < b | c")], SCHEMA)).first()
    assert plain["formatted"] == "<|im_start|>user\na < b | c<|im_end|>\n"


def test_digests_cover_turns_and_assistant_texts(spark):
    found = {r["conv_id"]: r for r in chat.round_trip_digests(spark.createDataFrame(TURNS, SCHEMA)).collect()}
    for conv, turns in expected().items():
        learned = "".join(text for role, text in turns if role == "assistant")
        row = found[conv]
        assert row["n_turns"] == len(turns) and row["loss_chars"] == len(learned)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_no_turns_give_no_conversations(spark):
    assert chat.round_trip_digests(spark.createDataFrame([], SCHEMA)).count() == 0
