"""Renders conversations in a chat template from which every turn can be read back exactly.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``.  Each turn is rendered as it is, parsed again and compared.
A turn that does not come back, because its text or role looks like the template's own marks, is escaped and
tried once more until it does.  Escaping adds a backslash between ``<`` and ``|``, and reading removes one, so
ordinary text stays readable and nested escapes survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightsky.llm.columns import let

START, END = "<|im_start|>", "<|im_end|>"
_LINE = "<|nl|>"
MAX_ESCAPES = 2


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n"))


def parse(formatted: Column) -> Column:
    """The turns of a rendered text: ``role`` up to the first line end, ``text`` up to the turn's end mark."""
    turns = let(F.split(formatted, r"\Q<|im_start|>\E", -1), lambda parts: F.slice(parts, F.lit(2), F.size(parts)))

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body = F.substring(turn, F.length(role) + 2, F.lit(2**31 - 1))
        text = F.substring_index(body, END, 1)
        role = unescape(F.replace(role, F.lit(_LINE), F.lit("\n")))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(turns, read)


def format_turn(role: Column, text: Column) -> Column:
    """A rendered turn that parses back to ``role`` and ``text``; fails when no escaping achieves that."""
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    escaped_role, escaped_text = role, text
    tries = []
    for _ in range(MAX_ESCAPES):
        tries.append(render(escaped_role, escaped_text))
        escaped_role, escaped_text = F.replace(escape(role), F.lit("\n"), F.lit(_LINE)), escape(text)
    found = F.raise_error(F.lit("a turn cannot be read back from its rendered text"))
    for attempt in reversed(tries):
        found = F.when(parse(attempt) == source, attempt).otherwise(found)
    return found


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted``, and ``segments`` with a loss mask.

    ``segments`` cuts ``formatted`` into pieces (``text``, ``loss``); ``loss`` is true for assistant texts only.
    Turns go by number, null first; equal numbers go by role and text, and repeated rows are repeated turns.
    Null roles and texts are empty.  A null id is a conversation of its own.  A conversation becomes one
    value, so it must fit in one; turns are rendered and checked row by row before they are brought together.
    """
    role, text = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    rows = turns.select(
        F.col(conversation), F.struct(F.col(turn).alias("turn"), role.alias("role"), text.alias("text"), format_turn(role, text).alias("rendered")).alias("_turn")
    )

    def segments(t: Column) -> Column:
        head = F.concat(F.substring_index(t["rendered"], "\n", 1), F.lit("\n"))
        body = F.substring(t["rendered"], F.length(head) + 1, F.length(t["rendered"]) - F.length(head) - len(END) - 1)
        piece = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
        return F.array(piece(head, F.lit(False)), piece(body, t["role"] == "assistant"), piece(F.lit(f"{END}\n"), F.lit(False)))

    ordered = rows.groupBy(conversation).agg(F.array_sort(F.collect_list("_turn")).alias("_turns"))
    return ordered.select(
        conversation,
        F.array_join(F.transform("_turns", lambda t: t["rendered"]), "").alias("formatted"),
        F.flatten(F.transform("_turns", segments)).alias("segments"),
    )


def round_trip_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What reads back from each formatted conversation: its turns, and the text under the loss mask."""
    rows = format_conversations(turns, conversation).withColumn("_parsed", parse(F.col("formatted")))
    lines = F.transform("_parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    rows = rows.select(conversation, "formatted", F.size("_parsed").cast("long").alias("n_turns"), F.array_join(lines, "").alias("_turns"), F.array_join(learned, "").alias("_loss"))
    return rows.select(
        conversation,
        "n_turns",
        F.sha2("_turns", 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
