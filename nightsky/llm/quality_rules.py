"""Quality measures of texts, and a filter that tries the most useful rule first.

A text that one rule rejects needs no other rule.  ``order_rules`` times every rule on a few texts, counts what
it rejects there, and sorts the rules by rejections per second; the filter is then one CASE expression, which
stops at the first rule that rejects.  The order changes the cost only, never which texts are kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightsky.llm.columns import BLANK, WORD, let
from nightsky.plans.workspace import checkpointed

#: Cost and rejections of the rules are estimated on a random sample of about this many texts.
SAMPLE_TEXTS = 1_000
REPEAT_WINDOW = 5


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def count_word_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"{BLANK}+", "")).cast("long")


def count_symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def count_repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(_lines(text), lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def count_repeated_words(text: Column) -> Column:
    """Words inside any run of ``REPEAT_WINDOW`` words that the text has more than once, first runs included."""

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("i"))))
        again = lambda x, all_, k: F.coalesce(F.get(all_, k)["run"] == x["run"], F.lit(False))
        repeated = let(placed, lambda s: F.filter(s, lambda x, k: again(x, s, k - 1) | again(x, s, k + 1)))
        places = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))

        def add(done: Column, i: Column) -> Column:
            end = i + REPEAT_WINDOW
            return F.struct(end.alias("end"), (done["words"] + end - F.greatest(i, done["end"])).alias("words"))

        return F.aggregate(places, start, add, lambda done: done["words"])

    def count(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
        runs = F.transform(starts, lambda i: F.xxhash64(*(words[i + k] for k in range(REPEAT_WINDOW))))
        any_twice = let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(F.lit(0).cast("long")))
        return F.when(F.size(words) > REPEAT_WINDOW, any_twice).otherwise(F.lit(0).cast("long"))

    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), count)


@dataclass(frozen=True)
class Rule:
    """A named test of a text; ``rejects`` maps the text column to a condition."""

    name: str
    rejects: Callable[[Column], Column]


RULES = (
    Rule("few_words", lambda t: count_words(t) < 10),
    Rule("repeated_words", lambda t: 100 * count_repeated_words(t) > 20 * count_words(t)),
    Rule("symbols", lambda t: 2 * count_symbols(t) > count_words(t)),
    Rule("capitals", lambda t: 2 * F.regexp_count(t, F.lit(r"\p{Lu}")) > count_word_chars(t)),
    Rule("repeated_lines", lambda t: (count_repeated_lines(t) > 3) & (2 * count_repeated_lines(t) > F.size(_lines(t)))),
)


def order_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> list[Rule]:
    """The rules by rejected texts per second of work on a sample, best first."""
    share = min(1.0, SAMPLE_TEXTS / max(documents.count(), 1))
    sample = checkpointed(documents.select(F.coalesce(text, F.lit("")).alias("text")).sample(share, seed=7))
    gain = {}
    for rule in rules:
        times = []
        for _ in range(2):  # the first run also compiles the rule
            started = perf_counter()
            rejected = sample.agg(F.count_if(rule.rejects(F.col("text")))).first()[0]
            times.append(perf_counter() - started)
        gain[rule.name] = rejected / min(times)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def passes(text: Column, rules: list[Rule]) -> Column:
    """Whether no rule rejects the text; later rules are not computed once one has."""
    kept = F.lit(True)
    for rule in reversed(rules):
        kept = F.when(rule.rejects(text), False).otherwise(kept)
    return kept


def quality_report(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, the measures, ``base_failed`` (too short or too repetitive) and ``kept``.

    A null text counts as empty: all measures are 0 and it is not kept.  Repeated rows are judged alike.
    """
    rules = order_rules(documents, tuple(r for r in RULES if r.name not in ("few_words", "repeated_words")), text)
    rows = documents.select(F.col(id_column), F.coalesce(text, F.lit("")).alias("_text"))
    whole = F.col("_text")
    rows = rows.select(
        id_column,
        "_text",
        count_words(whole).alias("n_words"),
        count_word_chars(whole).alias("word_chars"),
        count_symbols(whole).alias("n_symbols"),
        count_repeated_lines(whole).alias("n_dup_lines"),
        count_repeated_words(whole).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    kept = F.when(F.col("base_failed"), False).otherwise(passes(whole, rules))
    return rows.withColumn("base_failed", failed).withColumn("kept", kept).drop("_text")
