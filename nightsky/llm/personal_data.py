"""Finds personal data in texts, and the words around it that would give it away after it is masked.

Four patterns find protected values (e-mail and IP addresses, card and phone numbers).  A word that keeps
turning up next to one value and hardly anywhere else still reveals it when the value itself is gone.  How
much it reveals is measured over the whole collection: the bits of information that the word gives about the
value, as a share of all the bits needed to name it.  Words above ``GENERALISE_FROM`` are replaced by a
placeholder and words above ``REMOVE_FROM`` are cut out, wherever they occur.
"""

from __future__ import annotations

from functools import partial
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightsky.llm.columns import blocks, broadcast_if_small, let, running
from nightsky.plans.workspace import checkpointed

#: Protected kinds in report order.  Possessive quantifiers keep matching linear on long runs of one character.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Where a sentence or line ends.  No protected value goes on after such a place.
SENTENCE_END = r"[\r\n]++|(?<=[.!?])\x20++(?![().0-9-])|(?<=[。！？])"
#: Besides its own sentence, this many characters on each side belong to a value, from at most so many sentences.
NEAR_CHARS, NEAR_SENTENCES = 60, 10
TERM = r"\p{L}{2,}+"
#: A word needs this many different surroundings of the same value; copies of one text count once.
MIN_SURROUNDINGS = 3
GENERALISE_FROM, REMOVE_FROM = 0.85, 0.95
_SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit (every second digit from the right counts double)."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: F.try_to_number(d, F.lit("9")).cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _is_real(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def matches(text: Column, kind: Column | str, pattern: Column) -> Column:
    """Every match of ``pattern``, left to right, as ``kind``, ``start``, ``end`` (code points) and ``value``."""
    kind = F.lit(kind) if isinstance(kind, str) else kind

    def place(values: Column) -> Column:
        gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), F.lit(1), F.size(values))
        ends = running(F.zip_with(gaps, values, lambda gap, v: (gap + F.length(v)).cast("long")), add)
        span = lambda end, v: F.struct(kind.alias("kind"), (end - F.length(v)).alias("start"), end.alias("end"), v.alias("value"))
        return F.zip_with(ends, values, span)

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda v: F.when(F.size(v) > 0, place(v)).otherwise(F.array().cast(_SPANS)))


def protected_spans(text: Column) -> Column:
    """Spans of the four protected kinds in a text, by kind and then place."""
    found = []
    for kind, pattern in PATTERNS.items():
        possible = F.contains(text, F.lit("@")) if kind == "email" else text.rlike("[0-9]")
        spans = F.filter(matches(text, kind, F.lit(pattern)), partial(_is_real, kind))
        found.append(F.when(possible, spans).otherwise(F.array().cast(_SPANS)))
    return F.concat(*found)


def _sentences(text: Column) -> Column:
    """Each ``sentence`` or line that may hold a protected value, and ``near``: the same with some text around it."""

    def around(parts: Column) -> Column:
        def one(part: Column, i: Column) -> Column:
            # Single elements, as a slice would copy the whole list of sentences for each of them.
            before = F.concat_ws("\n", *(F.get(parts, i - n) for n in range(NEAR_SENTENCES, 0, -1)))
            after = F.concat_ws("\n", *(F.get(parts, i + n) for n in range(1, NEAR_SENTENCES + 1)))
            near = F.concat_ws("\n", F.right(before, F.lit(NEAR_CHARS)), part, F.left(after, F.lit(NEAR_CHARS)))
            return F.when(part.rlike("[0-9@]"), F.struct(part.alias("sentence"), near.alias("near")))

        return F.filter(F.transform(parts, one), lambda x: x.isNotNull())

    return let(F.split(text, SENTENCE_END), around)


def revealing_terms(texts: DataFrame) -> DataFrame:
    """``row_key`` and ``term`` of each occurrence of a revealing term, with ``disclosed``, its share of bits.

    ``texts`` has ``row_key`` and ``text``.
    """
    total = texts.count()
    sentences = texts.where("text rlike '[0-9@]'").select(F.inline(_sentences(F.col("text"))))
    values = protected_spans(F.col("sentence"))["value"].alias("values")
    spotted = checkpointed(sentences.select("near", F.xxhash64("near").alias("surroundings"), values).where("size(values) > 0"))
    around = spotted.select("near", "surroundings", F.explode("values").alias("value"))
    # Most values are rare and drop out here, before their sentences are cut into words.
    values = around.groupBy("value").agg(F.count("*").alias("entity_count"), F.countDistinct("surroundings").alias("times"))
    values = checkpointed(values.where(F.col("times") >= MIN_SURROUNDINGS).drop("times"))
    terms = F.array_distinct(F.regexp_extract_all(F.replace("near", "value", F.lit(" ")), F.lit(TERM), F.lit(0)))
    pairs = around.join(broadcast_if_small(values), "value").select("value", "entity_count", "surroundings", F.explode(terms).alias("term"))
    pairs = pairs.groupBy("term", "value", "entity_count").agg(F.count("*").alias("together"), F.countDistinct("surroundings").alias("surroundings"))
    pairs = checkpointed(pairs.where(F.col("surroundings") >= MIN_SURROUNDINGS).select("term", "entity_count", "together"))
    words = texts.select("row_key", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))).alias("term"))
    # Counted over the whole vocabulary first, so that common words near a value never bring in all their texts.
    seen = words.groupBy("term").agg(F.count("*").alias("term_count"))
    needed = F.log2(F.lit(float(max(total, 2))) / F.least(F.col("entity_count"), F.lit(total / 2)))
    missing = F.log2(F.col("term_count") / F.least("together", "term_count"))
    strength = seen.join(broadcast_if_small(pairs), "term").groupBy("term").agg(F.max(1 - missing / needed).alias("disclosed"))
    return words.join(broadcast_if_small(checkpointed(strength.where(F.col("disclosed") >= GENERALISE_FROM))), "term")


def _redact(text: Column, spans: Column) -> Column:
    """The text with protected values and revealing terms replaced; overlapping spans are cut out together, under the first one's mask."""
    mask = lambda kind: F.when(kind == "removed", "").otherwise(F.concat(F.lit("["), F.upper(kind), F.lit("]")))
    cut = lambda whole, start, end: F.substring(whole, (start + 1).cast("int"), (end - start).cast("int"))

    def masked(some: Column) -> Column:
        """Some neighbouring spans, each with the text before it; that stretch is cut out first, so the whole text is not read per span."""
        begin, end = F.get(some, F.lit(0))["after"], F.try_element_at(some, F.lit(-1))["start"]
        piece = lambda near: lambda s: F.when(s["start"] >= s["after"], F.concat(cut(near, s["after"] - begin, s["start"] - begin), mask(s["kind"])))
        return let(cut(text, begin, F.greatest(begin, end)), lambda near: F.array_join(F.transform(some, piece(near)), ""))

    def replaced(spans: Column) -> Column:
        return let(running(spans["end"], F.greatest), lambda reach: F.concat(F.array_join(F.transform(blocks(placed(spans, reach)), masked), ""), rest(reach)))

    placed = lambda spans, reach: F.transform(spans, lambda s, i: F.struct(s["start"].alias("start"), F.coalesce(F.get(reach, i - 1), F.lit(0)).alias("after"), s["kind"].alias("kind")))
    rest = lambda reach: F.substring(text, (F.try_element_at(reach, F.lit(-1)) + 1).cast("int"), F.lit(2**31 - 1))
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) == 0, text).otherwise(let(by_place, replaced))


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row ``row`` (all its columns) and ``spans``: protected values by kind and place, then revealing terms by place.

    Terms have kind ``term`` (to be generalised) or ``removed``.  A null text counts as empty and has no spans.
    Repeated rows get the same spans.
    """
    key = F.xxhash64(id_column, text)
    whole = documents.select(key.alias("row_key"), F.coalesce(text, F.lit("")).alias("text"))
    kind = F.when(F.col("disclosed") >= REMOVE_FROM, "removed").otherwise("term")
    terms = revealing_terms(whole).select("row_key", F.struct("term", kind.alias("kind")).alias("one"))
    terms = checkpointed(terms.groupBy(F.col("row_key").alias("_row_key")).agg(F.collect_set("one").alias("_terms")))
    rows = documents.select(F.struct("*").alias("row"), F.col(text).alias("_text"), key.alias("_row_key")).join(broadcast_if_small(terms), "_row_key", "left")
    rows = rows.withColumn("_base", protected_spans(F.coalesce("_text", F.lit(""))))

    whole_word = lambda t: F.concat(F.lit(r"(?<!\p{L})\Q"), t["term"], F.lit(r"\E(?!\p{L})"))
    extra = F.flatten(F.transform("_terms", lambda t: matches(F.col("_text"), t["kind"], whole_word(t))))
    apart = lambda s: ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    extra = F.array_sort(F.filter(extra, apart), lambda a, b: (a["start"] - b["start"]).cast("int"))
    spans = F.when(F.col("_terms").isNull(), F.col("_base")).otherwise(F.concat("_base", extra))
    return rows.select("row", spans.alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, the number of spans of each protected kind, the digest of those spans, and all spans."""
    rows = find_personal_data(documents.select(id_column, text), id_column, text)
    own = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    return rows.select(f"row.{id_column}", *map(own, PATTERNS), F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def without_personal_data(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents``, all rows and columns, with personal data masked in ``text``; null texts stay null."""
    rows = find_personal_data(documents, id_column, text)
    masked = _redact(F.col(f"row.{text}"), F.col("spans"))
    return rows.select(*(masked.alias(c) if c == text else F.col(f"row.{c}") for c in documents.columns))
