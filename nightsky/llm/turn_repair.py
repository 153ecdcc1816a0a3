"""Finds faults in the turns of conversations and repairs their structure at the least cost.

A sound conversation is empty, or it has an optional system turn and then pairs of a user and an assistant turn.
Each turn is kept, given another role or deleted, and empty turns may be inserted.  What that costs depends only
on the turn's role and fault and on the role before it, so every turn is a small matrix: from each state to each
state, the least cost and the edits that achieve it.  Multiplying matrices in the min-plus algebra repairs any
run of turns.

Conversations are much alike, so the sequences of a batch are first compressed with Re-Pair: the most frequent
pair of neighbours becomes a new symbol, again and again.  Each such rule is multiplied once, from its two parts,
and every conversation that contains it uses the result.  Edits are ropes that point to those of the parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLANKS = " \t\n\v\f\r"
#: States: nothing yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
#: The state after a turn whose role begins with that letter; other turns cannot be kept there.
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The state after a turn whose role is free.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
MUST_GO = "x"
#: A pair that occurs less often than this in a batch gets no rule.
LEAST_PAIRS = 4
_END = "\n"

#: Least cost and its edits: text, or a pair of ropes.  A matrix holds one for each two states, or None.
Path = tuple[int, "str | tuple"]
Matrix = list[list[Path | None]]


def letters(rope: str | tuple) -> Iterator[str]:
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield from part
        else:
            waiting += reversed(part)


def better(a: Path | None, b: Path | None) -> Path | None:
    """The cheaper path; of equally cheap ones, that whose edits come first in ASCII order."""
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return min(a, b, key=lambda path: path[0])
    return next((a if x < y else b for x, y in zip(letters(a[1]), letters(b[1])) if x != y), a)


def multiply(left: Matrix, right: Matrix) -> Matrix:
    result: Matrix = [[None] * 4 for _ in left]
    for i, row in enumerate(left):
        for middle, first in enumerate(row):
            for j, second in enumerate(right[middle]):
                if first and second:
                    result[i][j] = better(result[i][j], (first[0] + second[0], (first[1], second[1])))
    return result


def insertions() -> Matrix:
    """Up to two inserted turns, which is enough to reach every state that insertions can reach."""
    matrix: Matrix = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for count in range(3):
            matrix[start][state] = better(matrix[start][state], (count * INSERT_COST, INSERT * count))
            state = NEXT[state]
    return matrix


def turn_matrix(symbol: str) -> Matrix:
    """What can be done with one turn, with insertions before it.

    The symbol is the first letter of the role, upper case for a truncated text, or ``MUST_GO``.
    """
    matrix: Matrix = [[None] * 4 for _ in range(4)]
    extra = TRUNCATED_COST * symbol.isupper()
    for state in range(4):
        matrix[state][state] = (DELETE_COST, DELETE)
        if symbol != MUST_GO:
            matrix[state][NEXT[state]] = (REROLE_COST + extra, REROLE)
            kept = AFTER.get(symbol.lower(), {}).get(state)
            if kept is not None:
                matrix[state][kept] = (extra, KEEP)
    return multiply(insertions(), matrix)


def compress(sequences: list[str]) -> tuple[list[str], dict[str, str]]:
    """Re-Pair: the sequences in terms of new symbols, and the two symbols that each new one stands for."""
    text, rules = _END.join(sequences), {}
    while True:
        pairs = Counter(a + b for a, b in zip(text, text[1:]) if a != _END != b)
        pair, times = max(pairs.items(), key=lambda x: x[1], default=("", 0))
        if times < LEAST_PAIRS:
            return text.split(_END), rules
        symbol = chr(0x10000 + len(rules))
        rules[symbol] = pair
        text = text.replace(pair, symbol)


def cheapest_edits(sequences: list[str]) -> dict[str, tuple[int, str]]:
    """For each different sequence of turn symbols, the least cost of a sound conversation and its edits."""
    different = sorted(set(sequences))
    compressed, rules = compress(different)
    matrices = {symbol: turn_matrix(symbol) for symbol in set("".join(different))}
    for symbol, (first, second) in rules.items():
        matrices[symbol] = multiply(matrices[first], matrices[second])
    found, closing = {}, insertions()
    for sequence, short in zip(different, compressed, strict=True):
        reached: Matrix = [[(0, ""), None, None, None]]
        for symbol in short:
            reached = multiply(reached, matrices[symbol])
        ends = multiply(reached, closing)[0]
        cost, edits = better(ends[START], ends[ASSISTANT])
        found[sequence] = cost, "".join(letters(edits))
    return found


def find_faults(turns: list[tuple[str, str]]) -> tuple[Counter, str]:
    """How many turns have each fault as their first, and the symbols of all turns.

    Faults, first that applies: ``blank``, ``duplicate`` of an earlier turn's role and text, ``truncated``
    (it does not end in a full stop, exclamation or question mark).  ``illegal`` counts neighbouring roles
    that do not follow each other.
    """
    faults, symbols, seen = Counter(), [], set()
    for role, text in turns:
        said, initial = text.rstrip(BLANKS), role[:1] if role[:1] in AFTER else "o"
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        faults[fault] += 1
        symbols.append({"": initial, "truncated": initial.upper()}.get(fault, MUST_GO))
    initials = [role[:1] for role, _ in turns]
    faults["illegal"] = sum(a + b not in LEGAL_NEIGHBOURS for a, b in zip(initials, initials[1:]))
    return faults, "".join(symbols)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    """The turns of the repaired conversation."""
    repaired, state, rest = [], START, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit != DELETE:
            state = AFTER[role[:1]][state] if edit == KEEP else NEXT[state]
            repaired.append({"role": role if edit == KEEP else ROLE_OF[state], "text": text})
    return repaired


FAULTS = ("blank", "duplicate", "truncated", "illegal")
_REPAIRED = T.ArrayType(T.StructType().add("role", "string").add("text", "string"))


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", conversations: DataFrame | None = None
) -> DataFrame:
    """One row per conversation: its id, faults, and the cheapest repair.

    ``gaps`` counts the numbers missing between the least and greatest turn; for the other faults see
    :func:`find_faults`.  ``cost`` and ``edits`` (K: keep, R: other role, D: delete, I: insert) lead to the
    ``repaired`` turns.  Blank and repeated turns are always deleted.

    Turns go by number, null first, equal numbers by role and text.  Null roles and texts are empty; a null
    id is a conversation of its own.  ``conversations`` names ids to report even without turns: no faults,
    no edits.  A conversation becomes one value, as its repaired turns do, so it must fit in one.
    """
    text_of = lambda c: F.coalesce(F.col(c), F.lit(""))
    one = F.struct(F.col(turn).cast("long").alias("turn"), text_of(role).alias("role"), text_of(text).alias("text"))
    rows = turns.select(conversation, one.alias("_turn"))
    if conversations is not None:
        # A null turn brings its conversation in without adding to the list.
        rows = rows.union(conversations.select(conversation, F.lit(None).cast(rows.schema["_turn"].dataType)).distinct())
    grouped = rows.groupBy(conversation).agg(F.array_sort(F.collect_list("_turn")).alias("_turns"))
    schema = T.StructType([grouped.schema[conversation]])
    for name in ("gaps", *FAULTS, "cost"):
        schema = schema.add(name, "long")
    schema = schema.add("edits", "string").add("repaired", _REPAIRED)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [value.as_py() for value in batch.column(1)]
            spoken = [[(t["role"], t["text"]) for t in one] for one in lists]
            numbers = [{t["turn"] for t in one} - {None} for one in lists]
            gaps = [max(n) - min(n) + 1 - len(n) if n else 0 for n in numbers]
            faults, symbols = zip(*map(find_faults, spoken)) if spoken else ((), ())
            best = cheapest_edits([*symbols])
            columns = [gaps, *([f[name] for f in faults] for name in FAULTS), [best[s][0] for s in symbols], [best[s][1] for s in symbols]]
            columns.append([apply_edits(t, best[s][1]) for t, s in zip(spoken, symbols)])
            arrays = [pa.array(values, kind) for values, kind in zip(columns, [pa.int64()] * 6 + [pa.string(), _ARROW_TURNS])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=schema.names)

    return grouped.mapInArrow(repair, schema)


_ARROW_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def repair_digests(turns: DataFrame, conversations: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The report of :func:`repair_conversations` with a digest in place of the repaired turns."""
    rows = repair_conversations(turns, conversation, conversations=conversations)
    lines = F.array_join(F.transform("repaired", lambda t: F.concat_ws(":", t["role"], t["text"])), "\n")
    return rows.select(conversation, "gaps", *FAULTS, "cost", F.col("edits").alias("audit"), F.sha2(lines, 256).alias("repaired_sha256"))
