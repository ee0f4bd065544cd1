"""Cheapest edits that give a conversation a valid order of roles.

A conversation is valid when it is empty, or has user and assistant turns in
alternation, from a user to an assistant, after at most one system turn. A turn
can be kept, given the other role, or deleted, and empty turns can be inserted;
blank and repeated turns must go. Rows with the same role and fault in a row form a run.
The cost of a run is a min-plus matrix between the states of the order, and
cached binary powers of one row's matrix give it at any length. Passing
over the runs from the end gives the cost still to come at each; from the start,
the choices are then unrolled. Of equally cheap repairs the one with the smallest
string of edit letters wins.

A conversation meets in one task, sorted by Spark. The task keeps one letter for
each of its rows, and its texts in a file once they are large.

Defined cases: rows without a turn number come first; rows of one turn are ordered
by role and text; a null or empty role is never valid; a null text is blank;
an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargoscope.llm.common import SPACES

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3
# States of the order: nothing yet, after a system, a user and an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The state after the turn that an inserted or changed row becomes.
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# The state after a kept row, by the state before it and the first letter of its role.
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ENDINGS = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
MEMORY_BYTES = 32 << 20
BATCH_ROWS, BATCH_CHARS = 4096, 4 << 20

Symbol = tuple[str, str]
Vector = tuple[float, ...]


@lru_cache(maxsize=64)
def choices(symbol: Symbol) -> dict[int, list[tuple[int, str, int]]]:
    """For each state, the ways to treat a row of this role and fault: cost, edit letters, next state."""
    initial, fault = symbol
    found: dict[int, list[tuple[int, str, int]]] = {}
    for start in STATES:
        found[start] = ways = []
        state = start
        for inserted in range(3):  # two inserted turns reach every state that can be reached
            cost, letters = inserted * COSTS["I"], "I" * inserted
            ways.append((cost + COSTS["D"], letters + "D", state))
            if fault not in ("blank", "duplicate"):
                cost += TRUNCATED_COST * (fault == "truncated")
                ways.append((cost + COSTS["R"], letters + "R", NEXT[state]))
                if (state, initial) in KEPT:
                    ways.append((cost + COSTS["K"], letters + "K", KEPT[state, initial]))
            state = NEXT[state]
    return found


@lru_cache(maxsize=1024)
def power(symbol: Symbol, exponent: int) -> tuple[Vector, ...]:
    """Least costs between states over 2^exponent equal rows."""
    if exponent:
        half = power(symbol, exponent - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in STATES) for b in STATES) for a in STATES)
    ways = choices(symbol)
    return tuple(tuple(min((c for c, _, to in ways[a] if to == b), default=float("inf")) for b in STATES) for a in STATES)


@lru_cache(maxsize=1 << 16)
def before_run(symbol: Symbol, length: int, after: Vector) -> Vector:
    """Cost still to come before a run, from that after it, less the least of the states."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = tuple(min(cost + rest for cost, rest in zip(row, after, strict=True)) for row in power(symbol, exponent))
    least = min(after)
    return tuple(cost - least for cost in after)


@lru_cache(maxsize=1 << 12)
def unroll(symbol: Symbol, length: int, state: int, after: Vector) -> tuple[str, int]:
    """The edit letters of a run entered in a state, and the state after it."""
    if length == 1:
        ways = choices(symbol)[state]
        _, letters, to = min((cost + after[to], letters, to) for cost, letters, to in ways)
        return letters, to
    half = length // 2
    left, state = unroll(symbol, half, state, before_run(symbol, length - half, after))
    right, state = unroll(symbol, length - half, state, after)
    return left + right, state


def cheapest_edits(runs: list[tuple[Symbol, int]]) -> str:
    """Letters of the cheapest edits of a conversation given as runs of equal rows."""
    after = [tuple(float(COSTS["I"] * len(ENDINGS[s])) for s in STATES)]
    for symbol, length in reversed(runs):
        after.append(before_run(symbol, length, after[-1]))
    state, letters = EMPTY, []
    for (symbol, length), rest in zip(runs, after[-2::-1], strict=True):
        part, state = unroll(symbol, length, state, rest)
        letters.append(part)
    return "".join(letters) + ENDINGS[state]


def _edited(rows: Iterator[tuple], letters: str) -> Iterator[tuple]:
    """One row for each edit: turn, fault, old role, edit, and the new role and text unless deleted."""
    state = EMPTY
    for letter in letters:
        turn, role, text, fault = (None, None, "", None) if letter == "I" else next(rows)
        new = None
        if letter == "K":
            state, new = KEPT[state, role[0]], role
        elif letter != "D":
            state = NEXT[state]
            new = ROLES[state]
        yield turn, fault, role, letter, new, None if letter == "D" else text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; the last column is the text."""
    held: list[tuple] = []
    chars = 0
    for row in rows:
        held.append(row)
        chars += len(row[-1] or "")
        if len(held) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema)
            held, chars = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches), key=itemgetter(0)):
            with tempfile.SpooledTemporaryFile(max_size=MEMORY_BYTES) as texts:
                runs: list[tuple[Symbol, int]] = []
                count = 0
                for _, turn, role, text, fault in turns:
                    pickle.dump((turn, role, text, fault), texts)
                    count += 1
                    symbol = ("", fault) if fault in ("blank", "duplicate") else ((role or "")[:1], fault or "")
                    runs.append((symbol, runs.pop()[1] + 1) if runs and runs[-1][0] == symbol else (symbol, 1))
                texts.seek(0)
                kept = (pickle.load(texts) for _ in range(count))
                for step, edit in enumerate(_edited(kept, cheapest_edits(runs))):
                    yield conv_id, step, *edit

    first = next(batches, None)
    if first is not None:
        kinds = [pa.int64(), first.schema.field("turn").type, *[pa.string()] * 5]
        names = ["step", "turn", "fault", "old_role", "edit", "role", "text"]
        schema = pa.schema([first.schema.field("conv_id"), *map(pa.field, names, kinds)])
        yield from _batches(edits(chain([first], batches)), schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each edit of each conversation, deleted and inserted turns included.

    ``step`` orders the edits of a conversation. ``role`` and ``text`` make the
    repaired turn and are null for a deleted one; ``turn``, ``old_role`` and
    ``fault`` tell of the row before its repair.
    """
    inner = F.btrim("text", F.lit(SPACES))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(F.coalesce(inner, F.lit("")) == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.substring(inner, -1, 1).isin(".", "!", "?"), "truncated")
    )
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").withColumn("fault", fault)
    text = [T.StructField(name, T.StringType()) for name in ("fault", "old_role", "edit", "role", "text")]
    schema = T.StructType([turns.schema["conv_id"], T.StructField("step", T.LongType()), turns.schema["turn"], *text])
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repair, schema)


def _digest(edits: Iterator[tuple]) -> tuple:
    """Counts, cost, edit letters and text digest of one conversation."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    cost = illegal = distinct = 0
    first = last = before = None
    letters, text_hash, join = [], hashlib.sha256(), ""
    for _, _, turn, fault, old_role, edit, role, text in edits:
        letters.append(edit)
        cost += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != "D")
        if edit != "I":
            if fault:
                counts[fault] += 1
            initial = (old_role or "")[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None:
                first = turn if first is None else first
                distinct += turn != last
                last = turn
        if edit != "D":
            text_hash.update(f"{join}{role}:{text}".encode())
            join = "\n"
    gaps = 0 if first is None else last - first + 1 - distinct
    return gaps, *counts.values(), illegal, cost, "".join(letters), text_hash.hexdigest()


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and letters of its edits, and a digest of the repaired text.

    Takes the rows just as ``repair_conversations`` gives them, each conversation together and in order.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            names = [part.split()[0] for part in REPORT.split(", ")]
            kinds = [*[pa.int64()] * 6, pa.string(), pa.string()]
            schema = pa.schema([first.schema.field("conv_id"), *map(pa.field, names, kinds)])
            groups = groupby(_rows(chain([first], batches)), key=itemgetter(0))
            yield from _batches(((conv_id, *_digest(own)) for conv_id, own in groups), schema)

    fields = T.StructType.fromDDL(REPORT).fields
    return edits.mapInArrow(report, T.StructType([edits.schema["conv_id"], *fields]))
