"""Repair the structure of conversations at the least cost.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. Four edits get there: keep a
turn, give it another role, delete it, or insert an empty turn.

The cheapest edits are found by depth-first branch and bound. A stack holds the open
prefixes, the most promising on top. Lower bounds on what the remaining turns
cost are worked out from the end backwards. A prefix is dropped if it can't beat the
best repair found so far, or if its position was reached in the same state at
no greater cost. The search ends when nothing is left that could be cheaper.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Costs of the edits and of leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns searched at once; the bounds carry over to the next.
_STRETCH = 4_096
#: Results of conversations up to this length are remembered, up to so many.
_SHORT, _REMEMBERED = 32, 100_000
#: ASCII white space.
_SPACE = " \t\n\v\f\r"

# What a conversation has ended with so far, which role comes next, and where it may stop.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_DONE = (_NOTHING, _ASSISTANT)
_ROLES = ("", "system", "user", "assistant")
_INITIALS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_FAR = 1 << 60
# A turn is one number: its role's initial as above (0: another role), plus 4 if truncated, 8 if a duplicate, 12 if blank.
_CUT, _DUPLICATE, _BLANK = 4, 8, 12
_LEGAL = {(_SYSTEM, _USER), (_USER, _ASSISTANT), (_ASSISTANT, _USER)}


def _choices(turn: int, state: int) -> list[tuple[str, int, int]]:
    """The edits of a turn as (initial, cost, state after it)."""
    role, extra = turn % 4, TRUNCATED if turn >= _CUT else 0
    ways = [("D", DELETE, state)]
    if turn < _DUPLICATE:
        ways.append(("R", REROLE + extra, _NEXT[state]))
        if role and (role == _NEXT[state] or role == _SYSTEM and state == _NOTHING):
            ways.append(("K", extra, role))
    return ways


_CHOICES = [[_choices(turn, state) for state in range(4)] for turn in range(16)]


def _bounds(turns: bytes) -> array:
    """At 4 * position + state, a lower bound on what the turns from there on cost."""
    bounds = array("q", [0]) * (4 * len(turns) + 4)
    after = [0 if state in _DONE else _FAR for state in range(4)]
    for at in range(len(turns), -1, -1):
        if at < len(turns):
            after = [min([cost + after[new] for _, cost, new in ways]) for ways in _CHOICES[turns[at]]]
        for _ in range(2):  # more insertions in a row can't help
            after = [min(after[state], INSERT + after[_NEXT[state]]) for state in range(4)]
        bounds[4 * at : 4 * at + 4] = array("q", after)
    return bounds


def _search(turns: bytes, bounds: array, start: int, stop: int, state: int) -> tuple[int, int, str]:
    """Cost, state at the end and edits of the best way from one position to another."""
    best, found, path, reached = _FAR, (0, state, ""), [], {}
    stack = [(0, start, state, 0, "")]
    while stack:
        depth, at, state, cost, initial = stack.pop()
        # Equal ways come up in ASCII order, so the first of them stands.
        if cost + bounds[4 * at + state] >= best or cost >= reached.get((at, state), _FAR):
            continue
        reached[at, state] = cost
        path[depth:] = [initial]
        if at == stop and (stop < len(turns) or state in _DONE):
            best, found = cost + bounds[4 * at + state], (cost, state, "".join(path))
            continue
        ways = [(cost + more, at + 1, new, name) for name, more, new in _CHOICES[turns[at]][state]] if at < stop else []
        ways.append((cost + INSERT, at, _NEXT[state], "I"))
        ways.sort(key=lambda way: (way[0] + bounds[4 * way[1] + way[2]], way[3]), reverse=True)
        stack += [(depth + 1, new_at, new, total, name) for total, new_at, new, name in ways]
    return found


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The least cost and the initials of the edits, those first in ASCII order if several cost as little."""
    bounds, state, total, audit = _bounds(turns), _NOTHING, 0, []
    for start in range(0, max(1, len(turns)), _STRETCH):
        cost, state, edits = _search(turns, bounds, start, min(start + _STRETCH, len(turns)), state)
        total += cost
        audit.append(edits)
    return total, "".join(audit)


def _report(turns: bytes) -> tuple:
    """Blank, duplicate and truncated turns, illegal neighbours, then cost and edits."""
    faults = [sum(turns.count(fault + role) for role in range(4)) for fault in (_BLANK, _DUPLICATE, _CUT)]
    pairs = Counter(zip(turns, turns[1:]))
    return *faults, sum(n for (a, b), n in pairs.items() if (a % 4, b % 4) not in _LEGAL), *cheapest_edits(turns)


def _ordered(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> tuple[DataFrame, list[str]]:
    """The turns under fixed names, and the columns that order those of a conversation."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(" "))
    turns = rows.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("bigint").alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit(" ")).alias("role"), text.alias("text"),
                        F.substring(text, 1, 40).alias("opening"), F.unhex(F.md5(text)).alias("digest"))
    return turns, ["turn", "role", "opening", "digest"]


def plan_repairs(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation: its faults and its cheapest repair.

    Turns follow their number, nulls first, then role and text. ``gaps``: numbers
    missing between the lowest and the highest. ``blank``: turns of white
    space only. ``duplicate``: role and text occurred before. ``truncated``: no
    end of sentence. A turn counts for the first of these three that it has.
    ``illegal``: neighbours whose roles can't follow each other. ``cost`` and
    ``audit``: the cheapest edits by their initials, K (keep), R (change role), D
    (delete) and I (insert). Blank and duplicate turns have to go. Null roles
    and texts count as one space, null ids as one conversation.

    Texts aren't gathered: a conversation is held as a few bytes for each turn.
    """
    turns, order = _ordered(rows, conv_col, turn_col, role_col, text_col)
    end = F.rtrim("text", F.lit(_SPACE))
    initial = F.left("role", F.lit(1))
    marked = turns.select("conv", *order, F.right(end, F.lit(1)).alias("end"), F.when(initial == "s", _SYSTEM).when(initial == "u", _USER).when(initial == "a", _ASSISTANT).otherwise(0).alias("initial"))
    seen = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("end") == "", _BLANK).when(seen, _DUPLICATE).when(~F.col("end").isin(".", "!", "?"), _CUT).otherwise(0)
    marked = marked.repartition("conv").withColumn("mark", F.col("initial") + fault).sortWithinPartitions("conv", *order).select("conv", "turn", "mark")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple] = {}
        done: list[tuple] = []
        held, current, numbers = bytearray(), None, [None, None, 0]

        def close() -> None:
            if held:
                marks = bytes(held)
                report = known.get(marks) or _report(marks)
                if len(marks) <= _SHORT and len(known) < _REMEMBERED:
                    known[marks] = report
                low, high, distinct = numbers
                done.append((current, high - low + 1 - distinct if distinct else 0, *report))

        def flush() -> pa.RecordBatch:
            columns = [pa.array(values, kind) for values, kind in zip(zip(*done), [of_conv, *[pa.int64()] * 6, pa.string()])]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            of_conv = batch.schema.field(0).type
            for conv, turn, mark in zip(*(column.to_pylist() for column in batch.columns)):
                if conv != current or not held:
                    close()
                    held, current, numbers = bytearray(), conv, [None, None, 0]
                held.append(mark)
                if turn is not None and turn != numbers[1]:
                    numbers = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
            if done:
                yield flush()
        close()
        if done:
            yield flush()

    names = [conv_col, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    numbers_of = [T.StructField(name, T.LongType()) for name in names[1:-1]]
    return marked.mapInArrow(read, T.StructType([T.StructField(conv_col, rows.schema[conv_col].dataType), *numbers_of, T.StructField("audit", T.StringType())]))


def apply_repairs(rows: DataFrame, plans: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired turns as (conversation, ``position``, role, text), given the result of ``plan_repairs``.

    The turns of a conversation follow each other in one partition, in order.
    They stream past their edits, so a conversation of any length needs no more
    memory than a short one.
    """
    turns, order = _ordered(rows, conv_col, turn_col, role_col, text_col)
    edits = plans.select(F.col(conv_col).alias("conv"), "audit")
    given = (turns.withColumn("audit", F.lit(None).cast("string")).unionByName(edits, allowMissingColumns=True)
             .repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), *order).select("conv", "role", "text", "audit"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, position, state = "", 0, 0, _NOTHING
        for batch in batches:
            kept, roles, places = [], [], []

            def put(row: int | None, source: int, role: str) -> None:
                nonlocal position, state
                state = _INITIALS.get(role[:1], 0)
                kept.append((row, source))
                roles.append(role)
                places.append(position)
                position += 1

            for row, (role, edits) in enumerate(zip(batch.column(1).to_pylist(), batch.column(3).to_pylist())):
                if edits is not None:
                    audit, at, position, state = edits, 0, 0, _NOTHING
                else:
                    if audit[at] != "D":
                        put(row, row, role if audit[at] == "K" else _ROLES[_NEXT[state]])
                    at += 1
                while audit[at : at + 1] == "I":
                    put(None, row, _ROLES[_NEXT[state]])
                    at += 1
            if kept:
                texts, sources = zip(*kept)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(sources)), pa.array(places, pa.int64()), pa.array(roles),
                     batch.column(2).take(pa.array(texts, pa.int64())).fill_null("")], names=[conv_col, "position", role_col, text_col])

    kinds = [(conv_col, rows.schema[conv_col].dataType), ("position", T.LongType()), (role_col, T.StringType()), (text_col, T.StringType())]
    return given.mapInArrow(read, T.StructType([T.StructField(*kind) for kind in kinds]))
