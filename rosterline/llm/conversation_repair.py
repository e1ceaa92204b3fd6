"""Repair of chats with missing, repeated, blank or cut-off turns, by Hirschberg's divide and conquer.

A repaired chat is an optional system turn followed by pairs of a user and an
assistant turn.  Turns are kept, given another role, deleted or inserted at the
least total cost.  Of equally cheap repairs the one whose edits, written as
letters in order, come first in ASCII order is taken.

Four states say what a repaired chat may continue with.  Costs computed forwards
from the start and backwards from the end meet in the middle of a chat; the best
state there splits it into two smaller repairs.  No more than the four costs is
kept for any stretch, so a chat needs memory for its turns alone.  Stretches of a
long chat are summarised in parallel first, and meet in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from rosterline.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: Cost of each edit; a turn that is cut off costs CUT_OFF more unless it is deleted.
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF = 3
#: Turns of a chat that are repaired together in one piece.
BLOCK_BITS = 12

# States: nothing written yet, or the initial of the role written last.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_NEVER = 1 << 60
# Inserts that complete a chat after its last turn; each brings the next state.
_MISSING = {_START: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}

# For each state before and after: the least cost, and what orders equal costs (ranks or letters).
Table = tuple[tuple[tuple[int, object], ...], ...]


def _turn_table(move: str) -> Table:
    """Cheapest edits of one turn, inserts before it included.

    A move is the initial of the turn's role (x for any other), upper case if
    the turn is cut off, or - if the turn has to go.
    """
    rows = []
    for before in range(4):
        ways: dict[int, list] = {after: [(_NEVER, "")] for after in range(4)}
        state, letters, cost = before, "", 0
        for _ in range(3):
            ways[state].append((cost + COSTS[DELETE], letters + DELETE))
            if move != "-":
                extra = cost + CUT_OFF * move.isupper()
                own = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}.get(move.lower())
                if own == _NEXT[state] or (own == _SYSTEM and state == _START):
                    ways[own].append((extra + COSTS[KEEP], letters + KEEP))
                ways[_NEXT[state]].append((extra + COSTS[REROLE], letters + REROLE))
            state, letters, cost = _NEXT[state], letters + INSERT, cost + COSTS[INSERT]
        rows.append(tuple(min(ways[after]) for after in range(4)))
    return tuple(rows)


_TURNS = {move: _turn_table(move) for move in "suaxSUAX-"}


@lru_cache(maxsize=100_000)
def _forward(front: tuple, item) -> tuple[int, tuple]:
    """Costs and ranks of the four states after one more item; the least cost is returned apart."""
    table = _TURNS[item] if isinstance(item, str) else item
    best = [min((front[s][0] + table[s][after][0], front[s][1], table[s][after][1]) for s in range(4)) for after in range(4)]
    ranks = sorted(range(4), key=lambda after: (best[after][0] >= _NEVER, *best[after][1:]))
    least = min(cost for cost, _, _ in best)
    return least, tuple((min(best[after][0] - least, _NEVER), ranks.index(after)) for after in range(4))


@lru_cache(maxsize=100_000)
def _backward(costs: tuple, item) -> tuple:
    """Cost of reaching the end from each state, less the least of them, with one more item before."""
    table = _TURNS[item] if isinstance(item, str) else item
    found = [min(table[s][after][0] + costs[after] for after in range(4)) for s in range(4)]
    return tuple(min(cost - min(found), _NEVER) for cost in found)


def _only(state: int) -> tuple:
    return tuple((0 if s == state else _NEVER, 0) for s in range(4))


def _front(items: Sequence, before: int) -> tuple:
    """Cost and rank of each state after all items; ranks order the cheapest edits of the states."""
    total, front = 0, _only(before)
    for item in items:
        more, front = _forward(front, item)
        total += more
    return tuple((cost + total if cost < _NEVER else _NEVER, rank) for cost, rank in front)


def _meetings(items: Sequence, before: int, after: int) -> list[int]:
    """State after each item on the way of least cost, and of those the first in ASCII order."""
    if len(items) < 2:
        return [after] * len(items)
    middle = len(items) // 2
    costs = tuple(cost for cost, _ in _only(after))
    for item in reversed(items[middle:]):
        costs = _backward(costs, item)
    front = _front(items[:middle], before)
    meeting = min(range(4), key=lambda s: (min(front[s][0] + costs[s], _NEVER), front[s][1]))
    return _meetings(items[:middle], before, meeting) + _meetings(items[middle:], meeting, after)


def _summary(moves: str) -> list[int]:
    """A stretch of turns as one table of costs and ranks, laid out flat."""
    return [number for before in range(4) for pair in _front(moves, before) for number in pair]


def _stretch_ends(tables: Sequence[Sequence[int]]) -> list[int]:
    """State after each stretch of a chat."""
    items = [tuple(tuple((int(t[8 * s + 2 * a]), int(t[8 * s + 2 * a + 1])) for a in range(4)) for s in range(4)) for t in tables]
    front = _front(items, _START)
    last = min(range(4), key=lambda s: (min(front[s][0] + _MISSING[s] * COSTS[INSERT], _NEVER), front[s][1]))
    return _meetings(items, _START, last)


def _edits(moves: str, before: int, after: int, is_last: bool) -> list[list[dict]]:
    """Edits of every turn of a stretch, each with the role that it writes (None: the turn's own)."""
    result, state = [], before
    for move, end in zip(moves, _meetings(moves, before, after), strict=True):
        edits = []
        for letter in _TURNS[move][state][end][1]:
            if letter in (INSERT, REROLE):
                state = _NEXT[state]
            edits.append({"edit": letter, "role": _ROLE[state] if letter in (INSERT, REROLE) else None})
        result.append(edits)
        state = end
    for _ in range(_MISSING[state] if is_last else 0):
        state = _NEXT[state]
        result[-1].append({"edit": INSERT, "role": _ROLE[state]})
    return result


@pandas_udf(ArrayType(LongType()))
def _summaries(moves: pd.Series) -> pd.Series:
    return moves.map(_summary)


@pandas_udf(ArrayType(IntegerType()))
def _ends(tables: pd.Series) -> pd.Series:
    return tables.map(_stretch_ends)


@pandas_udf(ArrayType(ArrayType(StructType([StructField("edit", StringType()), StructField("role", StringType())]))))
def _edits_of(moves: pd.Series, before: pd.Series, after: pd.Series, is_last: pd.Series) -> pd.Series:
    return pd.Series([_edits(*stretch) for stretch in zip(moves, before, after, is_last, strict=True)], dtype=object)


def _turn_order() -> Column:
    """Turn numbers in an order that minimum and maximum respect: unknown ones first."""
    return F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"))


def find_faults(turns: DataFrame) -> DataFrame:
    """Distinct turns with ``copies`` and the first fault that holds: blank, duplicate, truncated or null.

    A turn is a duplicate if an earlier one has its role and text; further
    copies of one turn are duplicates whatever ``fault`` says of the first.
    """
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    role = F.coalesce(F.col("role"), F.lit("")).alias("role")
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role, text)
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    rows = rows.withColumn("said", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    repeated = rows.groupBy("conv_id", "said").agg(F.min(_turn_order()).alias("first"), F.max(_turn_order()).alias("last"))
    repeated = repeated.where("first <> last").select("conv_id", "said", "first")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
             .when(F.col("first").isNotNull() & (_turn_order() > F.col("first")), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return rows.join(repeated, ["conv_id", "said"], "left").select("conv_id", "turn", "role", "text", "copies", fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each chat.

    turns needs conv_id, turn, role and text; other columns are ignored.  Turns
    go by number, unknown numbers first, and those of one number by role and text.
    Null roles and texts count as empty, rows without conv_id are left out, and
    an empty table gives an empty one.  Returns every distinct turn with its
    ``place`` in the order, ``copies``, ``fault`` and ``edits`` (letter and new
    role, inserts before the turn first).  All copies but the first are deleted
    right after these edits; inserts at the end of a chat follow its last turn's.
    """
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    move = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role")]
    placed = find_faults(turns).repartitionByRange(*order, F.substring("text", 1, 40)).sortWithinPartitions(*order, "text")
    placed = stored(placed.select("*", move.alias("move"), F.monotonically_increasing_id().alias("place")))
    placed = placed.withColumn("stretch", F.shiftright("place", BLOCK_BITS))
    listed = F.array_sort(F.collect_list(F.struct("place", "move")))
    stretches = placed.groupBy("conv_id", "stretch").agg(F.min("place").alias("begin"), listed.alias("moves"))
    stretches = stretches.withColumn("moves", F.array_join("moves.move", ""))
    summaries = F.array_sort(F.collect_list(F.struct("stretch", "table")))
    chats = stretches.select("conv_id", "stretch", _summaries("moves").alias("table")).groupBy("conv_id").agg(summaries.alias("all"))
    ends = chats.select("conv_id", F.col("all.stretch").alias("stretches"), _ends("all.table").alias("ends"))
    ends = ends.select("conv_id", "stretches", "ends", F.posexplode("ends").alias("n", "after")).select(
        "conv_id", F.get("stretches", F.col("n")).alias("stretch"), "after",
        F.when(F.col("n") == 0, _START).otherwise(F.get("ends", F.col("n") - 1)).alias("before"), (F.col("n") == F.size("ends") - 1).alias("is_last"))
    edited = stretches.join(ends, ["conv_id", "stretch"]).select(
        "conv_id", "stretch", "begin", _edits_of("moves", "before", "after", "is_last").alias("all_edits"))
    edits = F.get("all_edits", (F.col("place") - F.col("begin")).cast("int"))
    return placed.join(edited, ["conv_id", "stretch"]).select("conv_id", "place", "turn", "role", "text", "copies", "fault", edits.alias("edits"))


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """The turns of the repaired chats: conv_id, place and step (their order), role and text."""
    steps = repairs.select("conv_id", "place", "role", "text", F.posexplode("edits").alias("step", "done")).where(F.col("done.edit") != DELETE)
    text = F.when(F.col("done.edit") == INSERT, "").otherwise(F.col("text"))
    return steps.select("conv_id", "place", "step", F.coalesce("done.role", "role").alias("role"), text.alias("text"))


class _ChatReport:
    """Sums up the turns of one chat as they pass by."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.last_turn, self.first_turn = conv_id, 0, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.cost, self.audit, self.initial = 0, 0, [], None
        self.digest, self.written = hashlib.sha256(), False

    def add(self, turn, role: str, text: str, copies: int, fault: str | None, edits: list[dict]) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.turns, self.last_turn = self.turns + 1, turn
        if fault:
            self.faults[fault] += 1
        self.faults["blank" if fault == "blank" else "duplicate"] += copies - 1
        self.illegal += copies - 1 + (self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"))
        self.initial = role[:1]
        copies_due = copies - 1
        own_done = False
        for edit in edits:
            if own_done and copies_due:
                self.audit.append(DELETE * copies_due)
                copies_due = 0
            letter = edit["edit"]
            self.audit.append(letter)
            self.cost += COSTS[letter] + (CUT_OFF if fault == "truncated" and letter in (KEEP, REROLE) else 0)
            own_done = own_done or letter != INSERT
            if letter != DELETE:
                line = f"{edit['role'] or role}:{'' if letter == INSERT else text}"
                self.digest.update(("\n" * self.written + line).encode())
                self.written = True
        self.audit.append(DELETE * copies_due)
        self.cost += COSTS[DELETE] * (copies - 1)

    def row(self) -> tuple:
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _reports(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    report, done = None, []
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text", "copies", "fault", "edits")]
        for conv_id, *turn in zip(*columns, strict=True):
            if report is None or report.conv_id != conv_id:
                if report:
                    done.append(report.row())
                report = _ChatReport(conv_id)
            report.add(*turn)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)
            done = []
    if report:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(report.row(), schema, strict=True)], schema=schema)


def repair_reports(repairs: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """One row for each id of conv_ids: its faults, the cost and letters of its edits, and a digest of the repaired chat.

    The digest is SHA-256 over ``role:text`` lines.  It can only be taken in order,
    so the turns of a chat pass through one task, one after the other; none are held.
    A chat without turns has zeros, no letters and the digest of an empty text.
    """
    field = repairs.schema["conv_id"]
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conv_id {field.dataType.simpleString()}, {', '.join(f'{name} long' for name in names)}, audit string, repaired_sha256 string"
    arrow = pa.schema([("conv_id", to_arrow_type(field.dataType)), *((name, pa.int64()) for name in names), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    ordered = repairs.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    reports = ordered.mapInArrow(lambda batches: _reports(batches, arrow), schema)
    empty = {**dict.fromkeys(names, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return conv_ids.select("conv_id").where("conv_id is not null").distinct().join(reports, "conv_id", "left").fillna(empty)
