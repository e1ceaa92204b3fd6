"""Repair of chats against trying every edit, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from rosterline.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, place int, edits string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def brute_report(turns: list[tuple]) -> tuple:
    """All repairs of least cost, kept with their letters; turns are in order."""
    seen, faults, kinds = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for _, role, text in turns:
        words = text.strip(" \t\n\r\x0b\x0c")
        kind = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        kinds.append(kind)
        if kind:
            faults[kind] += 1
    best = {"": (0, "", ())}

    def offer(ways, state, way):
        if state not in ways or way[:2] < ways[state][:2]:
            ways[state] = way

    for (_, role, text), kind in zip(turns, kinds, strict=True):
        ways: dict = {}
        for state, (cost, letters, lines) in best.items():
            for _ in range(4):
                offer(ways, state, (cost + 4, letters + "D", lines))
                if kind not in ("blank", "duplicate"):
                    kept = cost + 3 * (kind == "truncated")
                    if role[:1] == NEXT[state] or (role[:1] == "s" and not state):
                        offer(ways, role[:1], (kept, letters + "K", (*lines, f"{role}:{text}")))
                    offer(ways, NEXT[state], (kept + 3, letters + "R", (*lines, f"{ROLES[NEXT[state]]}:{text}")))
                state = NEXT[state]
                cost, letters, lines = cost + 3, letters + "I", (*lines, f"{ROLES[state]}:")
        best = ways
    ends = []
    for state, (cost, letters, lines) in best.items():
        while state not in ("", "a"):
            state = NEXT[state]
            cost, letters, lines = cost + 3, letters + "I", (*lines, f"{ROLES[state]}:")
        ends.append((cost, letters, lines))
    cost, letters, lines = min(ends)
    numbers = {turn for turn, _, _ in turns if turn is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *faults.values(), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def chats() -> dict[int, list[tuple]]:
    """Made-up chats with nulls, repeated rows, repeated numbers and one of many turns."""
    draw = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "well", " \n", "", "Yes.", None, "So it is.\n"]
    made = {}
    for conv_id in range(150):
        turns = []
        for n in range(700 if conv_id == 3 else draw.randint(1, 7)):
            role = draw.choice(["user", "assistant", "system", "tool", None]) if draw.random() < 0.4 else ["user", "assistant"][n % 2]
            text = draw.choice(texts) if draw.random() < 0.5 else f"Answer {draw.random()}."
            turns += [(None if draw.random() < 0.05 else n - draw.randint(0, 1), role, text)] * draw.choice([1, 1, 1, 1, 3])
        made[conv_id] = turns
    return made


@pytest.mark.parametrize("block_bits", [1, 12])
def test_repairs_equal_the_best_of_all_edits(spark, monkeypatch, chats, block_bits):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", block_bits)
    rows = [(conv_id, *turn, 0, "x") for conv_id, turns in chats.items() for turn in turns]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "Hi.", 0, "x")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(n,) for n in [*chats, 999]], "conv_id long")
    repairs = conversation_repair.repair_conversations(turns)
    found = {row[0]: tuple(row[1:]) for row in conversation_repair.repair_reports(repairs, ids).collect()}
    for conv_id, turns in chats.items():
        ordered = sorted(((turn, role or "", text or "") for turn, role, text in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        assert found[conv_id] == brute_report(ordered), conv_id
    assert found[999] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    repaired: dict = {}
    for turn in conversation_repair.repaired_turns(repairs).orderBy("conv_id", "place", "step").collect():
        repaired.setdefault(turn.conv_id, []).append(turn)
    for conv_id, turns in repaired.items():
        assert re.fullmatch("s?(ua)+", "".join(t.role[0] for t in turns))
        assert found[conv_id][-1] == hashlib.sha256("\n".join(f"{t.role}:{t.text}" for t in turns).encode()).hexdigest()


def test_no_turns_at_all(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_reports(conversation_repair.repair_conversations(empty), empty).isEmpty()
