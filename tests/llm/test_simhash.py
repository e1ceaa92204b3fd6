"""SimHash groups against comparing all fingerprints, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rosterline.llm import simhash


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i: i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(ids: list, prints: list[int], distance: int = 2) -> list:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if group[i] != group[j] and (a ^ b).bit_count() <= distance:
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((n for n, own in zip(ids, group, strict=True) if own == g and n is not None), default=None) for g in set(group)}
    return [lowest[g] for g in group]


def test_documents(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdeÄß") for _ in range(draw.randint(1, 9)))
    long = [word() for _ in range(4000)]
    texts = [None, "", " \t\n", "One", "one", "one  TWO", "one two", "one\ttwo\n three", "one two three", " ".join(long), " ".join([*long[:-1], "x"]), "\n".join(long)]
    texts += [" ".join(word() for _ in range(draw.randint(1, 40))) for _ in range(60)]
    rows = [(None if n % 13 == 5 else n - n % 9 // 8, text, "x", "y") for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id string")
    prints = [brute_fingerprint(text) for text in texts]
    expected = zip([row[0] for row in rows], (f"{p:016x}" for p in prints), brute_components([row[0] for row in rows], prints), strict=True)
    assert sorted(map(repr, map(tuple, simhash.simhash_groups(docs).collect()))) == sorted(map(repr, expected))
    assert simhash.simhash_groups(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("crowded", [2, 32])
def test_close_fingerprints_are_connected(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw = random.Random(4)
    centres = [draw.getrandbits(64) for _ in range(6)]
    prints = {centre ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(0, 5))}) for centre in centres for _ in range(120)}
    prints = sorted(prints | {draw.getrandbits(64) for _ in range(300)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    rows, together = simhash.bit_statistics(table)
    bits = np.array([[p >> bit & 1 for bit in range(64)] for p in prints])
    assert rows == len(prints) and (together == bits.T @ bits).all()
    links = simhash.close_fingerprints(table, simhash.probe_masks(simhash.plan_parts(rows, together))).collect()
    assert all((a ^ b) % (1 << 64) and ((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in links)
    group = {p: p for p in signed}
    for a, b in links:
        if group[a] != group[b]:
            old, new = group[a], group[b]
            group = {p: new if g == old else g for p, g in group.items()}
    expected = brute_components(signed, prints)
    assert len(set(zip(expected, group.values(), strict=True))) == len(set(expected)) == len(set(group.values()))


@pytest.mark.parametrize("rows", [1, 10**6, 10**10, 10**13])
def test_every_close_pair_agrees_on_a_mask(rows):
    """With more fingerprints fewer, longer keys are chosen; none of the choices may miss a pair."""
    together = (np.full((64, 64), 0.25) + 0.25 * np.eye(64)) * rows
    parts = simhash.plan_parts(rows, together)
    assert sorted(bit for bits, _ in parts for bit in bits) == list(range(64))
    assert sum(threshold + 1 for _, threshold in parts) == simhash.MAX_DISTANCE + 1
    masks = simhash.probe_masks(parts)
    for a in range(64):
        for b in range(64):
            assert any(not mask & (1 << a | 1 << b) for mask in masks)
