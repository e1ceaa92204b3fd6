"""Benchmark items that leaked into a corpus, with a few edits at most.

An item with at most k edits keeps one of its k + 1 pieces unchanged.  One pass
over the texts finds all pieces of all items exactly, and Myers' bit-parallel
edit distance verifies the item around each hit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits allowed per hundred characters of an item.
EDIT_PERCENT = 5
#: Characters of items that one pass looks for; more items take more passes.
PASS_CHARS = 4_000_000


def _folded(text: str) -> str:
    """Lower case without a change of length."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) != 1 else c.lower() for c in text)


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of item to any stretch of text, and the end of the first such stretch.

    Myers' algorithm keeps a column of the distance table in the bits of two
    integers and moves on by one character with a few operations on them.
    """
    size = len(item)
    if not size:
        return 0, 0
    full, last = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    rises, falls, score = full, 0, size
    best, end = size, 0
    for i, c in enumerate(text, 1):
        same = places.get(c, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | ~(level | rises) & full, rises & level
        score += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | ~(same | falls | up) & full, up & (same | falls)
        if score < best:
            best, end = score, i
    return best, end


class ItemFinder:
    """Finds items (id and text) in texts, with up to percent edits per hundred characters."""

    def __init__(self, items: list[tuple[int, str]], percent: int = EDIT_PERCENT):
        self._items = [(i, _folded(t), len(t) * percent // 100) for i, t in items if t]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, edits) in enumerate(self._items):
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                pieces.setdefault(text[a:b], []).append((n, a))
        self._pieces = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self._pieces.add_word(piece, (len(piece), owners))
        if pieces:
            self._pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Item id, start, end and distance of every place where an item occurs, overlaps of one item merged."""
        if not text or not len(self._pieces):
            return []
        text, found = _folded(text), []
        done: dict[int, int] = {}
        hits = sorted((end + 1 - size, offset, n) for end, (size, owners) in self._pieces.iter(text) for n, offset in owners)
        for place, offset, n in hits:
            item_id, item, edits = self._items[n]
            if place < done.get(n, 0):
                continue
            low = max(place - offset - edits, done.get(n, 0))
            window = text[low: place - offset + len(item) + edits]
            distance, end = best_match(item, window)
            if distance <= edits:
                back = best_match(item[::-1], window[:end][::-1])[1]
                found.append((item_id, low + end - back, low + end, distance))
                done[n] = low + end
        return found


def _finders(items: DataFrame, percent: int) -> Iterator[ItemFinder]:
    """One finder for each pass; a pass looks for PASS_CHARS characters of items."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.length("text") > 0).distinct()
    passes = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS)
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n)
        yield ItemFinder(sorted((r.item_id, r.text) for r in part.collect() if r.item_id is not None), percent)


def _report(finder: ItemFinder) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc.as_py(), *hit) for doc, text in zip(batch.column("doc_id"), batch.column("text"), strict=True)
                    for hit in finder.find(text.as_py())]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in columns],
                                             names=["doc_id", "item_id", "start", "end", "distance"])

    return run


def find_leaks(docs: DataFrame, items: DataFrame, percent: int = EDIT_PERCENT) -> DataFrame:
    """Every place where a benchmark item occurs in a document, with up to percent edits per hundred characters.

    docs needs doc_id and text, items item_id and text; other columns are ignored.
    Returns doc_id, item_id, start and end (code points, end exclusive) and distance.
    Case does not matter.  Null and empty texts, on either side, match nothing.
    Repeated rows are reported each.  Without items or documents the result is empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, start long, end long, distance long"
    found = docs.sparkSession.createDataFrame([], schema)
    for finder in _finders(items, percent):
        found = found.unionByName(docs.mapInArrow(_report(finder), schema))
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, percent: int = EDIT_PERCENT) -> DataFrame:
    """The rows of docs in which find_leaks finds nothing, with all their columns and without a shuffle."""
    for finder in _finders(items, percent):
        def run(batches: Iterator[pa.RecordBatch], finder: ItemFinder = finder) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(np.array([not finder.find(t.as_py()) for t in batch.column("text")], dtype=bool)))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
