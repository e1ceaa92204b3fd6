"""Vectorised scanning of whole texts inside Arrow tasks.

A batch of texts is one byte buffer.  Words, lines and word windows are found
and hashed with array operations over that buffer, so the cost is a few passes
over the bytes whatever the number of words.  Hashes are 64 bits wide, depend on
the content only and are equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.RandomState(20240607).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_POWERS: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"], _POWERS["down"]


class ByteHashes:
    """Hashes of any stretches of one byte buffer."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


@dataclass
class TextChunk:
    """Neighbouring texts of a batch: their bytes, and where each text begins (the end comes last)."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text_of(self, position: np.ndarray) -> np.ndarray:
        """Index in the chunk of the text that holds each byte position."""
        return np.searchsorted(self.bounds, position, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word ``[^\\x20\\x09-\\x0D]+``."""
        if not len(self.data):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        solid = ~_SPACE[self.data]
        before = np.empty_like(solid)
        before[0], before[1:] = False, solid[:-1]
        inner = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        before[inner] = False
        after = np.empty_like(solid)
        after[-1], after[:-1] = False, solid[1:]
        after[inner - 1] = False
        return np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1

    def lowered(self) -> TextChunk:
        """The same texts with A-Z in lower case."""
        return TextChunk(self.first, _LOWER[self.data], self.bounds)


def chunks(texts: pa.Array) -> Iterator[TextChunk]:
    """Split a batch of texts into chunks of about CHUNK_BYTES; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextChunk(first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` neighbouring words of one text; returns hashes and first words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k: k + n]
    whole = np.flatnonzero(text[:n] == text[size - 1:])
    return mix(total[whole]), whole


def shingle_sets(chunk: TextChunk, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct word windows of every text of the chunk.

    A text with fewer than ``size`` words has its whole word sequence as its one
    window; a text without words has none.
    """
    start, end = chunk.words()
    text = chunk.text_of(start)
    words = ByteHashes(chunk.data).of(start, end)
    hashes, first = windows(words, text, size)
    cuts = np.searchsorted(text[first], np.arange(len(chunk) + 1))
    word_cuts = np.searchsorted(text, np.arange(len(chunk) + 1))
    for i in range(len(chunk)):
        if cuts[i] < cuts[i + 1]:
            yield np.unique(hashes[cuts[i]: cuts[i + 1]])
        elif word_cuts[i] < word_cuts[i + 1]:
            own = words[word_cuts[i]: word_cuts[i + 1]]
            yield windows(own, np.zeros(len(own), dtype=np.int64), len(own))[0] + np.uint64(len(own))
        else:
            yield np.zeros(0, dtype=np.uint64)
