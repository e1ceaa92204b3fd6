"""Alignment of two tokenizers: which tokens stand for the same stretch of text, and how often across a corpus.

Both tokenizers cut a text into bytes; offsets where tokens of both end cut it
into groups, and every token of one side is linked with every token of the other
in its group.  A pair of tokens counts once for each document that links it.

Counting is external.  Tasks gather the pairs of many documents into runs: sorted
distinct pairs with their numbers of documents, cut by the first token into radix
pieces and compressed with zstd.  Spark brings the pieces of a radix together, where a
heap merges them in the order of the first token.  So all pairs of a token
pass next to each other, its highest count is known at once, and the counts stream
back to the runs, which add them up for each document.  What travels grows with
the distinct pairs of a run, not with its text.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rosterline.llm.storage import stored

#: Pieces that the pairs are cut into by their first token.  A task holds one radix, about 200 MB compressed
#: for each TB of text at this number; more of them make it less.
RADIXES = 512
#: Pairs of documents and tokens after which a run is full.
RUN_PAIRS = 1 << 20

# How byte-level vocabularies split a text before merging bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_SENT_BACK_AT_ONCE = 1 << 20


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level_tokenizer(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """Encoder and token bytes of a byte-level BPE file whose ids are in the order of its merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"] for token in spec.get("added_tokens", ())}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): n for token, n in spec["model"]["vocab"].items() if token not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, n in ranks.items():
        tokens[n] = token
    return tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}), tokens


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """Encoder and token bytes of a SentencePiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(n) for n in range(model.get_piece_size())]
    return model, [bytes([int(p[3:-1], 16)]) if model.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(pieces)]


class _Aligner:
    """Tokenizes and aligns one text at a time."""

    def __init__(self, byte_level_path: str, piece_path: str):
        self._a, a_bytes = byte_level_tokenizer(byte_level_path)
        self._b, self._b_bytes = piece_tokenizer(piece_path)
        self._a_sizes = np.array([len(t) for t in a_bytes])
        self._b_sizes = np.array([len(t) for t in self._b_bytes])
        digits = [str(n).encode().ljust(7, b"\0") for n in range(max(len(a_bytes), len(self._b_bytes)))]
        self._digits = np.frombuffer(b"".join(digits), dtype=np.uint8).reshape(-1, 7)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both sides, or None if the text has none or a side does not give back its bytes."""
        if not text:
            return None
        whole = (" " + text).encode()
        a = self._a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
        pieces = self._b.encode(text)
        if self._a_sizes[a].sum() != len(whole) or b"".join(map(self._b_bytes.__getitem__, pieces)) != whole:
            return None
        return a, np.array(pieces, dtype=np.int64)

    def align(self, text: str | None) -> tuple[list, np.ndarray, np.ndarray]:
        """Measures and digest of a text, its distinct linked pairs in order, and how often each is linked."""
        found = self.tokens(text)
        if found is None:
            return [0, 0, 0, 0, ""], np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        a, b = found
        a_end, b_end = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        ends = np.zeros(a_end[-1] + 1, dtype=np.int8)
        ends[a_end] = 1
        ends[b_end] += 1
        group = np.cumsum(ends == 2)
        a_group, b_group = group[a_end - 1], group[b_end - 1]
        groups = int(group[-1])
        a_count, b_count = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
        digest = self._digest(a, b, a_group, b_group, a_count, b_count)
        links = int((a_count * b_count).sum())
        pairs, times = _linked(a, b, a_group, b_group)
        return [len(a), len(b), groups, links, digest], pairs, times

    def _digest(self, a, b, a_group, b_group, a_count, b_count) -> str:
        """SHA-256 of the groups, written as ids of one side, |, ids of the other, with ; between groups."""
        a_place = np.arange(len(a)) + (np.cumsum(b_count) - b_count)[a_group]
        b_place = np.arange(len(b)) + np.cumsum(a_count)[b_group]
        written = np.empty((len(a) + len(b), 7), dtype=np.uint8)
        written[a_place], written[b_place] = self._digits[a], self._digits[b]
        written[:, 6] = ord(",")
        written[np.cumsum(a_count) + np.cumsum(b_count) - b_count - 1, 6] = ord("|")
        written[np.cumsum(a_count) + np.cumsum(b_count) - 1, 6] = ord(";")
        written[-1, 6] = 0
        return hashlib.sha256(written[written != 0].tobytes()).hexdigest()


def _linked(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs (first id in the upper bits) linked in any group, and how often."""
    a, a_times = np.unique(a_group << 32 | a, return_counts=True) if len(a) > 2 * a_group[-1] + 64 else (a_group << 32 | a, np.ones_like(a))
    b, b_times = np.unique(b_group << 32 | b, return_counts=True) if len(b) > 2 * b_group[-1] + 64 else (b_group << 32 | b, np.ones_like(b))
    b_count = np.bincount(b >> 32)
    partners = b_count[a >> 32]
    each_a = np.repeat(np.arange(len(a)), partners)
    nth = np.arange(len(each_a)) - np.repeat(np.cumsum(partners) - partners, partners)
    each_b = (np.cumsum(b_count) - b_count)[a >> 32][each_a] + nth
    pairs, which = np.unique((a[each_a] & 0xFFFFFFFF) << 32 | b[each_b] & 0xFFFFFFFF, return_inverse=True)
    times = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(times, which, a_times[each_a] * b_times[each_b])
    return pairs, times


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 64-bit numbers: differences, equal bytes next to each other."""
    steps = np.diff(numbers, prepend=0).astype("<i8")
    return zstandard.ZstdCompressor(level=1).compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    columns = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=np.uint8)
    return np.cumsum(np.ascontiguousarray(columns.reshape(8, -1).T).view("<i8").ravel())


def _run(number: int, docs: list[tuple], radixes: int) -> dict:
    """A run of documents: its pairs in pieces, and which of them each document has."""
    pairs, place, holders = np.unique(np.concatenate([d[2] for d in docs]), return_inverse=True, return_counts=True)
    radix = (pairs >> 32) % radixes
    order = np.argsort(radix, kind="stable")
    new_place = np.empty_like(order)
    new_place[order] = np.arange(len(order))
    cuts = np.flatnonzero(np.diff(radix[order], prepend=-1))
    pieces = [{"radix": int(radix[part[0]]), "pairs": _pack(pairs[part]), "holders": _pack(holders[part])}
              for part in np.split(order, cuts[1:])] if len(pairs) else []
    return {"run": number, "doc_ids": [d[0] for d in docs], "measures": [m for d in docs for m in d[1][:4]], "digests": [d[1][4] for d in docs],
            "sizes": [len(d[2]) for d in docs], "places": _pack(new_place[place]), "times": _pack(np.concatenate([d[3] for d in docs])), "pieces": pieces}


def _runs(batches: Iterator[pa.RecordBatch], paths: tuple[str, str], radixes: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    aligner, docs, held = _Aligner(*paths), [], 0
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            measures, pairs, times = aligner.align(text.as_py())
            docs.append((doc_id, measures, pairs, times))
            held += len(pairs) + 16
            if held >= RUN_PAIRS:
                yield pa.RecordBatch.from_pylist([_run(number, docs, radixes)], schema=schema)
                number, docs, held = number + 1, [], 0
    if docs:
        yield pa.RecordBatch.from_pylist([_run(number, docs, radixes)], schema=schema)


def _entries(run: int, pairs: bytes, holders: bytes) -> Iterator[tuple[int, int, int]]:
    """Pairs of a piece in order, as (pair, run, documents)."""
    pairs, holders = _unpack(pairs), _unpack(holders)
    for at in range(0, len(pairs), 256):
        for pair, documents in zip(pairs[at: at + 256].tolist(), holders[at: at + 256].tolist(), strict=True):
            yield pair, run, documents


def _radix_counts(pieces: list[tuple[int, bytes, bytes]]) -> Iterator[list[dict]]:
    """Merge the pieces of a radix; for every run the counts of its pairs in their order, doubled, plus 1 for the highest of a token."""
    back: dict[int, list[int]] = {}
    waiting = part = 0
    merged = heapq.merge(*(_entries(*piece) for piece in pieces))
    for _, of_token in groupby(merged, key=lambda entry: entry[0] >> 32):
        counts = [(sum(documents for _, _, documents in entries), entries) for _, entries in
                  ((pair, list(same)) for pair, same in groupby(of_token, key=lambda entry: entry[0]))]
        highest = max(count for count, _ in counts)
        for count, entries in counts:
            for _, run, _ in entries:
                back.setdefault(run, []).append(2 * count + (count == highest))
            waiting += len(entries)
        if waiting >= _SENT_BACK_AT_ONCE:
            yield [{"run": run, "part": part, "counts": _pack(np.array(found))} for run, found in back.items()]
            back, waiting, part = {}, 0, part + 1
    yield [{"run": run, "part": part, "counts": _pack(np.array(found))} for run, found in back.items()]


def _merged_counts(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(batch.column(n).to_pylist() for n in ("radix", "run", "pairs", "holders")), strict=True))
    for radix, pieces in groupby(rows, key=lambda row: row[0]):
        for counts in _radix_counts([piece[1:] for piece in pieces]):
            yield pa.RecordBatch.from_pylist([{"radix": radix, **row} for row in counts], schema=schema)


def _document_sums(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for n in range(batch.num_rows):
            run = {name: batch.column(name)[n].as_py() for name in batch.schema.names}
            counts = [_unpack(part["counts"]) for part in sorted(run["counts"] or [], key=lambda part: (part["radix"], part["part"]))]
            counts = np.concatenate([np.zeros(0, dtype=np.int64), *counts])[_unpack(run["places"])]
            times, ends = _unpack(run["times"]), np.cumsum(run["sizes"])
            sums = [np.diff(np.concatenate([[0], np.cumsum(times * part)])[ends], prepend=0) for part in (counts & 1, counts >> 1)]
            measures = np.array(run["measures"], dtype=np.int64).reshape(-1, len(_MEASURES)).T
            columns = [run["doc_ids"], *measures, *sums, run["digests"]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def align_tokenizers(docs: DataFrame, byte_level_path: str, piece_path: str, radixes: int = RADIXES) -> DataFrame:
    """Alignment measures of every document.

    docs needs doc_id and text; other columns are ignored, and rows with null or
    repeated ids are returned as they are.  The paths name a byte-level BPE file
    (its side is a) and a SentencePiece model (b) on every executor.  A text is
    encoded with a space before it and without special tokens.  Null and empty
    texts, and texts that a side does not give back byte for byte, have no tokens.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose pair
    is in as many documents as any pair of its a token), count_sum (documents of the pair,
    summed over links) and groups_sha256.
    """
    field = docs.schema["doc_id"]
    kind, arrow_kind = field.dataType.simpleString(), to_arrow_type(field.dataType)
    long, binary = pa.int64(), pa.binary()
    piece = pa.struct([("radix", pa.int32()), ("pairs", binary), ("holders", binary)])
    run_schema = pa.schema([("run", long), ("doc_ids", pa.list_(arrow_kind)), ("measures", pa.list_(long)), ("digests", pa.list_(pa.string())),
                            ("sizes", pa.list_(long)), ("places", binary), ("times", binary), ("pieces", pa.list_(piece))])
    count_schema = pa.schema([("radix", pa.int32()), ("run", long), ("part", pa.int32()), ("counts", binary)])
    sums = [*_MEASURES, "n_best", "count_sum"]
    sum_schema = pa.schema([("doc_id", arrow_kind), *((name, long) for name in sums), ("groups_sha256", pa.string())])

    runs = stored(docs.select("doc_id", "text").mapInArrow(
        partial(_runs, paths=(byte_level_path, piece_path), radixes=radixes, schema=run_schema),
        f"run long, doc_ids array<{kind}>, measures array<long>, digests array<string>, sizes array<long>, places binary, times binary, "
        "pieces array<struct<radix:int,pairs:binary,holders:binary>>"))
    pieces = runs.select("run", F.inline("pieces")).repartition("radix").sortWithinPartitions("radix", "run")
    counts = pieces.select("radix", "run", "pairs", "holders").mapInArrow(partial(_merged_counts, schema=count_schema), "radix int, run long, part int, counts binary")
    counts = counts.groupBy("run").agg(F.collect_list(F.struct("radix", "part", "counts")).alias("counts"))
    return runs.drop("pieces").join(counts, "run", "left").mapInArrow(
        partial(_document_sums, schema=sum_schema), f"doc_id {kind}, {', '.join(f'{name} long' for name in sums)}, groups_sha256 string")
