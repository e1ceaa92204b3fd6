"""Near-duplicate documents by SimHash fingerprints, found with the generalised pigeonhole principle.

The 64 bits of a fingerprint are put into parts, correlated bits together.  Each
part gets a threshold of its own, such that two fingerprints that differ in few
bits are within the threshold of at least one part.  The cuts between parts and
their thresholds are the ones with the fewest estimated candidates, found by
dynamic programming over the statistics of all fingerprints.  Fingerprints that
agree on a part, up to its threshold, are candidates and are compared in full.

Where very many fingerprints agree on a part, they are not compared with each
other.  Each is listed under every value one bit away instead: two fingerprints
meet there if and only if they differ in at most two bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rosterline.llm.components import connected_components
from rosterline.llm.storage import stored
from rosterline.llm.textscan import TextChunk, chunks

BITS = 64
#: Words of a shingle, and the seed of its hash.
SHINGLE_WORDS, SEED = 3, 42
#: Most bits in which linked fingerprints differ.
MAX_DISTANCE = 2
#: More fingerprints than these that agree on a part are linked by way of the values around them.
CROWDED = 32
#: Cost of writing one fingerprint under one key, in comparisons of two fingerprints.
KEY_COST = 20

_HASHED_AT_ONCE = 1 << 16


def _bit_counts(chunk: TextChunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text how many of its shingles' hashes have each bit set, and the number of shingles."""
    chunk = chunk.lowered()
    start, end = chunk.words()
    text = chunk.text_of(start)
    words = np.bincount(text, minlength=len(chunk))
    first = np.flatnonzero(np.arange(len(start)) + np.minimum(size, words[text]) <= np.cumsum(words)[text])
    last = first + np.minimum(size, words[text[first]]) - 1
    data = chunk.data.copy()
    data[(data >= 0x09) & (data <= 0x0D)] = 0x20
    data = data.tobytes()
    gaps = np.concatenate([[0], np.cumsum(start[1:] - end[:-1] != 1)]) if len(start) else start
    ones = np.zeros((len(chunk), BITS), dtype=np.int64)
    for at in range(0, len(first), _HASHED_AT_ONCE):
        a, b = first[at: at + _HASHED_AT_ONCE], last[at: at + _HASHED_AT_ONCE]
        spans = zip(start[a].tolist(), end[b].tolist(), (gaps[a] == gaps[b]).tolist(), strict=True)
        hashes = np.fromiter((xxh64_intdigest(data[s:e] if plain else b" ".join(data[s:e].split()), SEED) for s, e, plain in spans),
                             dtype="<u8", count=len(a))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        texts, cuts = np.unique(text[a], return_index=True)
        ones[texts] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int64)
    return ones, np.bincount(text[first], minlength=len(chunk))


def _fingerprints(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros(0, dtype=np.int64)]
        for chunk in chunks(batch.column("text")):
            ones, shingles = _bit_counts(chunk, size)
            bits = (2 * ones > shingles[:, None]).astype(np.uint8)
            found.append(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(found))], ["doc_id", "fingerprint"])


def simhash(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the 64-bit fingerprint (a signed long) of every whole text.

    A-Z are lower-cased and words joined by one space.  A text with fewer words
    than a shingle is one shingle; one without words, or null, has fingerprint 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(partial(_fingerprints, size=size), f"doc_id {kind}, fingerprint long")


def _set_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = np.zeros((BITS, BITS), dtype=np.int64), 0
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        total += np.rint(bits.T @ bits).astype(np.int64)
        rows += len(values)
    yield pa.RecordBatch.from_arrays([pa.array([[rows, *total.ravel().tolist()]], pa.list_(pa.int64()))], ["counts"])


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits how many have both set."""
    counts = prints.select("fingerprint").mapInArrow(_set_together, "counts array<long>")
    sums = counts.select(F.posexplode("counts").alias("n", "count")).groupBy("n").agg(F.sum("count").alias("count")).orderBy("n").collect()
    values = [row["count"] for row in sums] or [0] * (BITS * BITS + 1)
    return values[0], np.array(values[1:], dtype=np.int64).reshape(BITS, BITS)


def _chain(both: np.ndarray) -> list[int]:
    """All bits in an order that puts each next to the one it is correlated with most."""
    share = np.diag(both)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(both - np.outer(share, share)) / np.outer(spread, spread)
    order = [0]
    while len(order) < BITS:
        left = [b for b in range(BITS) if b not in order]
        order.append(max(left, key=lambda b: related[order[-1], b]))
    return order


def _distance_chances(both: np.ndarray, order: list[int], begin: int, most: int) -> Iterator[np.ndarray]:
    """Chance that two fingerprints differ in 0 to ``most`` bits of order[begin:end], for each end.

    Whether a bit differs is taken to depend on the bit before it alone.
    """
    share = np.diag(both)
    differ = 2 * share * (1 - share)
    first = order[begin]
    chances = np.zeros((most + 1, 2))
    chances[0, 0], chances[1, 1] = 1 - differ[first], differ[first]
    yield chances.sum(axis=1)
    for a, b in zip(order[begin:], order[begin + 1:], strict=False):
        set_both = both[a, b]
        only_a, only_b = share[a] - set_both, share[b] - set_both
        neither = 1 - set_both - only_a - only_b
        joint = np.array([[set_both**2 + only_a**2 + only_b**2 + neither**2, 2 * (set_both * only_a + only_b * neither)],
                          [2 * (set_both * only_b + only_a * neither), 2 * (set_both * neither + only_a * only_b)]])
        step = joint / np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)
        moved = chances @ step
        chances = np.stack([moved[:, 0], np.concatenate([[0.0], moved[:-1, 1]])], axis=1)
        yield chances.sum(axis=1)


def plan_parts(rows: int, together: np.ndarray, distance: int = MAX_DISTANCE) -> list[tuple[list[int], int]]:
    """Parts of the bits with their thresholds, at the least estimated cost.

    Thresholds plus one add up to ``distance`` plus one.  So two fingerprints
    beyond the threshold of every part would differ in more than ``distance`` bits.
    """
    both = together / max(rows, 1)
    order = _chain(both)
    best: dict[tuple[int, int], tuple[float, list]] = {(0, 0): (0.0, [])}
    for begin in range(BITS):
        for width, chances in enumerate(_distance_chances(both, order, begin, distance), 1):
            for threshold in range(min(distance, width) + 1):
                met = sum(chances[d] * comb(width - d, threshold - d) for d in range(threshold + 1))
                cost = KEY_COST * rows * comb(width, threshold) + rows * rows / 2 * met
                for spent in range(distance + 1 - threshold):
                    if (begin, spent) in best:
                        so_far, parts = best[begin, spent]
                        key = (begin + width, spent + threshold + 1)
                        if key not in best or so_far + cost < best[key][0]:
                            best[key] = (so_far + cost, [*parts, (order[begin: begin + width], threshold)])
    return best[BITS, distance + 1][1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def probe_masks(parts: list[tuple[list[int], int]]) -> list[int]:
    """Bits to compare, one mask for each way to leave out as many bits of a part as its threshold allows."""
    return [_signed(sum(1 << bit for bit in bits if bit not in without)) for bits, threshold in parts for without in combinations(bits, threshold)]


def close_fingerprints(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Links a, b between distinct fingerprints that differ in up to MAX_DISTANCE bits.

    Every two close fingerprints are connected, by a direct link or by others.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(n).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")).alias("value"))
                               for n, mask in enumerate(masks)])).alias("key")
    keyed = prints.select("fingerprint", keys)
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    keyed = stored(keyed.join(shared, "key"))
    few = keyed.where(F.col("members") <= CROWDED).groupBy("key").agg(F.collect_list("fingerprint").alias("all"))
    close = lambda a: lambda b: (b > a) & (F.bit_count(a.bitwiseXOR(b)) <= MAX_DISTANCE)
    pairs = F.flatten(F.transform("all", lambda a: F.transform(F.filter("all", close(a)), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    links = few.select(F.inline(pairs))
    around = F.explode(F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(F.lit(_signed(1 << bit)).cast("long")) for bit in range(BITS)]))
    crowd = keyed.where(F.col("members") > CROWDED).select("fingerprint").distinct().select("fingerprint", around.alias("value"))
    # Distinct fingerprints: no more than BITS + 1 of them are within one bit of a value.
    meeting = crowd.groupBy("value").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    return links.unionByName(meeting.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b"))


def simhash_groups(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents are linked if their fingerprints differ in up to MAX_DISTANCE bits,
    and component_id is the smallest doc_id that can be reached.  Documents with a
    null doc_id are returned too and may connect others; rows that share a doc_id
    are each returned.  docs needs doc_id and text; other columns are ignored.
    """
    prints = stored(simhash(docs))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")))
    links = close_fingerprints(distinct, probe_masks(plan_parts(*bit_statistics(distinct))))
    members = connected_components(links).select(F.col("node").alias("fingerprint"), F.col("component").alias("root"))
    members = distinct.join(members, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = members.groupBy("root").agg(F.min("lowest").alias("component_id"))
    groups = members.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
