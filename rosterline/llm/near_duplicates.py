"""Near-duplicate documents by a chosen-path set similarity join.

Each document is the set of its distinct word shingles, summarised by minwise
tokens.  Every tree starts by grouping documents that agree on one token.  A
small node is compared exhaustively.  In a large node a central document is
found, everything close to it is compared with it, and the rest branches on
further tokens chosen by the path so far.  Independent trees repeat this until
the chance of missing a pair at the threshold is negligible.

Candidates are confirmed on the full shingle sets.  Documents that stay close
to a central one without being linked to its group are compared with the whole
group, in blocks.  So are documents just too far from the central one to leave
the node with the group, if they resemble a member of it.  Equal sets are merged
at the start, so copies cost one comparison however many they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.components import connected_components
from rosterline.llm.storage import stored
from rosterline.llm.textscan import chunks, mix, shingle_sets

#: Minwise tokens per document, and the independent trees grown from them.
TOKENS = 64
TREES = 14
#: Nodes up to this size are compared exhaustively; each level down allows three times as many, up to the
#: second number.  Larger nodes branch on so many tokens.
SMALL_NODE, SMALL_NODE_BELOW = 32, 288
BRANCHES = 2
#: Equal 4-bit token digests (of 64) that make a pair a candidate.  A pair at similarity 0.75
#: agrees on 49 on average and on fewer than 33 about once in 100,000 pairs.
MIN_AGREEING = 33
#: Documents that agree with a central one on so many digests may be similar to a member of its group.  By the triangle
#: inequality they agree on MIN_AGREEING less the digests in which the pair differs: 15 on average at similarity 0.75.
MIN_AROUND = 10
#: Documents of a node among which its central document is chosen, and documents per block of a group.
PIVOT_CHOICE = 64
BLOCK = 512

_SEEDS = (np.random.RandomState(7).randint(1, 2**62, TOKENS, dtype=np.int64).astype(np.uint64) << np.uint64(1)) | np.uint64(1)
_SKETCH = ("s0", "s1", "s2", "s3")
_SUMMARY = "doc_id long, n_shingles long, set_a long, set_b long, tokens array<int>, " + ", ".join(f"{s} long" for s in _SKETCH)


def _summary(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minwise tokens of a non-empty set and their 4-bit digests packed into four longs."""
    tokens = np.array([(found * seed).min() for seed in _SEEDS])
    tokens = (mix(tokens) >> np.uint64(32)).astype(np.uint32)
    digits = (tokens & np.uint32(15)).astype(np.uint64).reshape(4, 16)
    return tokens.view(np.int32), (digits << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(axis=1, dtype=np.uint64).view(np.int64)


def _summarise(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for chunk in chunks(batch.column("text")):
                rows = []
                for found in shingle_sets(chunk.lowered(), shingle):
                    if len(found):
                        tokens, sketch = _summary(found)
                        whole = np.array([found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)]).view(np.int64)
                        rows.append((len(found), *whole.tolist(), tokens, *sketch.tolist()))
                    else:
                        rows.append((0, *[None] * 7))
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [ids[chunk.first: chunk.first + len(chunk)].cast(pa.int64())]
                    + [pa.array(c, type=pa.list_(pa.int32()) if i == 3 else pa.int64()) for i, c in enumerate(columns)],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "tokens", *_SKETCH])

    return run


def _agreeing(left: Callable[[str], Column], right: Callable[[str], Column]) -> Column:
    """Number of equal 4-bit digests of two packed sketches."""
    def differing(x: Column) -> Column:
        folded = x.bitwiseOR(F.shiftright(x, 1)).bitwiseOR(F.shiftright(x, 2)).bitwiseOR(F.shiftright(x, 3))
        return F.bit_count(folded.bitwiseAND(F.lit(0x1111111111111111)))

    return F.lit(TOKENS) - reduce(Column.__add__, [differing(left(s).bitwiseXOR(right(s))) for s in _SKETCH])


def _central(node: pd.DataFrame) -> pd.DataFrame:
    """The document of a few that agrees most with the others; the smallest id among equals."""
    node = node.sort_values("doc_id")
    digits = (node[list(_SKETCH)].to_numpy(np.int64).view(np.uint64)[:, :, None]
              >> (np.arange(16, dtype=np.uint64) * np.uint64(4))) & np.uint64(15)
    digits = digits.reshape(len(node), TOKENS)
    best = int((digits[:, None] == digits[None]).sum(axis=(1, 2)).argmax())
    return node.iloc[[best]].rename(columns={"doc_id": "pivot", "n_shingles": "of_pivot", **{s: f"p{s}" for s in _SKETCH}})


def _similar_size(one: str, other: str, percent: int) -> Column:
    """Sets of too different sizes cannot reach the similarity."""
    return 100 * F.least(one, other) >= percent * F.greatest(one, other)


def _grow_trees(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs (a, b), and the groups (pivot, doc_id, close) found around central documents of large nodes.

    Documents that are not close went on in the node, but may be similar to one that is.
    """
    own = ["doc_id", "n_shingles", *_SKETCH]
    tokens = members.select("doc_id", "tokens")
    nodes = members.select("doc_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)),
        lambda tree: F.xxhash64(tree, F.element_at("tokens", tree + 1)))).alias("node"))
    pairs, stars, small_node = [], [], SMALL_NODE
    while True:
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        nodes = nodes.join(sizes, "node")
        if "n_shingles" not in nodes.columns:
            # At first most documents meet no other in a node, so only ids travel; sketches follow for the rest.
            nodes = nodes.join(members.select(*own), "doc_id")
        nodes = stored(nodes)
        small, large = nodes.where(F.col("size") <= small_node), nodes.where(F.col("size") > small_node).drop("size")
        left, right = small.alias("l"), small.alias("r")
        near = (_agreeing(lambda s: F.col(f"l.{s}"), lambda s: F.col(f"r.{s}")) >= MIN_AGREEING) & _similar_size("l.n_shingles", "r.n_shingles", percent)
        pairs.append(left.join(right, (F.col("l.node") == F.col("r.node")) & (F.col("l.doc_id") < F.col("r.doc_id")) & near)
                     .select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")))
        if large.isEmpty():
            break
        order = F.row_number().over(Window.partitionBy("node").orderBy(F.xxhash64("node", "doc_id"), "doc_id"))
        pivots = (large.withColumn("place", order).where(F.col("place") <= PIVOT_CHOICE).drop("place").groupBy("node")
                  .applyInPandas(_central, "node long, pivot long, of_pivot long, " + ", ".join(f"p{s} long" for s in _SKETCH)))
        agreeing = F.col("agreeing")
        seen = stored(large.join(pivots, "node").withColumn("agreeing", _agreeing(F.col, lambda s: F.col(f"p{s}")))
                      .select("node", *own, "pivot", (agreeing >= MIN_AGREEING).alias("close"), (agreeing >= MIN_AROUND).alias("around"),
                              _similar_size("n_shingles", "of_pivot", percent).alias("possible")))
        stars.append(seen.where("around and pivot <> doc_id").select("pivot", "doc_id", "close", (F.col("close") & F.col("possible")).alias("possible")))
        rest = seen.where("not close").select("node", *own)
        if small_node == SMALL_NODE:
            tokens = stored(tokens.join(rest.select("doc_id").distinct(), "doc_id", "left_semi"))
        nodes = (rest.join(tokens, "doc_id").select(*own, F.explode(F.transform(
            F.sequence(F.lit(1), F.lit(BRANCHES)), lambda branch: _child(F.col("node"), branch))).alias("node")))
        small_node = min(3 * small_node, SMALL_NODE_BELOW)
    none = members.limit(0).select(F.col("doc_id").alias("pivot"), "doc_id", F.lit(True).alias("close"), F.lit(True).alias("possible"))
    groups = stored(reduce(DataFrame.unionByName, stars, none).distinct())
    pairs.append(groups.where("possible").select(F.least("pivot", "doc_id").alias("a"), F.greatest("pivot", "doc_id").alias("b")))
    return stored(reduce(DataFrame.unionByName, pairs).distinct()), groups.select("pivot", "doc_id", "close")


def _child(node: Column, branch: Column) -> Column:
    """Key of a child node: the path so far chooses the token to branch on."""
    token = F.pmod(F.xxhash64(node, branch), F.lit(TOKENS)).cast("int")
    return F.xxhash64(node, token, F.element_at("tokens", token + 1))


def _packed(found: np.ndarray) -> bytes:
    """A sorted set in six bytes for each hash; the upper 48 bits tell the shingles of two documents apart."""
    return (found >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(packed: bytes | pa.Buffer) -> np.ndarray:
    packed = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 6)
    found = np.zeros((len(packed), 8), dtype=np.uint8)
    found[:, :6] = packed
    return found.view("<u8").ravel()


def _sets_of(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """Full shingle sets (sorted, as bytes) of the wanted documents, and perhaps of a few more.

    A bitmap of hashed ids, of at most 16 MB, spares the others the shuffle.
    """
    count = wanted.count()
    bits = 1 << min(27, max(15, (16 * count).bit_length()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    parts = (wanted.select(place.alias("place"))
             .groupBy(F.expr("place div 32768").alias("part"))
             .agg(F.bitmap_construct_agg(F.pmod("place", F.lit(32768)).cast("long")).alias("bitmap")))
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    for part, found in parts.toLocalIterator():
        bitmap[part * 4096: (part + 1) * 4096] = np.frombuffer(found, dtype=np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("place").to_numpy()
            keep = pa.array((bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)
            batch = batch.filter(keep)
            for chunk in chunks(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[chunk.first: chunk.first + len(chunk)].cast(pa.int64()),
                     pa.array([_packed(s) for s in shingle_sets(chunk.lowered(), shingle)], type=pa.binary())],
                    names=["doc_id", "shingles"])

    return docs.select("doc_id", "text", place.alias("place")).mapInArrow(run, "doc_id long, shingles binary")


def _linked(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def _confirm(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_linked(_unpacked(x.as_buffer()), _unpacked(y.as_buffer()), percent)
                    for x, y in zip(batch.column("of_a"), batch.column("of_b"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    return run


def _links_in_block(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compare the open documents of a block with its members from other components.

    A document gets one link to each component that it is linked with; the
    members of a component are connected already.
    """
    def run(block: pd.DataFrame) -> pd.DataFrame:
        members, links = block[~block["open"]], []
        if len(members):
            sets = [_unpacked(s) for s in members["shingles"]]
            sizes = np.array([len(s) for s in sets])
            joined = np.concatenate(sets)
            order = np.argsort(joined, kind="stable")
            joined, holder = joined[order], np.repeat(np.arange(len(sets)), sizes)[order]
            ids, components = members["doc_id"].to_numpy(), members["component"].to_numpy()
            for row in block[block["open"]].itertuples():
                own = _unpacked(row.shingles)
                begin = np.searchsorted(joined, own, side="left")
                found = np.searchsorted(joined, own, side="right") - begin
                places = np.repeat(begin - np.cumsum(found) + found, found) + np.arange(found.sum())
                shared = np.bincount(holder[places], minlength=len(sets))
                near = np.flatnonzero((100 * shared >= percent * (sizes + len(own) - shared)) & (components != row.component))
                links += [(row.doc_id, ids[near[first]]) for first in np.unique(components[near], return_index=True)[1]]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _blocks(size: str) -> Column:
    return F.ceil(F.col(size) / BLOCK).cast("int")


def _own_block(size: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), _blocks(size)).cast("int")


def _every_block(size: str) -> Column:
    return F.explode(F.sequence(F.lit(0), _blocks(size) - 1))


def _like_a_member(groups: DataFrame, summary: DataFrame, percent: int) -> DataFrame:
    """Documents around a group (pivot, doc_id) whose digests resemble those of a member from another component."""
    counts = (groups.groupBy("pivot").agg(F.count_if("close").alias("inside"), F.count_if(~F.col("close")).alias("outside"),
                                          (F.min("component") < F.max("component")).alias("several"))
              .where("inside > 1 and outside > 0 and several").drop("several"))
    rows = groups.join(counts, "pivot").join(summary.select("doc_id", "n_shingles", *_SKETCH), "doc_id")
    inside = rows.where("close").withColumn("row", _own_block("inside")).withColumn("col", _every_block("outside")).alias("l")
    outside = rows.where("not close").withColumn("col", _own_block("outside")).withColumn("row", _every_block("inside")).alias("r")
    same = reduce(Column.__and__, [F.col(f"l.{k}") == F.col(f"r.{k}") for k in ("pivot", "row", "col")])
    near = (_agreeing(lambda s: F.col(f"l.{s}"), lambda s: F.col(f"r.{s}")) >= MIN_AGREEING) & _similar_size("l.n_shingles", "r.n_shingles", percent)
    return outside.join(inside, same & near & (F.col("l.component") != F.col("r.component")), "left_semi").select("pivot", "doc_id").distinct()


def _links_to_groups(docs: DataFrame, summary: DataFrame, stars: DataFrame, found: DataFrame, shingle: int, percent: int) -> DataFrame | None:
    """Links between central groups and documents in or around them that no link ties to them yet."""
    groups = stars.unionByName(stars.where("close").select("pivot", F.col("pivot").alias("doc_id"), "close").distinct())
    label = F.coalesce(F.col("component"), F.col("doc_id"))
    groups = stored(groups.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                    .select("pivot", "doc_id", "close", label.alias("component")))
    groups = groups.where("close").unionByName(
        groups.where("not close").join(_like_a_member(groups, summary, percent), ["pivot", "doc_id"], "left_semi"))
    centre = groups.where("pivot = doc_id").select("pivot", F.col("component").alias("central"))
    groups = groups.join(centre, "pivot").withColumn("open", F.col("component") != F.col("central"))
    # documents around a group are compared with its members, not with each other
    groups = groups.withColumn("member", F.col("close") | ~F.col("open"))
    counts = groups.groupBy("pivot").agg(F.count_if("member").alias("members"), F.count_if("open").alias("opened")).where("opened > 0")
    groups = stored(groups.join(counts, "pivot").drop("central", "close"))
    if groups.isEmpty():
        return None
    sets = _sets_of(docs, groups.select("doc_id").distinct(), shingle)
    groups = groups.join(sets, "doc_id")
    columns = ["pivot", "doc_id", "component", "shingles"]
    as_member = groups.where("member").withColumn("row", _own_block("members")).select(*columns, F.lit(False).alias("open"), "row", _every_block("opened").alias("col"))
    as_open = groups.where("open").withColumn("col", _own_block("opened")).select(*columns, "open", _every_block("members").alias("row"), "col")
    return as_member.unionByName(as_open).groupBy("pivot", "row", "col").applyInPandas(_links_in_block(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of percent / 100 or more.

    docs needs doc_id (unique, not null) and text; other columns are ignored.
    Words are runs of characters other than ASCII white space, A-Z in lower case.
    Returns one row per document: doc_id, n_shingles (size of its set),
    component_id (smallest doc_id reachable over links, itself included) and kept
    (true for that smallest document).  Texts with fewer words than a shingle
    count as one shingle.  Null texts and texts without words have an empty set
    and are linked with nothing.  An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summary = stored(docs.mapInArrow(_summarise(shingle), _SUMMARY))
    same = ["n_shingles", "set_a", "set_b"]
    classes = summary.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    of_class = stored(summary.select("doc_id", *same).join(classes, same, "left")
                      .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")))
    distinct = summary.join(of_class.where("doc_id = first and n_shingles > 0").select("doc_id"), "doc_id", "left_semi")

    pairs, stars = _grow_trees(distinct, percent)
    wanted = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    sets = stored(_sets_of(docs, wanted, shingle))
    links = stored(pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
                   .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
                   .select("a", "b", "of_a", "of_b").mapInArrow(_confirm(percent), "a long, b long"))
    found = stored(connected_components(links))
    more = _links_to_groups(docs, summary, stars, found, shingle, percent)
    if more is not None:
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    found = found.select(F.col("node").alias("first"), "component")
    component = F.coalesce("component", "first")
    return (of_class.join(found, "first", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))
