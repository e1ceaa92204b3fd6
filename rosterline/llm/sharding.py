"""Shards of equal size by a k-d tree over document metadata.

The tree is grown level by level.  Each node holds a number of shards and is cut
along the dimension in which its documents spread widest, at the weighted
quantile that gives either side its share of the bytes.  Quantiles come from
histograms that Spark sums over all documents and that are refined around the
cut, so a level costs a few passes over a narrow table and the driver sees only
bin sums.  Documents that are equal in every dimension are ordered by a hash of
their text, then of their id.  A cut falls between two texts, so equal ones stay
together, unless that would make the sizes of shards too uneven.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterline.llm.storage import stored

#: A position joins three parts of this many bits: dimension, text hash and id hash.
PART_BITS = 21
#: Bits that each pass adds to a cut, from the top of the position.
PASSES = (11, 10, 11, 10, 11, 10)
#: A cut may miss its share by this part of a shard's bytes.
TOLERANCE = 0.002
#: It may miss it by this part where that keeps equal texts together.
TEXT_TOLERANCE = 0.1
#: Parts of a shard that are numbered side by side.
SLOT_PARTS = 64
ROW_BYTES = 16


@dataclass
class _Node:
    """A run of shards still held together, and the cut being searched for it."""

    first: int
    shards: int
    dimension: int = 0
    low: int = 0
    below: float = 0.0
    target: float = 0.0
    cut: int | None = None


def _positions(dimensions: Mapping[str, Column], ranges: dict[str, tuple[float, float]]) -> Column:
    """Position of a document in every dimension, scaled to the range of the whole table; nulls come first."""
    top, ties = (1 << PART_BITS) - 1, F.crc32(F.coalesce(F.col("text"), F.lit(""))).cast("long")
    ties = F.shiftleft(F.shiftright(ties, 32 - PART_BITS), PART_BITS).bitwiseOR(
        F.xxhash64("doc_id").bitwiseAND(F.lit(top)))
    scaled = []
    for name, value in dimensions.items():
        low, high = ranges[name]
        part = F.floor((value.cast("double") - low) / max(high - low, 1e-300) * top)
        part = F.greatest(F.least(F.coalesce(F.nanvl(part.cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(float(top))), F.lit(0.0)).cast("long")
        scaled.append(F.shiftleft(part, 2 * PART_BITS).bitwiseOR(ties))
    return F.array(*scaled)


def _table(spark: SparkSession, columns: str, rows: list[tuple[int, ...]]) -> DataFrame:
    """A small table of whole numbers that is part of the plan, so that broadcasting it starts no Python task."""
    values = ", ".join("(" + ", ".join(f"{value}L" for value in row) + ")" for row in rows)
    return spark.sql(f"select * from values {values} as t({columns})")


def _descend(rows: DataFrame, cuts: list[tuple[int, int, int, int]]) -> DataFrame:
    """Move every row from its node to the side of the node's cut where it lies.

    cuts has a row for each node, so it never holds more rows than there are shards.
    """
    table = _table(rows.sparkSession, "node, dimension, cut, right", cuts)
    right = F.element_at("positions", F.col("dimension").cast("int") + 1) >= F.col("cut")
    moved = F.when(right, F.col("right")).otherwise(F.col("node"))
    return rows.join(F.broadcast(table), "node", "left").withColumn("node", moved).drop("dimension", "cut", "right")


def _find_cuts(rows: DataFrame, nodes: list[_Node]) -> None:
    """Set dimension and cut of every node."""
    spread = rows.groupBy("node").agg(F.sum("size").alias("size"), *[
        f(F.shiftright(F.element_at("positions", d + 1), 2 * PART_BITS)).alias(f"{f.__name__}{d}")
        for d in range(_width(rows)) for f in (F.min, F.max)]).collect()
    spread = {r["node"]: r for r in spread}
    for node in nodes:
        found = spread.get(node.first)
        if found is None:
            node.cut = 0
            continue
        node.dimension = max(range(_width(rows)), key=lambda d: (found[f"max{d}"] - found[f"min{d}"], -d))
        node.target = found["size"] * (node.shards // 2) / node.shards
    left = 3 * PART_BITS
    for bits in PASSES:
        left -= bits
        opened = {n.first: n for n in nodes if n.cut is None}
        if not opened:
            return
        table = _table(rows.sparkSession, "node, dimension, low", [(n.first, n.dimension, n.low) for n in opened.values()])
        place = F.shiftright(F.element_at("positions", F.col("dimension").cast("int") + 1) - F.col("low"), left)
        sums = (rows.join(F.broadcast(table), "node").withColumn("bin", place).where(F.col("bin").between(0, (1 << bits) - 1))
                .groupBy("node", "bin").agg(F.sum("size").alias("size")).toPandas())
        for first, part in sums.sort_values("bin").groupby("node"):
            node = opened[first]
            edges = node.below + np.concatenate([[0.0], np.cumsum(part["size"].to_numpy(float))])
            ends = np.concatenate([part["bin"].to_numpy(), [part["bin"].iloc[-1] + 1]])
            best = int(np.abs(edges - node.target).argmin())
            per_shard = node.target / (node.shards // 2)
            allowed = TEXT_TOLERANCE if left == PART_BITS else TOLERANCE
            if abs(edges[best] - node.target) <= allowed * per_shard or left == 0:
                node.cut = node.low + (int(ends[best]) << left)
            else:
                inside = min(max(int(np.searchsorted(edges, node.target, side="right")) - 1, 0), len(part) - 1)
                node.low, node.below = node.low + (int(ends[inside]) << left), edges[inside]


def _width(rows: DataFrame) -> int:
    return rows.schema["positions"].metadata["width"]


def assign_shards(docs: DataFrame, shards: int, dimensions: Mapping[str, Column] | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (gapless from 0 in each shard) to every row of docs.

    Shards hold nearly equal numbers of bytes, counting the UTF-8 text (null: none)
    and ROW_BYTES for each row.  docs needs doc_id and text; all its columns are
    returned, or those named in columns, except that earlier columns named shard and
    slot are replaced.
    dimensions names numeric columns to cut along; by default the language and the
    logarithm of the size.  Null values lie at the low end.  Repeated rows are
    placed each.  With fewer rows than shards some shards stay empty; an empty
    table gives an empty result.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    dimensions = dimensions or {"lang": F.crc32(F.coalesce(F.col("lang"), F.lit(""))), "size": F.log2(size)}
    docs = docs.drop("shard", "slot")
    bounds = docs.agg(*[f(c.cast("double")).alias(f"{f.__name__}_{k}") for k, c in dimensions.items() for f in (F.min, F.max)]).first()
    ranges = {k: (bounds[f"min_{k}"] or 0.0, bounds[f"max_{k}"] or 0.0) for k in dimensions}
    positions = _positions(dimensions, ranges).alias("positions", metadata={"width": len(dimensions)})
    rows = stored(docs.select(size.alias("size"), positions))
    rows = rows.select("size", F.col("positions").alias("positions", metadata={"width": len(dimensions)}), F.lit(0).cast("long").alias("node"))
    nodes, levels = [_Node(0, shards)], []
    while nodes := [n for n in nodes if n.shards > 1]:
        _find_cuts(rows, nodes)
        levels.append([(n.first, n.dimension, n.cut or 0, n.first + n.shards // 2) for n in nodes])
        rows = _descend(rows, levels[-1])
        nodes = [x for n in nodes for x in (_Node(n.first, n.shards // 2), _Node(n.first + n.shards // 2, n.shards - n.shards // 2))]

    placed = docs.select(F.struct(*(columns or ["*"])).alias("row"), "doc_id", positions, F.lit(0).cast("long").alias("node"))
    for cuts in levels:
        placed = _descend(placed, cuts)
    part = F.pmod(F.xxhash64("doc_id", "positions"), F.lit(SLOT_PARTS)).cast("int")
    placed = placed.select("row", "doc_id", F.col("node").cast("int").alias("shard"), part.alias("part"))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("before"))
    before = F.sum("before").over(Window.partitionBy("shard").orderBy("part")) - F.col("before")
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    # counts has at most shards * SLOT_PARTS rows
    return (placed.withColumn("number", number)
            .join(F.broadcast(counts.withColumn("before", before)), ["shard", "part"])
            .select("row.*", "shard", (F.col("before") + F.col("number") - 1).cast("long").alias("slot")))
