"""Connected components of a large graph of integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.storage import stored


def _towards_smallest(edges: DataFrame, every_neighbour: bool) -> DataFrame:
    """Tie neighbours to the smallest id around each node.

    With every_neighbour, a node ties its larger neighbours to the smallest one;
    without, it ties itself and its smaller neighbours.
    """
    both = edges
    if every_neighbour:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    tied = both.join(low, "a")
    if every_neighbour:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b")))
    return tied.where("a <> b").distinct()


def _all_at_root(edges: DataFrame) -> bool:
    """Whether every node has one tie, to a node that has none itself."""
    ties = edges.groupBy("a").agg(F.count("*").alias("ties"))
    tied_root = edges.select(F.col("b").alias("a")).distinct().join(ties, "a", "left_semi").select(F.lit(2).alias("ties"))
    return ties.select("ties").where("ties > 1").unionByName(tied_root).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that has a link.

    links has columns a and b; direction, repeats, self-links and nulls do not
    matter.  Returns node and component (component = node for the smallest id).
    Large-star and small-star steps alternate until every node points at the
    smallest id of its component, which takes a number of steps logarithmic in
    the number of nodes.  An empty graph gives an empty table.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    while not _all_at_root(edges):
        edges = stored(_towards_smallest(_towards_smallest(edges, True), False))
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
