"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, sizes: Mapping[int | None, int], longest: int) -> DataFrame:
    """label and text of documents chosen by a hash of their id: for each label (None: unlabelled) so many.

    docs needs doc_id and text, labels doc_id and label.  Ids alone are shuffled; the
    chosen ones, no more than sizes says, are sent to where the texts are.  Texts of
    more than ``longest`` characters are left out afterwards.
    """
    ids = docs.select("doc_id").join(labels.select("doc_id", F.col("label").cast("int").alias("label")), "doc_id", "left")
    chosen = reduce(DataFrame.unionByName, [
        ids.where(F.col("label").eqNullSafe(F.lit(label))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size) for label, size in sizes.items()])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.length("text") <= longest).select("label", "text")
