"""From raw documents to training shards: each stage reads what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterline.llm import decontamination, mixing, near_duplicates, quality, queries, sharding
from rosterline.llm.storage import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.drop_low_quality(docs, quality.fit_line_model(docs, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest document of every group of near-duplicates.

    Of rows that share both doc_id and text one stays.  Rows without a doc_id cannot be told apart and all stay.
    """
    named = docs.where("doc_id is not null")
    repeated = stored(named.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if not repeated.isEmpty():
        once = named.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        named = stored(named.join(repeated, "doc_id", "left_anti").unionByName(once))
    kept = near_duplicates.near_duplicate_groups(named).where("kept").select("doc_id")
    return named.join(kept, "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target shares of the tokens."""
    mixed = mixing.mix_to_targets(docs, queries.mix_dimensions(), queries.MIX_TARGETS)
    return mixed.where("mix.chosen").select(docs.columns)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard and slot of every document."""
    return sharding.assign_shards(docs, queries.SHARDS)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder; every stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
