"""Corpus queries over a folder of Parquet tables, each as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm import decontamination, extraction, mixing, near_duplicates, private_data, quality, sharding, simhash, token_alignment, toxicity, url_filter

#: Sources and languages are drawn towards equal shares, topics kept as they are.
MIX_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 1.0}
SHARDS = 40
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of every document, and whether it is in the mixture."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_to_targets(docs, mix_dimensions(), MIX_TARGETS).select("doc_id", "mix.*")


def mix_dimensions() -> dict:
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.text_topic(F.col("text"))}


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it stands for its group."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of what stands plainly, and all spans with the disguised ones."""
    found = private_data.find_private_data(_table(spark, folder, "documents"))
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in private_data.KINDS]
    counts = [(F.size("plain") - rest).cast("long").alias(f"n_{kind}") for kind, rest in zip(private_data.KINDS, counts, strict=True)]
    return found.select("doc_id", *counts, F.sha2(private_data.span_list("plain"), 256).alias("base_sha256"),
                        private_data.span_list(F.concat("plain", "disguised")).alias("spans"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep the address of every page, and the rule that says so."""
    urls = _table(spark, folder, "pages").select("page_id", "url")
    model = url_filter.fit_url_model(url_filter.label_by_words(urls))
    return url_filter.judge_urls(urls, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out from learning."""
    docs = _table(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Places in documents where a benchmark item occurs, perhaps slightly edited."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, by a line labeller fitted on the quality labels."""
    docs = _table(spark, folder, "documents")
    return quality.judge_quality(docs, quality.fit_line_model(docs, _table(spark, folder, "labels")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shards are nearly equal in bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.octet_length(text) + sharding.ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(docs, SHARDS, columns=["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def simhash_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and its group of documents with close ones."""
    return simhash.simhash_groups(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document; TOKENIZER_DIR names their folder by default."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokenizers(
        _table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
