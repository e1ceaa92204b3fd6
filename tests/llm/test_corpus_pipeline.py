"""Stages from raw documents to shards, on made-up rows with missing and repeated ids."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(21)
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(draw, 80) for _ in range(40)]
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "s1"), (3, texts[3], "en", "s0"), (3, texts[3], "en", "s0"), (None, texts[5], "de", None),
             (None, prose(draw, 80), None, "s1"), (101, "leak " + texts[7] + " " + prose(draw, 400), "en", "s1"), (102, None, None, None), (103, "", "en", "s2")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(os.path.join(path, "labels.parquet"))
    spark.createDataFrame([(1, texts[7])], "item_id long, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return path


def ids(df) -> list:
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_stages_one_by_one(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    everything = ids(docs)
    good = stages["quality rules"](spark, docs, folder)
    assert good.columns == docs.columns and ids(good) == [i for i in everything if i not in (102, 103)]
    apart = stages["near-duplicates"](spark, docs, folder)
    assert apart.columns == docs.columns and ids(apart) == [*range(40), 101, 102, 103, None, None]
    clean = stages["benchmark decontamination"](spark, docs, folder)
    assert clean.columns == docs.columns and ids(clean) == [i for i in everything if i not in (7, 101)]
    mixed = stages["source mixing"](spark, docs, folder)
    assert mixed.columns == docs.columns and 0 < mixed.count() < docs.count()
    placed = stages["sharding"](spark, docs, folder)
    assert placed.columns == [*docs.columns, "shard", "slot"] and ids(placed) == everything


def test_whole_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and not {r.doc_id for r in rows} & {7, 100, 101, 102, 103}
