"""Conform jobs: valid rows pass unchanged, invalid ones are quarantined with their first missing column."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rosterline.operators import catalog
from rosterline.sources import conform, schemas
from rosterline.sources.tables import TableSource, read_table

from conftest import as_bag, data_dir

TABLES = sorted(schemas.REQUIRED)


@pytest.mark.parametrize("name", TABLES)
def test_conform_splits_rows_by_required_fields(spark, scratch_dir, name):
    folder = data_dir("odd")
    src = read_table(spark, folder, name)
    out = conform.conform_table(spark, TableSource(folder), name, os.path.join(scratch_dir, name),
                                os.path.join(scratch_dir, "q"))
    required = schemas.REQUIRED[name]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    valid_in = src.where(~any_null)
    expected = valid_in if name in conform.KEEP_REPEATS else valid_in.distinct()
    assert as_bag(out.collect()) == as_bag(expected.collect())
    quarantined = spark.read.parquet(os.path.join(scratch_dir, "q"))
    assert quarantined.count() == src.where(any_null).count()
    for r in quarantined.collect():
        first = next(c for c in required if r[c] is None)
        assert r.failed_column == first


def test_rule_catalog_quarantines_missing_parents(spark):
    seg = spark.createDataFrame([(4, 1, 1, "s1", 1, 1, 3), (4, 1, 1, "s2", 2, 1, 99)], schemas.SEGMENTATION)
    sub = spark.createDataFrame([("s1", "r1", 11, "f", 1, False, None, None),
                                 ("s2", "r2", 12, "f", 1, False, 1, 2.0),
                                 ("s9", "r3", 13, None, None, None, None, None)], schemas.SUBSEGMENTATION)
    cat = spark.createDataFrame([(3, "ACTIVES")], schemas.SEGMENTATION_CATEGORY)
    valid, bad = catalog.conform_rule_catalog(seg, sub, cat)
    assert [r.subsegmentation_uid for r in valid.collect()] == ["r1"]
    assert {(r.subsegmentation_uid, r.failed_check) for r in bad.collect()} == {
        ("r2", "missing_category"), ("r3", "missing_segmentation")}


def test_partitioned_conformed_table_keeps_rows_and_column_order(spark, scratch_dir):
    folder = data_dir("sf0.01")
    flat = conform.conform_table(spark, TableSource(folder), "consultant_index",
                                 os.path.join(scratch_dir, "flat"), os.path.join(scratch_dir, "q1"))
    parted = conform.conform_table(spark, TableSource(folder), "consultant_index",
                                   os.path.join(scratch_dir, "parted"), os.path.join(scratch_dir, "q2"),
                                   partition_by=["operational_cycle"])
    assert parted.columns == flat.columns
    assert as_bag(parted.collect()) == as_bag(flat.collect())
    assert any(n.startswith("operational_cycle=") for n in os.listdir(os.path.join(scratch_dir, "parted")))
