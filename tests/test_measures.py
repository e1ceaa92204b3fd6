"""Measures on small cases, and approximate ones against their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from rosterline.operators import measures
from rosterline.plans import queries
from rosterline.sources import sinks
from rosterline.sources.tables import read_table

from conftest import data_dir


def _rank_window(values, q, tolerance):
    """Values whose rank lies within ``tolerance`` ranks of the exact q-quantile's rank."""
    n = len(values)
    exact_rank = max(1, math.ceil(q * n))
    lo, hi = max(1, math.floor(exact_rank - tolerance)), min(n, math.ceil(exact_rank + tolerance))
    return values[lo - 1], values[hi - 1]


def test_index_quantiles_are_group_values_near_the_exact_rank(spark):
    for scale in ("sf0.01", "odd"):
        index = read_table(spark, data_dir(scale), "consultant_index")
        groups = defaultdict(list)
        for r in index.where(F.col("index_value").isNotNull()).collect():
            groups[(r.country, r.index_code, r.operational_cycle)].append(r.index_value)
        for vals in groups.values():
            vals.sort()
        out = measures.index_value_quantiles_approx(index).collect()
        assert {(r.country, r.index_code, r.operational_cycle) for r in out} == set(groups)
        for r in out:
            vals = groups[(r.country, r.index_code, r.operational_cycle)]
            assert r["values"] == len(vals)
            tol = max(1.0, 0.01 * len(vals))
            for q, got in ((0.5, r.p50), (0.9, r.p90)):
                low, high = _rank_window(vals, q, tol)
                assert got in vals and low <= got <= high


def test_distinct_buyers_within_five_percent(spark):
    for scale in ("sf0.01", "odd"):
        orders = read_table(spark, data_dir(scale), "sales_consultant_order")
        approx = {(r.company_id, r.country_code, r.order_cycle): r.approx_buyers
                  for r in measures.buyers_per_cycle_approx(orders).collect()}
        exact = {(r.company_id, r.country_code, r.order_cycle): r.n for r in
                 orders.groupBy("company_id", "country_code", "order_cycle")
                 .agg(F.countDistinct("person_id").alias("n")).collect()}
        assert approx.keys() == exact.keys()
        assert all(abs(approx[k] - exact[k]) <= 0.05 * max(exact[k], 1) for k in exact)


def test_repeated_rows_change_only_the_title_counts_of_the_mart(spark, scratch_dir):
    folder = data_dir("sf0.001")
    mart = queries.consultant_mart(spark, folder)
    for name in ("business_relation", "brm_person", "commercial_structure", "sales_consultant_order", "debit_titles", "person_subsegmentation"):
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        rows.unionByName(rows).write.parquet(f"{scratch_dir}/{name}.parquet")
    counts = ["open_titles", "overdue_titles"]
    doubled = queries.consultant_mart(spark, scratch_dir).withColumns({c: (F.col(c) / 2).cast("long") for c in counts})
    assert sorted(mart.collect(), key=repr) == sorted(doubled.collect(), key=repr)
    assert mart.where("open_titles > 0 and size(segments) > 1 and recent_orders between 1 and orders - 1").count() > 0


def test_a_replaced_target_keeps_its_rows_if_the_new_ones_fail(spark, scratch_dir):
    target = f"{scratch_dir}/mart"
    sinks.replace(spark.range(4), target, scratch_dir)
    with pytest.raises(Exception, match="stop"):
        sinks.replace(spark.range(4).select(F.expr("if(id = 3, raise_error('stop'), id)").alias("id")), target, scratch_dir)
    sinks.replace(spark.read.parquet(target).where("id > 0"), target, scratch_dir)
    assert sorted(row.id for row in spark.read.parquet(target).collect()) == [1, 2, 3]


def test_an_order_stays_with_the_unit_its_seller_was_in(spark):
    """Made-up moves: unit 1 until day 10, both 2 and 3 from then on; all lie under unit 9."""
    day = lambda n: datetime(2026, 1, n, tzinfo=timezone.utc)
    relations = spark.createDataFrame([(1, 1, "r", 3, code, since) for code, since in ((1, day(2)), (2, day(10)), (3, day(10)), (3, day(10)), (4, None))],
                                      "company int, business_model int, brm_person_uid string, structure_level int, structure_code int, created_at timestamp")
    orders = spark.createDataFrame([(1, 1, "p", "before", 7, day(1)), (1, 1, "p", "first", 7, day(2)), (1, 1, "p", "late", 7, day(11)),
                                    (1, 1, "p", "late", 7, day(11)), (1, None, "p", "unknown", 7, day(11))],
                                   "company_id int, business_model_id int, person_id string, order_uid string, order_cycle int, order_date timestamp")
    people = spark.createDataFrame([("r", "p")], "brm_person_uid string, person_uid string")
    ancestry = spark.createDataFrame([(1, 1, 7, 3, code, 2, 9) for code in (1, 2, 3)],
                                     "company int, business_model int, operational_cycle int, structure_level int, structure_code int, ancestor_level int, ancestor_code int")
    found = measures.unit_sales_report(orders, relations, people, ancestry, 4)
    assert {(r.business_model, r.structure_level, r.structure_code): (r.orders, r.sellers) for r in found.collect()} == {
        (1, 0, 0): (1, 1), (1, 3, 1): (1, 1), (1, 3, 2): (1, 1), (1, 3, 3): (1, 1), (1, 2, 9): (2, 1), (None, 0, 0): (1, 1)}
