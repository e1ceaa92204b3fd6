"""Plan checks and properties of the queries.

* No Python evaluation, Cartesian product or nested-loop join in any plan.
* Filters on the relation and calendar tables reach the Parquet scan.
* Empty tables give empty results with the full schema.
* Results do not depend on how the input is partitioned or on the session time zone.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from rosterline.functions import rules as R
from rosterline.plans import queries as Q
from rosterline.sources import schemas
from rosterline.sources.tables import TableSource, TableSpec

from conftest import as_bag, data_dir

QUERY_NAMES = [
    "open_units", "unit_parent_link", "recent_unit_cycles", "recent_unit_cycles_by_tenant",
    "latest_relations", "current_roster", "first_cycle_by_person", "roster_size_by_unit",
    "roster_unit_moves", "relations_without_person_mapping", "category_by_name", "rules_by_category",
    "candidates", "current_membership", "base_with_state", "index_bundle", "index_history_bundle",
    "order_bundle", "title_bundle", "candidate_orders", "orders_with_titles", "candidate_profiles",
    "performance_index_results", "membership_changes", "membership_changes_deduped",
    "segment_members_current", "segment_size_by_rule", "membership_flow_by_day", "membership_spells",
    "redundant_history_events", "segment_reach_approx", "orders_per_person_cycle",
    "open_titles_per_person", "orphan_debit_titles", "index_corrections",
    "index_value_quantiles_approx", "buyers_per_cycle_approx", "table_row_count",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, name):
    plan = _plan(getattr(Q, name)(spark, data_dir("sf0.01")))
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


def test_filters_reach_the_scan(spark):
    plan = _plan(Q.current_roster(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    relation_scan = next(s for s in scans if "business_relation" in s)
    assert "EqualTo(country,4)" in relation_scan and "EqualTo(role,1)" in relation_scan
    assert "name:string" not in relation_scan.split("ReadSchema:")[1]
    structure_scan = next(s for s in scans if "commercial_structure" in s)
    assert "PushedFilters: [" in structure_scan


def test_empty_tables_give_empty_results_with_full_schema(spark, scratch_dir):
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    full = data_dir("sf0.001")
    for name in QUERY_NAMES:
        if name == "table_row_count":
            continue
        empty = getattr(Q, name)(spark, scratch_dir)
        assert empty.count() == 0, name
        assert empty.schema == getattr(Q, name)(spark, full).schema, name


@pytest.mark.parametrize("name", ["current_roster", "base_with_state", "membership_spells",
                                  "redundant_history_events", "orders_per_person_cycle"])
def test_results_ignore_input_partitioning(spark, scratch_dir, name):
    folder = data_dir("sf0.01")
    overrides = {}
    for table in schemas.TABLES:
        path = os.path.join(scratch_dir, table)
        spark.read.parquet(f"{folder}/{table}.parquet").repartition(13).write.parquet(path)
        overrides[table] = TableSpec("parquet", path)
    original = getattr(Q, name)(spark, folder).collect()
    shuffled = getattr(Q, name)(spark, "", source=TableSource(None, overrides)).collect()
    assert as_bag(original) == as_bag(shuffled)


@pytest.mark.parametrize("name", ["open_units", "recent_unit_cycles", "current_roster",
                                  "membership_flow_by_day", "open_titles_per_person",
                                  "membership_spells", "performance_index_results"])
def test_results_do_not_depend_on_the_session_time_zone(spark, name):
    folder = data_dir("sf0.01")
    utc = as_bag(getattr(Q, name)(spark, folder).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        other = as_bag(getattr(Q, name)(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_birthday_rule_uses_utc_dates(spark, scratch_dir):
    df = spark.createDataFrame(
        [(date(1990, 5, 22), datetime(2026, 5, 22, 0, 30, tzinfo=timezone.utc),
          datetime(2026, 6, 10, tzinfo=timezone.utc))],
        "birthday date, cycle_start timestamp, cycle_end timestamp",
    ).select(F.struct("birthday").alias("person"), "cycle_start", "cycle_end")
    expr = R.REGISTRY["validateBirthdayInCycle"].expression()
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        got = df.select(expr).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got is True
