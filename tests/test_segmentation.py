"""The segmentation job and its parts: rule evaluation, change detection and run laws."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from rosterline.functions import rules as R
from rosterline.operators import membership
from rosterline.functions.countries import Country
from rosterline.plans import queries as Q
from rosterline.plans import segmentation as S
from rosterline.sources.tables import TableSource
from rosterline.streaming import membership_state

from conftest import as_bag, data_dir

RUN_1 = datetime(2026, 5, 23, 0, 0, tzinfo=timezone.utc)
RUN_2 = datetime(2026, 5, 24, 0, 0, tzinfo=timezone.utc)
KEY_COLS = ["country", "company", "business_model", "person_id", "subsegmentation_id", "status"]


def _store(folder, scratch):
    return S.MembershipStore((f"{folder}/person_subsegmentation.parquet",),
                             os.path.join(scratch, "appended"))


def _keys(df):
    return sorted(tuple(r) for r in df.select(*KEY_COLS).collect())


def test_run_appends_changes_and_rerun_emits_nothing(spark, scratch_dir):
    folder = data_dir("sf0.01")
    store = _store(folder, scratch_dir)
    log = os.path.join(scratch_dir, "engine_log")
    first = S.run_segmentation(spark, TableSource(folder), store, run_ts=RUN_1, run_log=log)
    expected = Q.membership_changes_deduped(spark, folder, run_ts=RUN_1)
    assert _keys(first) == _keys(expected)
    assert first.count() > 0
    assert first.select("row_uid").distinct().count() == first.count()
    assert first.where(F.col("created_by") != "SEGMENT-ENGINE-ACTIVES").count() == 0
    appended = spark.read.parquet(store.append_path)
    assert _keys(appended) == _keys(first)
    # The staged rows are fixed: reading them again gives the same ids.
    assert sorted(r.row_uid for r in first.collect()) == sorted(r.row_uid for r in appended.collect())
    second = S.run_segmentation(spark, TableSource(folder), store, run_ts=RUN_2, run_log=log)
    assert second.count() == 0
    logged = spark.read.parquet(log).collect()
    assert len(logged) == 2
    assert {r.engine_id for r in logged} == {3}
    assert all(r.hour_range == 1 and r.payload is None for r in logged)


def test_cycle_events_variant_emits_per_row(spark, scratch_dir):
    folder = data_dir("sf0.01")
    run = S.run_segmentation(spark, TableSource(folder), _store(folder, scratch_dir), run_ts=RUN_1,
                             collapse=False)
    expected = Q.membership_changes(spark, folder, run_ts=RUN_1)
    assert _keys(run) == _keys(expected)


def test_single_rule_run_matches_rule_selection(spark, scratch_dir):
    folder = data_dir("sf0.01")
    src = TableSource(folder)
    rule_id = (spark.read.parquet(f"{folder}/subsegmentation.parquet")
               .join(spark.read.parquet(f"{folder}/segmentation.parquet")
                     .where("country = 4 and segmentation_type = 1"), "segmentation_uid")
               .where("subsegmentation_function = 'validatePerformanceIndex' and index_value is not null")
               .agg(F.min("subsegmentation_id")).first()[0])
    run = S.run_segmentation(spark, src, _store(folder, scratch_dir), run_ts=RUN_1, category=None,
                             rule_id=rule_id)
    assert {r.subsegmentation_id for r in run.collect()} <= {rule_id}
    unknown = S.run_segmentation(spark, src, _store(folder, os.path.join(scratch_dir, "u")),
                                 run_ts=RUN_1, category=None, rule_id=-12345)
    assert unknown.count() == 0


def test_unknown_method_fails_before_any_write(spark, scratch_dir):
    rules = spark.createDataFrame(
        [(7001, "validateSomethingElse", 1, 1.0), (7002, "validatePerformanceIndex", 1, None)],
        "subsegmentation_id long, subsegmentation_function string, index_code int, index_value double",
    )
    with pytest.raises(ValueError, match="rule 7001"):
        R.check_rules(rules)
    with pytest.raises(ValueError, match="rule 7002"):
        R.check_rules(rules.where("subsegmentation_id = 7002"))


def test_run_with_bad_rule_writes_nothing(spark, scratch_dir):
    folder = data_dir("sf0.01")
    src = TableSource(folder)
    bad_rule = (spark.read.parquet(f"{folder}/subsegmentation.parquet")
                .join(spark.read.parquet(f"{folder}/segmentation.parquet")
                      .where("country = 4 and segmentation_type = 1"), "segmentation_uid")
                .where("subsegmentation_function = 'validatePerformanceIndex' and index_value is null")
                .agg(F.min("subsegmentation_id")).first()[0])
    if bad_rule is None:
        pytest.skip("no rule without a target in this table set")
    store = _store(folder, scratch_dir)
    with pytest.raises(ValueError, match=f"rule {bad_rule}"):
        S.run_segmentation(spark, src, store, run_ts=RUN_1, category=None, rule_id=bad_rule)
    assert not os.path.exists(store.append_path)


def _results(spark, rows):
    return spark.createDataFrame(rows, "country int, company int, business_model int, person_id string, "
                                       "subsegmentation_uid string, subsegmentation_id long, "
                                       "previous_status boolean, result boolean")


def test_change_truth_table(spark):
    rows = [
        (4, 1, 1, "none-true", "u1", 1, None, True),
        (4, 1, 1, "none-false", "u1", 1, None, False),
        (4, 1, 1, "false-true", "u1", 1, False, True),
        (4, 1, 1, "false-false", "u1", 1, False, False),
        (4, 1, 1, "true-true", "u1", 1, True, True),
        (4, 1, 1, "true-false", "u1", 1, True, False),
        (4, 1, 1, "rule-zero", "u0", 0, None, True),
    ]
    out = {r.person_id: r.status for r in membership.changes(_results(spark, rows), RUN_1, "x").collect()}
    assert out == {"none-true": True, "false-true": True, "true-false": False}


def test_collapse_gives_one_entry_for_mixed_rows(spark):
    rows = [(4, 1, 1, "p", "u1", 1, None, True), (4, 1, 1, "p", "u1", 1, None, False)]
    collapsed = membership.changes(_results(spark, rows), RUN_1, "engine").collect()
    assert [(r.person_id, r.status, r.created_by) for r in collapsed] == [("p", True, "ENGINE")]
    per_row = membership.changes(_results(spark, rows), RUN_1, "engine", collapse=False).collect()
    assert len(per_row) == 1


def test_performance_index_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [(2.75, 2.0), (2.75, 2.75), (-2.5, -2.0), (None, 1.0), (3.0, 3.0)],
        "v double, index_value double",
    ).select(
        F.struct(F.col("v").alias("index_value")).alias("consultant_index"), "index_value",
        F.lit("validatePerformanceIndex").alias("subsegmentation_function"),
        F.lit(1).cast("long").alias("subsegmentation_id"),
    )
    got = [r[0] for r in df.select(R.evaluate(df, R.INDEX)).collect()]
    assert got == [True, False, True, False, True]


def test_methods_are_routed_to_the_bundle_they_read():
    names = {"validateOrderCount", "validateReseller", "validatePerformanceIndex"}
    assert R.methods_by_bundle(names) == {R.ORDERS: ["validateOrderCount", "validateReseller"], R.INDEX: ["validatePerformanceIndex"]}


def _expected_mixed_changes(spark, folder) -> set:
    """Entries and exits of three categories, from the bundles that list every order and title."""
    reached = lambda found: F.size(found) >= F.coalesce("index_value", F.lit(1.0))
    recent = F.array_distinct(F.transform(F.filter("orders", lambda o: F.exists("cycles", lambda c: c["last_cycles"] == o["order_cycle"])),
                                          lambda o: o["order_uid"]))
    overdue = F.filter("titles", lambda t: ~t["paid"] & (t["due_date"] < F.lit("2026-05-22 12:00:00").cast("timestamp")))
    targets = spark.read.parquet(f"{folder}/subsegmentation.parquet").select("subsegmentation_uid", "index_value")
    parts = [Q.performance_index_results(spark, folder).select("person_id", "subsegmentation_uid", "subsegmentation_id", "previous_status", "result")]
    for bundle, found in ((Q.order_bundle(spark, folder, category="ORDERS"), recent), (Q.title_bundle(spark, folder, category="TITLE"), overdue)):
        parts.append(bundle.join(targets, "subsegmentation_uid").select(
            "person_id", "subsegmentation_uid", "subsegmentation_id", F.col("current.status").alias("previous_status"), reached(found).alias("result")))
    state: dict = {}
    for row in parts[0].unionByName(parts[1]).unionByName(parts[2]).collect():
        key = (row.person_id, row.subsegmentation_id)
        state[key] = (state.get(key, (False,))[0] or row.result, bool(row.previous_status))
    return {(*key, result) for key, (result, before) in state.items() if result != before and key[1] > 0}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rules_of_several_categories_run_together(spark, scratch_dir, scale):
    folder = data_dir(scale)
    store, log = _store(folder, scratch_dir), os.path.join(scratch_dir, "log")
    run = lambda ts: S.run_categories(spark, TableSource(folder), store, ["ACTIVES", "ORDERS", "TITLE"], run_ts=ts, run_log=log)
    first = run(RUN_1).collect()
    assert {(r.person_id, r.subsegmentation_id, r.status) for r in first} == _expected_mixed_changes(spark, folder)
    assert {r.created_by for r in first} == {"SEGMENT-ENGINE-ACTIVES", "SEGMENT-ENGINE-ORDERS", "SEGMENT-ENGINE-TITLE"}
    assert run(RUN_2).count() == 0
    assert spark.read.parquet(log).count() == 6


def test_a_faulty_rule_stops_all_categories_before_any_write(spark, scratch_dir):
    folder = data_dir("sf0.001")
    store = _store(folder, scratch_dir)
    known = R.restrict(R.REGISTRY, ["validatePerformanceIndex", "validateOrderCount"])
    with pytest.raises(R.UnusableRules, match=r"rule \d+: unknown rule method validateOpenTitles"):
        S.run_categories(spark, TableSource(folder), store, ["ACTIVES", "TITLE"], run_ts=RUN_1, registry=known)
    assert not os.path.exists(store.append_path)


def test_one_category_may_mix_bundles(spark, scratch_dir):
    """Made up for the test: one rule of ACTIVES counts orders instead of reading an index."""
    folder = data_dir("sf0.001")
    for name in os.listdir(folder):
        os.symlink(f"{folder}/{name}", f"{scratch_dir}/{name}") if name != "subsegmentation.parquet" else None
    changed = Q.rules_by_category(spark, folder).agg(F.min("subsegmentation_id")).first()[0]
    method = F.when(F.col("subsegmentation_id") == changed, "validateOrderCount").otherwise(F.col("subsegmentation_function"))
    spark.read.parquet(f"{folder}/subsegmentation.parquet").withColumn("subsegmentation_function", method).write.parquet(
        f"{scratch_dir}/subsegmentation.parquet")
    store = _store(scratch_dir, os.path.join(scratch_dir, "out"))
    events = S.run_segmentation(spark, TableSource(scratch_dir), store, run_ts=RUN_1)
    untouched = lambda df: _keys(df.where(F.col("subsegmentation_id") != changed))
    assert untouched(events) == untouched(Q.membership_changes_deduped(spark, folder))
    assert S.run_segmentation(spark, TableSource(scratch_dir), store, run_ts=RUN_2).count() == 0


def test_store_sees_events_whatever_their_order(spark, scratch_dir):
    """An event written by a stopped run, and one that arrives after newer ones, both count."""
    folder = data_dir("sf0.001")
    store = _store(folder, scratch_dir)
    old = spark.read.parquet(f"{folder}/person_subsegmentation.parquet").limit(1)
    for person, when in (("stopped", 20), ("newest", 25), ("late", 10)):
        store.append(old.withColumn("person_id", F.lit(person)).withColumn("row_uid", F.lit(person)).withColumn(
            "created_at", F.lit(datetime(2026, 5, when, tzinfo=timezone.utc))))
    assert {"stopped", "newest", "late"} <= {r.person_id for r in store.current(spark).collect()}


def test_a_third_country_runs_from_start_to_end(spark, scratch_dir):
    """Tenants of country 4 are renumbered 9, which only the caller's table knows."""
    folder = data_dir("sf0.001")
    for name in ("business_relation", "commercial_structure", "segmentation", "consultant_index"):
        spark.read.parquet(f"{folder}/{name}.parquet").replace(4, 9, "country").write.parquet(f"{scratch_dir}/{name}.parquet")
    for name in ("brm_person", "subsegmentation", "segmentation_category", "person_subsegmentation"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    store = _store(scratch_dir, os.path.join(scratch_dir, "out"))
    countries = {9: Country(9, "XX", 99, 3)}
    assert S.run_segmentation(spark, TableSource(scratch_dir), store, country=9, countries=countries, run_ts=RUN_1).count() > 0


def test_nightly_run_goes_on_after_an_unusable_rule(spark, scratch_dir):
    """A made-up rule without a known method stops its own category only."""
    folder = data_dir("sf0.001")
    for name in ("business_relation", "commercial_structure", "segmentation", "consultant_index", "brm_person",
                 "segmentation_category", "person_subsegmentation"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    rules = spark.read.parquet(f"{folder}/subsegmentation.parquet")
    cycles = Q.rules_by_category(spark, folder, category="CYCLES").select("subsegmentation_uid").limit(1).collect()[0][0]
    method = F.when(F.col("subsegmentation_uid") == cycles, "validateNothing").otherwise(F.col("subsegmentation_function"))
    rules.withColumn("subsegmentation_function", method).write.parquet(f"{scratch_dir}/subsegmentation.parquet")
    store = _store(scratch_dir, os.path.join(scratch_dir, "out"))
    run = lambda ts: S.run_index_categories(spark, TableSource(scratch_dir), store, countries={4: Country(4, "PE", 18, 3)},
                                            categories=["CYCLES", "ACTIVES", "NONE"], run_ts=ts)
    first = run(RUN_1)
    assert {r.created_by for r in first.collect()} == {"SEGMENT-ENGINE-ACTIVES"}
    assert _keys(first) == _keys(Q.membership_changes_deduped(spark, folder))
    assert run(RUN_2).count() == 0


@pytest.mark.parametrize("category", ["BIRTHDAY", "FIRSTORDER", "ORDERS", "REGISTERED", "RESELLER",
                                      "TITLE", "STARTERKIT", "BASEAPPLICATION", "MANUAL", "ADJUSTS",
                                      "BEGINNINGS", "BEGINNINGSCOMPLETE", "CYCLES", "INACTIVES"])
def test_every_engine_reruns_to_nothing(spark, scratch_dir, category):
    folder = data_dir("sf0.01")
    src = TableSource(folder)
    store = _store(folder, scratch_dir)
    first = S.run_segmentation(spark, src, store, category=category, run_ts=RUN_1)
    rows = first.collect()
    assert len({(r.person_id, r.subsegmentation_id) for r in rows}) == len(rows)
    assert all(r.created_by == f"SEGMENT-ENGINE-{category}" for r in rows)
    assert S.run_segmentation(spark, src, store, category=category, run_ts=RUN_2).count() == 0
