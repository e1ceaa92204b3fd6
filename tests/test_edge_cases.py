"""Small hand-built inputs for the semantics that are easy to get wrong.

Every table here is made up for the test: a few units, relations, rules and
facts written to a scratch folder and read back through the engine.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from rosterline.functions import rules as R
from rosterline.operators import calendar, membership
from rosterline.plans import queries as Q
from rosterline.plans import segmentation as S
from rosterline.sources import schemas
from rosterline.sources.tables import TableSource

from conftest import data_dir


def ts(y, m, d, h=0, mi=0, s=0):
    return datetime(y, m, d, h, mi, s, tzinfo=timezone.utc)


AS_OF = ts(2026, 5, 22, 12)


def write_tables(spark, folder, **tables):
    """Write each table given as a list of tuples; every other table is written empty."""
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return TableSource(folder)


def unit(code, cycle, start, end, level=3, parent=900, tenant=(4, 1, 1), name=None):
    return (*tenant, level, code, name or f"U{code}", level - 1, parent, cycle, start, end)


def top(code, cycle, tenant=(4, 1, 1), level=2):
    return (*tenant, level, code, f"T{code}", 0, 0, cycle, ts(2026, 1, 1), ts(2026, 12, 31))


def rel(uid, code, status, created, cycle=202609, role=1, function=1, person_code=1, tenant=(4, 1, 1),
        level=3):
    return (*tenant, uid, level, code, person_code, status, cycle, "name", function, role, created)


def test_open_unit_boundaries(spark, scratch_dir):
    structure = spark.createDataFrame([
        unit(1, 202609, AS_OF, ts(2026, 6, 1)),          # opens exactly at as_of
        unit(2, 202609, ts(2026, 5, 1), AS_OF),          # closes exactly at as_of
        unit(3, 202609, ts(2026, 5, 1), None),           # no end date
        unit(4, 202609, ts(2026, 5, 1), ts(2026, 6, 1), parent=901),  # parent only in another cycle
        top(900, 202609), top(901, 202608),
    ], schemas.COMMERCIAL_STRUCTURE)
    got = {r.structure_code for r in calendar.open_units(structure, 4, 3, AS_OF).collect()}
    assert got == {1, 2}
    started = {r.structure_code for r in calendar.recent_unit_cycles(structure, 4, 3, 3, AS_OF).collect()}
    assert 1 not in started and {2, 3}.issubset(started)


def test_shared_codes_rank_across_tenants_by_default(spark):
    rows = [top(900, c, tenant=t) for c in (1, 2, 3, 4) for t in ((4, 1, 1), (4, 1, 2))]
    rows += [unit(7, c, ts(2026, 1, c), ts(2026, 1, c + 1), tenant=t)
             for c in (1, 2, 3, 4) for t in ((4, 1, 1), (4, 1, 2))]
    structure = spark.createDataFrame(rows, schemas.COMMERCIAL_STRUCTURE)
    shared = sorted((r.business_model, r.last_cycles, r.rank_id)
                    for r in calendar.recent_unit_cycles(structure, 4, 3, 3, AS_OF).collect())
    assert shared == [(1, 3, 3), (1, 4, 1), (2, 3, 3), (2, 4, 1)]
    own = sorted((r.business_model, r.last_cycles, r.rank_id)
                 for r in calendar.recent_unit_cycles(structure, 4, 3, 3, AS_OF, True).collect())
    assert own == [(b, c, 5 - c) for b in (1, 2) for c in (2, 3, 4)]


@pytest.fixture()
def roster_tables(spark, scratch_dir):
    structure = [unit(c, 202609, ts(2026, 5, 1), ts(2026, 6, 1)) for c in (1, 2)] + [top(900, 202609)]
    relations = [
        rel("b-suspended", 1, 3, ts(2026, 1, 1)), rel("b-suspended", 1, 2, ts(2026, 2, 1)),
        rel("b-terminated", 1, 3, ts(2026, 1, 1)), rel("b-terminated", 1, 4, ts(2026, 2, 1)),
        rel("b-unknown", 1, 3, ts(2026, 1, 1)), rel("b-unknown", 1, None, ts(2026, 2, 1)),
        rel("b-moved", 1, 3, ts(2026, 1, 1), person_code=4), rel("b-moved", 2, 3, ts(2026, 2, 1), person_code=4),
        rel("b-role", 1, 3, ts(2026, 1, 1), person_code=5), rel("b-role", 2, 3, ts(2026, 3, 1), role=2, person_code=5),
        rel("b-tie", 1, 3, ts(2026, 1, 1), person_code=6), rel("b-tie", 1, 3, ts(2026, 1, 1), person_code=6,
                                                                  cycle=202608),
        rel("b-nullts", 1, 3, ts(2026, 4, 1), person_code=7), rel("b-nullts", 2, 3, None, person_code=7),
    ]
    persons = [(f"b-{k}", f"p-{k}") for k in ("suspended", "terminated", "unknown", "moved", "role", "tie",
                                               "nullts")]
    src = write_tables(spark, scratch_dir, commercial_structure=structure, business_relation=relations,
                       brm_person=persons)
    return src


def test_roster_follows_the_newest_eligible_version(spark, roster_tables):
    roster = Q.current_roster(spark, "", source=roster_tables, as_of=AS_OF)
    got = sorted((r.person_id, r.structure_code) for r in roster.collect())
    assert got == [("p-moved", 2), ("p-nullts", 2), ("p-role", 1), ("p-tie", 1)]


def test_first_cycle_excludes_anyone_terminated_elsewhere(spark, scratch_dir):
    relations = [
        rel("b1", 1, 3, ts(2026, 1, 1), cycle=202503, person_code=11),
        rel("b1", 1, 4, ts(2026, 2, 1), cycle=202504, person_code=11, tenant=(1, 1, 1)),
        rel("b2", 1, 3, ts(2026, 1, 1), cycle=202405, person_code=12, role=2),
        rel("b2", 1, 3, ts(2026, 1, 1), cycle=202506, person_code=12),
    ]
    src = write_tables(spark, scratch_dir, business_relation=relations)
    got = {(r.person_code, r.first_cycle) for r in Q.first_cycle_by_person(spark, "", source=src).collect()}
    assert got == {(12, 202405)}


def _catalog(functions=("validatePerformanceIndex",), index_code=1, target=2.0):
    seg = [(4, 1, 1, "s1", 1, 1, 3)]
    sub = [("s1", f"r{i}", 100 + i, fn, 1, False, index_code, target) for i, fn in enumerate(functions)]
    cat = [(3, "ACTIVES")]
    return dict(segmentation=seg, subsegmentation=sub, segmentation_category=cat)


def _roster_world(person_code=21):
    structure = [unit(1, 202609, ts(2026, 5, 1), ts(2026, 6, 1)), top(900, 202609),
                 unit(1, 202608, ts(2026, 4, 1), ts(2026, 4, 30)), top(900, 202608)]
    relations = [rel("b-a", 1, 3, ts(2026, 1, 1), person_code=person_code)]
    return dict(commercial_structure=structure, business_relation=relations, brm_person=[("b-a", "p-a")])


def test_member_without_index_row_gets_no_exit(spark, scratch_dir):
    history = [(4, 1, 2, "p-a", 100, True, "h1", ts(2026, 1, 1), "SEED")]   # other business model
    src = write_tables(spark, scratch_dir, person_subsegmentation=history, **_roster_world(), **_catalog())
    base = Q.base_with_state(spark, "", source=src, as_of=AS_OF)
    assert [r.current.row_uid for r in base.collect()] == ["h1"]
    store = S.MembershipStore((os.path.join(scratch_dir, "person_subsegmentation.parquet"),),
                              os.path.join(scratch_dir, "appended"))
    events = S.run_segmentation(spark, src, store, as_of=AS_OF, run_ts=ts(2026, 5, 23))
    assert events.count() == 0


def test_truncated_index_decides_entry(spark, scratch_dir):
    index = [(4, 1, 1, 21, 202609, 1, 2.75), (4, 1, 1, 21, 202609, 2, 9.0)]
    src = write_tables(spark, scratch_dir, consultant_index=index, **_roster_world(), **_catalog())
    store = S.MembershipStore((), os.path.join(scratch_dir, "appended"))
    events = S.run_segmentation(spark, src, store, as_of=AS_OF, run_ts=ts(2026, 5, 23))
    assert [(r.person_id, r.subsegmentation_id, r.status) for r in events.collect()] == [("p-a", 100, True)]
    again = S.run_segmentation(spark, src, store, as_of=AS_OF, run_ts=ts(2026, 5, 24))
    assert again.count() == 0


def test_index_history_keeps_every_code(spark, scratch_dir):
    index = [(4, 1, 1, 21, 202609, 1, 2.0), (4, 1, 1, 21, 202608, 2, 5.0)]
    profile = [("p-a", 18, 1, date(1990, 5, 20), 1, 1, None)]
    src = write_tables(spark, scratch_dir, consultant_index=index, person_profile=profile,
                       **_roster_world(), **_catalog())
    out = Q.index_history_bundle(spark, "", source=src, as_of=AS_OF).collect()
    assert len(out) == 1
    assert sorted((e.index_code, e.operational_cycle) for e in out[0].consultant_index) == [
        (1, 202609), (2, 202608)]


def test_no_orders_and_no_titles_give_empty_arrays(spark, scratch_dir):
    profile = [("p-a", 18, 1, date(1990, 5, 20), 1, 1, None)]
    src = write_tables(spark, scratch_dir, person_profile=profile, **_roster_world(), **_catalog())
    orders = Q.order_bundle(spark, "", source=src, as_of=AS_OF).collect()
    titles = Q.title_bundle(spark, "", source=src, as_of=AS_OF).collect()
    assert [list(r.orders) for r in orders] == [[]]
    assert [list(r.titles) for r in titles] == [[]]


def test_identical_titles_listed_once_each_per_rule_row(spark, scratch_dir):
    order = ("PE", 1, 1, "p-a", 1, "o1", ts(2026, 5, 2), 202609, 1)
    title = (1, "PE", 1, "p-a", "o1", ts(2026, 6, 1), False)
    cat = _catalog(functions=("validatePerformanceIndex",) * 3)
    src = write_tables(spark, scratch_dir, sales_consultant_order=[order, order],
                       debit_titles=[title, title], **_roster_world(), **cat)
    rows = Q.title_bundle(spark, "", source=src, as_of=AS_OF).collect()
    assert len(rows) == 3 and all(len(r.titles) == 2 for r in rows)
    flat = Q.orders_with_titles(spark, "", source=src, as_of=AS_OF).collect()
    assert len(flat) == 2


def test_two_open_cycles_collapse_to_one_entry(spark, scratch_dir):
    world = _roster_world()
    world["commercial_structure"].append(unit(1, 202610, ts(2026, 5, 20), ts(2026, 6, 10)))
    world["commercial_structure"].append(top(900, 202610))
    index = [(4, 1, 1, 21, 202609, 1, 2.0), (4, 1, 1, 21, 202610, 1, 7.0)]
    src = write_tables(spark, scratch_dir, consultant_index=index, **world, **_catalog())
    results = Q.performance_index_results(spark, "", source=src, as_of=AS_OF)
    assert sorted(r.result for r in results.collect()) == [False, True]
    deduped = membership.changes(results, ts(2026, 5, 23), "x").collect()
    assert [(r.status,) for r in deduped] == [(True,)]


def test_unknown_rule_method_fails_naming_the_rule(spark, scratch_dir):
    src = write_tables(spark, scratch_dir, **_roster_world(),
                       **_catalog(functions=("validateNothingKnown",)))
    store = S.MembershipStore((), os.path.join(scratch_dir, "appended"))
    with pytest.raises(ValueError, match="rule 100"):
        S.run_segmentation(spark, src, store, as_of=AS_OF)
    assert not os.path.exists(store.append_path)


def test_missing_target_fails_before_writing(spark, scratch_dir):
    src = write_tables(spark, scratch_dir, **_roster_world(), **_catalog(target=None))
    store = S.MembershipStore((), os.path.join(scratch_dir, "appended"))
    with pytest.raises(ValueError, match="no performance target"):
        S.run_segmentation(spark, src, store, as_of=AS_OF)
    assert not os.path.exists(store.append_path)


def test_bundles_keep_order_arrays_per_person(spark, scratch_dir):
    order = ("PE", 1, 1, "p-a", 1, "o1", ts(2026, 5, 2), 202609, 1)
    other = ("pe", 1, 1, "p-a", 2, "o2", ts(2026, 5, 2), 202609, 1)   # lower-case code never matches
    profile = [("p-a", 18, 1, date(1990, 5, 20), 1, 1, None)]
    src = write_tables(spark, scratch_dir, sales_consultant_order=[order, other], person_profile=profile,
                       **_roster_world(), **_catalog())
    rows = Q.order_bundle(spark, "", source=src, as_of=AS_OF).collect()
    assert [[o.order_uid for o in r.orders] for r in rows] == [["o1"]]



def test_exact_index_comparison_is_an_option(spark, scratch_dir):
    index = [(4, 1, 1, 21, 202609, 1, 2.75)]
    src = write_tables(spark, scratch_dir, consultant_index=index, **_roster_world(),
                       **_catalog(target=2.75))
    truncating = S.run_segmentation(spark, src, S.MembershipStore((), os.path.join(scratch_dir, "a")),
                                    as_of=AS_OF, run_ts=ts(2026, 5, 23))
    exact = S.run_segmentation(spark, src, S.MembershipStore((), os.path.join(scratch_dir, "b")),
                               as_of=AS_OF, run_ts=ts(2026, 5, 23), truncate_index=False)
    assert truncating.count() == 0
    assert [r.status for r in exact.collect()] == [True]


def test_adding_a_rule_leaves_other_rules_rows_alone(spark, scratch_dir):
    order = ("PE", 1, 1, "p-a", 1, "o1", ts(2026, 5, 2), 202609, 1)
    title = (1, "PE", 1, "p-a", "o1", ts(2026, 6, 1), False)
    profile = [("p-a", 18, 1, date(1990, 5, 20), 1, 1, None)]
    facts = dict(sales_consultant_order=[order], debit_titles=[title], person_profile=profile,
                 consultant_index=[(4, 1, 1, 21, 202609, 1, 2.0)], **_roster_world())

    def rows(folder, functions):
        src = write_tables(spark, folder, **facts, **_catalog(functions=functions))
        out = {}
        for name in ("order_bundle", "title_bundle", "index_history_bundle"):
            for r in getattr(Q, name)(spark, "", source=src, as_of=AS_OF).collect():
                if r.subsegmentation_id == 100:
                    out.setdefault(name, []).append(r)
        return out

    one = rows(os.path.join(scratch_dir, "one"), ("validatePerformanceIndex",))
    two = rows(os.path.join(scratch_dir, "two"), ("validatePerformanceIndex", "validatePerformanceIndex"))
    assert one == two and set(one) == {"order_bundle", "title_bundle", "index_history_bundle"}


def test_empty_frame_and_default_start_cycle(spark, scratch_dir):
    from rosterline.operators import bundles

    index = [(4, 1, 1, 21, 202609, 1, 2.0)]
    profile = [("p-a", 18, 1, date(1990, 5, 20), 1, 1, None)]
    world = _roster_world()
    # An old termination under another role: ignored by the roster, but no first cycle.
    world["business_relation"].append(rel("b-a", 1, 4, ts(2025, 1, 1), role=2, person_code=21))
    src = write_tables(spark, scratch_dir, consultant_index=index, person_profile=profile,
                       **world, **_catalog())
    bundle = Q.index_history_bundle(spark, "", source=src, as_of=AS_OF)
    assert [r.start_cycle for r in bundle.collect()] == [None]
    defaulted = bundles.with_default_start_cycle(bundle).collect()
    assert [(r.start_cycle.person_code, r.start_cycle.first_cycle) for r in defaulted] == [(0, 0)]
    empty = bundles.empty_like(bundle)
    assert empty.count() == 0 and empty.schema == bundle.schema


def test_single_rule_run_limited_to_performance_index_rejects_other_methods(spark, scratch_dir):
    src = write_tables(spark, scratch_dir, **_roster_world(), **_catalog(functions=("validateOrderCount",)))
    store = S.MembershipStore((), os.path.join(scratch_dir, "appended"))
    with pytest.raises(ValueError, match="rule 100"):
        S.run_segmentation(spark, src, store, as_of=AS_OF, category=None, rule_id=100,
                           methods={Q.PERFORMANCE_INDEX_METHOD})
    assert not os.path.exists(store.append_path)
    with pytest.raises(ValueError, match="rule 100"):
        Q.performance_index_results(spark, "", source=src, as_of=AS_OF)


def test_period_zero_or_negative_means_no_period_filter(spark):
    folder = data_dir("sf0.01")
    ids = {}
    for period in (0, -1, 1, 3):
        rules = Q.rules_by_category(spark, folder, category="BIRTHDAY", period=period)
        ids[period] = {r.subsegmentation_id for r in rules.collect()}
    assert ids[0] == ids[-1]
    assert ids[1] | ids[3] <= ids[0] and ids[1].isdisjoint(ids[3])


def test_a_team_can_register_its_own_rule_method(spark, scratch_dir):
    # A made-up rule: members are the people whose index code 1 is at least the target.
    at_least = R.RuleMethod("validateIndexAtLeast", R.INDEX, True,
                            lambda: F.coalesce(F.col("consultant_index.index_value") >= F.col("index_value"),
                                               F.lit(False)))
    registry = {**R.REGISTRY, at_least.name: at_least}
    index = [(4, 1, 1, 21, 202609, 1, 5.0)]
    src = write_tables(spark, scratch_dir, consultant_index=index, **_roster_world(),
                       **_catalog(functions=("validateIndexAtLeast",), target=3.0))
    store = S.MembershipStore((), os.path.join(scratch_dir, "appended"))
    with pytest.raises(ValueError, match="unknown rule method validateIndexAtLeast"):
        S.run_segmentation(spark, src, store, as_of=AS_OF)
    events = S.run_segmentation(spark, src, store, as_of=AS_OF, registry=registry)
    assert [(r.person_id, r.status) for r in events.collect()] == [("p-a", True)]


def test_unit_moves_between_two_instants(spark, scratch_dir):
    before, after = ts(2026, 4, 12, 12), AS_OF
    structure = [
        unit(1, 202606, ts(2026, 4, 1), ts(2026, 6, 1)), top(900, 202606),   # open at both instants
        unit(2, 202605, ts(2026, 4, 1), ts(2026, 4, 30)), top(900, 202605),  # open only before
    ]
    relations = [rel("b-x", 1, 3, ts(2026, 1, 1), person_code=31),
                 rel("b-x", 2, 3, ts(2026, 1, 1), person_code=31),   # tied newest version in unit 2
                 rel("b-y", 1, 3, ts(2026, 1, 1), person_code=32)]
    src = write_tables(spark, scratch_dir, commercial_structure=structure, business_relation=relations,
                       brm_person=[("b-x", "p-x"), ("b-y", "p-y")])
    moves = Q.roster_unit_moves(spark, "", before=before, after=after, source=src).collect()
    assert [(r.person_id, list(r.units_before), list(r.units_after)) for r in moves] == [("p-x", [1, 2], [1])]
