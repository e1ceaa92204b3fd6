"""The bounded features the built-in rules read agree with the full per-person lists."""

from __future__ import annotations

from datetime import timezone

from rosterline.functions.clock import to_utc
from rosterline.operators import features
from rosterline.plans import queries as Q
from rosterline.sources.tables import TableSource

from conftest import data_dir

AS_OF = "2026-05-22 12:00:00"


def _order_feature_rows(spark, folder, category):
    src = TableSource(folder)
    base = Q.base_with_state(spark, folder, category=category)
    rel = src.load(spark, "business_relation")
    from rosterline.operators import calendar, roster

    first = roster.first_cycle_by_person(rel, 4)
    recent = calendar.recent_unit_cycles(src.load(spark, "commercial_structure"), 4, 3, 3, AS_OF)
    return features.order_features(base, src.load(spark, "person_profile"),
                                   src.load(spark, "sales_consultant_order"), first, recent)


def test_order_features_match_the_order_lists(spark):
    folder = data_dir("sf0.01")
    feats = _order_feature_rows(spark, folder, "ORDERS").collect()
    bundle = Q.order_bundle(spark, folder, category="ORDERS").collect()
    expected = []
    for r in bundle:
        window = {c.last_cycles for c in r.cycles}
        cycles = [o.order_cycle for o in r.orders]
        in_window = {o.order_uid for o in r.orders if o.order_cycle in window}
        expected.append((r.person_id, r.subsegmentation_uid, r.operational_cycle,
                         min(cycles) if cycles else None, max(cycles) if cycles else None,
                         len(in_window), len(window & set(cycles)), len(window), min(window)))
    got = [(r.person_id, r.subsegmentation_uid, r.operational_cycle, r.first_order_cycle,
            r.last_order_cycle, r.orders_in_window, r.cycles_with_orders, r.window_cycles,
            r.window_floor) for r in feats]
    assert expected and any(e[5] > 0 for e in expected)
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_title_features_match_the_title_lists(spark):
    folder = data_dir("sf0.01")
    src = TableSource(folder)
    base = Q.base_with_state(spark, folder, category="TITLE")
    feats = features.title_features(base, src.load(spark, "sales_consultant_order"),
                                    src.load(spark, "debit_titles"), AS_OF).collect()
    as_of = to_utc(AS_OF)
    expected = []
    for r in Q.title_bundle(spark, folder, category="TITLE").collect():
        unpaid = [t for t in r.titles if t.paid is False]
        overdue = [t for t in unpaid if t.due_date is not None
                   and t.due_date.astimezone(timezone.utc) < as_of]
        expected.append((r.person_id, r.subsegmentation_uid, r.operational_cycle, len(unpaid), len(overdue)))
    got = [(r.person_id, r.subsegmentation_uid, r.operational_cycle, r.open_titles, r.overdue_titles)
           for r in feats]
    assert expected and any(e[4] > 0 for e in expected)
    assert sorted(got, key=repr) == sorted(expected, key=repr)
