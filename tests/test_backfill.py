"""Rebuilt membership history against running the segmentation job at each instant in turn."""

from __future__ import annotations

import os

import pytest

from rosterline.functions import rules as R
from rosterline.plans import backfill
from rosterline.plans import segmentation as S
from rosterline.sources.tables import TableSource

from conftest import data_dir

COLUMNS = ["country", "company", "business_model", "person_id", "subsegmentation_id", "status", "created_at", "created_by"]


def _events(df) -> list[tuple]:
    return sorted(tuple(row) for row in df.select(*COLUMNS).collect())


@pytest.mark.parametrize("scale,category", [("sf0.01", "ACTIVES"), ("odd", "INACTIVES")])
def test_equals_one_run_after_the_other(spark, scratch_dir, scale, category):
    source = TableSource(data_dir(scale))
    instants = backfill.run_instants("2026-01-05 12:00:00", "2026-03-26 12:00:00")
    store = S.MembershipStore((), os.path.join(scratch_dir, "by_runs"))
    for instant in instants:
        S.run_segmentation(spark, source, store, category=category, as_of=instant, run_ts=instant)
    rebuilt = backfill.rebuild_history(spark, source, os.path.join(scratch_dir, "rebuilt"), category=category, instants=reversed(instants))
    assert _events(rebuilt) == _events(store.read(spark)) != []
    assert rebuilt.select("row_uid").distinct().count() == rebuilt.count()


def test_statuses_alternate_and_later_runs_change_nothing_earlier(spark):
    source = TableSource(data_dir("sf0.01"))
    instants = backfill.run_instants()
    assert len(instants) == 25
    events = _events(backfill.rebuilt_history(spark, source, instants=instants))
    by_rule: dict = {}
    for *rule, status, created_at, _ in events:
        by_rule.setdefault(tuple(rule), []).append((created_at, status))
    assert any(len(changes) > 2 for changes in by_rule.values())
    for changes in by_rule.values():
        assert [status for _, status in sorted(changes)] == [n % 2 == 0 for n in range(len(changes))]
    shorter = _events(backfill.rebuilt_history(spark, source, instants=instants[:-3]))
    assert shorter == [event for event in events if event[6] in {event[6] for event in shorter}]
    assert backfill.rebuilt_history(spark, source, instants=[]).isEmpty()


def test_a_rule_of_another_method_fails(spark):
    with pytest.raises(R.UnusableRules, match="unknown rule method"):
        backfill.rebuilt_history(spark, TableSource(data_dir("sf0.001")), category="ORDERS")
