"""Membership history: newest state, spells, merges and the streaming state."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from rosterline.operators import membership
from rosterline.sources import schemas
from rosterline.streaming import membership_state

from conftest import as_bag, data_dir


def _history(spark, folder):
    return spark.read.schema(schemas.PERSON_SUBSEGMENTATION).parquet(f"{folder}/person_subsegmentation.parquet")


def _ts(day):
    return datetime(2026, 1, day, tzinfo=timezone.utc)


def test_newest_state_breaks_ties_by_greater_row_uid(spark):
    rows = [
        (4, 1, 1, "p", 10, True, "a", _ts(1), "E"),
        (4, 1, 2, "p", 10, False, "b", _ts(1), "E"),
        (4, 1, 1, "p", 10, True, "c", _ts(1), "E"),
        (4, 1, 1, "q", 10, True, "z", _ts(2), "E"),
        (4, 1, 1, "q", 10, False, "y", _ts(3), "E"),
    ]
    df = spark.createDataFrame(rows, schemas.PERSON_SUBSEGMENTATION)
    got = {r.person_id: (r.row_uid, r.status) for r in membership.current_membership(df).collect()}
    assert got == {"p": ("c", True), "q": ("y", False)}


def _walk_spells(rows):
    keyed = defaultdict(list)
    for r in set(rows):
        keyed[(r.company, r.country, r.person_id, r.subsegmentation_id)].append(r)
    spells = []
    for key, events in keyed.items():
        events.sort(key=lambda r: (r.created_at, r.row_uid))
        member, opened = False, None
        for e in events:
            if e.status and not member:
                member, opened = True, e.created_at
            elif not e.status and member:
                spells.append((key[1], key[0], key[2], key[3], opened, e.created_at))
                member = False
        if member:
            spells.append((key[1], key[0], key[2], key[3], opened, None))
    return spells


def test_spells_match_a_sequential_walk(spark):
    for scale in ("sf0.01", "odd"):
        hist = _history(spark, data_dir(scale))
        got = as_bag(membership.membership_spells(hist).collect())
        want = as_bag(_walk_spells(hist.collect()))
        assert got == want


def test_batch_merge_is_order_independent_and_idempotent(spark, scratch_dir):
    hist = _history(spark, data_dir("sf0.01"))
    expected = as_bag(membership.current_membership(hist).collect())
    parts = hist.randomSplit([1.0, 1.0, 1.0], seed=7)
    state = os.path.join(scratch_dir, "state")
    for part in reversed(parts):
        membership_state.merge_batch(spark, state, part)
    membership_state.merge_batch(spark, state, parts[0])
    got = as_bag(membership_state.read_versioned_state(spark, state).collect())
    assert got == expected
    assert membership_state.current_version(spark, state) == 4


def test_unreadable_commit_log_does_not_pass_for_an_empty_state(spark, scratch_dir):
    state = os.path.join(scratch_dir, "state")
    assert membership_state.current_version(spark, state) == 0
    os.makedirs(os.path.join(state, "_commits"))
    assert membership_state.current_version(spark, state) == 0
    with open(os.path.join(state, "_commits", "part-0.parquet"), "w") as broken:
        broken.write("not a table")
    with pytest.raises(Exception, match="part-0"):
        membership_state.current_version(spark, state)


def test_stream_state_equals_newest_rows_and_resumes(spark, scratch_dir):
    hist = _history(spark, data_dir("sf0.01"))
    src = os.path.join(scratch_dir, "history")
    parts = hist.randomSplit([1.0, 1.0, 1.0], seed=11)
    state, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")

    def run():
        q = membership_state.start_membership_state_stream(spark, src, state, ckpt,
                                                           max_files_per_trigger=1)
        q.awaitTermination()

    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(src)
    run()
    upto = membership_state.compact_state(spark, state)
    assert upto is not None
    assert as_bag(membership_state.read_state(spark, state).collect()) == as_bag(
        membership.current_membership(parts[0].unionByName(parts[1])).collect())
    parts[2].coalesce(1).write.mode("append").parquet(src)
    run()
    got = as_bag(membership_state.read_state(spark, state).collect())
    assert got == as_bag(membership.current_membership(hist).collect())
    membership_state.compact_state(spark, state)
    assert as_bag(membership_state.read_state(spark, state).collect()) == got


def test_redundant_events_flag_repeats_and_leading_exits(spark):
    rows = [
        (4, 1, 1, "p", 10, False, "a", _ts(1), "E"),
        (4, 1, 1, "p", 10, True, "b", _ts(2), "E"),
        (4, 1, 1, "p", 10, True, "c", _ts(3), "E"),
        (4, 1, 1, "p", 10, False, "d", _ts(4), "E"),
        (4, 1, 1, "p", 10, False, "d", _ts(4), "E"),
    ]
    df = spark.createDataFrame(rows, schemas.PERSON_SUBSEGMENTATION)
    got = {(r.row_uid, r.previous_row_uid) for r in membership.redundant_history_events(df).collect()}
    assert got == {("a", None), ("c", "b")}


def test_flow_by_day_uses_utc_dates(spark):
    rows = [(4, 1, 1, "p", 10, True, "a", datetime(2026, 1, 1, 23, 30, tzinfo=timezone.utc), "E")]
    df = spark.createDataFrame(rows, schemas.PERSON_SUBSEGMENTATION)
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        day = membership.membership_flow_by_day(df).select("day").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(day) == "2026-01-01"


def test_approximate_counts_stay_within_five_percent(spark):
    folder = data_dir("sf0.01")
    hist = _history(spark, folder)
    approx = {(r.country, r.company, r.subsegmentation_id): r.approx_people
              for r in membership.segment_reach_approx(hist).collect()}
    exact = {(r.country, r.company, r.subsegmentation_id): r.n for r in
             hist.where("status").groupBy("country", "company", "subsegmentation_id")
             .agg(F.countDistinct("person_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
