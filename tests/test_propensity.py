"""Order propensity: the panel has no person x cycle grid and the model ranks held-out cycles well.

The people, cycles and orders here are made up for the test: half of the
people order in every cycle, the others only now and then, so whether
someone ordered recently predicts whether they order next.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rosterline.operators import propensity as P
from rosterline.sources import schemas

START = datetime(2025, 1, 6, tzinfo=timezone.utc)


def _tables(spark, people=300, cycles=12):
    structure, orders, index, relations, mapping = [], [], [], [], []
    for c in range(1, cycles + 1):
        opens = START + timedelta(days=20 * (c - 1))
        structure.append((4, 1, 1, 3, 1, "U1", 2, 9, 202500 + c, opens,
                          opens + timedelta(days=20) - timedelta(seconds=1)))
    for i in range(people):
        relations.append((4, 1, 1, f"b{i}", 3, 1, 1000 + i, 3, 202501, "n", 1, 1, START))
        mapping.append((f"b{i}", f"p{i}"))
        for c in range(1, cycles + 1):
            loyal = i % 2 == 0
            if loyal or (i + c) % 7 == 0:
                day = START + timedelta(days=20 * (c - 1) + 3)
                orders.append(("PE", 1, 1, f"p{i}", i * 100 + c, f"o{i}-{c}", day, 202500 + c, 1))
            index.append((4, 1, 1, 1000 + i, 202500 + c, 1, float(i % 3)))
    mk = spark.createDataFrame
    return (mk(structure, schemas.COMMERCIAL_STRUCTURE), mk(relations, schemas.BUSINESS_RELATION),
            mk(mapping, schemas.BRM_PERSON), mk(orders, schemas.SALES_CONSULTANT_ORDER),
            mk(index, schemas.CONSULTANT_INDEX))


def test_panel_rows_match_activity(spark):
    structure, relations, mapping, orders, index = _tables(spark, people=20, cycles=6)
    cycles = P.cycle_sequence(structure, 4)
    panel = P.activity_panel(orders, index, P.people(relations, mapping, 4), cycles, 4, "PE")
    rows = {(r.person_id, r.seq): r for r in panel.collect()}
    assert set(s for _, s in rows) == set(range(1, 7))
    # Person p0 orders in every cycle: lags are 1 where they exist and the label is 1 until the end.
    assert [rows[("p0", s)].orders_1 for s in range(1, 7)] == [0, 1, 1, 1, 1, 1]
    assert [rows[("p0", s)].label for s in range(1, 7)] == [1, 1, 1, 1, 1, 0]
    assert panel.count() == len(rows)


def test_model_ranks_held_out_cycle(spark):
    structure, relations, mapping, orders, index = _tables(spark)
    cycles = P.cycle_sequence(structure, 4)
    panel = P.activity_panel(orders, index, P.people(relations, mapping, 4), cycles, 4, "PE").cache()
    model = P.fit_model(panel, max_seq=9)
    held = panel.where(F.col("seq") == 10).withColumn("probability", model.score())
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability").evaluate(held)
    assert auc > 0.9


def test_panel_from_a_cycle_on_equals_those_rows_of_the_whole_panel(spark):
    structure, relations, mapping, orders, index = _tables(spark, people=20, cycles=8)
    cycles, persons = P.cycle_sequence(structure, 4), P.people(relations, mapping, 4)
    whole = P.activity_panel(orders, index, persons, cycles, 4, "PE").collect()
    late = P.activity_panel(orders, index, persons, cycles, 4, "PE", first_seq=6).collect()
    assert sorted(late) == sorted(r for r in whole if r.seq >= 6)
    assert any(r.orders_2 and r.index_1 for r in late)


def test_fit_builds_each_panel_row_once(spark):
    structure, relations, mapping, orders, index = _tables(spark, people=30, cycles=8)
    panel = P.activity_panel(orders, index, P.people(relations, mapping, 4), P.cycle_sequence(structure, 4), 4, "PE")
    built = spark.sparkContext.accumulator(0)

    def count(value):
        built.add(1)
        return value

    P.fit_model(panel.withColumn("orders_0", F.udf(count, "double")("orders_0")), max_seq=6)
    assert built.value == panel.where(F.col("seq") <= 6).count()
