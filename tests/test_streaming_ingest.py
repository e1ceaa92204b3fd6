"""Streaming order ingest, and table sources and sinks in other formats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rosterline.sources import schemas, sinks
from rosterline.sources.tables import TableSource, TableSpec, read_table
from rosterline.streaming import order_ingest

from conftest import as_bag, data_dir


def test_order_stream_keeps_one_row_per_order_across_restarts(spark, scratch_dir):
    orders = read_table(spark, data_dir("odd"), "sales_consultant_order")
    src = os.path.join(scratch_dir, "incoming")
    clean, bad, ckpt = (os.path.join(scratch_dir, n) for n in ("clean", "quarantine", "ckpt"))
    first, second = orders.randomSplit([1.0, 1.0], seed=3)

    def run():
        for q in order_ingest.start_order_ingest(spark, src, clean, bad, ckpt):
            q.awaitTermination()

    first.coalesce(1).write.mode("append").parquet(src)
    run()
    # The second batch repeats some orders of the first one; a restart must not duplicate them.
    second.unionByName(first.limit(5)).coalesce(1).write.mode("append").parquet(src)
    run()
    run()
    required = schemas.REQUIRED["sales_consultant_order"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    expected = orders.where(~missing).dropDuplicates(["order_uid"])
    got = order_ingest.read_clean_orders(spark, clean)
    assert got.count() == got.select("order_uid").distinct().count()
    assert as_bag(got.collect()) == as_bag(expected.collect())
    quarantined = spark.read.parquet(bad)
    assert quarantined.select("order_uid").count() >= orders.where(missing).count()
    assert quarantined.where(F.col("failed_column").isNull()).count() == 0


def test_table_source_reads_other_formats(spark, scratch_dir):
    folder = data_dir("sf0.01")
    rel = read_table(spark, folder, "brm_person")
    orc_path = os.path.join(scratch_dir, "brm_person_orc")
    rel.write.orc(orc_path)
    rel.createOrReplaceTempView("brm_person_view")
    for spec in (TableSpec("orc", orc_path), TableSpec("table", "brm_person_view")):
        src = TableSource(folder, {"brm_person": spec})
        assert as_bag(src.load(spark, "brm_person").collect()) == as_bag(rel.collect())
    # A source column of another type is cast to the declared type; a missing one becomes null.
    odd = spark.createDataFrame([("7", "x")], "brm_person_uid string, extra string")
    odd.write.parquet(os.path.join(scratch_dir, "narrow"))
    src = TableSource(folder, {"brm_person": TableSpec("json", None)})
    assert src.spec("brm_person").format == "json"
    loaded = TableSource(scratch_dir, {"brm_person": TableSpec("table", "narrow_view")})
    spark.read.parquet(os.path.join(scratch_dir, "narrow")).createOrReplaceTempView("narrow_view")
    row = loaded.load(spark, "brm_person").first()
    assert (row.brm_person_uid, row.person_uid) == ("7", None)


def test_sinks_write_to_paths_tables_and_formats(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    sinks.write(df, os.path.join(scratch_dir, "p"))
    sinks.write(df, os.path.join(scratch_dir, "p"))
    assert spark.read.parquet(os.path.join(scratch_dir, "p")).count() == 4
    sinks.write(df, TableSpec("json", os.path.join(scratch_dir, "j")), "overwrite")
    assert spark.read.json(os.path.join(scratch_dir, "j")).count() == 2
    name = "sink_check_" + os.path.basename(scratch_dir).replace("-", "_")
    sinks.write(df, TableSpec("table", name, {}), "overwrite")
    assert spark.table(name).count() == 2
