"""Audited warehouse loads: table replacement, audit rows, failures and single execution."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from rosterline.plans import loads
from rosterline.plans import queries as Q
from rosterline.sources.statements import parse_load
from rosterline.sources.tables import read_table, register_views

from conftest import data_dir


def _name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_sql_to_orc_replaces_table_and_logs_ok(spark, scratch_dir):
    folder = data_dir("sf0.01")
    register_views(spark, folder)
    table, path, log = _name("dest"), os.path.join(scratch_dir, "orc"), os.path.join(scratch_dir, "log")
    spark.range(5).write.format("orc").option("path", path).saveAsTable(table)
    audit = loads.sql_to_orc_load(spark, loads.DEFAULT_ORC_SQL, table, path, "dw_mart",
                                  "sales_consultant_order", table, log).first()
    assert audit.status == "OK" and audit.action == "EXECUTE SQL" and audit.process == "GENERATE DW"
    assert audit.finished_at >= audit.started_at and audit.sql_text == loads.DEFAULT_ORC_SQL
    expected = spark.sql(loads.DEFAULT_ORC_SQL)
    stored = spark.read.orc(path)
    assert stored.columns == expected.columns
    assert sorted(stored.collect()) == sorted(expected.collect())
    assert spark.read.parquet(log).count() == 1


def test_sql_text_with_quotes_and_backslash_is_logged_intact(spark, scratch_dir):
    sql = "select 'it''s' as a, 'back\\\\slash' as b"
    table, log = _name("quoted"), os.path.join(scratch_dir, "log")
    audit = loads.sql_to_orc_load(spark, sql, table, os.path.join(scratch_dir, "q"), log=log).first()
    assert audit.sql_text == sql
    assert spark.read.parquet(log).first().sql_text == sql


def test_failed_load_logs_nok_then_raises(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    with pytest.raises(Exception):
        loads.sql_to_orc_load(spark, "select * from no_such_table_anywhere", _name("bad"),
                              os.path.join(scratch_dir, "bad"), log=log)
    rows = spark.read.parquet(log).collect()
    assert [r.status for r in rows] == ["NOK"]
    assert rows[0].sql_text == "select * from no_such_table_anywhere"


def test_self_overwrite_is_a_logged_failure(spark, scratch_dir):
    table, path, log = _name("selfread"), os.path.join(scratch_dir, "s"), os.path.join(scratch_dir, "log")
    spark.range(3).write.format("orc").option("path", path).saveAsTable(table)
    with pytest.raises(Exception):
        loads.sql_to_orc_load(spark, f"select * from {table}", table, path, log=log)
    assert spark.read.parquet(log).first().status == "NOK"


def _control(spark, rows):
    return spark.createDataFrame(rows, "priority int, table_name string, load_sql string, "
                                       "data_mart string, dependent_table string")


def test_stored_partitioned_insert_runs_once_and_counts(spark, scratch_dir):
    folder = data_dir("sf0.01")
    register_views(spark, folder)
    mart = _name("mart")
    sql = (f"Insert Overwrite Table {mart}.dm_index_cycle PARTITION (operational_cycle = 202607) "
           "select country, company, business_model, consultant_code, index_code, "
           "max(index_value) as index_value from consultant_index where operational_cycle = 202607 "
           "group by country, company, business_model, consultant_code, index_code")
    control = _control(spark, [(1, "dm_index_cycle", sql, mart, None)])
    log = os.path.join(scratch_dir, "log")
    audit = loads.stored_sql_load(spark, control, "dm_index_cycle", mart,
                                  os.path.join(scratch_dir, "marts"), log).first()
    expected = read_table(spark, folder, "consultant_index").where("operational_cycle = 202607").select(
        "country", "company", "business_model", "consultant_code", "index_code").distinct().count()
    assert audit.status == "OK" and audit.origin_count == expected
    assert audit.destination_count == expected and audit.counts_match is True
    assert audit.sql_text == sql and audit.note == ""
    # A second partition load keeps the first partition.
    sql2 = sql.replace("202607", "202606")
    loads.stored_sql_load(spark, _control(spark, [(1, "dm_index_cycle", sql2, mart, None)]),
                          "dm_index_cycle", mart, os.path.join(scratch_dir, "marts"), log)
    parts = {r[0] for r in spark.table(f"{mart}.dm_index_cycle").select("operational_cycle").distinct().collect()}
    assert parts == {202606, 202607}


def test_stored_bare_query_replaces_mart_table(spark, scratch_dir):
    folder = data_dir("sf0.01")
    register_views(spark, folder)
    mart = _name("mart")
    sql = ("select country, company, brm_person_uid, max(created_at) as last_change "
           "from business_relation group by country, company, brm_person_uid")
    audit = loads.stored_sql_load(spark, _control(spark, [(4, "dm_rel", sql, mart, None)]), "dm_rel",
                                  mart, os.path.join(scratch_dir, "marts")).first()
    assert audit.status == "OK" and audit.counts_match
    assert spark.table(f"{mart}.dm_rel").count() == spark.sql(sql).count()


@pytest.mark.parametrize("rows", [[], [(1, "t", "select 1", "m", None), (2, "t", "select 2", "m", None)]])
def test_stored_load_needs_exactly_one_control_row(spark, scratch_dir, rows):
    log = os.path.join(scratch_dir, "log")
    control = _control(spark, rows) if rows else _control(spark, [(1, "other", "select 1", "m", None)])
    with pytest.raises(ValueError):
        loads.stored_sql_load(spark, control, "t", "m", os.path.join(scratch_dir, "marts"), log)
    audit = spark.read.parquet(log).first()
    assert audit.status == "NOK" and audit.origin_count is None and audit.destination_count is None


@pytest.mark.parametrize("sql,table,partition,replaces,has_query", [
    ("INSERT OVERWRITE TABLE a.b PARTITION (c = 1, `d`) SELECT 1, 2", "a.b", {"c": "1", "d": None}, True, True),
    ("-- insert into x\n/* a */ with x as (select 1) insert into a.b select * from x", "a.b", {}, False, True),
    ("insert overwrite a.b with x as (select 1) select * from x", "a.b", {}, True, True),
    ("with x as (select 'insert into y') select * from x", "m.t", {}, True, True),
    ("create table a.c as select 1 as n", "a.c", {}, False, False),
    ("delete from x", None, {}, False, False),
    ("from x insert into a select 1 insert into b select 2", None, {}, False, False),
])
def test_statement_recognition(spark, sql, table, partition, replaces, has_query):
    found = parse_load(spark, sql, "m.t")
    assert (found.table, found.partition, found.replaces, found.has_query) == (table, partition, replaces, has_query)


def _load(spark, scratch_dir, sql, mart, table="t"):
    control = spark.createDataFrame([(table, sql)], "table_name string, load_sql string")
    return loads.stored_sql_load(spark, control, table, mart, scratch_dir).first()


def test_inserts_and_new_tables_are_counted_where_they_write(spark, scratch_dir):
    mart = _name("other")
    counts = lambda row: (row.status, row.origin_count, row.destination_count, row.counts_match)
    into = f"with x as (select 1 as a) insert into {mart}.u select a from x"
    assert counts(_load(spark, scratch_dir, into, mart)) == ("OK", 1, 1, True)
    assert counts(_load(spark, scratch_dir, into, mart)) == ("OK", 1, 2, False)
    assert counts(_load(spark, scratch_dir, f"create table {mart}.v using orc as select id from range(4)", mart)) == ("OK", None, 4, None)


def test_a_failed_load_leaves_the_old_rows(spark, scratch_dir):
    """The query fails only while it runs, after it was resolved."""
    mart, table, path = _name("safe"), _name("kept"), os.path.join(scratch_dir, "kept")
    fails = "select id, if(id = 2, raise_error('stop'), 1) as n from range(3)"
    loads.sql_to_orc_load(spark, "select id from range(5)", table, path)
    with pytest.raises(Exception, match="stop"):
        loads.sql_to_orc_load(spark, fails, table, path)
    assert spark.table(table).count() == spark.read.orc(path).count() == 5
    _load(spark, scratch_dir, f"insert overwrite {mart}.t partition (n = 1) select id from range(6)", mart)
    for sql in (f"insert overwrite {mart}.t partition (n) {fails}", f"insert overwrite {mart}.t partition (n = 1) select id from {mart}.t"):
        with pytest.raises(Exception):
            _load(spark, scratch_dir, sql, mart)
        assert spark.table(f"{mart}.t").where("n = 1").count() == 6


def test_partition_values_keep_their_columns(spark, scratch_dir):
    mart = _name("mixed")
    for a in (1, 2):
        _load(spark, scratch_dir, f"insert overwrite table {mart}.t partition (a = {a}, b) select id, id + 5 as b from range(2)", mart)
    assert sorted(map(tuple, spark.table(f"{mart}.t").select("a", "b", "id").collect())) == [(a, b, b - 5) for a in (1, 2) for b in (5, 6)]


def test_partitions_from_a_column_and_from_the_table_itself(spark, scratch_dir):
    def load(sql):
        control = spark.createDataFrame([("p", sql)], "table_name string, load_sql string")
        return loads.stored_sql_load(spark, control, "p", "part_mart", scratch_dir).first()

    load("insert overwrite table part_mart.p partition (c) select id, id % 2 as c from range(10)")
    load("insert overwrite table part_mart.p partition (c) select id, 1 as c from range(3)")
    assert sorted(spark.table("part_mart.p").groupBy("c").count().collect()) == [(0, 5), (1, 3)]
    with pytest.raises(ValueError):
        load("insert overwrite table part_mart.p partition (c = 1) select id from part_mart.p")
    load("insert overwrite table part_mart.p partition (c = 1) select id from range(0)")
    assert spark.table("part_mart.p").groupBy("c").count().collect() == [(0, 5)]


def test_load_control_validation_flags_duplicates(spark):
    folder = data_dir("sf0.01")
    out = {r.table_name: r for r in loads.validate_load_control_query(spark, folder).collect()}
    dup = [name for name, r in out.items() if r.control_rows > 1]
    assert dup and all(not out[n].valid and out[n].load_sql is None for n in dup)
    assert all(r.valid for r in out.values() if r.control_rows == 1 and r.load_sql.strip())


def test_every_stored_statement_of_the_control_table(spark, scratch_dir):
    folder = data_dir("sf0.01")
    register_views(spark, folder)
    mart = _name("dw")
    control = read_table(spark, folder, "datamart_parameters")
    rewritten = control.withColumn("load_sql", F.regexp_replace("load_sql", r"(?i)\bdw_mart\.", f"{mart}."))
    log = os.path.join(scratch_dir, "log")
    outcome = {}
    for row in control.select("table_name").distinct().collect():
        try:
            audit = loads.stored_sql_load(spark, rewritten, row.table_name, mart,
                                          os.path.join(scratch_dir, "marts"), log).first()
            outcome[row.table_name] = (audit.status, audit.counts_match)
        except Exception:
            outcome[row.table_name] = ("NOK", None)
    logged = {r.table_name: r.status for r in spark.read.parquet(log).collect()}
    assert logged == {k: v[0] for k, v in outcome.items()}
    assert outcome["dm_orders_by_cycle"][0] == "NOK"        # two control rows
    assert outcome["dm_missing_source"][0] == "NOK"
    assert outcome["dm_titles_self"][0] == "NOK"
    for ok in ("dm_open_receivables", "dm_index_cycle", "dm_segment_members", "dm_unit_calendar",
               "dm_profiles", "dm_relations_current"):
        assert outcome[ok] == ("OK", True), ok


def test_row_count_of_a_table_or_a_query(spark):
    folder = data_dir("sf0.01")
    table = Q.table_row_count(spark, folder).first().row_count
    assert table == spark.read.parquet(f"{folder}/sales_consultant_order.parquet").count()
    register_views(spark, folder, ["sales_consultant_order"])
    query = Q.table_row_count(spark, folder, "select * from sales_consultant_order where status_id = 1")
    assert query.first().row_count == spark.sql(
        "select count(*) from sales_consultant_order where status_id = 1").first()[0]


def test_blank_stored_statements_are_invalid(spark):
    control = _control(spark, [(1, "blank", "   \t ", "m", None), (1, "ok", "select 1", "m", None),
                               (2, "twice", "select 1", "m", None), (3, "twice", "select 2", "m", None)])
    out = {r.table_name: (r.control_rows, r.valid, r.load_sql)
           for r in loads.validate_load_control(control).collect()}
    assert out == {"blank": (1, False, "   \t "), "ok": (1, True, "select 1"), "twice": (2, False, None)}


def test_a_mart_is_built_in_order_of_priority_and_dependency(spark, scratch_dir):
    """Made-up loads: a chain, a loop, a failing parent, a repeated name, one without a statement and one that names itself."""
    mart, log = _name("build"), os.path.join(scratch_dir, "log")
    rows = [(1, "late_child", f"insert into {mart}.late_child select n + 1 as n from {mart}.parent", mart, "parent"),
            (5, "parent", f"/* first */ with x as (select 7 as n) insert overwrite {mart}.parent select n from x", mart, "elsewhere"),
            (2, "loop_a", "select 1 as n", mart, "loop_b"), (2, "loop_b", "select 1 as n", mart, "loop_a"),
            (1, "failing", "select raise_error('stop') as n", mart, None), (3, "orphan", "select 1 as n", mart, "failing"),
            (3, "grandchild", "select 1 as n", mart, "orphan"), (4, "own", "select 2 as n", mart, "own"),
            (2, "twice", "select 1 as n", mart, None), (1, "twice", "select 2 as n", mart, "own"), (2, "blank", " \n", mart, None),
            (0, "foreign", "select 1 as n", "other_mart_than_this", None)]
    report = loads.build_data_mart(spark, _control(spark, rows), mart, scratch_dir, log).collect()
    assert {r.table_name: (r.priority, r.dependent_table, r.status, r.destination_count) for r in report} == {
        "late_child": (1, "parent", "OK", 1), "parent": (5, "elsewhere", "OK", 1), "loop_a": (2, "loop_b", "SKIPPED", None),
        "loop_b": (2, "loop_a", "SKIPPED", None), "failing": (1, None, "NOK", None), "orphan": (3, "failing", "SKIPPED", None),
        "grandchild": (3, "orphan", "SKIPPED", None), "own": (4, "own", "OK", 1), "twice": (1, None, "NOK", None), "blank": (2, None, "NOK", None)}
    assert {r.table_name: r.sql_text for r in report} == {name: None if name == "twice" else sql for _, name, sql, of, _ in rows if of == mart}
    assert spark.table(f"{mart}.late_child").first().n == 8
    assert not spark.catalog.tableExists(f"{mart}.failing")
    logged = spark.read.parquet(log).orderBy("started_at", "finished_at").collect()
    assert sorted(r.table_name for r in logged) == sorted(r.table_name for r in report)
    assert {r.table_name for r in logged[:2]} == {"twice", "blank"}


def test_the_mart_of_the_control_table(spark, scratch_dir):
    folder = data_dir("sf0.01")
    register_views(spark, folder)
    mart = _name("dw")
    control = read_table(spark, folder, "datamart_parameters").withColumn("load_sql", F.regexp_replace("load_sql", r"(?i)\bdw_mart\.", f"{mart}."))
    report = {r.table_name: r for r in loads.build_data_mart(spark, control.withColumn("data_mart", F.lit(mart)), mart, scratch_dir).collect()}
    status = {name: row.status for name, row in report.items()}
    assert {name for name, found in status.items() if found != "OK"} == {"dm_orders_by_cycle", "dm_index_cycle", "dm_missing_source", "dm_titles_self"}
    assert status["dm_index_cycle"] == "SKIPPED"
    assert all(row.destination_count == spark.table(f"{mart}.{name}").count() for name, row in report.items() if row.status == "OK")
