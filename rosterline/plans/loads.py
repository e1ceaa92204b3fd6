"""Audited warehouse loads.

Two loaders save SQL results as warehouse tables and log one audit row per
run:

* :func:`sql_to_orc_load` runs a query and replaces an ORC table stored at an
  explicit location with its rows and schema;
* :func:`stored_sql_load` runs the statement stored for a table in the load
  control table (``datamart_parameters``), counting source and destination.

:func:`build_data_mart` runs all stored statements of a mart in the order of
their priorities and dependencies.

Each load executes its query exactly once, into a folder beside its
destination.  Only when all rows are stored do they replace or join what the
destination holds, so a query that fails leaves the old table readable.  A
failure logs a ``NOK`` row and then re-raises.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions.clock import to_utc
from rosterline.sources import schemas, sinks
from rosterline.sources.statements import LoadStatement, parse_load, reads_table

LOG = logging.getLogger(__name__)

DEFAULT_ORC_SQL = (
    "select company_id, country_code, order_cycle, count(*) as order_count "
    "from sales_consultant_order group by company_id, country_code, order_cycle"
)

def validate_load_control(control: DataFrame) -> DataFrame:
    """Per table name: control rows, validity (exactly one non-blank statement) and the statement."""
    return control.groupBy("table_name").agg(
        F.count("*").alias("control_rows"),
        F.max("load_sql").alias("_sql"),
    ).select(
        "table_name", "control_rows",
        F.coalesce((F.col("control_rows") == 1) & F.col("_sql").rlike(r"\S"), F.lit(False)).alias("valid"),
        F.when(F.col("control_rows") == 1, F.col("_sql")).alias("load_sql"),
    )


def validate_load_control_query(spark: SparkSession, folder: str) -> DataFrame:
    from rosterline.sources.tables import read_table

    return validate_load_control(read_table(spark, folder, "datamart_parameters"))


def _now() -> datetime:
    return to_utc(None)


def _append(spark: SparkSession, row: dict, schema, log) -> DataFrame:
    df = spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)
    if log:
        sinks.write(df, log, "append")
    return df


def sql_to_orc_load(spark: SparkSession, sql: str, destination: str, location: str,
                    data_mart: str = "", origin_table: str = "", destination_table: str | None = None,
                    log: str | None = None) -> DataFrame:
    """Run ``sql`` once and replace table ``destination`` stored as ORC at ``location``.

    The destination afterwards holds exactly the query's rows and schema.
    Returns the audit row, also appended to ``log`` (a path, a table name or a
    :class:`~rosterline.sources.tables.TableSpec`).
    """
    started = _now()
    status, error = "OK", None
    try:
        query = spark.sql(sql)
        if reads_table(spark, query, destination):
            raise ValueError(f"{destination} cannot be replaced from itself")
        with sinks.staged(query, location) as rows:
            rows.write.format("orc").mode("overwrite").option("path", location).saveAsTable(destination)
    except Exception as exc:
        status, error = "NOK", exc
    row = {
        "action": "EXECUTE SQL", "process": "GENERATE DW", "started_at": started,
        "finished_at": _now(), "data_mart": data_mart, "origin_table": origin_table,
        "destination_table": destination_table if destination_table is not None else destination,
        "location": location, "status": status, "sql_text": sql,
    }
    audit = _append(spark, row, schemas.MATERIALISATION_LOG, log)
    if error is not None:
        raise error
    return audit


def _typed(value: str) -> Column:
    """A partition value of a statement: a whole number if it looks like one, else text."""
    return F.lit(int(value)) if re.fullmatch(r"-?\d{1,9}", value) else F.lit(value)


def _create_destination(spark: SparkSession, rows: DataFrame, statement: LoadStatement, path: str) -> None:
    """Create a missing destination table from the first rows written to it.

    Partitions that another session stored at its folder become part of it.
    """
    rows = rows.toDF(*[c for c in statement.columns if c not in statement.partition]) if statement.columns else rows
    partition = list(statement.partition)
    for column in partition:
        if statement.partition[column] is not None:
            rows = rows.withColumn(column, _typed(statement.partition[column]))
    names = [*[c for c in rows.columns if c not in partition], *partition]
    partitioned = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition)})" if partition else ""
    none = rows.select(*[F.col(f"`{c}`") for c in names]).limit(0)
    columns = none._jdf.schema().toDDL()
    spark.sql(f"CREATE TABLE {_quoted(statement.table)} ({columns}) USING orc {partitioned} LOCATION '{path}'")
    if partition:
        none.write.mode("append").partitionBy(*partition).orc(path)  # the folder has to exist
        spark.sql(f"ALTER TABLE {_quoted(statement.table)} RECOVER PARTITIONS")


def _quoted(table: str) -> str:
    return ".".join(f"`{part}`" for part in table.split("."))


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change a setting of the session for a while."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if previous is None else spark.conf.set(key, previous)


def _run_statement(spark: SparkSession, statement: LoadStatement, mart_location: str) -> int | None:
    """Run a statement once and return the rows of its query, if it has one.

    The query's rows are stored before the destination is touched, so a query
    that fails leaves it as it was.
    """
    if not statement.has_query:
        spark.sql(statement.sql)
        return None
    query = statement.query(spark)
    if statement.replaces and reads_table(spark, query, statement.table):
        raise ValueError(f"{statement.table} cannot be overwritten from itself")
    root, (*database, _) = mart_location.rstrip("/"), statement.table.split(".")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database[-1])} LOCATION '{root}/{database[-1]}'")
    path = f"{root}/{statement.table.replace('.', '/')}"
    with sinks.staged(query, path) as rows:
        if not spark.catalog.tableExists(statement.table):
            _create_destination(spark, rows, statement, path)
        # Partitions named by value are replaced whole, those taken from a column only where it has rows.
        by_column = None in statement.partition.values()
        with _setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic" if by_column else "static"):
            statement.insert(spark, rows)
        return rows.count()


def stored_sql_load(spark: SparkSession, control: DataFrame, table_name: str, data_mart: str,
                    mart_location: str, log: str | None = None) -> DataFrame:
    """Run the statement stored for ``table_name`` once and log source and destination counts.

    Exactly one control row must carry that table name.  An insert writes the
    table or partition that it names, a bare query replaces
    ``<data_mart>.<table_name>``.  Missing tables are created, as ORC under
    ``mart_location``.  Any other statement runs as it stands; it has no
    source count, and no destination count unless it names a new table.
    """
    started = _now()
    status, error, sql_text = "OK", None, None
    origin = destination = None
    try:
        found = control.where(F.col("table_name") == F.lit(table_name)).select("load_sql").limit(2).collect()
        if len(found) != 1:
            raise ValueError(f"{len(found) if found else 'no'} control rows for table {table_name!r}; "
                             "exactly one is required")
        sql_text = found[0].load_sql
        statement = parse_load(spark, sql_text, f"{data_mart}.{table_name}")
        origin = _run_statement(spark, statement, mart_location)
        if statement.table:
            destination = spark.table(statement.table).count()
    except Exception as exc:
        status, error = "NOK", exc
        origin = destination = None
    row = {
        "started_at": started, "finished_at": _now(), "data_mart": data_mart,
        "table_name": table_name, "note": "", "origin_count": origin,
        "destination_count": destination, "status": status, "sql_text": sql_text,
        "counts_match": None if origin is None or destination is None else origin == destination,
    }
    audit = _append(spark, row, schemas.INGESTION_LOG, log)
    if error is not None:
        raise error
    return audit


WAITING = "WAITING"


def _next_load(waiting: list, outcome: dict[str, str]):
    """The next load whose parent is ready, in order, and whether to run it; none if all wait for each other."""
    for row in waiting:
        parent = row.dependent_table
        if parent == row.table_name or parent not in outcome or outcome[parent] == "OK":
            return row, True
        if outcome[parent] != WAITING:
            return row, False
    return waiting[0], False


def build_data_mart(spark: SparkSession, control: DataFrame, data_mart: str, mart_location: str,
                    log: str | None = None) -> DataFrame:
    """Run every stored load of ``data_mart`` and report what became of each.

    Loads run by ascending priority (then name).  One that depends on another
    table of the mart waits until that table is loaded, and is ``SKIPPED`` if it never
    is, loops included.  A failing load is ``NOK`` and does not stop the rest.  A table
    name with several control rows, or without a statement, is reported before the first load
    and never runs.  Every table gets one row in ``log``.  The control table
    is a short list of statements; nothing else reaches the driver.
    """
    mine = control.where(F.col("data_mart") == data_mart)
    single = F.count("*") == 1
    loads = mine.groupBy("table_name").agg(
        F.min("priority").alias("priority"), F.when(single, F.max("dependent_table")).alias("dependent_table"),
        F.when(single, F.max("load_sql")).alias("load_sql"), F.count("*").alias("rows")).orderBy("priority", "table_name").collect()
    outcome, counts = dict.fromkeys((row.table_name for row in loads), WAITING), {}

    def finish(row, status: str, note: str = "", started=None, source=None, destination=None) -> None:
        outcome[row.table_name], counts[row.table_name] = status, destination
        _append(spark, {
            "started_at": started or _now(), "finished_at": _now(), "data_mart": data_mart, "table_name": row.table_name,
            "note": note, "origin_count": source, "destination_count": destination, "status": status, "sql_text": row.load_sql,
            "counts_match": None if source is None or destination is None else source == destination}, schemas.INGESTION_LOG, log)

    for row in loads:
        if row.rows > 1 or not (row.load_sql or "").strip():
            problem = f"{row.rows} control rows" if row.rows > 1 else "no statement"
            LOG.error("%s.%s: %s", data_mart, row.table_name, problem)
            finish(row, "NOK", problem)
    while waiting := [row for row in loads if outcome[row.table_name] == WAITING]:
        row, ready = _next_load(waiting, outcome)
        if not ready:
            finish(row, "SKIPPED", f"{row.dependent_table} was not loaded")
            continue
        started = _now()
        try:
            statement = parse_load(spark, row.load_sql, f"{data_mart}.{row.table_name}")
            source = _run_statement(spark, statement, mart_location)
            stored = spark.table(statement.table).count() if statement.table else None
        except Exception as problem:
            reason = str(problem).partition("\n")[0]
            LOG.error("%s.%s: %s", data_mart, row.table_name, reason)
            finish(row, "NOK", reason, started)
        else:
            finish(row, "OK", "", started, source, stored)
    report = [(row.table_name, row.priority, row.dependent_table, outcome[row.table_name], counts[row.table_name], row.load_sql) for row in loads]
    return spark.createDataFrame(report, "table_name string, priority int, dependent_table string, status string, "
                                         "destination_count long, sql_text string")
