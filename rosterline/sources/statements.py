"""What a load statement writes and reads, taken from Spark's own parsed plan.

A stored statement can be an insert in any form that Spark knows (into or
overwrite, with partitions, comments or common table expressions), a bare
query, or another command.  Parsing it tells them apart without running it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

_LOGICAL = "org.apache.spark.sql.catalyst.plans.logical"


def _kind(plan) -> str:
    return plan.getClass().getSimpleName()


def _python(spark: SparkSession, values):
    return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(values)


def _with_child(spark: SparkSession, plan, child):
    """The same plan node over another child."""
    children = spark._jvm.java.util.ArrayList()
    children.add(child)
    return plan.withNewChildren(spark._jvm.scala.jdk.javaapi.CollectionConverters.asScala(children).toSeq())


def _run_plan(spark: SparkSession, plan) -> DataFrame:
    """A DataFrame of a parsed plan; a command runs at once."""
    return DataFrame(spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(spark._jsparkSession, plan), spark)


@dataclass(frozen=True)
class LoadStatement:
    """A parsed statement.

    ``table`` is the table it writes (None if it names none that can be told),
    ``partition`` the partition columns it names, with their values where it
    gives them.  ``columns`` are the names given to the query's columns, if any.
    """

    sql: str
    table: str | None = None
    partition: dict[str, str | None] = field(default_factory=dict)
    columns: tuple[str, ...] = ()
    replaces: bool = False
    _query: object = None
    _insert: object = None

    @property
    def has_query(self) -> bool:
        return self._query is not None

    def query(self, spark: SparkSession) -> DataFrame:
        """The rows that the statement writes; fails if they cannot be resolved."""
        return _run_plan(spark, self._query)

    def insert(self, spark: SparkSession, rows: DataFrame) -> None:
        """Write ``rows`` where the statement's own query would have gone, as the statement says."""
        if self._insert is None:
            rows.write.insertInto(self.table, overwrite=True)
        else:
            _run_plan(spark, _with_child(spark, self._insert, rows._jdf.logicalPlan()))


def parse_load(spark: SparkSession, sql: str, default_table: str) -> LoadStatement:
    """Parse a load statement; a bare query replaces ``default_table``."""
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    insert, query = plan, None
    if _kind(plan) == "UnresolvedWith" and _kind(plan.child()) == "InsertIntoStatement":
        insert = plan.child()
        query = _with_child(spark, plan, insert.query())
    if _kind(insert) == "InsertIntoStatement":
        spec = {name: value.get() if value.isDefined() else None for name, value in _python(spark, insert.partitionSpec()).items()}
        return LoadStatement(sql, ".".join(_python(spark, insert.table().multipartIdentifier())), spec, tuple(_python(spark, insert.userSpecifiedCols())),
                             insert.overwrite(), query or insert.query(), insert)
    if _kind(plan) in ("CreateTableAsSelect", "ReplaceTableAsSelect"):
        return LoadStatement(sql, ".".join(_python(spark, plan.name().nameParts())))
    statements = [plan, *_python(spark, plan.children())]
    command = spark._jvm.java.lang.Class.forName(f"{_LOGICAL}.Command")
    if any(command.isInstance(p) or _kind(p) in ("InsertIntoStatement", "InsertIntoDir") for p in statements):
        return LoadStatement(sql)
    return LoadStatement(sql, default_table, replaces=True, _query=plan)


def _folders_read(spark: SparkSession, df: DataFrame) -> set[str]:
    """Root folders of every file source that a query reads, subqueries included."""
    plan = df._jdf.queryExecution().analyzed()
    found = set()
    for part in (plan, *_python(spark, plan.subqueriesAll())):
        for leaf in _python(spark, part.collectLeaves()):
            if _kind(leaf) == "LogicalRelation" and _kind(leaf.relation()) == "HadoopFsRelation":
                found.update(str(path.toString()) for path in _python(spark, leaf.relation().location().rootPaths()))
    return found


def reads_table(spark: SparkSession, query: DataFrame, table: str) -> bool:
    """Whether a query reads files of a table, by any name; only root folders are compared."""
    if not spark.catalog.tableExists(table):
        return False
    own = _folders_read(spark, spark.table(table))
    return any(path == root or path.startswith(f"{root}/") for path in _folders_read(spark, query) for root in own)
