"""Logical table names mapped to storage.

A :class:`TableSource` resolves a logical table name (``business_relation``,
``consultant_index`` ...) to a DataFrame with the declared schema.  The
default layout is one Parquet file or folder per table under a root folder;
any other Spark data source (JDBC for the master data, a wide-column store
connector for the facts) is configured per table with a format and options,
so the operators never see where a table lives.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.sources import schemas


@dataclass(frozen=True)
class TableSpec:
    """How one logical table is read: a Spark format plus its options."""

    format: str = "parquet"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class TableSource:
    """Reads the engine's tables from a root folder or per-table specs.

    ``root`` holds ``<name>.parquet`` for every table not listed in
    ``overrides``.  An override can point a table at JDBC, ORC, a catalog
    table (``format="table"``, ``path`` = table name) or any other format.
    """

    root: str | None = None
    overrides: dict[str, TableSpec] = field(default_factory=dict)

    def spec(self, name: str) -> TableSpec:
        if name in self.overrides:
            return self.overrides[name]
        if self.root is None:
            raise ValueError(f"no location configured for table {name!r}")
        return TableSpec("parquet", f"{self.root.rstrip('/')}/{name}.parquet")

    def load(self, spark: SparkSession, name: str) -> DataFrame:
        spec = self.spec(name)
        schema = schemas.TABLES.get(name)
        if spec.format == "table":
            df = spark.table(spec.path)
        else:
            reader = spark.read.format(spec.format).options(**spec.options)
            if schema is not None and spec.format in ("parquet", "orc", "json", "csv"):
                reader = reader.schema(schema)
            df = reader.load(spec.path) if spec.path else reader.load()
        if schema is not None:
            df = conform_columns(df, schema)
        return df


def conform_columns(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    Columns missing from the source become typed nulls.  Casts are
    ``try_cast`` so that an unreadable value becomes null and is caught by
    the required-field checks of the conform jobs instead of failing a scan.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.try_cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Shorthand for ``TableSource(folder).load(spark, name)``."""
    return TableSource(folder).load(spark, name)


def register_views(spark: SparkSession, folder: str, names=None) -> list[str]:
    """Register each table of ``folder`` as a temporary view of its name.

    Stored SQL (warehouse loads) refers to tables by bare name; this makes
    those names resolve to the folder's tables for the session.
    """
    src = TableSource(folder)
    names = list(names or schemas.TABLES)
    for name in names:
        src.load(spark, name).createOrReplaceTempView(name)
    return names
