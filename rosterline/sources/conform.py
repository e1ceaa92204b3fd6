"""Validate and load the engine's input tables, quarantining unusable rows.

A row is valid when every required column of its table is present.  Valid
rows are written unchanged (no trimming, case change or invented defaults)
to a conformed table; each invalid row goes to a quarantine table with the
name of its first missing required column.  Exact repeated rows collapse to
one except in the fact tables where identical rows can be genuine
(performance indexes and receivables).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.sources import schemas
from rosterline.sources.tables import TableSource

# Tables whose identical rows are genuine and must all be kept.
KEEP_REPEATS = frozenset({"consultant_index", "debit_titles"})


def first_missing(required) -> Column:
    """Name of the first null column among ``required``, or null when all are present."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required], F.lit(None).cast("string"))


def split_valid(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` for table ``name``; quarantine adds ``failed_column``."""
    tagged = df.withColumn("failed_column", first_missing(schemas.REQUIRED[name]))
    valid = tagged.where(F.col("failed_column").isNull()).drop("failed_column")
    if name not in KEEP_REPEATS:
        valid = valid.distinct()
    quarantine = tagged.where(F.col("failed_column").isNotNull())
    return valid, quarantine


def conform_table(spark: SparkSession, source: TableSource, name: str, output: str,
                  quarantine: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write the conformed and quarantined rows of ``name`` as Parquet; return the conformed rows.

    ``partition_by`` (e.g. ``["operational_cycle"]``) lays the conformed table
    out in one folder per value, so later filters on those columns prune
    whole folders.  The rows are rebalanced on those columns first: AQE
    splits a large value into several advisory-sized files instead of
    funnelling it into one task.
    """
    valid, bad = split_valid(source.load(spark, name), name)
    writer = valid
    if partition_by:
        writer = valid.hint("rebalance", *partition_by)
    out = writer.write.mode("overwrite")
    if partition_by:
        out = out.partitionBy(*partition_by)
    out.parquet(output)
    bad.write.mode("overwrite").parquet(quarantine)
    return spark.read.schema(schemas.TABLES[name]).parquet(output).select(*schemas.TABLES[name].names)
