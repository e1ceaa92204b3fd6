"""Stream orders into a clean orders table, one row per order.

Two streaming queries read the same order source: one keeps valid rows and
drops repeated ``order_uid`` values with a streaming de-duplication (the
state store remembers every id seen, so late rows are kept and repeats are
dropped across micro-batches), the other sends rows missing a required
field to a quarantine folder.  Both sinks are file sinks, whose commit log
makes them exactly-once across restarts from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.sources import schemas
from rosterline.sources.conform import first_missing

ORDER_REQUIRED = schemas.REQUIRED["sales_consultant_order"]


def start_order_ingest(spark: SparkSession, orders_dir: str, clean_dir: str, quarantine_dir: str,
                       checkpoint: str, glob: str | None = None, available_now: bool = True):
    """Start both queries; returns ``(clean_query, quarantine_query)``."""
    reader = spark.readStream.schema(schemas.SALES_CONSULTANT_ORDER)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    tagged = reader.parquet(orders_dir).withColumn("failed_column", first_missing(ORDER_REQUIRED))
    clean = tagged.where(F.col("failed_column").isNull()).drop("failed_column").dropDuplicates(["order_uid"])
    bad = tagged.where(F.col("failed_column").isNotNull())

    def sink(df: DataFrame, path: str, name: str):
        w = df.writeStream.format("parquet").option("path", path).option(
            "checkpointLocation", f"{checkpoint.rstrip('/')}/{name}").outputMode("append")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    return sink(clean, clean_dir, "clean"), sink(bad, quarantine_dir, "quarantine")


def read_clean_orders(spark: SparkSession, clean_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SALES_CONSULTANT_ORDER).parquet(clean_dir)
