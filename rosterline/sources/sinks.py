"""Where the engine's outputs go: a path, a catalog table, or any Spark format with options.

A sink target is given as text (a path when it contains ``/``, else a
catalog table name) or as a :class:`~rosterline.sources.tables.TableSpec`
(format, path or table name, options), so membership events, run records
and audit rows can be appended to files, warehouse tables or a connector
such as a wide-column store without changing the jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from rosterline.sources.tables import TableSpec


def write(df: DataFrame, target: str | TableSpec, mode: str = "append") -> None:
    """Write ``df`` to ``target`` with the save ``mode``."""
    if isinstance(target, TableSpec):
        if target.format == "table":
            df.write.mode(mode).options(**target.options).saveAsTable(target.path)
            return
        writer = df.write.format(target.format).mode(mode).options(**target.options)
        if target.path:
            writer.save(target.path)
        else:
            writer.save()
        return
    if "/" in target:
        df.write.mode(mode).parquet(target)
    else:
        df.write.mode(mode).saveAsTable(target)


@contextmanager
def staged(df: DataFrame, beside: str) -> Iterator[DataFrame]:
    """Compute ``df`` into a new folder beside the one given, and lend the stored rows.

    Nothing of a table need be replaced before its new rows exist.  The new
    folder is removed afterwards; if the block fails it stays, so that the
    rows can still be recovered.
    """
    spark = df.sparkSession
    path = f"{beside.rstrip('/')}_staged_{uuid.uuid4().hex}"
    df.write.orc(path)
    yield spark.read.schema(df.schema).orc(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def replace(df: DataFrame, target: str | TableSpec, scratch: str) -> None:
    """Replace what ``target`` holds with ``df``, once all of its rows are stored under ``scratch``."""
    with staged(df, f"{scratch.rstrip('/')}/replacement") as rows:
        write(rows, target, "overwrite")
