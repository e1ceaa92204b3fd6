"""Current segment membership maintained from arriving history events.

Two ways to keep the current state (newest row per company, country,
person_id and subsegmentation_id) up to date:

* :func:`start_membership_state_stream` -- a Structured Streaming query over
  the history folder.  A streaming aggregation keeps the newest row per key
  in the state store and, per micro-batch, emits the keys it changed; the
  sink writes each batch's changes to its own folder, so a replayed batch
  overwrites itself and the query resumes from its checkpoint without loss
  or double counting.
* :func:`merge_batch` -- a batch merge into a versioned state table, for
  callers that receive history in batches.

Either way the state read back is the newest row per key over everything
written, which is order-independent and idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rosterline.operators.membership import HISTORY_COLUMNS, STATE_KEY, merge_state, newest_per_key
from rosterline.sources import schemas

# State store that holds state beyond executor memory; chosen per session, before a query first starts.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _newest_struct():
    others = [c for c in HISTORY_COLUMNS if c not in ("created_at", "row_uid")]
    return F.max(F.struct("created_at", "row_uid", *others)).alias("_best")


def start_membership_state_stream(spark: SparkSession, history_dir: str, state_dir: str,
                                  checkpoint: str, glob: str | None = None,
                                  max_files_per_trigger: int | None = None,
                                  available_now: bool = True):
    """Start the streaming query; returns the ``StreamingQuery``.

    ``history_dir`` is read as a stream of appended Parquet files
    (``glob`` narrows the file names).  The state store provider is the
    session's; :data:`ROCKSDB_PROVIDER` (set by
    :func:`rosterline.session.scale_conf`) keeps state larger than executor
    memory on local disk with incremental checkpoints.  A query must resume
    with the provider it was started with.
    """
    reader = spark.readStream.schema(schemas.PERSON_SUBSEGMENTATION)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    events = reader.parquet(history_dir)
    newest = events.groupBy(*STATE_KEY).agg(_newest_struct()).select(
        *[F.col(f"_best.{c}").alias(c) for c in HISTORY_COLUMNS]
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir.rstrip('/')}/batch={batch_id}")

    writer = newest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _not_written_yet(error: AnalysisException) -> bool:
    """Whether reading failed because nothing is there; any other fault must not pass for an empty state."""
    return error.getCondition() == "PATH_NOT_FOUND"


def _batches(spark: SparkSession, state_dir: str) -> DataFrame | None:
    root = state_dir.rstrip("/")
    try:
        schema = T.StructType(list(schemas.PERSON_SUBSEGMENTATION.fields)
                              + [T.StructField("batch", T.LongType())])
        return spark.read.schema(schema).option("basePath", root).parquet(f"{root}/batch=*")
    except AnalysisException as error:
        if not _not_written_yet(error):
            raise
        return None


def _latest_snapshot(spark: SparkSession, state_dir: str) -> int | None:
    try:
        row = spark.read.schema("upto_batch long").parquet(f"{state_dir.rstrip('/')}/_snapshots").agg(F.max("upto_batch")).first()
    except AnalysisException as error:
        if not _not_written_yet(error):
            raise
        return None
    return None if row[0] is None else int(row[0])


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current state: newest row per key over the latest snapshot and the batches after it.

    Batch folders are partitions of the state folder, so the filter on the
    batch number prunes everything a snapshot already covers.
    """
    parts = []
    upto = _latest_snapshot(spark, state_dir)
    if upto is not None:
        parts.append(spark.read.schema(schemas.PERSON_SUBSEGMENTATION).parquet(
            f"{state_dir.rstrip('/')}/snapshot={upto}"))
    batches = _batches(spark, state_dir)
    if batches is not None:
        if upto is not None:
            batches = batches.where(F.col("batch") > upto)
        parts.append(batches.select(*HISTORY_COLUMNS))
    if not parts:
        return spark.createDataFrame([], schemas.PERSON_SUBSEGMENTATION)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return newest_per_key(rows)


def compact_state(spark: SparkSession, state_dir: str) -> int | None:
    """Fold every batch written so far into a snapshot; returns the last batch it covers.

    The snapshot is written first and then recorded in ``_snapshots``, so a
    stop in between leaves the previous snapshot in use.  Readers after the
    record skip the batch folders it covers.
    """
    batches = _batches(spark, state_dir)
    if batches is None:
        return _latest_snapshot(spark, state_dir)
    upto = batches.agg(F.max("batch")).first()[0]
    if upto is None or upto == _latest_snapshot(spark, state_dir):
        return _latest_snapshot(spark, state_dir)
    root = state_dir.rstrip("/")
    covered = batches.where(F.col("batch") <= upto).select(*HISTORY_COLUMNS)
    previous = _latest_snapshot(spark, state_dir)
    if previous is not None:
        covered = spark.read.schema(schemas.PERSON_SUBSEGMENTATION).parquet(
            f"{root}/snapshot={previous}").unionByName(
            batches.where((F.col("batch") > previous) & (F.col("batch") <= upto)).select(*HISTORY_COLUMNS))
    snapshot = newest_per_key(covered)
    snapshot.write.mode("overwrite").parquet(f"{root}/snapshot={upto}")
    spark.createDataFrame([(int(upto),)], "upto_batch long").write.mode("append").parquet(f"{root}/_snapshots")
    return int(upto)


def _commits(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/_commits"


def _latest_commit(spark: SparkSession, state_dir: str):
    try:
        commits = spark.read.schema("version long, watermark timestamp").parquet(_commits(state_dir))
    except AnalysisException as error:
        if not _not_written_yet(error):
            raise
        return None
    return commits.orderBy(F.col("version").desc()).select("version", "watermark").first()


def current_version(spark: SparkSession, state_dir: str) -> int:
    """Latest committed version of a versioned state table (0 when empty)."""
    row = _latest_commit(spark, state_dir)
    return int(row.version) if row else 0


def state_watermark(spark: SparkSession, state_dir: str):
    """Greatest ``created_at`` folded into the committed state (None when empty)."""
    row = _latest_commit(spark, state_dir)
    return row.watermark if row else None


def read_versioned_state(spark: SparkSession, state_dir: str) -> DataFrame:
    version = current_version(spark, state_dir)
    if version == 0:
        return spark.createDataFrame([], schemas.PERSON_SUBSEGMENTATION)
    return spark.read.schema(schemas.PERSON_SUBSEGMENTATION).parquet(
        f"{state_dir.rstrip('/')}/version={version}")


def merge_batch(spark: SparkSession, state_dir: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of history rows into the versioned state table; return the new state.

    The new version is written beside the old one and then committed by
    appending one row (version, watermark) to the commit log, so a stop
    before the commit leaves the previous version current and a rerun simply
    redoes the merge.  Merging is idempotent, so re-applying a committed
    batch changes nothing.  The watermark is the greatest ``created_at`` in
    the new state.  One writer merges into a state folder at a time.
    """
    version = current_version(spark, state_dir)
    merged = merge_state(read_versioned_state(spark, state_dir), batch)
    target = f"{state_dir.rstrip('/')}/version={version + 1}"
    merged.write.mode("overwrite").parquet(target)
    written = spark.read.schema(schemas.PERSON_SUBSEGMENTATION).parquet(target)
    watermark = written.agg(F.max("created_at")).first()[0]
    spark.createDataFrame([(version + 1, watermark)], "version long, watermark timestamp").write.mode(
        "append").parquet(_commits(state_dir))
    return written
