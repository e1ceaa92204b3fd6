"""A SparkSession configured the way the engine expects to run.

The engine itself never creates a session; jobs receive one.  This helper
is for command-line runs and local development: UTC session time,
adaptive query execution with skew-join splitting and partition
coalescing, and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rosterline.streaming.membership_state import ROCKSDB_PROVIDER

ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "rosterline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**ENGINE_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def scale_conf(total_cores: int, advisory_partition_mb: int = 256) -> dict[str, str]:
    """Settings for large clusters, derived from the total executor cores.

    Shuffle partitions start at three per core and AQE coalesces small ones
    and splits skewed ones around the advisory size; file splits match it so
    scan tasks are about as large as shuffle tasks.  Streaming state lives in
    RocksDB so it can exceed executor memory.
    """
    size = f"{advisory_partition_mb}m"
    return {
        **ENGINE_CONF,
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{4 * advisory_partition_mb}m",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    }
