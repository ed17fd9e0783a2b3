"""Recommended Spark settings, and a session builder for the CLI and tests.

Jobs never reconfigure the session passed to them. Callers can opt in to these settings with ``apply_defaults``.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Optimise skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Response bodies compress so well that even a small shuffle block is worth its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # With large response bodies, the default batch size of 4,096 would use a gigabyte per task.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Streaming queries keep state for every response they have counted, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark's static size estimates use compressed file sizes and ignore explode, so they can be off by 100x.
# Keep the static broadcast threshold very low; the usual threshold applies to sizes that AQE measures at runtime.
_STATIC_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_BROADCAST_DEFAULTS = {
    _STATIC_BROADCAST_THRESHOLD_SETTING: "512k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}

# Spark lists files with one task per path, up to this setting; about one per core is enough.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Java 17 takes its charset from the locale, and Spark reads JSON strings in that charset.
    "spark.executorEnv.LC_ALL": "C.UTF-8",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single ingestion job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults without overriding settings that are already configured on the session."""
    defaults = {
        **RUNTIME_DEFAULTS,
        _LISTING_PARALLELISM_SETTING: max(spark.sparkContext.defaultParallelism, 16),
    }
    if spark.conf.get(_STATIC_BROADCAST_THRESHOLD_SETTING, None) is None:
        defaults.update(_BROADCAST_DEFAULTS)
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("gondola").config(
        map={**_STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())
