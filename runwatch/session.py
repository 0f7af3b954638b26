"""Spark configuration and SparkSession setup for the library."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied to every session used to access tables.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value when a payload has duplicate fields or parameters.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Unlike the default encoding, this one has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split partitions skewed by a high-volume job, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied only to sessions that the library starts itself.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Compressed feeds are expensive to parse for their size, so allow smaller input splits than usual.
    "spark.sql.files.openCostInBytes": "256k",
    # A stored table has many directories, which are faster to list on the driver than with a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Streaming state grows with the number of runs, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Cycles rebuild the same query plans, so cache the generated code and reduce explain and debugging overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and cluster size come from ``spark-submit``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return configure_session(
        SparkSession.builder.appName("runwatch")
        .config(map=merged_settings)
        .getOrCreate()
    )
