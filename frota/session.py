"""Spark session configuration tuned for these jobs, which also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that must be applied before the application starts.
_STARTUP_CONFIG = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterations reuse the same generated code; cache it to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Defaults that the cluster, ``spark-submit`` or the caller can override.
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # The tables are highly compressed, so even a split of a few megabytes is expensive to process.
    "spark.sql.files.openCostInBytes": "512k",
    # Unlike Spark's default INT96 timestamps, this type has statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    name: str = "frota", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. The master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = builder.getOrCreate()
    for key, value in _DEFAULT_CONFIG.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
