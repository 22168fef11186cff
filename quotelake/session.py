"""SparkSession builder with tuned defaults. The jobs also work with any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, which prevents row group skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of small cached batches so they produce fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # One load generates more classes than the default codegen cache holds, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("quotelake").config(
        map=DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
