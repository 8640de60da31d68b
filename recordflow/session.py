"""Build a SparkSession with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # At the 1 MB default, a partition of compressed text is already slow to parse.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile methods over 8000 bytes, so keep codegen within that limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs with many stages reuse more generated classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, deferring to ``spark-submit`` if ``master`` is not set."""
    builder = SparkSession.builder.appName("recordflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
