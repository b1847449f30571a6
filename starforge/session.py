"""SparkSession configuration for the CLI.

Jobs can also run in an externally created session, as none of these settings affects results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Defaults, applied only if neither the cluster nor the caller has set a value.
RECOMMENDED_SETTINGS = {
    # Joins have no broadcast hints. AQE picks each join strategy from runtime statistics
    # and splits skewed partitions in shuffle joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The sources compress to about ten bytes a row, so even a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Sketches are small, so a task can hold one per industry and avoid sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
}

# Static settings that must be set before the session starts.
STARTUP_SETTINGS = {
    # A single build exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression is slow for tables of thirty columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the defaults above, overridden by ``settings``."""
    builder = SparkSession.builder.appName("starforge")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
