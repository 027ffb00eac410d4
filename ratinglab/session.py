"""SparkSession builder with defaults tuned for the library's jobs.

The builder is optional, as jobs run in any session. Rating jobs never modify the session config,
and corpus operators only limit the Arrow batch size if the session has not already done so.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark renders the full plan for listeners after every stage, and the default mode is verbose.
    "spark.sql.ui.explainMode": "simple",
    # Iterative training checkpoints often, so clean up unreferenced checkpoint data promptly.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "5min",
    # Recording the Python call site of every expression makes building a plan ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single study runs several hundred distinct stages, which exceeds the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("ratinglab")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
