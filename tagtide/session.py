"""SparkSession builder with defaults tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tiers read explicit directory paths, and the driver can list a few hundred without launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Reduce planning time: skip per-expression call site capture and compile generated code only once.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "tagtide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
