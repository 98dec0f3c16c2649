"""SparkSession factory with the recommended configuration for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set at session startup.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Micro-batches and graph iterations repeatedly generate the same code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RECOMMENDED_CONFIG = {
    # Joins on hot keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress so well that a skewed partition looks smaller than it is.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "keyward", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    `overrides` take precedence over all defaults, and `spark-submit` options over `RECOMMENDED_CONFIG`.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_CONFIG, **(overrides or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONFIG.items():
        if not spark_conf.contains(key) and key not in (overrides or {}):
            spark.conf.set(key, value)
    return spark
