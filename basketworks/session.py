"""SparkSession setup with recommended settings for these jobs. None are required by the library."""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Let adaptive query execution split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A Gold load generates several hundred classes; keep them in the codegen cache for the next load.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Order data is highly compressible, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A load writes only a few partitions, so use concurrent writers to avoid sorting by partition columns.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "basketworks", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the recommended settings."""
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SETTINGS, **(settings or {})}.items())
    )
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
