"""SparkSession setup for the CLI. Library calls use the caller's session unchanged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def local_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return Spark settings for local mode, where cluster-sized task counts only add overhead."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # Each stream and cache runs in its own session; these let them share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Options not in ``settings`` come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("airgrade")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
