"""SparkSession configuration shared by the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Prevent the river service's training stream from starving its ingestion stream of cores.
    "spark.scheduler.mode": "FAIR",
    # Streaming queries and long training runs create many short-lived checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each micro-batch reuses more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "freshet", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The caller configures master, memory and partition counts."""
    merged_settings = {**SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
