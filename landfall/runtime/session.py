"""SparkSession setup for the CLI and tests. Jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for each column expression slows the planning of wide jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load has more stages than the default codegen cache holds, so each day would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Limit coalescing: a small output can span hundreds of files, which one task writes serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("landfall")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
