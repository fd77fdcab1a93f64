"""SparkSession factory with default configuration tuned for Scoreloom jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JIT compiler skips methods above this bytecode size, which codegen easily exceeds on wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Local mode runs many small tasks, so per-task startup overhead dominates.
_LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "4g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("scoreloom").config(map=_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
