"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

# Master, memory and shuffle partitions are left to spark-submit, as they depend on the cluster.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    app_name: str = "sproutcast", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``conf`` overriding the defaults. The library also works with any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (conf or {}))
        .getOrCreate()
    )
