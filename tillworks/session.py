"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only when not already set by the cluster or the caller.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark chooses broadcast joins by on-disk size, and IDs and codes compress very well.
    "spark.sql.sources.fileCompressionFactor": "4",
}


def local_settings(cores: int) -> dict[str, str]:
    """Return settings tuned for short local runs, since Spark's defaults target a cluster."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Use all cores even on small inputs, and avoid over-allocating memory per task.
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.buffer.pageSize": "4m",
        # Compile generated code once per process, and skip call site capture when building plans.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }


def get_session(
    app_name: str = "tillworks", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the cluster set by ``spark-submit``, defaulting to local mode.

    The Spark UI is disabled unless ``settings`` enables ``spark.ui.enabled``.
    """
    settings = {"spark.ui.enabled": "false", **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
