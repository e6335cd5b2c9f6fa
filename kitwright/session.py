"""Build a SparkSession tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Adaptive query execution (AQE) splits skewed join partitions; see kitwright.distributed.joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle data is mostly IDs that compress well, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # The status job alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Concurrent stages get nondeterministic IDs. Omit them from class names so identical code is compiled once.
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    app_name: str = "kitwright", conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SPARK_CONF, **(conf_overrides or {})})
        .getOrCreate()
    )
