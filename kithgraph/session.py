"""SparkSession configuration for the CLI."""

from __future__ import annotations

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Disable the Spark UI by default for batch jobs.
    "spark.ui.enabled": "false",
    # Hot user keys are salted explicitly. Adaptive query execution (AQE) is the fallback for skew that only
    # appears in intermediate results. With many partitions, it needs accurate sizes for skewed shuffle blocks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Shuffled friend lists are compact but explode into many rows, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Iterative and streaming jobs repeatedly build the same plans, so reduce plan construction and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "kithgraph", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session for the library's jobs. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_DEFAULTS | (settings or {}))
        .getOrCreate()
    )
