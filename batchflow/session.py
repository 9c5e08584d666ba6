"""A SparkSession configured for the jobs in this package."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "batchflow",
    driver_memory: str | None = None,
) -> SparkSession:
    """Session with adaptive execution (partition coalescing and skew-join
    splitting), zoneless timestamps in UTC, Arrow transfer for pandas steps,
    and the web UI off.

    On a cluster, pass the cluster's master and a shuffle partition count sized
    for the data (adaptive execution coalesces small partitions at run time);
    executor memory then comes from the cluster's settings.
    """
    builder = SparkSession.builder
    if driver_memory:
        # In local mode the driver's heap is the executors' memory; it only
        # takes effect when this call starts the JVM.
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
