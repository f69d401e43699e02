"""SparkSession setup shared by the CLI and the tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A shuffled row often holds an entire time series, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs run the same plans for each date or batch, so compile the generated code only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 32


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("ratehouse").config(
        map={**SETTINGS, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already sets a limit.

    By default, Spark sorts each task's rows by output partition, uncompressed and in memory. With
    concurrent writers, it sorts only the rows left once a task reaches ``MAX_OPEN_FILES`` writers.
    """
    if spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(MAX_OPEN_FILES_SETTING, str(MAX_OPEN_FILES))


def get_max_concurrent_writers(spark: SparkSession) -> int:
    """Return how many output partitions a task can write without sorting; 0 if it always sorts."""
    return max(int(spark.conf.get(MAX_OPEN_FILES_SETTING)) - 1, 0)


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return Spark settings that route ``s3a://`` paths to a self-hosted, S3-compatible store.

    Access keys come from Hadoop's credential providers, so they never appear in the job config.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": (
            "false" if endpoint.startswith("http://") else "true"
        ),
    }
