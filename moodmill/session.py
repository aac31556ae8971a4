"""Spark session setup for the CLI and local mode."""

from __future__ import annotations

from pyspark.sql import SparkSession


def start_session(
    local_cores: int | None = None,
    driver_memory: str = "8g",
    extra_conf: dict | None = None,
) -> SparkSession:
    """Start a local session with ``local_cores``, or use the ``spark-submit`` configuration.

    The library works with any session and does not depend on the configuration set here.
    """
    builder = (
        SparkSession.builder.appName("moodmill")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.driver.memory", driver_memory)
        )
    spark = builder.config(map=extra_conf or {}).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
