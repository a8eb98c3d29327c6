"""Create Spark sessions and temporarily override their settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and other deployment settings come from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        # Capturing the Python call site of every column expression makes building a plan several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Above 2,000 shuffle partitions, AQE only detects skewed partitions if this is set.
        "spark.shuffle.accurateBlockSkewedFactor": "5",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    app_name: str, cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for tests and trial runs."""
    defaults = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(app_name, {**defaults, **(settings or {})})


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside the block and restore the previous values on exit.

    Settings are session-scoped, so threads that run jobs concurrently each need their own session.
    """
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery to a few tasks per core; by default Spark starts one task per directory."""
    num_tasks = max(16, 2 * spark.sparkContext.defaultParallelism)
    return sql_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    )
