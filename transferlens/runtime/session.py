"""SparkSession setup for the CLI, and context managers for temporarily changing session state."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a larger codegen cache because iterative and streaming jobs run the same stages many times.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a Python call site for each column expression dominates build time for wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default config. Operators also work with any other session."""
    builder = SparkSession.builder.appName("transferlens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SESSION_CONFIG, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages AQE cannot resize: the session setting, else the default parallelism."""
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(num_partitions) if num_partitions else spark.sparkContext.defaultParallelism
    )


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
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


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
