"""Read corpus tables from a dataset directory and materialize intermediate tables."""

from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from transferlens.runtime.scratch import Snapshot, write_snapshot
from transferlens.runtime.session import scoped_settings
from transferlens.sources.tables import table_path

LOW_FOOTPRINT_SETTINGS = {
    # Delete shuffle files as soon as the write that needed them completes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the batch size, since a batch of long texts is copied several times, off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def low_footprint_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies ``LOW_FOOTPRINT_SETTINGS`` to writes inside the block."""
    return scoped_settings(spark, LOW_FOOTPRINT_SETTINGS)


def store(df: DataFrame, replacing: Iterable[Snapshot | None] = ()) -> Snapshot:
    """Materialize ``df`` as a snapshot in the shared directory and clean up its upstream shuffle files."""
    with low_footprint_writes(df.sparkSession):
        return write_snapshot(df, replacing)
