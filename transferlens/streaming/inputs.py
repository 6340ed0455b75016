"""Streaming file sources, replay of stored tables, and stream deduplication."""

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from transferlens.runtime.files import data_files
from transferlens.runtime.scratch import new_scratch_path

FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive under ``path``."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


def stream_file_names(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``file_name`` of each file that arrives under ``path``, without reading its contents."""
    binary_file_schema = (
        "path string, modificationTime timestamp, length long, content binary"
    )
    reader = spark.readStream.format("binaryFile").schema(binary_file_schema)
    files_df = reader.load(
        path, maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return files_df.selectExpr("path AS file_name")


def replay_rows(rows: DataFrame, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay ``rows`` unchanged as a stream of approximately ``batches`` micro-batches."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "replay")
    rows.write.option("maxRecordsPerFile", math.ceil(rows.count() / batches)).parquet(
        path
    )
    return _read_stream_in_batches(spark, path, rows.schema, batches)


def replay_file_names(
    file_names_df: DataFrame, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay file arrivals in ``batches`` or more micro-batches, each a contiguous ``file_name`` range."""
    spark = file_names_df.sparkSession
    path = new_scratch_path(spark, "replay")
    batch_size = min(math.ceil(file_names_df.count() / batches), FILES_PER_BATCH)
    file_names_df.orderBy("file_name").write.option(
        "maxRecordsPerFile", batch_size
    ).parquet(path)
    return read_parquet_stream(spark, path, file_names_df.schema, files_per_batch=1)


def replay_table(
    spark: SparkSession, path: str, schema: StructType, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a Parquet table as a stream for backfills. The table is copied only if it has too few files."""
    min_files = max(batches, 2)
    if _count_files(spark, path, min_files) < min_files:
        return replay_rows(spark.read.schema(schema).parquet(path), batches)
    return _read_stream_in_batches(spark, path, schema, batches)


def _read_stream_in_batches(
    spark: SparkSession, path: str, schema: StructType, batches: int
) -> DataFrame:
    file_count = _count_files(spark, path, batches * FILES_PER_BATCH)
    return read_parquet_stream(
        spark, path, schema, math.ceil(max(file_count, 1) / batches)
    )


def _count_files(spark: SparkSession, path: str, enough: int) -> int:
    """Count the data files under ``path``, stopping once the count reaches ``enough``."""
    return sum(1 for _ in islice(data_files(spark, path), enough))


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys`` over the lifetime of the stream, keeping the first row for each key.

    Spark shuffles every row to the task that holds the state for its key. Each Arrow batch is
    therefore deduplicated before the shuffle, so that a hot key does not overload a single task.
    """

    # Nested functions are serialized by value, so executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
