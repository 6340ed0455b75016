"""Base classes for streaming jobs, with idempotent batch writes and one folder for checkpoint and tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from transferlens.runtime.scratch import scratch_scope
from transferlens.runtime.session import scoped_settings, get_shuffle_partitions
from transferlens.schema import TRANSFER_SCHEMA
from transferlens.sources.stored_tables import DatePartitionedKeyedTable, KeyedTable
from transferlens.streaming.inputs import FILES_PER_BATCH, read_parquet_stream

# State grows with the stream, so store it off-heap in RocksDB. Session settings override these defaults.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that resumes from its checkpoint when restarted with the same folder.

    Spark reruns the in-progress batch after a restart. To keep writes idempotent, each write is
    tagged with its batch ID and skipped if the table already has that tag.
    """

    input_schema = TRANSFER_SCHEMA
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def open_landing(
        self, path: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Create the job's input stream from a landing directory."""
        return read_parquet_stream(self.spark, path, self.input_schema, files_per_batch)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each output micro-batch is passed to ``store``."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, tag: str) -> None:
        """Write one micro-batch. Must be idempotent for a given tag."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` (e.g. ``"1 minute"``), or process available input and stop if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_STORE_CONFIG.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(
            get_shuffle_partitions(self.spark)
        )
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with scoped_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.store(batch, f"batch{batch_id}")


class UpsertJob(StreamJob):
    """A job that upserts the changes of each batch into a table with one row per key."""

    output_mode = "update"
    table_type: type[KeyedTable | DatePartitionedKeyedTable] = KeyedTable
    schema: StructType
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self.table_type(
            spark, f"{self.folder}/table", self.schema, self.keys
        )

    def store(self, batch: DataFrame, tag: str) -> None:
        if self.table.newest(tag):
            # Spark commits a batch's state only after all of its rows are consumed.
            batch.write.format("noop").mode("append").save()
        else:
            self.apply(batch, tag)

    def apply(self, batch: DataFrame, tag: str) -> None:
        """Upsert a batch that has not yet been committed to the table."""
        self.table.upsert(batch, tag)

    def result(self) -> DataFrame:
        return self.table.read()
