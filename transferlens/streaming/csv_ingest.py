"""Streaming ingestion of CSV exports from a landing directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DoubleType, LongType, StringType

from transferlens.schema import build_schema
from transferlens.sources.csv_exports import CsvExports
from transferlens.sources.loaded_records import LoadedRecordStore
from transferlens.sources.stored_tables import UnpartitionedTable
from transferlens.streaming.inputs import FILES_PER_BATCH, stream_file_names
from transferlens.streaming.job import StreamJob

ExportLoader = Callable[[DataFrame], CsvExports]

LEDGER_SCHEMA = build_schema(
    file_name=StringType(),
    valid_count=LongType(),
    invalid_count=LongType(),
    total_value=DoubleType(),
)


def open_files(arrivals: DataFrame) -> CsvExports:
    """Load the CSV files listed in a micro-batch."""
    return CsvExports.from_files(arrivals.sparkSession, _collect_file_names(arrivals))


def make_archive_loader(lines_df: DataFrame) -> ExportLoader:
    """Return a loader that reads a batch's exports from archived lines, pushing down the file name filter."""
    return lambda arrivals: CsvExports.from_lines(
        lines_df.where(col("file_name").isin(_collect_file_names(arrivals)))
    )


def _collect_file_names(arrivals: DataFrame) -> list[str]:
    """Collect a batch's file names to the driver. The list is bounded by the files-per-batch limit."""
    return [row.file_name for row in arrivals.collect()]


class CsvIngest(StreamJob):
    """Appends valid records to a date-partitioned transfer table and quarantines invalid ones.

    Per-file statistics are recorded in a ledger table. The stream carries only the ``file_name`` of
    each export. Each batch then reads those files in full, parsing each with its own header and
    splitting large files across tasks.
    """

    def __init__(
        self, spark: SparkSession, folder: str, export_loader: ExportLoader = open_files
    ):
        super().__init__(spark, folder)
        self.open_exports = export_loader
        self.loaded = LoadedRecordStore(spark, self.folder)
        self.ledger = UnpartitionedTable(spark, f"{self.folder}/ledger", LEDGER_SCHEMA)

    def open_landing(
        self, path: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        return stream_file_names(self.spark, path, files_per_batch)

    def store(self, batch: DataFrame, tag: str) -> None:
        if self.ledger.newest(tag):
            return
        self.loaded.append(self.open_exports(batch).records(), tag)
        file_stats_df = (
            self.loaded.read(tag)
            .groupBy("file_name")
            .agg(
                expr("count_if(is_valid) AS valid_count"),
                expr("count_if(NOT is_valid) AS invalid_count"),
                expr("sum(if(is_valid, amount, 0D)) AS total_value"),
            )
        )
        self.ledger.append(file_stats_df, tag)

    def result(self) -> DataFrame:
        return self.ledger.read()
