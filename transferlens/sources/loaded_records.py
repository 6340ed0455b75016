"""Store records from CSV exports: valid ones in a transfers table, invalid ones in a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from transferlens.runtime.files import ManagedDirectory
from transferlens.schema import LOADED_RECORD_SCHEMA
from transferlens.sources.stored_tables import DatePartitionedTable, write_partitioned
from transferlens.sources.versions import DEFAULT_TAG, ChangeType


class LoadedRecordStore:
    """The ``transfers`` and ``quarantine`` tables under one directory, both partitioned by date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.transfers = DatePartitionedTable(
            spark, f"{path}/transfers", LOADED_RECORD_SCHEMA
        )
        self.quarantine = DatePartitionedTable(
            spark, f"{path}/quarantine", LOADED_RECORD_SCHEMA
        )

    def replace(self, records_df: DataFrame) -> None:
        self._write(records_df, ChangeType.FULL, DEFAULT_TAG)

    def append(self, records_df: DataFrame, tag: str) -> None:
        """Append ``records_df`` idempotently, skipping any table that already has a version with ``tag``."""
        self._write(records_df, ChangeType.APPEND, tag)

    def read(self, tag: str | None = None) -> DataFrame:
        """Read all records, or those appended with ``tag``, with ``is_valid`` indicating the source table."""
        valid_df, invalid_df = (
            table.read_version(table.newest(tag)) if tag else table.read()
            for table in (self.transfers, self.quarantine)
        )
        return valid_df.withColumn("is_valid", lit(True)).union(
            invalid_df.withColumn("is_valid", lit(False))
        )

    def _write(self, records_df: DataFrame, change_type: ChangeType, tag: str) -> None:
        """Parse and stage the records in one pass, then move each ``is_valid`` partition into its table."""
        staging_dir = ManagedDirectory(self.spark, self.path, "_staging")
        try:
            write_partitioned(
                records_df.select(*LOADED_RECORD_SCHEMA.names, "is_valid"),
                staging_dir.path,
                "is_valid",
                "date",
            )
            for table, partition in (
                (self.transfers, "is_valid=true"),
                (self.quarantine, "is_valid=false"),
            ):
                if change_type is ChangeType.FULL or not table.newest(tag):
                    table.take_over(f"{staging_dir.path}/{partition}", change_type, tag)
        finally:
            staging_dir.remove()
