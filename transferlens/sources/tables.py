"""Read transfers from any supported source, and load tables from a dataset directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from transferlens.operators.records import conform_to_schema
from transferlens.runtime import files
from transferlens.schema import ANALYSIS_COLUMNS, CORE_COLUMNS, TABLE_SCHEMAS
from transferlens.sources.csv_exports import CsvExports, read_transfer_csv
from transferlens.sources.json_records import find_current_export
from transferlens.sources.stored_tables import DatePartitionedTable, TableLayoutError

Source = str | DataFrame

CATALOG_PREFIX = "table:"
FILE_FORMATS = ("csv", "json", "parquet")
PARQUET_MAGIC = b"PAR1"


class UnknownFormatError(ValueError):
    """Raised when an input's file format is unsupported, or is not specified and cannot be detected."""


def read_transfers(
    spark: SparkSession,
    source: Source,
    required_columns: Sequence[str] = CORE_COLUMNS,
    file_format: str | None = None,
) -> DataFrame:
    """Read transfer records, resolving columns by name and casting to the declared types.

    ``source`` is a DataFrame, ``table:NAME`` for a catalog table, or a path to CSV files with headers, JSON
    records, Parquet files or a table written by this library. If the format cannot be detected, pass
    ``file_format`` or prefix the path, as in ``csv:exports/*.txt``. Raises ``MissingColumnsError`` if
    any of ``required_columns`` is missing; other missing columns are added as null.
    """
    if isinstance(source, DataFrame):
        return conform_to_schema(source, required_columns)
    if source.startswith(CATALOG_PREFIX):
        return conform_to_schema(
            spark.table(source.removeprefix(CATALOG_PREFIX)), required_columns, source
        )
    prefix_format, path = _split_format_prefix(source)
    table = DatePartitionedTable(spark, path)
    if versions := table.live_versions():
        sample_file = next(
            filter(
                None,
                (
                    files.find_first_data_file(spark, version.path)
                    for version in versions
                ),
            ),
            None,
        )
        if sample_file and "_version" in spark.read.parquet(sample_file).columns:
            raise TableLayoutError(
                f"{path} holds several versions of each row; open it as a KeyedTable"
            )
        if table.is_dated():
            return table.read()
        return conform_to_schema(
            spark.read.parquet(*(version.path for version in versions)),
            required_columns,
            path,
        )
    match file_format or prefix_format or _detect_format(spark, path):
        case "csv":
            return read_transfer_csv(spark, path, needed=required_columns)
        case "json":
            # Read primitives as strings to preserve numeric-looking hashes and cast values the same way as CSV.
            return conform_to_schema(
                spark.read.json(
                    find_current_export(spark, path) or path, primitivesAsString=True
                ),
                required_columns,
                path,
            )
        case "parquet":
            return conform_to_schema(spark.read.parquet(path), required_columns, path)
    raise UnknownFormatError(
        f"file_format must be one of {', '.join(FILE_FORMATS)}, not {file_format!r}"
    )


def read_exports(spark: SparkSession, source: str | CsvExports) -> CsvExports:
    """Read CSV exports from a path containing either the raw files or a Parquet archive of their lines."""
    if isinstance(source, CsvExports):
        return source
    prefix_format, path = _split_format_prefix(source)
    if (prefix_format or _detect_format(spark, path)) == "parquet":
        return CsvExports.from_lines(spark.read.parquet(path))
    return CsvExports.from_files(spark, path)


def _split_format_prefix(source: str) -> tuple[str | None, str]:
    prefix, colon, path = source.partition(":")
    return (prefix, path) if colon and prefix in FILE_FORMATS else (None, source)


def _detect_format(spark: SparkSession, path: str) -> str:
    sample_file = files.find_first_data_file(spark, path)
    if sample_file is None:
        raise FileNotFoundError(f"No data files at {path}")
    for suffix in reversed(sample_file.rpartition("/")[2].lower().split(".")[1:]):
        if suffix in FILE_FORMATS:
            return suffix
    if files.read_first_bytes(spark, sample_file, len(PARQUET_MAGIC)) == PARQUET_MAGIC:
        return "parquet"
    raise UnknownFormatError(
        f"The format of {sample_file} is unknown; put csv: or json: before the path"
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a dataset directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from a dataset directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transfer records from a dataset directory, validating that the analysis columns are present."""
    return read_transfers(spark, table_path(data_dir, "transfers"), ANALYSIS_COLUMNS)


def load_exports(spark: SparkSession, data_dir: str) -> CsvExports:
    """Load the CSV exports archived line by line in a dataset directory."""
    return CsvExports.from_lines(load_table(spark, data_dir, "transfer_csv_lines"))
