"""Read CSV exports whose headers differ from file to file.

Spark's CSV reader applies one schema to all files by position, so it silently misreads a file with a
different column order. This module joins each line to its own file's header and resolves columns by name.
Large files are still split across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    trim,
    when,
)

from transferlens.functions import csv_text
from transferlens.operators.records import conform_to_schema, transfer_records
from transferlens.scaling.joins import broadcast_if_small
from transferlens.schema import CORE_COLUMNS, TRANSFER_COLUMNS, MissingColumnsError

# Candidate types for schema inference, narrowest first.
COLUMN_TYPES = ("int", "bigint", "double", "string")

# A Unicode noncharacter. Using it as the delimiter makes the CSV reader return each line as one field.
_NO_SEPARATOR = chr(0xFDD0)


@dataclass(frozen=True)
class CsvExports:
    """CSV exports as two DataFrames of ``file_name`` and ``line``: one for headers, one for data lines."""

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> "CsvExports":
        """Load exports from an archive table of ``file_name``, ``line_no`` (1-based) and ``line``."""
        return cls(
            lines_df.where("line_no = 1").drop("line_no"),
            lines_df.where("line_no != 1").drop("line_no"),
        )

    @classmethod
    def from_files(cls, spark: SparkSession, paths: str | list[str]) -> "CsvExports":
        """Load exports from files, using each file's first non-blank line as its header."""
        file_name = col("_metadata.file_path").alias("file_name")
        headers_df = (
            spark.read.text(paths, recursiveFileLookup=True)
            .where(
                (col("_metadata.file_block_start") == 0)
                & ~csv_text.is_blank(col("value"))
            )
            .select(file_name, "value", monotonically_increasing_id().alias("place"))
            .groupBy("file_name")
            .agg(min_by("value", "place").alias("line"))
        )
        lines_df = spark.read.csv(
            paths,
            "line string",
            sep=_NO_SEPARATOR,
            quote="",
            header=True,
            recursiveFileLookup=True,
        )
        return cls(headers_df, lines_df.select(file_name, "line"))

    def columns(self) -> DataFrame:
        """Return one row per header field: ``file_name``, ``position`` (1-based) and ``column_name``."""
        fields = posexplode(csv_text.split_fields(col("line"))).alias(
            "index", "column_name"
        )
        return self.headers.select("file_name", fields).selectExpr(
            "file_name", "index + 1 AS position", "column_name"
        )

    def records(self, needed: Sequence[str] = ()) -> DataFrame:
        """Parse each non-blank data line into a typed record with ``file_name`` and ``is_valid``.

        Empty, missing and malformed fields become null; extra fields and unknown columns are
        dropped. Raises ``MissingColumnsError`` if a header is missing any of the ``needed`` columns.
        """
        position_exprs = (
            expr(f"min(position) FILTER (WHERE column_name = '{name}') AS `{name}`")
            for name in TRANSFER_COLUMNS
        )
        positions_df = broadcast_if_small(
            self.columns().groupBy("file_name").agg(*position_exprs)
        )
        if needed:
            _require_columns(positions_df, needed)
        field_exprs = (
            f"nullif(try_element_at(fields, `{name}`), '') AS `{name}`"
            for name in TRANSFER_COLUMNS
        )
        raw_df = (
            self._fields()
            .join(positions_df, "file_name")
            .selectExpr("file_name", *field_exprs)
        )
        return transfer_records(raw_df, keep=["file_name"])

    def inferred_schema(self) -> DataFrame:
        """Infer the narrowest type that fits each header field's values, with value and null counts."""
        is_non_empty = col("text") != ""
        stats_df = (
            self._fields()
            .select("file_name", posexplode("fields").alias("index", "text"))
            .groupBy("file_name", (col("index") + 1).alias("position"))
            .agg(
                count("*").alias("lines"),
                count_if(is_non_empty).alias("filled"),
                F.max(when(is_non_empty, _narrowest_type_index(col("text")))).alias(
                    "width"
                ),
            )
        )
        # Every line has a first field, so the highest count per position is the file's record count.
        record_count = expr("coalesce(max(lines) OVER (PARTITION BY file_name), 0)")
        value_count = coalesce("filled", lit(0))
        inferred_type = coalesce(get(lit(list(COLUMN_TYPES)), "width"), lit("string"))
        column_stats_df = self.columns().join(
            stats_df, ["file_name", "position"], "left"
        )
        return column_stats_df.select(
            "file_name",
            "position",
            "column_name",
            inferred_type.alias("inferred_type"),
            value_count.alias("value_count"),
            (record_count - value_count).alias("null_count"),
        )

    def _fields(self) -> DataFrame:
        line = col("line")
        non_blank_df = self.lines.where(~csv_text.is_blank(line))
        return non_blank_df.select(
            "file_name", csv_text.split_fields(line).alias("fields")
        )


def _narrowest_type_index(text: Column) -> Column:
    """Return the index in ``COLUMN_TYPES`` of the narrowest type that fits the value."""
    int_index, long_index, double_index, string_index = range(len(COLUMN_TYPES))
    long_value = text.try_cast("bigint")
    return (
        when(
            ~text.rlike(csv_text.DECIMAL_PATTERN),
            when(trim(text) == "NaN", double_index).otherwise(string_index),
        )
        .when(~text.rlike(csv_text.INTEGER_PATTERN) | long_value.isNull(), double_index)
        .when(long_value.between(-(2**31), 2**31 - 1), int_index)
        .otherwise(long_index)
    )


def _require_columns(positions_df: DataFrame, needed: Sequence[str]) -> None:
    invalid_header = positions_df.where(
        " OR ".join(f"`{name}` IS NULL" for name in needed)
    ).first()
    if invalid_header:
        raise MissingColumnsError(
            invalid_header.file_name,
            [name for name in needed if invalid_header[name] is None],
        )


def read_transfer_csv(
    spark: SparkSession,
    path: str,
    infer_schema: bool = False,
    needed: Sequence[str] = CORE_COLUMNS,
) -> DataFrame:
    """Read transfers from CSV files with headers, resolving columns by name and casting to the declared types.

    With ``infer_schema``, Spark's built-in reader infers the types first. This requires the same header in
    all files and can misread a hash such as ``12E45`` as a number, but it accepts ISO timestamps.
    """
    if infer_schema:
        inferred_df = spark.read.csv(
            path, header=True, inferSchema=True, escape='"', recursiveFileLookup=True
        )
        return conform_to_schema(inferred_df, needed, source=path)
    return (
        CsvExports.from_files(spark, path).records(needed).drop("file_name", "is_valid")
    )
