"""Helpers for comparing Spark results with DuckDB or with each other, ignoring row order."""

import contextlib
import io
import math
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from transferlens.runtime.files import list_child_names
from transferlens.runtime.scratch import get_scratch_root
from transferlens.runtime.session import scoped_settings


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
        )
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_same_table(result.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Doubles use a tolerance because summation order varies."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return _explain_plan(df).split("\n+- == Initial Plan ==")[0]


@contextlib.contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of the intermediate tables written inside the block."""
    plans = []
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def recording_write(df: DataFrame):
        plans.append(_explain_plan(df))
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch, scoped_settings(
        spark, {"spark.sql.maxMetadataStringLength": "5000"}
    ):
        patch.setattr(dataframe_cls, "write", property(recording_write))
        yield plans


def _explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def count_snapshots(spark: SparkSession) -> int:
    """Count the intermediate tables in the shared scratch directory."""
    return len(list_child_names(spark, get_scratch_root(spark), "snapshot-*"))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return found == wanted
