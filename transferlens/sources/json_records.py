"""Export results as directories of JSON Lines files, written by the executors."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from transferlens.runtime import files
from transferlens.sources.versions import COMMIT_MARKER


@dataclass(frozen=True)
class JsonExport:
    """A completed export: its output directory and a DataFrame that reads it back."""

    rows: DataFrame
    path: str

    def count(self) -> int:
        """Count the records by counting lines, without parsing the JSON."""
        return self.rows.sparkSession.read.text(self.path).count()


def export_records(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> JsonExport:
    """Write ``df`` to ``<path>/current`` as JSON records, preserving null fields.

    Files are written to a staging directory that is then renamed, so readers never see a partial export.
    The previous export is archived in ``<path>/_earlier``, which Spark and similar readers ignore.
    """
    spark = df.sparkSession
    current_path = _current_path(path)
    current_exists = files.exists(spark, current_path)
    if current_exists and not find_current_export(spark, path):
        raise FileExistsError(
            f"{current_path} is not an export, so it is left as it is"
        )
    staging_dir = files.ManagedDirectory(spark, path, "_pending")
    df.write.partitionBy(*partition_by).json(staging_dir.path, ignoreNullFields=False)
    staging_dir.add_marker(COMMIT_MARKER)
    if current_exists:
        files.rename(
            spark,
            current_path,
            f"{path}/_earlier/until-{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S.%f}",
        )
    files.rename(spark, staging_dir.path, current_path)
    return JsonExport(_read_json(spark, current_path, df.schema), current_path)


def find_current_export(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the committed export under ``path``, or ``None`` if there is none."""
    current_path = _current_path(path)
    return (
        current_path if files.exists(spark, f"{current_path}/{COMMIT_MARKER}") else None
    )


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current export under ``path``. Malformed records raise an error instead of becoming nulls."""
    current_path = find_current_export(spark, path)
    if not current_path:
        raise FileNotFoundError(f"No complete export in {path}")
    return _read_json(spark, current_path, schema)


def _current_path(path: str) -> str:
    return f"{path.rstrip('/')}/current"


def _read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path, mode="FAILFAST").select(*schema.names)
