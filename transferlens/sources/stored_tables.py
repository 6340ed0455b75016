"""Versioned Parquet tables that support appends, date partition overwrites and upserts by key."""

import datetime as dt
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import BooleanType, LongType, StructType

from transferlens.runtime import files
from transferlens.schema import RECORD_SCHEMA, extend_schema
from transferlens.sources.versions import (
    DEFAULT_TAG,
    ChangeType,
    Version,
    VersionedDirectory,
)

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

MAX_PATCHES = 16

# Files below this size are worth compacting when their date partition is rewritten.
SMALL_FILE_BYTES = 2 * 1024 * 1024

DataFrameFilter = Callable[[DataFrame], DataFrame]


class TableLayoutError(ValueError):
    """Raised when a directory's layout does not match the table type it is opened as."""


class UnpartitionedTable(VersionedDirectory):
    """An unpartitioned table that supports full overwrites and appends."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema

    def replace(self, rows: DataFrame) -> None:
        if self._own_folders:
            self._free_superseded(self.live_versions())
        self._write(rows, ChangeType.FULL, DEFAULT_TAG)

    def append(self, rows: DataFrame, tag: str = DEFAULT_TAG) -> None:
        self._write(rows, ChangeType.APPEND, tag)

    def read(self) -> DataFrame:
        return self.read_versions(self.live_versions())

    def read_versions(self, versions: Iterable[Version]) -> DataFrame:
        """Read the rows written by the given versions."""
        return self.spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )

    def _write(self, rows: DataFrame, change_type: ChangeType, tag: str) -> None:
        with self.commit(change_type, tag) as version_dir:
            rows.select(*self.schema.names).write.parquet(version_dir.path)


class DatePartitionedTable(VersionedDirectory):
    """A table partitioned by ``date``, so date filters and corrections touch few files.

    Reading or appending to a directory with a different table layout raises ``TableLayoutError``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = RECORD_SCHEMA
    ):
        super().__init__(spark, path)
        self.schema = schema
        self._listings: dict[Version, list[str]] = {}

    def replace(self, rows: DataFrame) -> None:
        with self.commit(ChangeType.FULL) as version_dir:
            self._write(rows, version_dir.path)

    def append(self, rows: DataFrame, tag: str = DEFAULT_TAG) -> None:
        self._require_dates()
        with self.commit(ChangeType.APPEND, tag) as version_dir:
            self._write(rows, version_dir.path)

    @contextmanager
    def split(self, rows: DataFrame, flag_col: str) -> Iterator[tuple[DataFrame, str]]:
        """Split ``rows`` in one scan, yielding those where ``flag_col`` is true and a staging path with the rest.

        Intended for rows read from this table. They are already clustered by date, so they are staged
        in date partitions without a shuffle.
        """
        staging_dir = files.ManagedDirectory(self.spark, self.path, "_staging")
        try:
            with_flag_df = rows.select(
                *self.schema.names, col(flag_col).eqNullSafe(True).alias("marked")
            )
            with_flag_df.write.partitionBy("marked", "date").parquet(staging_dir.path)
            for partition in ("marked=true", "marked=false"):
                staging_dir.add_folder(partition)
            flagged_df = self.spark.read.schema(self.schema).parquet(
                f"{staging_dir.path}/marked=true"
            )
            yield flagged_df, f"{staging_dir.path}/marked=false"
        finally:
            staging_dir.remove()

    def replace_dates(
        self, rows: DataFrame, dates: Iterable[dt.date | None], kept: str | None = None
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``rows`` and ``kept``; a date with no rows becomes empty.

        ``kept`` is a staging path from ``split``. Its files are moved into the table without being read.
        """
        self._replace_folders(rows, map(_date_partition_dir, dates), kept)

    def take_over(
        self, path: str, change_type: ChangeType, tag: str = DEFAULT_TAG
    ) -> None:
        """Move the date partitions staged at ``path``, if any, into the table and commit the next version."""
        if change_type is not ChangeType.FULL:
            self._require_dates()
        with self.commit(change_type, tag) as version_dir:
            if files.exists(self.spark, path):
                files.rename(self.spark, path, version_dir.path)

    def read(self) -> DataFrame:
        return self.read_dates(None)

    def read_dates(self, dates: Iterable[dt.date | None] | None) -> DataFrame:
        """Read the partitions for ``dates`` (all if ``None``) in one scan, without opening any others."""
        return self._read_folders(
            None if dates is None else set(map(_date_partition_dir, dates))
        )

    def read_version(self, version: Version) -> DataFrame:
        """Read the rows written by a single version."""
        return self._scan(
            f"{version.path}/{partition}" for partition in self._listing(version)
        )

    def is_dated(self) -> bool:
        """Return whether all live data is stored in date partitions."""
        return all(
            name.startswith("date=")
            for version in self.live_versions()
            for name in self._listing(version)
        )

    def _require_dates(self) -> None:
        if not self.is_dated():
            raise TableLayoutError(
                f"{self.path} holds a table that is not stored by date"
            )

    def _holders(self) -> dict[str, list[Version]]:
        """Map each date partition to the versions holding its rows: its last overwrite and any later appends."""
        self._require_dates()
        versions_by_partition = defaultdict(list)
        for version in self.live_versions():
            for partition in self._listing(version):
                if version.change is not ChangeType.APPEND:
                    versions_by_partition[partition].clear()
                versions_by_partition[partition].append(version)
        return versions_by_partition

    def _listing(self, version: Version) -> list[str]:
        if version not in self._listings:
            self._listings[version] = files.list_child_names(
                self.spark, version.path, "[!_.]*"
            )
        return self._listings[version]

    def _read_folders(self, partitions: Collection[str] | None) -> DataFrame:
        partition_versions = (
            (name, versions)
            for name, versions in self._holders().items()
            if partitions is None or name in partitions
        )
        return self._scan(
            f"{version.path}/{name}"
            for name, versions in partition_versions
            for version in versions
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        paths = list(paths)
        # Partition discovery must ignore the version directories above the date partitions.
        options = (
            {"basePath": self.path, "ignoreInvalidPartitionPaths": True}
            if paths
            else {}
        )
        return (
            self.spark.read.schema(self.schema)
            .options(**options)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def _replace_folders(
        self, rows: DataFrame, partitions: Iterable[str], kept: str | None = None
    ) -> None:
        live_versions = self.live_versions()
        # Retain the first live version, which supersedes all older ones, and the last, which sets the next number.
        self._free_superseded(
            [
                *live_versions[:1],
                *live_versions[-1:],
                *chain.from_iterable(self._holders().values()),
            ]
        )
        with self.commit(ChangeType.PATCH) as version_dir:
            if kept:
                files.rename(self.spark, kept, version_dir.path)
            self._write(rows, version_dir.path)
            for partition in partitions:
                version_dir.add_folder(partition)

    def _write(self, rows: DataFrame, path: str) -> None:
        write_partitioned(rows.select(*self.schema.names), path, "date")


class KeyedTable(VersionedDirectory):
    """A merge-on-read table with one row per key, where upsert cost scales with the number of changed rows.

    An upsert writes only the changes, and reads return the latest row for each key. After
    ``max_patches`` upserts the table is compacted, which bounds the stored rows per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_patches: int = MAX_PATCHES,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.keys = keys
        self.max_patches = max_patches

    def upsert(self, changes_df: DataFrame, tag: str = DEFAULT_TAG) -> None:
        """Upsert ``changes_df`` (one row per key). If the optional ``deleted`` column is true, delete the key."""
        rows = _add_version_columns(changes_df, self.schema.names, self.next_number())
        live_versions = self.live_versions()
        change_type = (
            ChangeType.FULL
            if len(live_versions) > self.max_patches
            else ChangeType.PATCH
        )
        if change_type is ChangeType.FULL:
            self._free_superseded(live_versions)
            rows = _get_latest_records(
                self._stored(live_versions).unionByName(rows), self.keys
            )
        with self.commit(change_type, tag) as version_dir:
            rows.write.parquet(version_dir.path)

    def read(self, prefilter: DataFrameFilter | None = None) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        ``prefilter`` is applied to the stored rows before deduplication, so the rows it drops are never
        shuffled. If it keeps a row, it must also keep all later versions of that key.
        """
        live_versions = self.live_versions()
        rows = (
            prefilter(self._stored(live_versions))
            if prefilter
            else self._stored(live_versions)
        )
        return (
            _get_latest_records(rows, self.keys)
            if len(live_versions) > 1
            else rows.where("NOT _deleted")
        ).select(*self.schema.names)

    def _stored(self, versions: Iterable[Version]) -> DataFrame:
        return self.spark.read.schema(_with_version_fields(self.schema)).parquet(
            *(version.path for version in versions)
        )


class DatePartitionedKeyedTable(DatePartitionedTable):
    """A keyed table for rows whose ``date`` never changes, such as the full history of a stream.

    Each date partition is read and compacted independently, so upsert cost does not grow with other partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_patches: int = MAX_PATCHES,
    ):
        super().__init__(spark, path, _with_version_fields(schema))
        self.columns = schema.names
        self.keys = keys
        self.max_patches = max_patches

    def upsert(self, changes_df: DataFrame, tag: str = DEFAULT_TAG) -> None:
        """Upsert like ``KeyedTable.upsert``, compacting partitions with more than ``max_patches`` versions."""
        self.append(
            _add_version_columns(changes_df, self.columns, self.next_number()), tag
        )
        partitions_to_compact = {
            name
            for name, versions in self._holders().items()
            if len(versions) > self.max_patches
        }
        if partitions_to_compact:
            self._replace_folders(
                _get_latest_records(
                    self._read_folders(partitions_to_compact), self.keys
                ),
                partitions_to_compact,
            )

    def read(
        self,
        prefilter: DataFrameFilter | None = None,
        dates: Iterable[dt.date | None] | None = None,
    ) -> DataFrame:
        """Read like ``KeyedTable.read``, optionally restricted to ``dates``."""
        rows = self.read_dates(dates)
        return self.current(prefilter(rows) if prefilter else rows)

    def current(self, rows: DataFrame) -> DataFrame:
        """Return the latest row for each non-deleted key in ``rows``, which must come from ``read_dates``."""
        return _get_latest_records(rows, self.keys).select(*self.columns)


def write_partitioned(rows: DataFrame, path: str, *columns: str) -> None:
    """Append ``rows`` to ``path`` as Parquet, partitioned by ``columns``."""
    # Rebalancing writes one file per small partition and splits skewed partitions across several tasks.
    rows.hint("rebalance", *columns).write.partitionBy(*columns).parquet(
        path, mode="append"
    )


def is_in_small_file() -> Column:
    """Return whether a row read directly from a stored table comes from a file small enough to compact."""
    return col("_metadata.file_size") < SMALL_FILE_BYTES


def _date_partition_dir(date: dt.date | None) -> str:
    return f"date={date or _NULL_PARTITION}"


def _with_version_fields(schema: StructType) -> StructType:
    return extend_schema(schema, _deleted=BooleanType(), _version=LongType())


def _add_version_columns(
    changes_df: DataFrame, columns: Sequence[str], version: int
) -> DataFrame:
    is_deleted = col("deleted") if "deleted" in changes_df.columns else lit(False)
    return changes_df.select(
        *columns,
        is_deleted.alias("_deleted"),
        lit(version).cast("long").alias("_version"),
    )


def _get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    version_rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("_version"))
    )
    return (
        rows.withColumn("_age", version_rank)
        .where("_age = 1 AND NOT _deleted")
        .drop("_age")
    )
