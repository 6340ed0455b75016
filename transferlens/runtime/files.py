"""File utilities for any Hadoop-compatible file system accessible to Spark."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the sorted names of direct children matching a glob, or an empty list if the directory is missing."""
    return sorted(iter_child_names_reversed(spark, path, pattern))


def iter_child_names_reversed(
    spark: SparkSession, path: str, pattern: str
) -> Iterator[str]:
    """Like ``list_child_names``, but iterate in reverse order and fetch each name from the JVM lazily."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{path}/{pattern}")
    return (
        status.getPath().getName()
        for status in reversed(fs.globStatus(hadoop_path) or [])
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory within the same file system. The target path must not exist."""
    fs, source = _resolve_hadoop_path(spark, path)
    _, target = _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}")


def data_files(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Recursively iterate over the data files at a path or glob pattern, skipping marker and hidden files.

    Directories are listed lazily as the iterator is consumed.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)

    def walk(statuses) -> Iterator[str]:
        for status in statuses:
            child = status.getPath()
            if not _is_hidden(child.getName()):
                yield from (
                    [child.toString()]
                    if status.isFile()
                    else walk(fs.listStatus(child))
                )

    return walk(fs.globStatus(hadoop_path) or [])


def find_first_data_file(spark: SparkSession, pattern: str) -> str | None:
    return next(data_files(spark, pattern), None)


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


class ManagedDirectory:
    """A directory with a unique random name. The library never deletes anything but these directories."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        self._spark = spark
        self.path = f"{parent_dir.rstrip('/')}/{label}-{uuid.uuid4().hex[:16]}"

    def add_marker(self, name: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, f"{self.path}/{name}")
        fs.create(hadoop_path, False).close()

    def add_file(self, name: str, content: bytes) -> str:
        """Write a small file and return its fully qualified URI."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, f"{self.path}/{name}")
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def add_folder(self, name: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, f"{self.path}/{name}")
        fs.mkdirs(hadoop_path)

    def size_bytes(self) -> int:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        return fs.getContentSummary(hadoop_path).getLength()

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def remove_at_exit(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        # deleteOnExit only registers paths that already exist.
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
