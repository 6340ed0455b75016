"""Versioned output directories, where writes add new versions and never overwrite files.

Each write goes to a new subdirectory and becomes visible once its commit marker exists. A failed job
leaves only an uncommitted directory, which readers ignore, so it is safe to rerun. Concurrent writers
to the same directory are not supported.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import SparkSession

from transferlens.runtime import files

COMMIT_MARKER = "_COMMITTED"
DEFAULT_TAG = "run"


class ChangeType(StrEnum):
    """How a version is applied on top of earlier versions."""

    FULL = "full"
    APPEND = "append"
    PATCH = "patch"


class Version(NamedTuple):
    """Metadata for a committed write."""

    number: int
    change: ChangeType
    tag: str
    path: str


_VERSION_NAME_PATTERN = re.compile(
    rf"v(?P<number>\d{{10}})-(?P<change>{'|'.join(ChangeType)})-(?P<tag>\w+)-[0-9a-f]+"
)


class VersionedDirectory:
    """Manages the committed versions under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._live: list[Version] = []
        self._own_folders: list[files.ManagedDirectory] = []

    def _newest_first(self, tag: str = "*") -> Iterator[Version]:
        for name in files.iter_child_names_reversed(
            self.spark, self.path, f"v*-*-{tag}-*"
        ):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            path = f"{self.path}/{name}"
            if match and files.exists(self.spark, f"{path}/{COMMIT_MARKER}"):
                yield Version(
                    int(match["number"]),
                    ChangeType(match["change"]),
                    match["tag"],
                    path,
                )

    def newest(self, tag: str = "*") -> Version | None:
        """Return the latest committed version, optionally filtered by ``tag``. Tags serve as idempotency keys."""
        return next(self._newest_first(tag), None)

    def live_versions(self) -> list[Version]:
        """Return the versions that make up the current snapshot, in order from the latest full version onward.

        Only versions added since the last call are checked, so a long-running writer does not slow down.
        """
        new_versions, cached_versions = [], []
        for version in self._newest_first():
            if version in self._live[-1:]:
                cached_versions = self._live
                break
            new_versions.append(version)
            if version.change is ChangeType.FULL:
                break
        self._live = [*cached_versions, *reversed(new_versions)]
        return self._live

    def next_number(self) -> int:
        latest_version = self.newest()
        return latest_version.number + 1 if latest_version else 0

    @contextmanager
    def commit(
        self, change_type: ChangeType, tag: str = DEFAULT_TAG
    ) -> Iterator[files.ManagedDirectory]:
        """Yield a directory to write to, and commit it as the next version if the block succeeds."""
        if not re.fullmatch(r"\w+", tag):
            raise ValueError(
                f"A version tag may hold only letters, digits and underscores: {tag!r}"
            )
        version_dir = files.ManagedDirectory(
            self.spark, self.path, f"v{self.next_number():010d}-{change_type}-{tag}"
        )
        yield version_dir
        version_dir.add_marker(COMMIT_MARKER)
        self._own_folders.append(version_dir)

    def _free_superseded(self, retained_versions: Iterable[Version]) -> None:
        """Delete the versions written by this instance that are not in ``retained_versions``.

        Writers call this before superseding more versions, so a snapshot that a reader has just opened
        survives one more commit.
        """
        stale_paths = {version_dir.path for version_dir in self._own_folders} - {
            version.path for version in retained_versions
        }
        for version_dir in self._own_folders:
            if version_dir.path in stale_paths:
                version_dir.remove()
        self._own_folders = [
            version_dir
            for version_dir in self._own_folders
            if version_dir.path not in stale_paths
        ]
        self._live = [
            version for version in self._live if version.path not in stale_paths
        ]
