"""Intermediate tables stored in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage in a way that survives executor loss, and gives the
optimizer accurate size statistics.
"""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from transferlens.runtime.files import ManagedDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="transferlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root for temporary output that is deleted on application exit."""
    scratch_dir = ManagedDirectory(spark, get_scratch_root(spark), "scratch")
    scratch_dir.remove_at_exit()
    return f"{scratch_dir.path}/{label}"


@dataclass
class Snapshot:
    """A materialized intermediate table."""

    rows: DataFrame
    folder: ManagedDirectory

    @cached_property
    def row_count(self) -> int:
        # Count from the written files. On Spark 4.1, using observe() on the write would leave the
        # session unable to apply MLlib models that have a training summary.
        return self.rows.count()

    def discard(self) -> None:
        """Delete the snapshot's files now instead of on application exit."""
        self.folder.remove()


class ScratchScope:
    """Tracks snapshots created in a ``scratch_scope`` block so they can be deleted when it exits."""

    def __init__(self, outer_scope: "ScratchScope | None"):
        self.folders: list[ManagedDirectory] = []
        self._outer = outer_scope

    def keep(self, snapshot: Snapshot) -> Snapshot:
        """Exclude ``snapshot`` from this scope's cleanup, moving it to the enclosing scope if there is one."""
        self.folders.remove(snapshot.folder)
        if self._outer:
            self._outer.folders.append(snapshot.folder)
        return snapshot


_active_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """On exit, delete the snapshots this thread created in the block, including those from nested operators."""
    scope = ScratchScope(_active_scope.get())
    token = _active_scope.set(scope)
    try:
        yield scope
    finally:
        _active_scope.reset(token)
        for snapshot_dir in scope.folders:
            snapshot_dir.remove()


def write_snapshot(
    df: DataFrame, replacing: Iterable[Snapshot | None] = ()
) -> Snapshot:
    """Write ``df`` as Parquet under the scratch root, then delete the superseded snapshots in ``replacing``."""
    spark = df.sparkSession
    snapshot_dir = ManagedDirectory(spark, get_scratch_root(spark), "snapshot")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        snapshot_dir.path
    )
    snapshot_dir.remove_at_exit()
    if scope := _active_scope.get():
        scope.folders.append(snapshot_dir)
    for old_snapshot in filter(None, replacing):
        old_snapshot.discard()
    return Snapshot(
        spark.read.schema(df.schema).parquet(snapshot_dir.path), snapshot_dir
    )


def read_snapshots(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Read multiple snapshots with the same schema in a single scan."""
    first_df = snapshots[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(snapshot.folder.path for snapshot in snapshots)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the result from scratch storage."""
    return write_snapshot(df).rows
