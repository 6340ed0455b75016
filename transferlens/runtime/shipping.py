"""Distribute the package to executors so their Python workers can import it."""

import io
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from transferlens.runtime.files import ManagedDirectory
from transferlens.runtime.scratch import get_scratch_root

PACKAGE = "transferlens"


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to all current and future executors, once per application."""
    archive_name = f"{PACKAGE}.zip"
    if any(path.endswith(f"/{archive_name}") for path in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in _iter_source_files(resources.files(PACKAGE), PACKAGE):
            archive.writestr(path, source)
    staging_dir = ManagedDirectory(spark, get_scratch_root(spark), "code")
    staging_dir.remove_at_exit()
    spark.sparkContext.addPyFile(staging_dir.add_file(archive_name, buffer.getvalue()))


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
