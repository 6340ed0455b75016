"""Fault injection: fail a job after it writes its files but before it commits them."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from transferlens.runtime.files import ManagedDirectory


@contextmanager
def stop_before_commit(table: str, tag: str = "") -> Iterator[None]:
    """Fail the commit of any ``table`` version whose name contains ``tag``, and assert that the block raises."""
    original_add_marker = ManagedDirectory.add_marker

    def failing_add_marker(directory: ManagedDirectory, name: str) -> None:
        *_, parent, version = directory.path.split("/")
        if parent == table and tag in version:
            raise RuntimeError("stopped on purpose")
        original_add_marker(directory, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(ManagedDirectory, "add_marker", failing_add_marker)
        yield
