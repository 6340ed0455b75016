"""The result type and helpers shared by all jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from transferlens.runtime.scratch import scratch_scope

log = logging.getLogger("transferlens")

# Job decorator. Results are read back from the job's output, so intermediate tables can be deleted on return.
with_scratch_cleanup = scratch_scope()


@dataclass(frozen=True)
class Outcome:
    """The rows read back from a job's output, with the output path and a status message."""

    rows: DataFrame
    path: str
    message: str
    success: bool = True


def report_result(
    rows: DataFrame, path: str, message: str, success: bool = True
) -> Outcome:
    """Log a job's status message and return its ``Outcome``."""
    log.log(logging.INFO if success else logging.WARNING, "%s (%s)", message, path)
    return Outcome(rows, path, message, success)
