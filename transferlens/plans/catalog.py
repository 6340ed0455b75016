"""Registry of predefined query plans, keyed by name, for the CLI and tests."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from transferlens.plans import (
    accounts,
    estimates,
    flows,
    graph,
    models,
    rankings,
    records,
    scores,
    search,
    streams,
)


class Plan(NamedTuple):
    """A query function taking ``(spark, data_dir)``, with optional DuckDB SQL that defines its expected result."""

    run: Callable[..., DataFrame]
    sql: str | None


PLANS = {
    name: Plan(member, getattr(module, f"{name.upper()}_SQL", None))
    for module in (
        records,
        search,
        accounts,
        scores,
        rankings,
        flows,
        estimates,
        graph,
        models,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
