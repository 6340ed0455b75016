"""Helpers for quoting column names and avoiding name collisions with input DataFrames."""

from pyspark.sql import DataFrame


def quote_identifier(name: str) -> str:
    """Quote ``name`` so it can be used as a column reference even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Append underscores to ``candidate`` until it matches no column in ``dfs``, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
