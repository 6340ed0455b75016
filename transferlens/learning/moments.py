"""Means, covariances and linear transformations for a small set of columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Moments:
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def spread(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the row count, means and population covariance of ``columns``; all are 0 for empty input.

    Values are centred in a second pass for numerical stability.
    """
    count, *means = df.selectExpr(
        "count(*)", *(f"coalesce(avg({name}), 0D)" for name in columns)
    ).first()
    centred = df.selectExpr(
        *(f"{name} - ({mean!r}D) AS {name}" for name, mean in zip(columns, means))
    )
    # Aggregate one group per covariance matrix row to keep the generated code small.
    exploded = centred.selectExpr(
        "*", f"posexplode(array({', '.join(columns)})) AS (_row, _factor)"
    )
    covariance_rows = exploded.groupBy("_row").agg(
        *(expr(f"avg(_factor * {name})") for name in columns)
    )
    covariance = np.zeros((len(columns), len(columns)))
    for row_index, *values in covariance_rows.collect():
        covariance[row_index] = values
    return Moments(count, np.array(means), covariance)


def centred_dot_product_sql(
    columns: Sequence[str], mean: np.ndarray, coefficients: np.ndarray
) -> str:
    """Build a SQL expression for the dot product of ``coefficients`` and the mean-centred columns."""
    terms = [
        f"({float(coefficient)!r}D) * ({name} - ({float(column_mean)!r}D))"
        for name, column_mean, coefficient in zip(columns, mean, coefficients)
        if coefficient
    ]
    return f"({' + '.join(terms) or '0D'})"
