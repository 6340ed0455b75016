"""Fit the three ranking weights to analyst labels."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, sqrt

from transferlens.functions.scores import COMPONENT_COLUMNS, Weights, final_score
from transferlens.learning.labels import get_unanimous_labels
from transferlens.learning.moments import Moments, compute_moments
from transferlens.runtime.scratch import materialize
from transferlens.scaling.joins import join_lookup

# Relative tolerance below which a standard deviation or eigenvalue is treated as floating-point noise.
_EPSILON = 1e-12


def fit_score_weights(
    scores: DataFrame, labels: DataFrame, positive_label: str = "bot"
) -> DataFrame:
    """Return one row with the score weights that best separate addresses labelled ``positive_label``.

    The weights are a least-squares fit, with an ``intercept``, to a target of 1 for that label and 0 for
    other labels. All columns except ``example_count`` are null if the solution is not unique.
    """
    target = (col("label") == positive_label).cast("double").alias("target")
    train_df = materialize(
        join_lookup(scores, get_unanimous_labels(labels), ["address"]).select(
            *COMPONENT_COLUMNS, target
        )
    )
    *coefficients, intercept = (
        lit(value).cast("double")
        for value in _solve_least_squares(compute_moments(train_df, train_df.columns))
    )
    weights = Weights(*(coefficient * 100 for coefficient in coefficients))
    residual = col("target") - intercept - final_score(weights)
    return train_df.agg(
        count("*").alias("example_count"),
        *(weight.alias(name) for name, weight in weights._asdict().items()),
        intercept.alias("intercept"),
        sqrt(avg(residual * residual)).alias("rmse"),
    )


def _solve_least_squares(moments: Moments) -> list[float | None]:
    """Regress the last column on the others and return the coefficients followed by the intercept."""
    feature_covariance = moments.covariance[:-1, :-1]
    target_covariance = moments.covariance[:-1, -1]
    null_solution = [None] * len(moments.mean)
    stddev = moments.spread[:-1]
    if np.any(stddev <= _EPSILON * np.abs(moments.mean[:-1])):
        return null_solution
    correlation = feature_covariance / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation)[0] <= _EPSILON:
        return null_solution
    coefficients = np.linalg.solve(correlation, target_covariance / stddev) / stddev
    return [
        *coefficients.tolist(),
        float(moments.mean[-1] - coefficients @ moments.mean[:-1]),
    ]
