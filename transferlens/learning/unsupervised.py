"""Unsupervised clustering and anomaly detection on address features.

Counts and amounts are heavy-tailed, so both apply ln(1 + x) to every feature.
"""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count

from transferlens.learning.moments import (
    Moments,
    centred_dot_product_sql,
    compute_moments,
)
from transferlens.learning.training import SEED, feature_vector
from transferlens.runtime.scratch import materialize
from transferlens.runtime.session import cached
from transferlens.scaling.joins import join_lookup
from transferlens.schema import FEATURE_COLUMNS

SEGMENT_COUNT = 8
MAX_KMEANS_RUNS = 5

# Stop restarting k-means once the within-cluster variance is at most this fraction of the total.
MAX_UNEXPLAINED_VARIANCE = 0.35

# Added to the covariance diagonal so that constant or duplicated features cannot make the matrix singular.
VARIANCE_FLOOR = 0.001

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_EPSILON = 1e-12


def _log_transform(features: DataFrame) -> tuple[DataFrame, Moments]:
    log_features = materialize(
        features.selectExpr(
            "address", *(f"log1p({name}) AS {name}" for name in FEATURE_COLUMNS)
        )
    )
    return log_features, compute_moments(log_features, FEATURE_COLUMNS)


def address_anomalies(features: DataFrame) -> DataFrame:
    """Compute each address's ``anomaly_score`` as its Mahalanobis distance from the feature means.

    The score is high for an unusual combination of features, even if no single feature is extreme.
    """
    log_features, moments = _log_transform(features)
    covariance = moments.covariance + VARIANCE_FLOOR * np.eye(len(FEATURE_COLUMNS))
    whitening = np.tril(np.linalg.inv(np.linalg.cholesky(covariance)))
    squared_terms = (
        f"pow({centred_dot_product_sql(FEATURE_COLUMNS, moments.mean, row)}, 2)"
        for row in whitening
    )
    return log_features.selectExpr(
        "address", f"sqrt({' + '.join(squared_terms)}) AS anomaly_score"
    )


def address_segments(features: DataFrame, segments: int = SEGMENT_COUNT) -> DataFrame:
    """Cluster addresses by k-means on standardised features, returning ``segment`` and ``segment_size``."""
    log_features, moments = _log_transform(features)
    z_score_exprs = [
        f"({name} - {mean!r}D) / {stddev!r}D AS {name}"
        for name, mean, stddev in zip(
            FEATURE_COLUMNS, moments.mean.tolist(), moments.spread.tolist()
        )
        if stddev > _EPSILON
    ]
    if not z_score_exprs:
        # All features are constant, and k-means cannot be initialised from a single distinct point.
        return log_features.selectExpr(
            "address", "0 AS segment", f"{moments.count}L AS segment_size"
        )
    standardised = log_features.selectExpr("address", *z_score_exprs)
    with cached(
        standardised.select(
            "address", feature_vector(standardised.columns[1:]).alias("features")
        )
    ) as points:
        model = _fit_best_kmeans(
            points, segments, total_variance=moments.count * len(z_score_exprs)
        )
        assignments = materialize(model.transform(points).drop("features"))
    segment_sizes = assignments.groupBy("segment").agg(count("*").alias("segment_size"))
    return join_lookup(assignments, broadcast(segment_sizes), ["segment"])


def _fit_best_kmeans(
    points: DataFrame, segments: int, total_variance: float
) -> KMeansModel:
    """Return the lowest-cost k-means model, restarting with a new seed only while unexplained variance is high."""
    models = []
    for attempt in range(MAX_KMEANS_RUNS):
        models.append(
            KMeans(
                k=segments,
                predictionCol="segment",
                maxIter=50,
                tol=0.02,
                seed=SEED + attempt,
            ).fit(points)
        )
        if models[-1].summary.trainingCost <= MAX_UNEXPLAINED_VARIANCE * total_variance:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
