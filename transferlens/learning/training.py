"""Reproducible classifier training and evaluation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, lit

from transferlens.runtime.session import cached, get_shuffle_partitions

SEED = 7

# Probabilities that round to the same value at this precision are treated as ties when computing ROC AUC.
_ROC_DECIMALS = 5


class Predictions(NamedTuple):
    """A model's predictions and a single row of evaluation metrics on held-out data."""

    rows: DataFrame
    quality: DataFrame


def feature_vector(columns: Sequence[Column | str]) -> Column:
    """Assemble the columns into a vector. Casting to float masks rounding noise from distributed sums."""
    return array_to_vector(array(*columns).cast("array<float>"))


def _log_scale_features(columns: Sequence[str]) -> Column:
    """Build a signed-log feature vector. This prevents overflow and preserves order, which is all trees use."""
    return feature_vector(
        [
            expr(f"nanvl(sign({name}) * log1p(least(abs({name}), 1e308)), 0D)")
            for name in columns
        ]
    )


def predict_class_probabilities(
    train_df: DataFrame,
    inference_df: DataFrame,
    feature_cols: Sequence[str],
    class_count: int,
    max_depth: int,
    min_leaf: int,
    num_trees: int = 48,
) -> DataFrame:
    """Train a random forest on ``train_df`` and add a per-class ``probabilities`` array to ``inference_df``.

    ``train_df`` must have an ``address`` and a ``target`` from 0 to ``class_count - 1``. If it contains fewer
    than two classes, training is skipped and every row gets the Laplace-smoothed class priors.
    """
    # Bagging samples by row position, so partitioning and row order must be deterministic.
    sorted_train_df = train_df.repartition(
        get_shuffle_partitions(inference_df.sparkSession), "address"
    ).sortWithinPartitions("address", "target", *feature_cols)
    target_metadata = {"ml_attr": {"type": "nominal", "num_vals": class_count}}
    target = col("target").cast("double").alias("target", metadata=target_metadata)
    with cached(
        sorted_train_df.select(
            target, _log_scale_features(feature_cols).alias("features")
        )
    ) as train_vectors:
        counts = dict(train_vectors.groupBy("target").count().collect())
        if len(counts) < 2:
            total = sum(counts.values()) + class_count
            return inference_df.withColumn(
                "probabilities",
                lit([(counts.get(i, 0) + 1) / total for i in range(class_count)]),
            )
        model = RandomForestClassifier(
            labelCol="target",
            numTrees=num_trees,
            maxDepth=max_depth,
            minInstancesPerNode=min_leaf,
            # With many classes, entropy gives balanced splits, whereas Gini isolates one class at a time.
            impurity="entropy",
            # A node becomes a leaf if all its sampled features are constant, so sampling too few can miss rare classes.
            featureSubsetStrategy="onethird",
            seed=SEED,
        ).fit(train_vectors)
    predictions = model.transform(
        inference_df.withColumn("features", _log_scale_features(feature_cols))
    )
    return predictions.select(
        *inference_df.columns,
        vector_to_array(col("probability")).alias("probabilities"),
    )


def compute_binary_metrics(
    df: DataFrame, probability_col: str, is_positive: Column
) -> DataFrame:
    """Return one row with the class counts, mean predicted probability, observed positive rate and ROC AUC."""
    # Rounding bounds the number of buckets, and therefore the size of the unpartitioned window.
    buckets = df.groupBy(F.round(probability_col, _ROC_DECIMALS).alias("level")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        F.sum(probability_col).alias("expected"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("level")) - col("negatives") / 2
    )
    return buckets.withColumn("outscored", negatives_below).selectExpr(
        "coalesce(sum(positives), 0) AS positive_count",
        "coalesce(sum(negatives), 0) AS negative_count",
        "try_divide(sum(expected), sum(positives + negatives)) AS mean_probability",
        "try_divide(sum(positives), sum(positives + negatives)) AS positive_share",
        "try_divide(try_divide(sum(positives * outscored), sum(positives)), sum(negatives)) AS roc_area",
    )
