"""Address scoring: min-max normalisation, the three component scores, the final score and its tier.

Scores are relative to the addresses scored together, so they are not comparable across date ranges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from transferlens.functions import scores
from transferlens.functions.scores import DEFAULT_WEIGHTS, SCORED_FEATURES, Weights
from transferlens.functions.transfers import address_chain
from transferlens.operators.features import address_features
from transferlens.scaling.joins import join_lookup
from transferlens.schema import FEATURE_COLUMNS

# Maximum difference, in bits, between equal entropies caused by floating-point rounding of the logarithms.
_ENTROPY_TOLERANCE = 1e-13


def _compute_bounds(
    features: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    min_max_aggs = (
        expr(f"CAST({agg_func}({name}) AS double) AS {agg_func}_{name}")
        for name in columns
        for agg_func in ("min", "max")
    )
    return features.groupBy(*by).agg(*min_max_aggs)


def _varies_expr(name: str) -> str:
    return (
        f"max_{name} - min_{name} > {_ENTROPY_TOLERANCE}"
        if name == "hour_entropy"
        else f"max_{name} > min_{name}"
    )


def _range_expr(name: str) -> str:
    return f"if({_varies_expr(name)}, max_{name} - min_{name}, 1D)"


def feature_bounds(
    features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Return one row per feature with its minimum, maximum and range. A constant feature has range 1."""
    stack_args = ", ".join(
        f"'{name}', min_{name}, max_{name}, {_range_expr(name)}" for name in columns
    )
    return _compute_bounds(features, columns, ()).selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (feature, min_value, max_value, value_range)"
    )


def minmax_normalize(
    features: DataFrame,
    columns: Sequence[str] = FEATURE_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``norm_<column>``, scaled to [0, 1] within each ``by`` group. A constant column maps to 0.

    All bounds come from a single aggregation, which reuses the shuffles of ``features`` from the main plan.
    """
    scaled = (
        f"if({_varies_expr(name)}, ({name} - min_{name}) / {_range_expr(name)}, 0D) AS norm_{name}"
        for name in columns
    )
    return join_lookup(features, _compute_bounds(features, columns, by), by).selectExpr(
        *features.columns, *scaled
    )


def score_addresses(
    features: DataFrame, weights: Weights = DEFAULT_WEIGHTS, by: Sequence[str] = ()
) -> DataFrame:
    """Add the normalised features, the three component scores, ``final_score``, ``tier`` and ``chain``.

    Every feature column present is normalised; only the seven in ``SCORED_FEATURES`` are required.
    """
    available_columns = [name for name in FEATURE_COLUMNS if name in features.columns]
    components = {
        "batch_quant_score": scores.batch_quant_score(),
        "tx_count_score": scores.tx_count_score(),
        "tx_amount_score": scores.tx_amount_score(),
    }
    return (
        minmax_normalize(features, available_columns, by)
        .withColumns(components)
        .withColumn("final_score", scores.final_score(weights))
        .withColumns({"tier": scores.tier(), "chain": address_chain()})
    )


def score_transfers(
    transfers: DataFrame, weights: Weights = DEFAULT_WEIGHTS, by: Sequence[str] = ()
) -> DataFrame:
    """Score every address in ``transfers``, computing only the features required for scoring."""
    return score_addresses(
        address_features(transfers, by, SCORED_FEATURES), weights, by
    )
