"""Week-over-week drift in the scoring features, used to detect when scores are no longer comparable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from transferlens.functions.scores import SCORED_FEATURES
from transferlens.functions.time import transfer_week
from transferlens.operators.features import address_features
from transferlens.runtime.scratch import materialize
from transferlens.scaling.joins import join_lookup, broadcast_if_small
from transferlens.scaling.ordering import with_running_total

DRIFT_DECIMALS = 6

_SERIES_KEYS = ["week_start", "feature"]


def feature_drift(transfers: DataFrame) -> DataFrame:
    """Compute ``drift``, the exact Kolmogorov-Smirnov distance from the previous week, per feature and UTC week.

    This is the maximum absolute difference between the two weeks' empirical CDFs of the rounded feature over
    addresses. Each week's features use only its own transfers, and both weeks must have addresses. The difference
    is accumulated as a single integer running sum, so identical distributions give exactly 0.
    """
    weekly_transfers = transfers.where("timestamp IS NOT NULL").withColumn(
        "week_start", transfer_week()
    )
    stack_args = ", ".join(
        f"'{name}', round(double({name}), {DRIFT_DECIMALS})" for name in SCORED_FEATURES
    )
    histograms = materialize(
        address_features(weekly_transfers, ["week_start"], SCORED_FEATURES)
        .selectExpr(
            "week_start",
            f"stack({len(SCORED_FEATURES)}, {stack_args}) AS (feature, value)",
        )
        .selectExpr(
            "feature",
            "value",
            "stack(2, week_start, true, date_add(week_start, 7), false) AS (week_start, own)",
        )
        .groupBy(*_SERIES_KEYS, "value")
        .agg(expr("count_if(own) AS now"), expr("count_if(NOT own) AS before"))
    )
    sample_sizes = histograms.groupBy(*_SERIES_KEYS).agg(
        F.sum("now").alias("address_count"), F.sum("before").alias("previous_count")
    )
    joined = join_lookup(
        histograms,
        broadcast_if_small(
            sample_sizes.where("address_count > 0 AND previous_count > 0")
        ),
        _SERIES_KEYS,
    )
    scaled_count_diff = expr(
        "CAST(now AS decimal(18)) * previous_count - CAST(before AS decimal(18)) * address_count"
    )
    return (
        with_running_total(joined, _SERIES_KEYS, ["value"], scaled_count_diff)
        .groupBy(*_SERIES_KEYS, "address_count", "previous_count")
        .agg(
            expr(
                "double(max(abs(running))) / double(CAST(address_count AS decimal(18)) * previous_count) AS drift"
            )
        )
    )
