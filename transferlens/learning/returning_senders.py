"""Predict which senders will send again within a forecast horizon."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, datediff, expr, lit

from transferlens.functions.time import Day, as_date
from transferlens.learning.training import (
    Predictions,
    compute_binary_metrics,
    predict_class_probabilities,
)
from transferlens.operators.records import explode_endpoints
from transferlens.operators.search import filter_date_between, filter_date_until
from transferlens.runtime.scratch import materialize
from transferlens.schema import TRANSFER_KINDS

HORIZON_DAYS = 7

# Aggregates over an address's daily activity, where age is 1 for the day before the forecast starts.
_ACTIVITY_FEATURES = {
    "days_since_send": "min(if(sends > 0, age, NULL))",
    "days_since_first_send": "max(if(sends > 0, age, NULL))",
    "days_since_receipt": "coalesce(min(if(receipts > 0, age, NULL)), -1)",
    **{
        f"sending_days_{span}": f"count_if(sends > 0 AND age <= {span})"
        for span in (3, 7, 14, 28)
    },
    **{f"sends_{span}": f"sum(if(age <= {span}, sends, 0))" for span in (7, 28)},
    **{
        f"receiving_days_{span}": f"count_if(receipts > 0 AND age <= {span})"
        for span in (7, 28)
    },
    **{
        f"{kind}_share": f"try_divide(sum({kind}_sends), sum(sends))"
        for kind in TRANSFER_KINDS
    },
}

# Days since the last send, as a multiple of the sender's average interval between sending days.
_INACTIVITY_RATIO_SQL = "days_since_send * sending_days_28 / greatest(least(days_since_first_send, 28) - days_since_send + 1, 1)"


def next_week_senders(
    transfers: DataFrame, start: Day, days: int = HORIZON_DAYS
) -> Predictions:
    """For each sender active before ``start``, predict the probability of sending within the next ``days`` days.

    The model is trained on the same task shifted back by one horizon, where the outcome is already known.
    Transfers on or after ``start`` are used only for evaluation.
    """
    forecast_start = as_date(start)
    train_cutoff = forecast_start - dt.timedelta(days)
    activity = materialize(
        _aggregate_daily_activity(
            filter_date_until(transfers, forecast_start - dt.timedelta(1))
        )
    )

    label_window_sends = activity.where(
        (col("date") >= train_cutoff) & (col("sends") > 0)
    )
    train_df = _with_target(
        _compute_features_as_of(activity, train_cutoff), label_window_sends
    )
    feature_cols = [*_ACTIVITY_FEATURES, "silence"]
    scored = predict_class_probabilities(
        train_df,
        _compute_features_as_of(activity, forecast_start),
        feature_cols,
        2,
        max_depth=7,
        min_leaf=10,
    )
    forecast = materialize(
        scored.select(
            "address",
            date_sub(lit(forecast_start), "days_since_send").alias("last_sent_date"),
            expr("probabilities[1] AS send_probability"),
        )
    )

    holdout_transfers = filter_date_between(
        transfers, forecast_start, forecast_start + dt.timedelta(days - 1)
    )
    eval_df = _with_target(
        forecast, holdout_transfers.selectExpr("fromAddress AS address")
    )
    return Predictions(
        forecast,
        compute_binary_metrics(eval_df, "send_probability", col("target") == 1),
    )


def _aggregate_daily_activity(transfers: DataFrame) -> DataFrame:
    return (
        explode_endpoints(transfers)
        .groupBy("address", "date")
        .agg(
            expr("count_if(outgoing) AS sends"),
            expr("count_if(NOT outgoing) AS receipts"),
            *(
                expr(f"count_if(outgoing AND type = '{kind}') AS {kind}_sends")
                for kind in TRANSFER_KINDS
            ),
        )
    )


def _compute_features_as_of(activity: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Compute point-in-time features for each sender, using only activity before ``as_of_date``."""
    return (
        activity.where(col("date") < as_of_date)
        .withColumn("age", datediff(lit(as_of_date), "date"))
        .groupBy("address")
        .agg(
            *(
                expr(f"{feature_sql} AS {name}")
                for name, feature_sql in _ACTIVITY_FEATURES.items()
            )
        )
        .where("days_since_send IS NOT NULL")
        .withColumn("silence", expr(_INACTIVITY_RATIO_SQL))
    )


def _with_target(df: DataFrame, senders: DataFrame) -> DataFrame:
    positives = senders.selectExpr("address", "1 AS target").distinct()
    return df.join(positives, "address", "left").fillna({"target": 0})
