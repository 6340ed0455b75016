"""Address classifiers trained on analyst labels."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, desc, element_at, expr, lit, when

from transferlens.functions.time import Day, as_date
from transferlens.learning.labels import get_unanimous_labels
from transferlens.learning.training import (
    Predictions,
    compute_binary_metrics,
    predict_class_probabilities,
)
from transferlens.operators.behaviour import pass_through_addresses
from transferlens.operators.features import address_features
from transferlens.operators.records import explode_endpoints
from transferlens.runtime.scratch import materialize
from transferlens.schema import TRANSFER_KINDS

# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30

# Aggregates computed separately for outgoing and incoming transfers; {only} is the direction's FILTER clause.
_BEHAVIOUR_FEATURES = {
    "mean_size": "avg(log1p(amount)) {only}",
    "size_spread": "round(stddev_pop(log1p(amount)) {only}, 6)",
    "whole_share": "avg(if(amount = rint(amount), 1, 0)) {only}",
    **{
        f"{kind}_share": f"avg(if(type = '{kind}', 1, 0)) {{only}}"
        for kind in TRANSFER_KINDS
    },
}
_RATIO_FEATURES = {
    "sends_per_receiver": "sent_tx_count / (counterparty_count_sent + 1)",
    "sends_per_day": "sent_tx_count / (active_days_count + 1)",
    "sends_per_receipt": "(sent_tx_count + 1) / (recv_tx_count + 1)",
    "sent_per_received": "(total_sent + 1) / (total_received + 1)",
}


def build_behaviour_profiles(transfers: DataFrame) -> DataFrame:
    """Return the twelve base features per address, plus ratio, amount, transfer type and forwarding features.

    Missing values, such as the sent amounts of a receive-only address, are filled with -1.
    """
    behaviour_features = (
        explode_endpoints(transfers)
        .groupBy("address")
        .agg(
            *(
                expr(
                    f"{template.format(only=f'FILTER (WHERE {condition})')} AS {direction}_{name}"
                )
                for direction, condition in (
                    ("sent", "outgoing"),
                    ("received", "NOT outgoing"),
                )
                for name, template in _BEHAVIOUR_FEATURES.items()
            )
        )
    )
    forwarding = pass_through_addresses(transfers).select(
        "address", "forwarded_share", "avg_hold_ms"
    )
    features = address_features(transfers).withColumns(
        {name: expr(ratio) for name, ratio in _RATIO_FEATURES.items()}
    )
    return (
        features.join(behaviour_features, "address")
        .join(forwarding, "address", "left")
        .fillna(-1.0)
    )


def bot_classifier(
    transfers: DataFrame, labels: DataFrame, holdout_from: Day
) -> Predictions:
    """Predict ``bot_probability`` for each address, as a supervised alternative to the automation score.

    Addresses labelled on or after ``holdout_from`` form the 'test' ``split`` and are used only for
    evaluation.
    """
    profiles, feature_cols = _split_profiles(transfers, labels, holdout_from)
    is_bot = col("label") == "bot"
    scored = _classify(profiles, feature_cols, is_bot.cast("int"), 2).selectExpr(
        "address", "split", "label", "probabilities[1] AS bot_probability"
    )
    return Predictions(
        scored.drop("label"),
        compute_binary_metrics(
            scored.where("split = 'test'"), "bot_probability", is_bot
        ),
    )


def address_kind_classifier(
    transfers: DataFrame, labels: DataFrame, holdout_from: Day
) -> Predictions:
    """Assign each address a ``predicted_label`` from the training labels, or null if there are none.

    Addresses labelled on or after ``holdout_from`` form the 'test' ``split`` and are used only for
    evaluation.
    """
    profiles, feature_cols = _split_profiles(transfers, labels, holdout_from)
    label_counts = profiles.where("split = 'train'").groupBy("label").count()
    # Safe to collect: the model stores a count per label, so this list never needs more memory than the model.
    class_labels = [
        row.label for row in label_counts.orderBy(desc("count"), "label").collect()
    ]
    label_array = lit(class_labels or [None]).cast("array<string>")

    argmax_position = expr(
        "CAST(array_position(probabilities, array_max(probabilities)) AS int)"
    )
    scored = _classify(
        profiles,
        feature_cols,
        array_position(label_array, col("label")) - 1,
        max(len(class_labels), 1),
    )
    predictions = scored.select(
        "address",
        "split",
        "label",
        element_at(label_array, argmax_position).alias("predicted_label"),
    )
    metrics = (
        predictions.where("split = 'test'")
        .groupBy("label")
        .agg(
            expr("count(*) AS tested"),
            expr("count_if(predicted_label = label) AS correct"),
        )
        .selectExpr(
            "coalesce(sum(tested), 0) AS test_count",
            "sum(correct) / sum(tested) AS accuracy",
            "avg(correct / tested) AS mean_recall",
        )
    )
    return Predictions(predictions.drop("label"), metrics)


def _split_profiles(
    transfers: DataFrame, labels: DataFrame, holdout_from: Day
) -> tuple[DataFrame, list[str]]:
    """Return all profiles with ``label`` and ``split`` columns, along with the feature column names."""
    profiles = build_behaviour_profiles(transfers)
    is_holdout = col("last_labeled_on") >= as_date(holdout_from)
    split = when(is_holdout, "test").when(~is_holdout, "train").otherwise("unlabelled")
    labelled = profiles.join(
        get_unanimous_labels(labels), "address", "left"
    ).withColumn("split", split)
    return materialize(labelled), [
        name for name in profiles.columns if name != "address"
    ]


def _classify(
    profiles: DataFrame, feature_cols: Sequence[str], target: Column, class_count: int
) -> DataFrame:
    """Train on the 'train' split and predict class probabilities for all profiles.

    Tree depth grows with the class count so that every class gets its own leaves, even with one example.
    """
    train_df = profiles.where("split = 'train'").withColumn("target", target)
    depth = min(7 + 2 * math.ceil(math.log2(class_count)), MAX_TREE_DEPTH)
    return predict_class_probabilities(
        train_df, profiles, feature_cols, class_count, max_depth=depth, min_leaf=1
    )
