"""Address scoring expressions: three components from normalised features, their weighted sum and tiers."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, when

from transferlens.functions import ColumnOrName, as_column

DEFAULT_WEIGHT = 50.0

# Published tier labels from highest to lowest (diamond, gold, silver, bronze), and the minimum score
# for every tier except the last.
TIER_LABELS = ("다이아몬드", "골드", "실버", "브론즈")
TIER_THRESHOLDS = (0.75, 0.5, 0.25)

# Scores equal to this many decimal places are tied, so floating-point summation order cannot affect ranks.
RANK_DECIMALS = 9

# Features used by the score components. The other five are reported but do not affect the score.
SCORED_FEATURES = (
    "sent_tx_count",
    "total_sent",
    "recv_tx_count",
    "total_received",
    "hour_entropy",
    "active_days_count",
    "counterparty_count_sent",
)
COMPONENT_COLUMNS = ("batch_quant_score", "tx_count_score", "tx_amount_score")


class Weights(NamedTuple):
    """Component weights in percent, as numbers or columns. They do not need to sum to 100."""

    batch_quant_weight: float | Column = DEFAULT_WEIGHT
    tx_count_weight: float | Column = DEFAULT_WEIGHT
    tx_amount_weight: float | Column = DEFAULT_WEIGHT


DEFAULT_WEIGHTS = Weights()


def batch_quant_score() -> Column:
    """Score sender automation from hourly regularity, active days and sends per counterparty.

    The last term is a ratio and reaches 200 when the most active sender has the fewest counterparties.
    An address that never sends has zero entropy, so it is treated as perfectly regular.
    """
    regularity = "(1 - norm_hour_entropy)"
    repetition = "(norm_sent_tx_count / (norm_counterparty_count_sent + 0.001D))"
    return expr(
        f"0.5D * {regularity} + 0.3D * norm_active_days_count + 0.2D * {repetition}"
    )


def tx_count_score() -> Column:
    """Return the mean of the normalised sent and received transfer counts."""
    return expr("(norm_sent_tx_count + norm_recv_tx_count) / 2")


def tx_amount_score() -> Column:
    """Return the mean of the normalised sent and received amounts."""
    return expr("(norm_total_sent + norm_total_received) / 2")


def final_score(weights: Weights = DEFAULT_WEIGHTS) -> Column:
    """Return the weighted sum of the three component columns, with weights given in percent."""
    first_term, *other_terms = (
        col(name) * (weight / 100) for name, weight in zip(COMPONENT_COLUMNS, weights)
    )
    return sum(other_terms, first_term)


def tier(
    score: ColumnOrName = "final_score", labels: Sequence[str] = TIER_LABELS
) -> Column:
    """Return the highest tier whose threshold the score meets. Null scores map to the lowest tier."""
    *upper_labels, lowest_label = labels
    result = lit(lowest_label)
    for threshold, label in sorted(zip(TIER_THRESHOLDS, upper_labels, strict=True)):
        result = when(as_column(score) >= threshold, label).otherwise(result)
    return result


def rank_key(score: ColumnOrName = "final_score") -> Column:
    """Return the sort key for ranking: the score rounded half up to ``RANK_DECIMALS`` places."""
    # Spark's built-in rounding converts through a decimal string, which costs more than computing the score.
    scaled = as_column(score) * 10.0**RANK_DECIMALS
    return when(
        F.abs(scaled) < 2.0**52, floor(scaled + 0.5) / 10.0**RANK_DECIMALS
    ).otherwise(as_column(score))
