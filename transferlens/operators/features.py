"""The twelve behavioural features of an address, computed in one scan and without joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from transferlens.functions.time import MS_PER_DAY, time_bucket, transfer_hour
from transferlens.functions.transfers import is_cross_chain
from transferlens.schema import FEATURE_COLUMNS

# Fact types of a partial aggregate: sent per receiver, received per sender, sent per day and sent per hour.
_PAID, _WAS_PAID, _SENT_ON_DAY, _SENT_IN_HOUR = range(4)

PARTIAL_AGG_KEYS = ("fromAddress", "grain", "toAddress", "slot")
_PARTIAL_AGGREGATES = {
    "rows": "count(*)",
    "hashes": "count(txhash)",
    "amount": "sum(CAST(amount AS double))",
    "external_hashes": "count(if(_external, txhash, NULL))",
    "external_amount": "sum(if(_external, amount, 0D))",
}


def _sum_if(value_expr: str, fact_type: int) -> str:
    return f"coalesce(sum(if(fact = {fact_type}, {value_expr}, NULL)), 0)"


def _count_if(value_expr: str, fact_type: int) -> str:
    return f"count(if(fact = {fact_type}, {value_expr}, NULL))"


# With n total rows and c rows per hour, the entropy is log2(n) - sum(c * log2(c)) / n. Unlike the
# probability-based formula, this needs no precomputed total. A single active hour must give exactly 0.
_ENTROPY_EXPR = f"""if({_count_if("rows", _SENT_IN_HOUR)} < 2, 0D,
    log2({_sum_if("rows", _SENT_IN_HOUR)})
        - {_sum_if("rows * log2(rows)", _SENT_IN_HOUR)} / {_sum_if("rows", _SENT_IN_HOUR)})"""

_FEATURE_EXPRS = {
    "sent_tx_count": _sum_if("hashes", _PAID),
    "total_sent": _sum_if("amount", _PAID),
    "recv_tx_count": _sum_if("hashes", _WAS_PAID),
    "total_received": _sum_if("amount", _WAS_PAID),
    "hour_entropy": _ENTROPY_EXPR,
    "active_days_count": _count_if("slot", _SENT_ON_DAY),
    "counterparty_count_sent": _count_if("toAddress", _PAID),
    "counterparty_count_recv": _count_if("fromAddress", _WAS_PAID),
    "external_sent_tx_count": _sum_if("external_hashes", _PAID),
    "external_sent_tx_amount": _sum_if("external_amount", _PAID),
    "external_recv_tx_count": _sum_if("external_hashes", _WAS_PAID),
    "external_recv_tx_amount": _sum_if("external_amount", _WAS_PAID),
}


def address_features(
    transfers: DataFrame,
    group_cols: Sequence[str] = (),
    columns: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Return one row of features for each non-null sender or receiver address.

    Transaction counts include every row with a non-null hash, duplicates included, and amounts are
    summed across tokens. The ``external_*`` features do the same for cross-chain transfers.
    ``hour_entropy`` (in bits, with null timestamps as an extra bucket) and ``active_days_count`` cover
    outgoing transfers only. A self-transfer counts as both sent and received. Features default to 0.

    If ``group_cols`` is given, features are computed separately for each group. ``columns`` selects
    the features to return.

    Transfers are pre-aggregated per address pair, per sender and day, and per sender and hour.
    These keys spread hot addresses across partitions and turn every distinct count into a plain count,
    so the final aggregation per address is additive and benefits from a map-side combine.
    """
    return features_from_partials(
        compute_partials(transfers, group_cols), group_cols, columns
    )


def features_from_partials(
    partials: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute address features per group from partial aggregates built with the same ``group_cols``."""
    facts = partials.selectExpr(
        "*",
        f"explode(if(grain = {_PAID}, array({_PAID}, {_WAS_PAID}), array(grain))) AS fact",
    )
    return (
        facts.withColumn(
            "address", expr(f"if(fact = {_WAS_PAID}, toAddress, fromAddress)")
        )
        .where("address IS NOT NULL")
        .groupBy(*group_cols, "address")
        .agg(*(expr(f"{_FEATURE_EXPRS[name]} AS {name}") for name in columns))
    )


def merge_partials(partials: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up finer-grained partial aggregates to the level of ``group_cols``."""
    return partials.groupBy(*group_cols, *PARTIAL_AGG_KEYS).agg(
        *(F.sum(name).alias(name) for name in _PARTIAL_AGGREGATES)
    )


def compute_partials(transfers: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute partial counts and sums grouped by ``group_cols`` and ``PARTIAL_AGG_KEYS``."""
    # Grouping sets would be equivalent, but Spark does not reuse their shuffle in a subquery, and
    # normalisation reads the features in a subquery.
    exploded = transfers.withColumns(
        {
            "_day": time_bucket(MS_PER_DAY),
            "_hour": transfer_hour(),
            "_external": is_cross_chain(),
            "grain": expr(f"explode(array({_PAID}, {_SENT_ON_DAY}, {_SENT_IN_HOUR}))"),
        }
    )
    receiver = expr(f"if(grain = {_PAID}, toAddress, NULL) AS toAddress")
    time_slot = expr(
        f"CASE grain WHEN {_SENT_ON_DAY} THEN _day WHEN {_SENT_IN_HOUR} THEN _hour END AS slot"
    )
    aggregates = (
        expr(f"{agg_expr} AS {name}") for name, agg_expr in _PARTIAL_AGGREGATES.items()
    )
    return exploded.groupBy(
        *group_cols, "fromAddress", "grain", receiver, time_slot
    ).agg(*aggregates)
