"""Additive address features for incremental updates and rolling windows.

Counts and sums are already additive. Entropy is not, so the totals keep one counter per hour of day.
Distinct counts are not additive either, so they count only first-seen keys: new (sender, receiver) pairs
and new (sender, day) pairs.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, datediff, expr, lag, lead, lit, when
from pyspark.sql.types import DateType, LongType, StringType

from transferlens.functions.scores import SCORED_FEATURES
from transferlens.functions.time import transfer_date, transfer_hour
from transferlens.functions.transfers import is_cross_chain
from transferlens.operators.records import explode_endpoints
from transferlens.schema import FEATURE_COLUMNS, FEATURE_TYPES, build_schema

_UNDATED_HOUR = 24
_NON_SEND_HOUR = -1

_VOLUME_AGGS = {
    "sent_tx_count": "count(if(outgoing, hashed, NULL))",
    "total_sent": "sum(if(outgoing, amount, 0D))",
    "recv_tx_count": "count(if(NOT outgoing, hashed, NULL))",
    "total_received": "sum(if(NOT outgoing, amount, 0D))",
    "external_sent_tx_count": "count(if(external AND outgoing, hashed, NULL))",
    "external_sent_tx_amount": "sum(if(external AND outgoing, amount, 0D))",
    "external_recv_tx_count": "count(if(external AND NOT outgoing, hashed, NULL))",
    "external_recv_tx_amount": "sum(if(external AND NOT outgoing, amount, 0D))",
}
_HOUR_AGGS = {
    name: f"count(if(hour = {hour}, 1, NULL))"
    for hour, name in enumerate(
        [*(f"sends_in_hour_{hour}" for hour in range(_UNDATED_HOUR)), "sends_undated"]
    )
}
_DISTINCT_COUNT_AGGS = {
    "active_days_count": "count(new_day)",
    "counterparty_count_sent": "count(new_receiver)",
    "counterparty_count_recv": "count(new_sender)",
}
_TOTAL_AGGS = _VOLUME_AGGS | _DISTINCT_COUNT_AGGS | _HOUR_AGGS

TOTALS_SCHEMA = build_schema(
    address=StringType(),
    **{name: FEATURE_TYPES.get(name, LongType()) for name in _TOTAL_AGGS},
)
DISTINCT_KEY_SCHEMA = build_schema(
    fromAddress=StringType(), toAddress=StringType(), day=DateType()
)


def extract_distinct_count_keys(transfers: DataFrame) -> DataFrame:
    """Return a (sender, receiver) row and a (sender, day) row per transfer, without deduplicating."""
    sends = transfers.where("fromAddress IS NOT NULL").withColumn(
        "day", transfer_date()
    )
    keys = sends.selectExpr(
        "fromAddress", "stack(2, toAddress, NULL, NULL, day) AS (toAddress, day)"
    )
    return keys.where("toAddress IS NOT NULL OR day IS NOT NULL")


def feature_totals(transfers: DataFrame, new_keys: DataFrame) -> DataFrame:
    """Aggregate totals per address from transfers and their first-seen distinct-count keys."""
    first_seen = explode_endpoints(new_keys).selectExpr(
        "address",
        "day AS new_day",
        "if(outgoing AND peer IS NOT NULL, 1, NULL) AS new_receiver",
        "if(NOT outgoing, 1, NULL) AS new_sender",
    )
    events = _prepare_endpoints(transfers).unionByName(
        first_seen, allowMissingColumns=True
    )
    return events.groupBy("address").agg(*_alias_aggregates(_TOTAL_AGGS))


def merge_totals(previous_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Merge two sets of totals by summing them per address."""
    return (
        previous_totals.unionByName(new_totals)
        .groupBy("address")
        .agg(*_sum_columns(_TOTAL_AGGS))
    )


def features_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the twelve features from totals. The result matches a full recomputation over all transfers."""
    return _with_entropy(totals).select("address", *FEATURE_COLUMNS)


def rolling_features(transfers: DataFrame, days: int) -> DataFrame:
    """Compute each address's scored features over a rolling window of ``days`` days ending on each ``end_date``.

    An address's features change only when one of its active days enters or leaves the window. They are
    computed at those change points (at most two rows per calendar day) and forward-filled to the next one.
    """
    daily = _daily_totals(transfers, days)
    counters = [*_VOLUME_AGGS, *_HOUR_AGGS, "active_days_count"]
    change_points = daily.selectExpr(
        "*", "explode(array(true, false)) AS enters"
    ).selectExpr(
        "address",
        f"unix_date(day) + if(enters, 0, {days}) AS day",
        "if(enters, 1, -1) AS days_change",
        "if(enters, gained_receivers, -lost_receivers) AS receivers_change",
        *(f"if(enters, {name}, 0) AS {name}" for name in counters),
    )
    window_spec = "PARTITION BY address ORDER BY day"
    totals = change_points.selectExpr(
        "address",
        "day",
        f"lead(day) OVER ({window_spec}) AS next_day",
        f"sum(days_change) OVER ({window_spec}) AS days_in_span",
        f"sum(receivers_change) OVER ({window_spec}) AS counterparty_count_sent",
        *(
            f"sum({name}) OVER ({window_spec} RANGE {days - 1} PRECEDING) AS {name}"
            for name in counters
        ),
    )
    return (
        _with_entropy(totals.where("days_in_span > 0 AND day < next_day"))
        .selectExpr(
            "explode(sequence(day, next_day - 1)) AS end_day",
            "address",
            *SCORED_FEATURES,
        )
        .selectExpr(
            "date_from_unix_date(end_day) AS end_date", "address", *SCORED_FEATURES
        )
    )


def _daily_totals(transfers: DataFrame, days: int) -> DataFrame:
    """Aggregate totals per address and day, with counts of the receivers entering and leaving the rolling window."""
    dated = transfers.where("timestamp IS NOT NULL").withColumn("day", transfer_date())
    pair_window = Window.partitionBy("fromAddress", "toAddress").orderBy("day")
    payments = dated.select("fromAddress", "toAddress", "day").dropna().distinct()
    repeat_flags = payments.select(
        col("fromAddress").alias("address"),
        "day",
        (datediff("day", lag("day").over(pair_window)) < days)
        .eqNullSafe(True)
        .alias("paid_before"),
        (datediff(lead("day").over(pair_window), "day") < days)
        .eqNullSafe(True)
        .alias("paid_again"),
    )
    distinct_counts = {
        "active_days_count": "max(if(outgoing, 1, 0))",
        "gained_receivers": "count_if(NOT paid_before)",
        "lost_receivers": "count_if(NOT paid_again)",
    }
    events = _prepare_endpoints(dated).unionByName(
        repeat_flags, allowMissingColumns=True
    )
    return events.groupBy("address", "day").agg(
        *_alias_aggregates(_VOLUME_AGGS | _HOUR_AGGS | distinct_counts)
    )


def _prepare_endpoints(transfers: DataFrame) -> DataFrame:
    sending_hour = coalesce(transfer_hour(), lit(_UNDATED_HOUR))
    return explode_endpoints(transfers).withColumns(
        {
            "hashed": expr("if(txhash IS NULL, NULL, 1)"),
            "amount": expr("coalesce(amount, 0D)"),
            "external": is_cross_chain(),
            "hour": when(col("outgoing"), sending_hour).otherwise(_NON_SEND_HOUR),
        }
    )


def _with_entropy(totals: DataFrame) -> DataFrame:
    entropy_expr = " + ".join(
        f"if({name} = 0, 0D, {name} / sends * log2(sends / {name}))"
        for name in _HOUR_AGGS
    )
    return totals.withColumn("sends", expr(" + ".join(_HOUR_AGGS))).withColumn(
        "hour_entropy", expr(entropy_expr)
    )


def _alias_aggregates(aggregates: Mapping[str, str]) -> list[Column]:
    return [expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]


def _sum_columns(columns: Iterable[str]) -> list[Column]:
    return _alias_aggregates({name: f"sum({name})" for name in columns})
