"""Activity reports per account and per hour of day.

``tx_count`` counts rows with a non-null hash, including duplicates. Amounts are summed across tokens, so
filter by ``denom`` first where units matter. Null addresses form their own group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from transferlens.functions.time import transfer_hour
from transferlens.scaling.ordering import top_n_per_group

DEFAULT_NODE_LIMIT = 100
DEFAULT_ACCOUNT_LIMIT = 10


def volume_aggregates() -> list[Column]:
    """Return the ``tx_count`` and ``total_value`` aggregate expressions."""
    return [
        expr("count(txhash) AS tx_count"),
        expr("sum(CAST(amount AS double)) AS total_value"),
    ]


def _order_by_tx_count(address_col: str) -> list[Column]:
    return [desc("tx_count"), asc_nulls_last(address_col)]


def sender_totals(transfers: DataFrame) -> DataFrame:
    """Return the count, total and average amount per sender, unsorted. Supports streaming DataFrames."""
    return transfers.groupBy("fromAddress").agg(
        *volume_aggregates(), expr("avg(CAST(amount AS double)) AS avg_value")
    )


def sender_stats(transfers: DataFrame) -> DataFrame:
    """Return the count, total and average amount per sender, sorted by ``tx_count`` descending."""
    return sender_totals(transfers).orderBy(*_order_by_tx_count("fromAddress"))


def list_nodes(
    transfers: DataFrame, limit: int | None = DEFAULT_NODE_LIMIT
) -> DataFrame:
    """Return the top ``limit`` senders (all if ``None``) with their ``rank``. Receive-only addresses are excluded."""
    totals = sender_totals(transfers)
    return top_n_per_group(
        totals, _order_by_tx_count("fromAddress"), limit, "rank"
    ).select("rank", *totals.columns)


def hourly_activity(transfers: DataFrame, epoch_unit: str = "ms") -> DataFrame:
    """Return ``tx_count`` per UTC hour of day, sorted by hour. Undated transfers come first, with a null hour."""
    hour = transfer_hour(epoch_unit=epoch_unit).alias("hour")
    return (
        transfers.groupBy(hour)
        .agg(*volume_aggregates())
        .select("hour", "tx_count")
        .orderBy("hour")
    )


def _top_by_tx_count(transfers: DataFrame, address_col: str, n: int) -> DataFrame:
    return top_n_per_group(
        transfers.groupBy(address_col).agg(*volume_aggregates()),
        _order_by_tx_count(address_col),
        n,
        "rank",
    ).drop("rank")


def top_senders(transfers: DataFrame, n: int = DEFAULT_ACCOUNT_LIMIT) -> DataFrame:
    """Return the ``n`` senders with the most transfers; amounts do not affect the order."""
    return _top_by_tx_count(transfers, "fromAddress", n)


def top_receivers(transfers: DataFrame, n: int = DEFAULT_ACCOUNT_LIMIT) -> DataFrame:
    """Return the ``n`` receivers with the most transfers; amounts do not affect the order."""
    return _top_by_tx_count(transfers, "toAddress", n)


def top_accounts(transfers: DataFrame, n: int = DEFAULT_ACCOUNT_LIMIT) -> DataFrame:
    """Return the top ``n`` senders and receivers by transfer count in one table, ranked within each ``role``."""
    endpoints = transfers.selectExpr(
        "*", "stack(2, 'sender', fromAddress, 'receiver', toAddress) AS (role, address)"
    )
    ranked = top_n_per_group(
        endpoints.groupBy("role", "address").agg(*volume_aggregates()),
        _order_by_tx_count("address"),
        n,
        "rank",
        ["role"],
    )
    return ranked.select("role", "rank", "address", "tx_count", "total_value")
