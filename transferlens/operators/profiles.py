"""Individual address metrics, for when the full feature table is not needed.

Each result is keyed on ``fromAddress`` or ``toAddress``, and null addresses form their own group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from transferlens.functions import ColumnOrName
from transferlens.functions.time import transfer_date, transfer_hour
from transferlens.operators.accounts import volume_aggregates
from transferlens.operators.search import filter_cross_chain


def _aggregate_volume_by(
    transfers: DataFrame, address_col: str, count_alias: str, amount_alias: str
) -> DataFrame:
    return (
        transfers.groupBy(address_col)
        .agg(*volume_aggregates())
        .toDF(address_col, count_alias, amount_alias)
    )


def sent_totals(transfers: DataFrame) -> DataFrame:
    """Return the transfer count and total amount per sender."""
    return _aggregate_volume_by(transfers, "fromAddress", "sent_tx_count", "total_sent")


def received_totals(transfers: DataFrame) -> DataFrame:
    """Return the transfer count and total amount per receiver."""
    return _aggregate_volume_by(
        transfers, "toAddress", "recv_tx_count", "total_received"
    )


def cross_chain_sent(transfers: DataFrame) -> DataFrame:
    """Return the cross-chain transfer count and total amount per sender, omitting senders with none."""
    cross_chain = filter_cross_chain(transfers)
    return _aggregate_volume_by(
        cross_chain, "fromAddress", "external_sent_tx_count", "external_sent_tx_amount"
    )


def cross_chain_received(transfers: DataFrame) -> DataFrame:
    """Return the cross-chain transfer count and total amount per receiver, omitting receivers with none."""
    cross_chain = filter_cross_chain(transfers)
    return _aggregate_volume_by(
        cross_chain, "toAddress", "external_recv_tx_count", "external_recv_tx_amount"
    )


def _count_distinct_by(
    transfers: DataFrame, address_col: str, value_col: ColumnOrName, alias: str
) -> DataFrame:
    # Spark deduplicates on (address_col, value_col) before shuffling by address, which limits hot-key skew.
    return transfers.groupBy(address_col).agg(count_distinct(value_col).alias(alias))


def counterparties_sent(transfers: DataFrame) -> DataFrame:
    """Return the exact number of distinct receivers per sender."""
    return _count_distinct_by(
        transfers, "fromAddress", "toAddress", "counterparty_count_sent"
    )


def counterparties_received(transfers: DataFrame) -> DataFrame:
    """Return the exact number of distinct senders per receiver."""
    return _count_distinct_by(
        transfers, "toAddress", "fromAddress", "counterparty_count_recv"
    )


def active_days(transfers: DataFrame) -> DataFrame:
    """Count the distinct UTC days with an outgoing transfer, per sender."""
    return _count_distinct_by(
        transfers, "fromAddress", transfer_date(), "active_days_count"
    )


def sender_hour_share(transfers: DataFrame) -> DataFrame:
    """Return the row count per sender and UTC hour of day, and its share of the sender's total.

    The window runs over hourly counts, so each partition has at most 25 rows including the null hour.
    """
    hourly_counts = transfers.groupBy(
        "fromAddress", transfer_hour().alias("hour")
    ).count()
    total = F.sum("count").over(Window.partitionBy("fromAddress"))
    return hourly_counts.select(
        "*", total.alias("total"), (col("count") / total).alias("probability")
    )


def hour_entropy(transfers: DataFrame) -> DataFrame:
    """Compute the Shannon entropy, in bits, of each sender's hours of day. Lower means more regular."""
    entropy = expr("sum(probability * log2(total / count)) AS hour_entropy")
    return sender_hour_share(transfers).groupBy("fromAddress").agg(entropy)


def distinct_addresses(transfers: DataFrame) -> DataFrame:
    """Return the distinct non-null sender and receiver addresses."""
    return (
        transfers.selectExpr("explode(array(fromAddress, toAddress)) AS address")
        .dropna()
        .distinct()
    )
