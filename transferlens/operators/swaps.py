"""Reconstruct token swaps from their two legs and derive the implied exchange rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from transferlens.functions.time import transfer_date

_LEG_COLUMNS = ("denom", "amount", "fromAddress", "toAddress")


def detect_swaps(transfers: DataFrame) -> DataFrame:
    """Return transactions with exactly two swap legs that have opposite directions and different tokens.

    A leg is a deduplicated transfer of a positive amount between two different addresses, with no required
    field null. The token that sorts first is the base, and ``rate`` is its price in the quote token.
    """
    legs = transfers.where("type = 'swap' AND amount > 0 AND fromAddress != toAddress")
    return (
        legs.select("txhash", "timestamp", *_LEG_COLUMNS)
        .dropna()
        .distinct()
        .groupBy("txhash")
        .agg(
            count("*").alias("legs"),
            F.min("timestamp").alias("timestamp"),
            F.min(struct(*_LEG_COLUMNS)).alias("base"),
            F.max(struct(*_LEG_COLUMNS)).alias("quote"),
        )
        .where("legs = 2 AND base.denom != quote.denom")
        .where(
            "base.fromAddress = quote.toAddress AND base.toAddress = quote.fromAddress"
        )
        .selectExpr(
            "txhash",
            "timestamp",
            "base.denom AS base_denom",
            "quote.denom AS quote_denom",
            "base.amount AS base_amount",
            "quote.amount AS quote_amount",
            "quote.amount / base.amount AS rate",
        )
    )


def swap_rates(transfers: DataFrame) -> DataFrame:
    """Aggregate swap count, volumes, volume-weighted average rate and OHLC rates per token pair and UTC day."""
    return (
        detect_swaps(transfers)
        .groupBy("base_denom", "quote_denom", transfer_date().alias("date"))
        .agg(
            expr("count(*) AS swap_count"),
            expr("sum(base_amount) AS base_volume"),
            expr("sum(quote_amount) AS quote_volume"),
            expr("sum(quote_amount) / sum(base_amount) AS avg_rate"),
            expr("min_by(rate, struct(timestamp, txhash)) AS open_rate"),
            expr("max(rate) AS high_rate"),
            expr("min(rate) AS low_rate"),
            expr("max_by(rate, struct(timestamp, txhash)) AS close_rate"),
        )
    )
