"""Value transfers in a common currency using the latest price as of each transfer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, last, lead, max_by, struct

from transferlens.functions.scores import DEFAULT_WEIGHTS, Weights
from transferlens.functions.time import MS_PER_HOUR, time_bucket
from transferlens.operators.ranking import DEFAULT_TOP_N, top_nodes
from transferlens.operators.scoring import score_transfers
from transferlens.scaling.joins import broadcast_if_small


def valued_transfers(
    transfers: DataFrame, prices: DataFrame, bucket_ms: int = MS_PER_HOUR
) -> DataFrame:
    """Add ``price``, the token's latest quote at or before each transfer, and ``value``.

    Null prices are ignored, and timestamp ties are broken by the highest price. Both columns are
    null when there is no such quote. Rows are never dropped or duplicated.

    This as-of join is an equi-join on token and time bucket, so transfers are not sorted and a
    skewed token is distributed across its buckets. Each transfer is compared only with the quotes in
    its own bucket; use a smaller ``bucket_ms`` for frequently quoted tokens.
    """
    bucketed = transfers.withColumn("slot", time_bucket(bucket_ms))
    intervals = broadcast_if_small(
        _build_price_intervals(
            bucketed.select("denom", "slot").dropna().distinct(), prices, bucket_ms
        )
    )
    join_condition = expr(
        "denom = span_denom AND slot = span_slot AND timestamp >= valid_from AND timestamp < valid_until"
    )
    priced = bucketed.join(intervals, join_condition, "left")
    return priced.select(*transfers.columns, "price", expr("amount * price AS value"))


def _build_price_intervals(
    buckets: DataFrame, prices: DataFrame, bucket_ms: int
) -> DataFrame:
    """Split each required (token, time bucket) into validity intervals with a constant price."""
    # Round quote timestamps up to whole milliseconds so that a quote never applies early.
    quotes = (
        prices.dropna(subset=["quoted_at", "price"])
        .withColumn(
            "valid_from", expr("unix_millis(quoted_at + INTERVAL 999 MICROSECONDS)")
        )
        .groupBy("denom", "valid_from")
        .agg(F.max(struct("quoted_at", "price")).getField("price").alias("price"))
        .withColumn("slot", time_bucket(bucket_ms, "valid_from"))
    )
    closing_prices = (
        quotes.unionByName(buckets, allowMissingColumns=True)
        .groupBy("denom", "slot")
        .agg(max_by("price", "valid_from").alias("closing"))
    )
    # One row per time bucket, so the date range bounds the size of each window partition.
    preceding_buckets = (
        Window.partitionBy("denom")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_prices = closing_prices.select(
        "denom",
        "slot",
        (col("slot") * bucket_ms - 1).alias("valid_from"),
        last("closing", ignorenulls=True).over(preceding_buckets).alias("price"),
    ).dropna()

    bucket_window = Window.partitionBy("denom", "slot").orderBy("valid_from")
    valid_until = coalesce(
        lead("valid_from").over(bucket_window), (col("slot") + 1) * bucket_ms
    )
    return opening_prices.unionByName(quotes).select(
        col("denom").alias("span_denom"),
        col("slot").alias("span_slot"),
        "valid_from",
        valid_until.alias("valid_until"),
        "price",
    )


def top_nodes_by_value(
    transfers: DataFrame,
    prices: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Rank addresses using transfer values instead of token amounts. Transfers with a null value are still counted."""
    valued = valued_transfers(transfers, prices).withColumn("amount", col("value"))
    return top_nodes(score_transfers(valued, weights), top_n).selectExpr(
        "rank",
        "address",
        "final_score",
        "total_sent AS value_sent",
        "total_received AS value_received",
    )
