"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results are too expensive."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    spark_partition_id,
    unix_date,
)
from pyspark.sql.types import BinaryType, DateType, StringType

from transferlens.functions.time import Day, as_date
from transferlens.operators.flows import chain_endpoints
from transferlens.operators.records import explode_endpoints
from transferlens.runtime.scratch import materialize
from transferlens.scaling.joins import salted_join
from transferlens.schema import build_schema

# A HyperLogLog sketch with 2**k registers has a relative error of about 1.04 / sqrt(2**k). At low
# cardinality it is exact and much smaller.
COUNTERPARTY_PRECISION = 13
ACTIVITY_PRECISION = 14
REACH_PRECISION = 11

# The quantile rank error is at most 1 / QUANTILE_ACCURACY of a group's rows.
QUANTILE_ACCURACY = 5_000

HUB_SHARE = 0.001
MERGE_GROUPS = 256
SKETCH_COPIES_PER_TASK = 10_000

ACTIVITY_SPANS = {"active_day": 1, "active_week": 7, "active_month": 30}
ACTIVITY_SKETCH_SCHEMA = build_schema(
    chain=StringType(), date=DateType(), sketch=BinaryType()
)


def _hll_sketch_expr(
    address_column: str, precision: int, condition: str = "true"
) -> str:
    # Sketches ignore empty strings, so addresses are hashed first.
    return f"hll_sketch_agg(if({condition} AND {address_column} IS NOT NULL, xxhash64({address_column}), NULL), {precision})"


def approx_counterparties(
    transfers: DataFrame, precision: int = COUNTERPARTY_PRECISION
) -> DataFrame:
    """Estimate distinct receivers, senders and their union per address, with a single shuffle of sketches."""
    sketches = (
        explode_endpoints(transfers)
        .groupBy("address")
        .agg(
            expr(_hll_sketch_expr("peer", precision, "outgoing")).alias("receivers"),
            expr(_hll_sketch_expr("peer", precision, "NOT outgoing")).alias("senders"),
        )
    )
    return sketches.select(
        "address",
        hll_sketch_estimate("receivers").alias("counterparty_count_sent"),
        hll_sketch_estimate("senders").alias("counterparty_count_recv"),
        hll_sketch_estimate(hll_union("receivers", "senders")).alias(
            "counterparty_count_all"
        ),
    )


def activity_sketches(
    transfers: DataFrame, precision: int = ACTIVITY_PRECISION
) -> DataFrame:
    """Build one sketch of active addresses per chain and UTC day, about 8 kB each at the default precision."""
    endpoints = chain_endpoints(transfers).where("address IS NOT NULL")
    return endpoints.groupBy("chain", "date").agg(
        expr(_hll_sketch_expr("address", precision)).alias("sketch")
    )


def approx_active_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate active addresses over the 1-, 7- and 30-day windows ending on each date in ``sketches``."""
    chain_window = Window.partitionBy("chain").orderBy(unix_date("date"))
    estimates = (
        hll_sketch_estimate(
            hll_union_agg("sketch").over(chain_window.rangeBetween(1 - days, 0))
        ).alias(name)
        for name, days in ACTIVITY_SPANS.items()
    )
    return sketches.select("chain", "date", *estimates)


def active_addresses_between(sketches: DataFrame, start: Day, end: Day) -> DataFrame:
    """Estimate active addresses per chain over a date range by merging the daily sketches."""
    in_range = sketches.where(col("date").between(as_date(start), as_date(end)))
    return in_range.groupBy("chain").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("active_addresses")
    )


def approx_amount_quantiles(
    transfers: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Summarise amounts per token with an exact count, min and max and an approximate median, p90 and p99."""
    summaries = (
        transfers.where("amount IS NOT NULL")
        .groupBy("denom")
        .agg(
            count("*").alias("amount_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("cuts"),
        )
    )
    return summaries.selectExpr(
        "*", "cuts[0] AS p50", "cuts[1] AS p90", "cuts[2] AS p99"
    ).drop("cuts")


def approx_hub_addresses(transfers: DataFrame, share: float = HUB_SHARE) -> DataFrame:
    """Find senders and receivers that account for at least ``share`` of the rows, using frequent-item sketches.

    The estimation error is less than ``0.1 * share`` of the rows, so every address that reaches
    ``share`` is returned and none below ``0.8 * share`` is.
    """
    # A sketch that tracks m items has an error of at most 2.625 / m of the rows.
    max_items_tracked = math.ceil(27 / share)
    top_k = math.ceil(1 / (0.8 * share))
    endpoints = explode_endpoints(transfers).selectExpr(
        "if(outgoing, 'sender', 'receiver') AS role", "address"
    )
    # Merge in two levels so that no task has to read a sketch from every other task.
    partial = endpoints.groupBy(
        "role", (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    ).agg(
        expr(f"approx_top_k_accumulate(address, {max_items_tracked}) AS sketch"),
        count("*").alias("rows"),
    )
    merged = partial.groupBy("role").agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("rows").alias("role_rows"),
    )
    frequent_items = merged.selectExpr(
        "role",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (address, estimated_rows)",
        "role_rows",
    )
    return frequent_items.where(
        col("estimated_rows") >= col("role_rows") * (0.9 * share)
    )


def approx_two_hop_reach(
    transfers: DataFrame, precision: int = REACH_PRECISION
) -> DataFrame:
    """Return each sender's exact receiver count and an estimate of the addresses reachable within two hops.

    Each edge is joined to one sketch of the intermediary's receivers instead of the full list, so the
    cost scales with the number of edges rather than the number of two-hop paths.
    """
    edges = materialize(
        transfers.selectExpr("fromAddress AS address", "toAddress AS receiver")
        .dropna()
        .distinct()
    )
    receiver_sketches = (
        edges.groupBy("address")
        .agg(expr(_hll_sketch_expr("receiver", precision)))
        .toDF("receiver", "onward")
    )
    two_hop_sketch = hll_union(
        expr(_hll_sketch_expr("receiver", precision)), hll_union_agg("onward"), True
    )
    return (
        salted_join(
            edges,
            receiver_sketches,
            "receiver",
            "address",
            SKETCH_COPIES_PER_TASK,
            "left",
        )
        .groupBy("address")
        .agg(
            count("*").alias("direct_count"),
            hll_sketch_estimate(two_hop_sketch).alias("reach"),
        )
        .withColumn("reach", greatest("reach", "direct_count"))
    )
