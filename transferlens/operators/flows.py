"""Token flow metrics: address and chain flows, daily activity, balances and receiver concentration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
)

from transferlens.functions.time import transfer_date
from transferlens.functions.transfers import all_not_null
from transferlens.operators.records import explode_endpoints
from transferlens.operators.search import filter_cross_chain
from transferlens.runtime.scratch import materialize
from transferlens.scaling.ordering import with_running_total

# Balances use exact decimals. Amounts at or above this limit would overflow and are excluded.
MAX_LEDGER_AMOUNT = 1e20
TOP_RECEIVERS = 10


def graph_edges(transfers: DataFrame) -> DataFrame:
    """Return one weighted edge per sender and receiver, with ``is_mutual`` set if the reverse edge exists.

    Both directions of a pair are aggregated in the same group, which avoids a self-join of the
    edges.
    """

    def build_edge_expr(source_col: str, target_col: str, condition: str) -> str:
        return f"""struct(
            {source_col} AS fromAddress,
            {target_col} AS toAddress,
            count(txhash) FILTER (WHERE {condition}) AS tx_count,
            sum(amount) FILTER (WHERE {condition}) AS total_value,
            min(timestamp) FILTER (WHERE {condition}) AS first_timestamp,
            max(timestamp) FILTER (WHERE {condition}) AS last_timestamp,
            bool_or(upward) AND bool_or(NOT upward) AS is_mutual,
            bool_or({condition}) AS occurs)"""

    pairs = transfers.where(all_not_null("fromAddress", "toAddress")).selectExpr(
        "*",
        "least(fromAddress, toAddress) AS low",
        "greatest(fromAddress, toAddress) AS high",
        "fromAddress <= toAddress AS upward",
    )
    edges_expr = f"array({build_edge_expr('low', 'high', 'upward')}, {build_edge_expr('high', 'low', 'NOT upward')}) AS edges"
    edges = pairs.groupBy("low", "high").agg(expr(edges_expr)).select(inline("edges"))
    return edges.where("occurs").drop("occurs")


def chain_flow_matrix(transfers: DataFrame) -> DataFrame:
    """Aggregate cross-chain flows per token and ordered chain pair, including the reverse flow's value."""
    flows = (
        filter_cross_chain(transfers)
        .groupBy("fromChain", "toChain", "denom")
        .agg(
            count("txhash").alias("tx_count"),
            count_distinct("fromAddress").alias("sender_count"),
            count_distinct("toAddress").alias("receiver_count"),
            coalesce(F.sum("amount"), lit(0.0)).alias("total_value"),
        )
    )
    chain_cols = ("fromChain", "toChain")
    pair_window = Window.partitionBy(
        least(*chain_cols), greatest(*chain_cols), "denom"
    ).orderBy("fromChain")
    reverse_values = (
        offset_fn("total_value").over(pair_window) for offset_fn in (lag, lead)
    )
    return flows.withColumn("reverse_value", coalesce(*reverse_values, lit(0.0)))


def chain_endpoints(transfers: DataFrame) -> DataFrame:
    """Return ``date``, ``chain`` and ``address`` for each transfer endpoint with a timestamp and a chain.

    For transfers with a hash, ``counted`` flags one endpoint per chain to prevent double counting.
    """
    endpoints_expr = """inline(array(
        struct(fromChain AS chain, fromAddress AS address, txhash IS NOT NULL AS counted),
        struct(toChain AS chain, toAddress AS address,
               txhash IS NOT NULL AND toChain IS DISTINCT FROM fromChain AS counted)))"""
    dated_transfers = transfers.where("timestamp IS NOT NULL").withColumn(
        "date", transfer_date()
    )
    return dated_transfers.selectExpr("date", endpoints_expr).where("chain IS NOT NULL")


def daily_chain_activity(transfers: DataFrame) -> DataFrame:
    """Count transfers, active addresses and addresses new to the chain, per chain and UTC day."""
    daily_counts = (
        chain_endpoints(transfers)
        .groupBy("chain", "address", "date")
        .agg(count_if("counted").alias("hashes"))
    )
    # Each address has one row per day here, so the window partition size is bounded by the number of days.
    first_seen_date = F.min("date").over(Window.partitionBy("chain", "address"))
    return (
        daily_counts.withColumn("first_visit", first_seen_date)
        .groupBy("chain", "date")
        .agg(
            F.sum("hashes").alias("tx_count"),
            count("address").alias("active_addresses"),
            expr("count(address) FILTER (WHERE date = first_visit) AS new_addresses"),
        )
    )


def running_net_flow(transfers: DataFrame) -> DataFrame:
    """Compute each address's running balance per token at every timestamp at which it sent or received.

    Balances start at zero and may be negative. Amounts are rounded to six decimals and summed exactly.
    """
    valid_transfers = transfers.where(
        all_not_null("denom", "timestamp") & (col("amount") < MAX_LEDGER_AMOUNT)
    )
    timestamp_totals = (
        explode_endpoints(
            valid_transfers.withColumn("amount", col("amount").cast("decimal(26,6)"))
        )
        .groupBy("address", "denom", "timestamp")
        .agg(
            expr("sum(if(outgoing, 0, amount)) AS received"),
            expr("sum(if(outgoing, amount, 0)) AS sent"),
        )
    )
    balances = with_running_total(
        timestamp_totals, ["address", "denom"], ["timestamp"], expr("received - sent")
    )
    return balances.selectExpr(
        "address",
        "denom",
        "timestamp",
        "CAST(received AS decimal(38,6)) AS received",
        "CAST(sent AS decimal(38,6)) AS sent",
        "CAST(running AS decimal(38,6)) AS balance",
    )


def receiver_concentration(transfers: DataFrame) -> DataFrame:
    """Compute, per token, the top ten receivers' share and the exact Gini coefficient over all receivers."""
    # Materialize first: a floating-point sum recomputed after executor loss may differ in its last bit,
    # which could move the row to a different range partition than the one already read.
    receiver_totals = materialize(
        transfers.where(all_not_null("denom", "toAddress") & (col("amount") > 0))
        .groupBy("denom", "toAddress")
        .agg(F.sum("amount").alias("received"))
    )
    ranked = with_running_total(
        receiver_totals, ["denom"], ["received", "toAddress"], lit(1)
    )
    return ranked.groupBy("denom").agg(
        expr("count(*) AS receiver_count"),
        expr("sum(received) AS total_value"),
        expr(
            f"sum(if(group_total - running < {TOP_RECEIVERS}, received, 0)) / sum(received) AS top_ten_share"
        ),
        expr(
            "sum((2 * running - group_total - 1) * received) / (count(*) * sum(received)) AS gini"
        ),
    )
