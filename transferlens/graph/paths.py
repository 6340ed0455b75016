"""Multi-hop traversals: shortest paths from leaders, time-ordered fund tracing and funding ancestry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
)

from transferlens.functions.time import Day, day_start_ms
from transferlens.graph.address_graph import AddressGraph, relabel_edges
from transferlens.graph.messages import spread_minimum
from transferlens.operators.profiles import distinct_addresses
from transferlens.operators.records import explode_endpoints
from transferlens.operators.search import filter_date_from
from transferlens.runtime.scratch import materialize, write_snapshot
from transferlens.scaling.joins import join_lookup

# The distance and leader index are packed into one value: distance * _HOP_MULTIPLIER + index.
_HOP_MULTIPLIER = 2**31


def hops_from_leaders(graph: AddressGraph, leaders: DataFrame) -> DataFrame:
    """Return the minimum hop count from any ``address`` in the top list ``leaders`` to each reachable address.

    Ties for ``nearest_leader`` are broken by the smallest address.
    """
    leader_index = leaders.select(
        "address",
        row_number().over(Window.orderBy("address")).cast("long").alias("value"),
    )
    seeds = graph.vertices.join(leader_index, "address").select("id", "value")
    reached = spread_minimum(
        graph.edges.select("src", "dst"),
        seeds,
        f"value + {_HOP_MULTIPLIER}",
        graph.vertices,
    ).selectExpr(
        "id",
        f"CAST(value DIV {_HOP_MULTIPLIER} AS int) AS hops",
        f"value % {_HOP_MULTIPLIER} AS leader",
    )
    resolved = join_lookup(
        reached.join(graph.vertices, "id"),
        leader_index.toDF("nearest_leader", "leader"),
        ["leader"],
    )
    return resolved.select("address", "hops", "nearest_leader")


def trace_funds(transfers: DataFrame, source: str, start: Day) -> DataFrame:
    """Return the earliest time that funds sent by ``source`` on or after ``start`` could have reached each address.

    Paths follow transfers with positive amounts and strictly increasing timestamps.
    """
    payments = filter_date_from(transfers, start).where(
        "amount > 0 AND fromAddress != toAddress"
    )
    vertices = materialize(
        distinct_addresses(payments).withColumn("id", monotonically_increasing_id())
    )
    edges = relabel_edges(
        payments.selectExpr("fromAddress AS src", "toAddress AS dst", "timestamp"),
        vertices,
    ).distinct()
    seed = vertices.where(col("address") == source).selectExpr(
        "id", f"{day_start_ms(start) - 1}L AS value"
    )
    reached = spread_minimum(
        edges, seed, "if(timestamp > value, timestamp, NULL)", vertices
    )
    recipients = reached.join(vertices, "id").where(col("address") != source)
    return recipients.selectExpr("address", "value AS first_reached_ms")


def first_funders(transfers: DataFrame) -> DataFrame:
    """Return each address's ``funder``: the sender of its first incoming transfer, if it precedes all outgoing ones."""
    first_timestamp = expr(
        "min(if(fromAddress != toAddress, timestamp, NULL)) AS first_at"
    )
    first_transfers = (
        explode_endpoints(
            transfers.groupBy("fromAddress", "toAddress").agg(first_timestamp)
        )
        .groupBy("address")
        .agg(
            expr("min(first_at) FILTER (WHERE outgoing) AS first_send"),
            expr(
                "min(struct(first_at, peer)) FILTER (WHERE NOT outgoing AND first_at IS NOT NULL) AS receipt"
            ),
        )
    )
    return first_transfers.selectExpr(
        "address", "if(first_send <= receipt.first_at, NULL, receipt.peer) AS funder"
    )


def funding_roots(transfers: DataFrame) -> DataFrame:
    """Return each address's funder, the ``root`` of its funding tree and the size of that tree.

    Uses pointer jumping: each iteration replaces an address's ancestor with that ancestor's ancestor,
    doubling the distance covered, so a chain of n funders takes about log2(n) iterations.
    """
    state = write_snapshot(
        first_funders(transfers).selectExpr(
            "*",
            "coalesce(funder, address) AS root",
            "if(funder IS NULL, 0, 1) AS depth",
            "funder IS NULL AS at_root",
        )
    )
    while not state.rows.where("NOT at_root").isEmpty():
        ancestors = state.rows.selectExpr(
            "address AS root", "struct(root, depth, at_root) AS ancestor"
        )
        updated = join_lookup(
            state.rows.where("NOT at_root"), ancestors, ["root"]
        ).selectExpr(
            "address",
            "funder",
            "ancestor.root",
            "depth + ancestor.depth AS depth",
            "ancestor.at_root",
        )
        previous_state = state
        state = write_snapshot(state.rows.where("at_root").union(updated))
        previous_state.discard()
    tree_sizes = state.rows.groupBy("root").agg(count("*").alias("family_size"))
    return join_lookup(state.rows.drop("at_root"), tree_sizes, ["root"])
