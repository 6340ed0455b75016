"""Stationary distributions of random walks on the transfer graph."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from transferlens.graph.address_graph import AddressGraph
from transferlens.graph.messages import adjacency, iterate, with_loops
from transferlens.scaling.joins import join_lookup

DAMPING = 0.85


def address_pagerank(
    graph: AddressGraph, tolerance: float = 0.01, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank with edges weighted by transfer count.

    The relative error of every value is at most ``tolerance``. If the last of k steps added at
    most the fraction g to any vertex, all later steps together add at most (k + 1) * g of its limit.
    """

    def has_converged(state: DataFrame, steps: int) -> bool:
        (growth,) = state.selectExpr("coalesce(max(arrived / visits), 0)").first()
        return (steps + 1) * growth <= tolerance / (1 + tolerance)

    return _random_walk_with_restart(
        graph, graph.edges, graph.vertices, damping, has_converged
    ).withColumnRenamed("share", "pagerank")


def trust_spread(
    graph: AddressGraph,
    leaders: DataFrame,
    tolerance: float = 0.004,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute trust as personalized PageRank over unweighted edges, seeded with each ``address`` in ``leaders``.

    Trust is 0 only for addresses unreachable from any leader. The total absolute error is at most ``tolerance``.
    """

    def has_converged(state: DataFrame, _: int) -> bool:
        growth, newly_reached = state.selectExpr(
            "coalesce(sum(arrived) / sum(visits), 0)",
            "count_if(arrived = visits AND visits > 0)",
        ).first()
        return not newly_reached and 2 * growth * damping / (1 - damping) <= tolerance

    seeds = graph.vertices.join(leaders, "address", "left_semi")
    unweighted = graph.edges.withColumn("weight", lit(1))
    return _random_walk_with_restart(
        graph, unweighted, seeds, damping, has_converged
    ).withColumnRenamed("share", "trust")


def _random_walk_with_restart(
    graph: AddressGraph,
    edges: DataFrame,
    seeds: DataFrame,
    damping: float,
    has_converged: Callable[[DataFrame, int], bool],
) -> DataFrame:
    """Return the expected visits per vertex between two restarts, normalized to sum to 1.

    A walk at a dangling vertex restarts just like one that teleports, so dangling vertices need no special
    handling and a step needs no global aggregation.
    """
    totals = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = join_lookup(edges, totals, ["src"]).selectExpr(
        "src", "dst", f"{damping}D * weight / total AS chance"
    )
    with adjacency(with_loops(transitions, graph.vertices)) as transition_graph:

        def propagate(state: DataFrame) -> DataFrame:
            return (
                transition_graph.send(state)
                .groupBy("dst")
                .agg(
                    expr("coalesce(sum(arrived * chance), 0D) AS arrived"),
                    expr("sum(if(src = dst, visits, 0D)) AS visits"),
                )
                .selectExpr("dst AS id", "arrived", "visits + arrived AS visits")
            )

        visits = iterate(
            seeds.selectExpr("id", "1D AS arrived", "1D AS visits"),
            propagate,
            has_converged,
        )
    with_total = join_lookup(visits, visits.selectExpr("sum(visits) AS total"), [])
    return graph.with_addresses(with_total.selectExpr("id", "visits / total AS share"))
