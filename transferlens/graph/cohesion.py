"""Per-address cohesion metrics: k-core decomposition and triangle counting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, expr

from transferlens.graph.address_graph import (
    AddressGraph,
    to_bidirectional,
    relabel_edges,
)
from transferlens.graph.messages import adjacency, changes_at_most, iterate, with_loops
from transferlens.runtime.scratch import materialize
from transferlens.scaling.joins import join_lookup


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("explode(array(src, dst)) AS id")
    return materialize(endpoints.groupBy("id").agg(count("*").alias("degree")))


def address_core_numbers(graph: AddressGraph) -> DataFrame:
    """Compute the ``degree`` and exact ``core_number`` of each address.

    Each vertex starts at its degree and is repeatedly updated to the h-index of its neighbours' values,
    which converges to the core number (Montresor et al., "Distributed k-Core Decomposition", 2013). The
    h-index is computed from counts per value. With m edges there are fewer than 2 * sqrt(m) distinct
    values, so window partitions stay small even for high-degree vertices.
    """
    edges = materialize(graph.links())
    degrees = _compute_degrees(edges)
    with adjacency(with_loops(to_bidirectional(edges), degrees)) as neighbours:

        def update_core_estimates(state: DataFrame) -> DataFrame:
            return (
                neighbours.send(state)
                .groupBy("dst", "value")
                .agg(
                    expr("count_if(src != dst) AS holders"),
                    expr("max(src = dst) AS own"),
                )
                .selectExpr(
                    "*",
                    "sum(holders) OVER (PARTITION BY dst ORDER BY value DESC) AS at_least",
                )
                .groupBy("dst")
                .agg(
                    expr("max(least(value, at_least)) AS value"),
                    expr("max(if(own, value, 0)) AS before"),
                )
                .selectExpr("dst AS id", "value", "value < before AS changed")
            )

        core_numbers = iterate(
            degrees.toDF("id", "value"), update_core_estimates, changes_at_most(0.0)
        )
    return graph.with_addresses(
        degrees.join(
            core_numbers.selectExpr("id", "CAST(value AS int) AS core_number"), "id"
        )
    )


def address_triangles(graph: AddressGraph) -> DataFrame:
    """Compute the ``degree``, exact ``triangle_count`` and local ``clustering`` coefficient of each address.

    Edges are oriented towards the higher-degree endpoint. This bounds the out-degree by sqrt(2m) for
    m edges and keeps adjacency lists short, especially for hubs. Each triangle is found exactly once
    by intersecting the adjacency lists of an edge's endpoints.
    """
    edges = materialize(graph.links())
    degrees = _compute_degrees(edges)
    edges_with_degrees = relabel_edges(
        edges, degrees.selectExpr("id", "struct(degree, id)")
    )
    oriented_edges = edges_with_degrees.selectExpr(
        "least(src, dst).id AS id", "greatest(src, dst).id AS above"
    )
    adjacency_lists = materialize(
        oriented_edges.groupBy("id").agg(collect_list("above").alias("above"))
    )

    candidate_edges = adjacency_lists.where("size(above) > 1").selectExpr(
        "id AS low", "above", "explode(above) AS middle"
    )
    triangles = join_lookup(
        candidate_edges, adjacency_lists.toDF("middle", "above_middle"), ["middle"]
    ).selectExpr(
        "low", "middle", "explode(array_intersect(above, above_middle)) AS high"
    )
    triangle_counts = (
        triangles.selectExpr("explode(array(low, middle, high)) AS id")
        .groupBy("id")
        .agg(count("*").alias("triangle_count"))
    )
    clustering = expr(
        "if(degree < 2, 0D, 2D * triangle_count / (degree * (degree - 1D)))"
    )
    return graph.with_addresses(degrees.join(triangle_counts, "id", "left")).withColumn(
        "clustering", clustering
    )
