"""Weakly and strongly connected components of the transfer graph."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from transferlens.graph.address_graph import (
    AddressGraph,
    relabel_edges,
    to_undirected,
    with_reversed_graph,
)
from transferlens.graph.messages import spread_minimum
from transferlens.runtime.scratch import Snapshot, materialize, write_snapshot
from transferlens.scaling.joins import join_lookup


def address_components(graph: AddressGraph) -> DataFrame:
    """Return each address's connected component, identified by its smallest address, and the component size."""
    labelled_vertices = graph.vertices.join(
        component_labels(graph.edges).rows, "id", "left"
    )
    return graph.named_groups(
        labelled_vertices.selectExpr("id", "coalesce(label, id) AS label"),
        "component",
        "component_size",
    )


def component_labels(edges: DataFrame) -> Snapshot:
    """Assign each ``id`` in the materialized ``edges`` a ``label``, the representative id of its component.

    The graph is contracted level by level: each vertex merges into the minimum vertex of its closed
    neighbourhood. Ordering by id collapses a star in one step. Alternate levels use a new random order,
    which shrinks even a path of any length by a constant factor (Bögeholz et al., "In-database
    Connected Component Analysis", 2020).
    """
    levels: list[Snapshot] = []
    remaining = None
    while remaining is None or remaining.row_count:
        current_edges = remaining.rows if remaining else edges.select("src", "dst")
        order_expr = f"xxhash64({len(levels)}, choice)" if len(levels) % 2 else "choice"
        candidates = current_edges.selectExpr(
            "stack(4, src, dst, dst, src, src, src, dst, dst) AS (id, choice)"
        )
        representatives = candidates.groupBy("id").agg(
            expr(f"min_by(choice, {order_expr}) AS label")
        )
        # Pointer jumping: follow the representatives for two more hops to contract more per level.
        levels.append(write_snapshot(_resolve_labels([representatives] * 3)))
        remaining = write_snapshot(
            to_undirected(relabel_edges(current_edges, levels[-1].rows)),
            replacing=[remaining],
        )
    if len(levels) == 1:
        remaining.discard()
        return levels[0]
    return write_snapshot(
        _resolve_labels([level.rows for level in levels]),
        replacing=[*levels, remaining],
    )


def _resolve_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Compose the ``id`` to ``label`` mappings, using each level's label as the join key into the next.

    Labels with no match in the next level are kept. Later levels are smaller, so they are joined first.
    """
    *earlier_levels, labels = levels
    for level in reversed(earlier_levels):
        joined = join_lookup(level, labels.toDF("label", "later"), ["label"], "left")
        labels = joined.selectExpr("id", "coalesce(later, label) AS label")
    return labels


def circular_flow_groups(graph: AddressGraph) -> DataFrame:
    """Find strongly connected components of two or more addresses, where tokens can flow in a cycle.

    Each vertex gets a distinct random priority, and the minimum priority is propagated forwards and
    backwards. A vertex whose upstream and downstream minima match belongs to the component of the vertex
    with that priority. Vertices in the same component always share both minima, so edges whose endpoints
    have different minima are dropped, and the search is repeated on the unresolved subgraph.
    """
    labels = graph.vertices.selectExpr(
        "id", "struct(0 AS attempt, id AS mark) AS label"
    ).limit(0)
    edges = graph.edges.select("src", "dst")
    for iteration in itertools.count():
        trimmed = _trim_sources_and_sinks(edges)
        if not trimmed.row_count:
            break
        priorities = _propagate_min_priorities(trimmed.rows, iteration)
        labels = labels.union(
            priorities.where("upstream = downstream").select("id", "label")
        )
        unresolved = priorities.where("upstream != downstream").selectExpr(
            "id", "struct(upstream, downstream)"
        )
        edges_from_unresolved = join_lookup(
            trimmed.rows, unresolved.toDF("src", "marks"), ["src"]
        )
        edges = join_lookup(
            edges_from_unresolved, unresolved.toDF("dst", "marks"), ["dst", "marks"]
        ).drop("marks")
    return graph.named_groups(labels, "group_id", "group_size").where("group_size > 1")


def _trim_sources_and_sinks(edges: DataFrame) -> Snapshot:
    """Repeatedly remove source and sink vertices until a pass removes fewer than 5% of the edges."""
    trimmed = write_snapshot(edges)
    while trimmed.row_count:
        endpoints = trimmed.rows.selectExpr(
            "stack(2, src, true, dst, false) AS (id, sends)"
        )
        internal_vertices = (
            endpoints.groupBy("id")
            .agg(expr("min(sends) != max(sends) AS both"))
            .where("both")
        )
        previous = trimmed
        trimmed = write_snapshot(
            relabel_edges(
                trimmed.rows, internal_vertices.selectExpr("id", "id AS same")
            )
        )
        previous.discard()
        if trimmed.row_count > 0.95 * previous.row_count:
            break
    return trimmed


def _propagate_min_priorities(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each vertex's minimum ``upstream`` and ``downstream`` priority, and a ``label`` based on the former."""
    combined_edges = with_reversed_graph(edges)
    vertex_ids = combined_edges.selectExpr("explode(array(src, dst)) AS id").distinct()
    min_values = spread_minimum(
        combined_edges,
        vertex_ids.selectExpr("id", f"xxhash64({iteration}, id DIV 2) AS value"),
    )
    priorities = min_values.groupBy(expr("id DIV 2 AS id")).agg(
        expr("min(value) FILTER (WHERE id % 2 = 0) AS upstream"),
        expr("min(value) FILTER (WHERE id % 2 = 1) AS downstream"),
    )
    return materialize(priorities).withColumn(
        "label", expr(f"struct({iteration} AS attempt, upstream AS mark)")
    )
