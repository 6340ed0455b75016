"""Community detection by greedy modularity optimisation.

Uses the two move types of the Louvain method (Blondel et al., "Fast Unfolding of Communities in Large
Networks", 2008): merging whole communities and moving individual vertices. Many moves are applied in
parallel, so each candidate assignment is evaluated and accepted only if it improves modularity.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, least, lit, when

from transferlens.graph.address_graph import (
    AddressGraph,
    to_bidirectional,
    relabel_edges,
)
from transferlens.runtime.scratch import (
    Snapshot,
    materialize,
    scratch_scope,
    write_snapshot,
)
from transferlens.scaling.joins import join_lookup

# Convergence threshold: stop when no move type improves modularity by at least this much.
MIN_GAIN = 0.002


@dataclass(frozen=True)
class CommunityAssignment:
    """``members`` maps each ``id`` to its ``label``; ``ties`` counts the directed edges per pair of labels."""

    members: Snapshot
    ties: Snapshot
    modularity: float

    def volumes(self) -> DataFrame:
        return (
            self.ties.rows.groupBy("src").agg(F.sum("weight")).toDF("label", "volume")
        )


def address_communities(graph: AddressGraph, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return each address's community, identified by its smallest address, and the community size.

    Each move type is repeated while it gains at least ``min_gain``, cycling through the types until none
    does. Labels propagate only along edges, so a community never spans two connected components.
    """
    with scratch_scope() as scope:
        optimizer = _ModularityOptimizer(graph)
        moves = (
            partial(optimizer.merge, mutual_only=False),
            optimizer.move_vertices,
            partial(optimizer.merge, mutual_only=True),
        )
        move_index = stalled_moves = 0
        while optimizer.link_ends and stalled_moves < len(moves):
            if moves[move_index % len(moves)]() >= min_gain:
                stalled_moves = 0
            else:
                move_index, stalled_moves = move_index + 1, stalled_moves + 1
        members = scope.keep(optimizer.best.members)
    return graph.named_groups(members.rows, "community", "community_size")


class _ModularityOptimizer:
    """Tracks the best community assignment so far. Each optimisation step returns its modularity gain."""

    def __init__(self, graph: AddressGraph):
        edges = write_snapshot(to_bidirectional(graph.links()))
        self.edges = edges.rows
        self.link_ends = edges.row_count
        self.degrees = materialize(
            self.edges.groupBy("src").count().toDF("id", "degree")
        )
        self.seeds = itertools.count()
        singletons = write_snapshot(graph.vertices.selectExpr("id", "id AS label"))
        self.best = CommunityAssignment(
            singletons,
            write_snapshot(self.edges.withColumn("weight", lit(1))),
            modularity=-1.0,
        )

    def merge(self, mutual_only: bool) -> float:
        """Merge each community into the neighbour with the highest modularity gain.

        With ``mutual_only``, merge only pairs of communities that select each other.
        """
        edges_with_volumes = relabel_edges(
            self.best.ties.rows.where("src != dst"),
            self.best.volumes().selectExpr("label", "struct(*)"),
        )
        gain_expr = f"weight - src.volume / {self.link_ends} * dst.volume"
        # The tie-breaker is symmetric, so the selected neighbours never form a cycle longer than two.
        tie_breaker = "xxhash64(src.label) ^ xxhash64(dst.label)"
        best_neighbours = write_snapshot(
            edges_with_volumes.where(f"{gain_expr} > 0")
            .groupBy("src.label")
            .agg(
                expr(
                    f"max_by(dst.label, struct(round({gain_expr}, 9), {tie_breaker})) AS choice"
                )
            )
        )
        candidates = join_lookup(
            best_neighbours.rows,
            best_neighbours.rows.toDF("choice", "next_choice"),
            ["choice"],
        )
        is_mutual = col("next_choice") == col("label")
        targets = (candidates.where(is_mutual) if mutual_only else candidates).select(
            "label",
            when(is_mutual, least("label", "choice"))
            .otherwise(col("choice"))
            .alias("target"),
        )
        if not mutual_only:
            two_hop_targets = join_lookup(
                targets, targets.toDF("target", "further"), ["target"], "left"
            )
            targets = two_hop_targets.selectExpr(
                "label", "coalesce(further, target) AS target"
            )
        merges = write_snapshot(targets, replacing=[best_neighbours])

        def apply_merges(df: DataFrame, column: str) -> DataFrame:
            joined = join_lookup(
                df, merges.rows.toDF(column, "target"), [column], "left"
            )
            return joined.withColumn(column, coalesce("target", column)).drop("target")

        # Derive the merged edges from the current community graph, which is much smaller than the full graph.
        community_edges = apply_merges(apply_merges(self.best.ties.rows, "src"), "dst")
        gain = self._consider(
            community_edges,
            lambda: write_snapshot(apply_merges(self.best.members.rows, "label")),
        )
        merges.discard()
        return gain

    def move_vertices(self) -> float:
        """Move each vertex to its best neighbouring community, processing two random halves in sequence.

        If all vertices moved at once, neighbours could swap communities indefinitely.
        """
        bucket_expr = f"pmod(xxhash64({next(self.seeds)}, id), 2)"
        intermediate = write_snapshot(
            self._moved(self.best.members.rows, f"{bucket_expr} = 0")
        )
        members = write_snapshot(
            self._moved(intermediate.rows, f"{bucket_expr} = 1"),
            replacing=[intermediate],
        )
        gain = self._consider(
            relabel_edges(self.edges, members.rows).withColumn("weight", lit(1)),
            lambda: members,
        )
        if members is not self.best.members:
            members.discard()
        return gain

    def _moved(self, members: DataFrame, vertex_filter: str) -> DataFrame:
        members_with_degrees = members.join(self.degrees, "id")
        volumes = members_with_degrees.groupBy("label").agg(
            F.sum("degree").alias("volume")
        )
        neighbours = join_lookup(
            self.edges.toDF("id", "dst").where(vertex_filter),
            members.toDF("dst", "label"),
            ["dst"],
        )
        candidates = (
            neighbours.unionByName(
                members.where(vertex_filter), allowMissingColumns=True
            )
            .groupBy("id", "label")
            .agg(count("dst").alias("links"))
        )
        candidate_stats = join_lookup(
            join_lookup(candidates, volumes, ["label"]),
            members_with_degrees.toDF("id", "own", "degree"),
            ["id"],
        )
        gain_expr = (
            f"links - degree / {self.link_ends} * (volume - if(label = own, degree, 0))"
        )
        moves = candidate_stats.groupBy("id").agg(
            expr(f"max(struct({gain_expr}, label = own, label)).label AS target")
        )
        return members.join(moves, "id", "left").selectExpr(
            "id", "coalesce(target, label) AS label"
        )

    def _consider(
        self, community_edges: DataFrame, get_members: Callable[[], Snapshot]
    ) -> float:
        """Accept the candidate assignment if its ``community_edges`` improve modularity, and return the gain.

        Discards the previous snapshots on acceptance, or the candidate's edge snapshot on rejection.
        """
        edge_weights = write_snapshot(
            community_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
        (modularity,) = (
            edge_weights.rows.groupBy("src")
            .agg(
                expr("sum(if(src = dst, weight, 0)) AS inside"),
                expr("sum(weight) AS volume"),
            )
            .selectExpr(
                f"sum(inside / {self.link_ends} - pow(volume / {self.link_ends}, 2))"
            )
            .first()
        )
        gain = modularity - self.best.modularity
        if gain > 0:
            previous, self.best = self.best, CommunityAssignment(
                get_members(), edge_weights, modularity
            )
            previous.members.discard()
            previous.ties.discard()
        else:
            edge_weights.discard()
        return gain
