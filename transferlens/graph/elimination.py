"""Absorption probabilities of random walks, computed by state elimination instead of iteration.

A transition to an eliminated vertex is replaced by that vertex's outgoing transitions. Self-loops only delay a
walk, so they are dropped and the remaining probabilities renormalized. Avoiding subtraction keeps even tiny
cycle exit probabilities accurate (Grassmann et al., "Regenerative Analysis and Steady State Distributions", 1985).
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from transferlens.runtime.scratch import materialize, scratch_scope, write_snapshot
from transferlens.scaling.joins import join_lookup

# Lower bound that prevents underflow to 0, which could remove the only exit from a cycle.
_MIN_PROBABILITY = 1e-320


def compute_absorption_probabilities(transitions: DataFrame) -> DataFrame:
    """Return the probability (``chance``) that a walk from each ``id`` is eventually absorbed in each ``kind``.

    Each row of ``transitions`` leads from ``id``, with probability ``chance``, to either another vertex (``to``)
    or an absorbing state (``kind``); the other column is null. Every id must be able to reach an absorbing
    state. Each iteration eliminates at least one vertex, and a large fraction on paths, rings and stars.
    """
    snapshot = write_snapshot(_remove_self_loops(transitions))
    for seed in itertools.count():
        links = snapshot.rows.where("to IS NOT NULL").select("id", "to")
        if links.isEmpty():
            return snapshot.rows.drop("to")
        with scratch_scope() as scope:
            eliminated = join_lookup(
                snapshot.rows, _select_vertices_to_eliminate(links, seed), ["id"]
            )
            next_hops = eliminated.selectExpr(
                "id AS to", "struct(to, kind, chance) AS next"
            )
            rerouted = join_lookup(
                snapshot.rows.where("to IS NOT NULL"), next_hops, ["to"], "left"
            ).selectExpr(
                "id",
                "if(next IS NULL, to, next.to) AS to",
                "next.kind AS kind",
                "chance * coalesce(next.chance, 1D) AS chance",
            )
            combined = rerouted.unionByName(snapshot.rows.where("to IS NULL"))
            snapshot = scope.keep(
                write_snapshot(_remove_self_loops(combined), replacing=[snapshot])
            )


def _remove_self_loops(transitions: DataFrame) -> DataFrame:
    """Drop self-loops, merge parallel transitions and normalize the probabilities to sum to 1 per ``id``."""
    probability = greatest(F.sum("chance"), lit(_MIN_PROBABILITY)).alias("chance")
    outgoing = (
        transitions.where("NOT to <=> id").groupBy("id", "to", "kind").agg(probability)
    )
    totals = outgoing.groupBy("id").agg(F.sum("chance").alias("total"))
    return join_lookup(outgoing, totals, ["id"]).selectExpr(
        "id", "to", "kind", "chance / total AS chance"
    )


def _select_vertices_to_eliminate(links: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of link targets whose elimination causes less fill-in than their neighbours'."""
    endpoints = links.selectExpr(
        "stack(2, id, 1, 0, to, 0, 1) AS (id, leaving, arriving)"
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("leaving").alias("leaving"), F.sum("arriving").alias("arriving")
    )
    rank = f"struct(floor(log2(1D + double(leaving) * arriving)) AS cost, xxhash64({seed}, id) AS draw, id) AS rank"
    ranks = materialize(degrees.where("arriving > 0").selectExpr("id", rank))
    ranked_links = join_lookup(
        join_lookup(links, ranks, ["id"]), ranks.toDF("to", "other_rank"), ["to"]
    )
    return ranks.select("id").subtract(
        ranked_links.selectExpr("greatest(rank, other_rank).id").distinct()
    )
