"""Link prediction: recommend the addresses each sender is likely to pay for the first time."""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from transferlens.functions.time import Day, as_date
from transferlens.graph.address_graph import (
    AddressGraph,
    to_bidirectional,
    relabel_edges,
)
from transferlens.learning.training import Predictions
from transferlens.operators.search import filter_date_from, filter_date_until
from transferlens.runtime.scratch import materialize
from transferlens.scaling.joins import join_lookup
from transferlens.scaling.ordering import (
    replicate_rows,
    with_running_total,
    top_n_per_group,
)

NUM_RECOMMENDATIONS = 10


class BlendWeights(NamedTuple):
    """Weights of the one-hop, two-hop and popularity signals used to score candidates."""

    paid_me: float = 0.5
    mutual_contact: float = 1.0
    popular: float = 1.0


DEFAULT_BLEND_WEIGHTS = BlendWeights()


def next_counterparties(
    transfers: DataFrame,
    start: Day,
    proposals: int = NUM_RECOMMENDATIONS,
    blend: BlendWeights = DEFAULT_BLEND_WEIGHTS,
) -> Predictions:
    """For each sender active before ``start``, rank the known addresses it is most likely to pay for the first time.

    A candidate's score is the maximum of three weighted probabilities: the one-hop transition probability
    from the sender, the probability of the most likely two-hop path, and the candidate's share of all
    payment edges. The result is the exact top ``proposals`` over all addresses for that score. Transfers on or
    after ``start`` are used only for evaluation, against a baseline that recommends the most popular payees.
    """
    non_self_transfers = transfers.where("fromAddress != toAddress")
    graph = AddressGraph.from_transfers(
        filter_date_until(non_self_transfers, as_date(start) - dt.timedelta(1))
    )
    popularity = _rank_by_popularity(graph)
    # Only the sender and its existing payees are excluded, which bounds how far down any ranked list to search.
    search_depths = materialize(
        graph.edges.groupBy("src").agg((count("*") + proposals + 1).alias("depth"))
    )
    popular_candidates = materialize(
        _get_popular_candidates(graph.edges, popularity, search_depths, proposals)
    )

    scored = (
        _score_two_hop_candidates(graph.edges, popularity, search_depths, blend)
        .unionByName(
            popular_candidates.select(
                "src",
                "dst",
                "place",
                (col("popularity") * blend.popular).alias("score"),
            )
        )
        .groupBy("src", "dst")
        .agg(F.max("score").alias("score"), F.min("place").alias("place"))
        .join(graph.edges, ["src", "dst"], "left_anti")
    )
    top_candidates = top_n_per_group(
        scored, [desc("score"), "place"], proposals, "rank", ["src"]
    ).select("src", "rank", "dst")
    recommendations = materialize(relabel_edges(top_candidates, graph.vertices))

    holdout_edges = (
        filter_date_from(non_self_transfers, start)
        .selectExpr("fromAddress AS src", "toAddress AS dst")
        .distinct()
    )
    with_baseline = recommendations.unionByName(
        relabel_edges(popular_candidates.select("src", "dst"), graph.vertices),
        allowMissingColumns=True,
    )
    metrics = with_baseline.join(holdout_edges, ["src", "dst"]).selectExpr(
        "count(rank) AS hits",
        "count_if(rank IS NULL) AS baseline_hits",
        "try_divide(count(rank), count_if(rank IS NULL)) AS lift",
    )
    return Predictions(recommendations.toDF("address", "rank", "candidate"), metrics)


def _rank_by_popularity(graph: AddressGraph) -> DataFrame:
    """Return each vertex's rank by in-degree (``place``) and its share of all edges (``popularity``)."""
    in_degrees = graph.edges.groupBy("dst").agg(count("*").alias("payers"))
    all_vertices = (
        graph.vertices.selectExpr("id AS dst").join(in_degrees, "dst", "left").fillna(0)
    )
    ranked = with_running_total(all_vertices, [], [desc("payers"), "dst"], lit(1))
    with_total = join_lookup(
        ranked, graph.edges.selectExpr("count(*) AS edge_count"), []
    )
    return materialize(
        with_total.selectExpr(
            "dst", "running AS place", "payers / edge_count AS popularity"
        )
    )


def _get_popular_candidates(
    edges: DataFrame, popularity: DataFrame, search_depths: DataFrame, proposals: int
) -> DataFrame:
    """Return the most popular vertices each sender has not yet paid. These always rank within its top ``depth``."""
    candidates = join_lookup(
        replicate_rows(search_depths, "depth", "place"), popularity, ["place"]
    ).where("src != dst")
    return top_n_per_group(
        candidates.join(edges, ["src", "dst"], "left_anti"),
        ["place"],
        proposals,
        "rank",
        ["src"],
    )


def _score_two_hop_candidates(
    edges: DataFrame,
    popularity: DataFrame,
    search_depths: DataFrame,
    blend: BlendWeights,
) -> DataFrame:
    """Compute the ``score`` of all one-hop paths, and of the two-hop paths that could be recommended.

    Every neighbour of a sender is expanded, regardless of edge weight. Paths through a neighbour rank in the
    same order as that neighbour's own edges, so only the top ``depth`` are needed. This bounds the join
    fan-out: a hub contributes a few rows per neighbour instead of one for each of its edges.
    """
    undirected_edges = (
        to_bidirectional(edges)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    weight_totals = (
        to_bidirectional(edges).groupBy("src").agg(F.sum("weight").alias("total"))
    )
    enriched_edges = materialize(
        join_lookup(
            join_lookup(undirected_edges, weight_totals, ["src"]),
            popularity.select("dst", "place"),
            ["dst"],
        )
    )
    second_hops = with_running_total(
        enriched_edges, ["src"], [desc("weight"), "place"], lit(1)
    ).selectExpr(
        "src AS via", "running AS choice", "dst", "place", "weight / total AS onward"
    )
    first_hops = join_lookup(enriched_edges, search_depths, ["src"]).withColumn(
        "share", expr("weight / total")
    )
    degrees = enriched_edges.groupBy(col("src").alias("dst")).agg(
        count("*").alias("contacts")
    )
    hops_to_expand = join_lookup(first_hops, degrees, ["dst"]).selectExpr(
        "src", "dst AS via", "share", "least(depth, contacts) AS choices"
    )
    paths = join_lookup(
        replicate_rows(hops_to_expand, "choices", "choice"),
        second_hops,
        ["via", "choice"],
    )
    one_hop_scores = first_hops.select(
        "src", "dst", "place", (col("share") * blend.paid_me).alias("score")
    )
    two_hop_scores = paths.select(
        "src",
        "dst",
        "place",
        (expr("share * onward") * blend.mutual_contact).alias("score"),
    )
    return one_hop_scores.unionByName(two_hop_scores).where("src != dst")
