"""Vertex renumbering for data locality: addresses that transact with each other get nearby ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from transferlens.graph.address_graph import (
    AddressGraph,
    to_bidirectional,
    relabel_edges,
)
from transferlens.graph.messages import partition_count, with_loops
from transferlens.runtime.scratch import materialize, scratch_scope, write_snapshot
from transferlens.runtime.session import cached, scoped_settings
from transferlens.scaling.joins import broadcast_if_small

# Smaller graphs keep their ids, since detecting neighbourhoods would cost more than it saves.
MIN_LINKS_TO_RENUMBER = 50_000

# Vertices with at least this degree are excluded, since they would merge all adjacent neighbourhoods.
HIGH_DEGREE_THRESHOLD = 32

# Further rounds relabel too few addresses to justify the shuffle.
LABEL_PROPAGATION_ROUNDS = 4


def renumber_by_neighbourhood(graph: AddressGraph) -> tuple[DataFrame, DataFrame]:
    """Return the vertices and links of ``graph`` with ids that are consecutive within each neighbourhood."""
    with scratch_scope() as scope:
        links = write_snapshot(graph.links())
        if links.row_count < MIN_LINKS_TO_RENUMBER:
            return graph.vertices, scope.keep(links).rows
        ordered = (
            _label_neighbourhoods(graph.vertices, links.rows)
            .repartition("label")
            .sortWithinPartitions("label")
        )
        id_mapping = scope.keep(
            write_snapshot(
                ordered.select("id", monotonically_increasing_id().alias("number"))
            )
        ).rows
        vertices = graph.vertices.join(id_mapping, "id").selectExpr(
            "number AS id", "address"
        )
        return (
            vertices,
            scope.keep(write_snapshot(relabel_edges(links.rows, id_mapping))).rows,
        )


def _label_neighbourhoods(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Run label propagation: each round, an ``id`` takes the most common ``label`` of itself and its neighbours."""
    degrees = to_bidirectional(links).groupBy("src").count()
    hubs = broadcast_if_small(
        degrees.where(col("count") >= HIGH_DEGREE_THRESHOLD).select("src")
    )
    for endpoint in ("src", "dst"):
        links = links.join(hubs.toDF(endpoint), endpoint, "left_anti")
    non_hub_links = write_snapshot(links)
    # Each link carries an id and a label in both directions.
    partitions = partition_count(non_hub_links, values_per_vertex=4)
    with (
        scoped_settings(links.sparkSession, {"spark.sql.adaptive.enabled": "false"}),
        cached(
            with_loops(to_bidirectional(non_hub_links.rows), vertices).repartition(
                partitions, "src"
            )
        ) as edges,
    ):
        # Each label is initialized to the hash of its id, so the first round needs no messages.
        labels = edges.groupBy("src").agg(F.max(F.hash("dst")).alias("label"))
        for _ in range(LABEL_PROPAGATION_ROUNDS - 1):
            messages = edges.join(labels.hint("shuffle_hash"), "src").selectExpr(
                "dst AS src", "label"
            )
            votes = (
                messages.repartition(partitions, "src")
                .groupBy("src", "label")
                .agg(count("*").alias("votes"))
            )
            labels = votes.groupBy("src").agg(
                expr("max_by(label, shiftleft(votes, 32) + label) AS label")
            )
        return materialize(labels.withColumnRenamed("src", "id"))
