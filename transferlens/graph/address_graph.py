"""The transfer graph with integer vertex ids, built once and shared by the graph algorithms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from transferlens.operators.profiles import distinct_addresses
from transferlens.runtime.scratch import materialize
from transferlens.scaling.joins import join_lookup


@dataclass(frozen=True)
class AddressGraph:
    """A directed, weighted graph of transfers between addresses.

    ``vertices`` maps every non-null ``address`` to an ``id``; ids preserve the address sort order.
    ``edges`` has one row per (``src``, ``dst``) pair, excluding self-loops, with the transfer count as
    ``weight``. Eight-byte ids reduce shuffle size in iterative algorithms.
    """

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_transfers(cls, transfers: DataFrame) -> "AddressGraph":
        pair_counts = materialize(
            transfers.groupBy("fromAddress", "toAddress").agg(
                count("*").alias("weight")
            )
        )
        sorted_addresses = distinct_addresses(pair_counts).orderBy("address")
        vertices = materialize(
            sorted_addresses.select(
                monotonically_increasing_id().alias("id"), "address"
            )
        )
        address_edges = pair_counts.where("fromAddress != toAddress").toDF(
            "src", "dst", "weight"
        )
        return cls(
            vertices,
            materialize(relabel_edges(address_edges, vertices.select("address", "id"))),
        )

    def links(self) -> DataFrame:
        """Return the distinct undirected edges, with ``src`` < ``dst``."""
        return to_undirected(self.edges)

    def with_addresses(self, vertex_values: DataFrame) -> DataFrame:
        """Left join ``vertex_values`` to all addresses on ``id``, drop the id and fill missing values with 0."""
        return self.vertices.join(vertex_values, "id", "left").drop("id").fillna(0)

    def named_groups(
        self, labels: DataFrame, group_column: str, size_column: str
    ) -> DataFrame:
        """Convert a ``label`` per ``id`` to each address's group name (the smallest member address) and size."""
        groups = labels.groupBy("label").agg(
            F.min("id").alias("id"), count("*").alias(size_column)
        )
        group_names = groups.join(self.vertices, "id").select(
            "label", col("address").alias(group_column), size_column
        )
        return join_lookup(
            labels.join(self.vertices, "id"), group_names, ["label"]
        ).select("address", group_column, size_column)


def to_undirected(edges: DataFrame) -> DataFrame:
    """Drop self-loops, normalise edges to ``src`` < ``dst`` and deduplicate them."""
    return (
        edges.where("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def to_bidirectional(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two opposite directed edges, preserving the other columns."""
    other_columns = (name for name in edges.columns if name not in ("src", "dst"))
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *other_columns
    )


def with_reversed_graph(edges: DataFrame) -> DataFrame:
    """Return the disjoint union of a graph and its reverse, to traverse both directions at once.

    Vertex v becomes 2v in the original graph and 2v + 1 in the reversed graph.
    """
    return edges.selectExpr(
        "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1) AS (src, dst)"
    )


def relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge using ``mapping``, a lookup table of (old, new) values."""
    relabelled = edges
    for endpoint in ("src", "dst"):
        relabelled = (
            join_lookup(relabelled, mapping.toDF(endpoint, "_name"), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("_name", endpoint)
        )
    return relabelled.select(*edges.columns)
