"""Iterative aggregation of vectors along weighted edges, with minimal shuffling.

Each vector stays in its ``home`` partition across iterations, so neither a vertex's own value nor its messages
within that partition need a shuffle. Vectors of high-degree senders (hubs) are broadcast to edges co-partitioned
with their receivers. Only the partial sums over the other edges are shuffled, one per partition and receiver.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
)

from transferlens.graph.messages import partition_count
from transferlens.runtime.scratch import materialize, write_snapshot
from transferlens.runtime.session import cached, scoped_settings

# Senders with at least this out-degree are hubs, as long as the hub vectors fit within ``BROADCAST_VALUES``.
HUB_DEGREE = 12
BROADCAST_VALUES = 4_000_000

# Smaller graphs skip hub handling, since a broadcast in every iteration would cost more than it saves.
EDGES_WORTH_BROADCASTS = 100_000

# Number of consecutive ids assigned to the same partition.
IDS_PER_RUN = 512


@dataclass(frozen=True)
class Homes:
    """A partitioner with one key per partition, so rows can be aggregated per partition without a shuffle."""

    keys: Sequence[int]
    partitions: int

    @classmethod
    def of_partitions(cls, spark: SparkSession, partitions: int) -> "Homes":
        # Using partition indices as keys would cause hash collisions and leave a third of the partitions empty.
        candidates = spark.range(32 * partitions, numPartitions=1).groupBy(
            pmod(F.hash("id"), lit(partitions))
        )
        return cls(
            sorted(key for _, key in candidates.agg(F.min("id")).collect()), partitions
        )

    def of(self, vertex_col: str) -> Column:
        keys = ", ".join(f"{key}L" for key in self.keys)
        return expr(
            f"array({keys})[pmod(hash({vertex_col} DIV {IDS_PER_RUN}), {len(self.keys)})]"
        )

    def with_edges(self, edges: DataFrame, end: str) -> DataFrame:
        """Repartition ``edges`` by the partition key (``home``) of the endpoint column ``end``."""
        return edges.withColumn("home", self.of(end)).repartition(
            self.partitions, "home"
        )


@dataclass(frozen=True)
class WeightedEdges:
    """Cached edges, partitioned by ``dst`` if they start at one of the ``hubs`` and by ``src`` otherwise."""

    ordinary: DataFrame
    from_hubs: DataFrame
    hubs: DataFrame | None
    homes: Homes
    close_ids: bool
    last_sent: ExitStack

    def place(self, vectors: DataFrame) -> DataFrame:
        """Repartition ``vectors`` to match the input and output partitioning of ``add_sent``."""
        return vectors.repartition(self.homes.partitions, self.homes.of("id"))

    def beside(self, vectors: DataFrame, others: DataFrame) -> DataFrame:
        """Left join ``vectors`` with ``others`` on ``id``. Inputs partitioned by ``place`` are not shuffled."""
        return self._joined(vectors, self._with_home(others), ["id"])

    def where(self, condition: str) -> "WeightedEdges":
        return replace(
            self,
            ordinary=self.ordinary.where(condition),
            from_hubs=self.from_hubs.where(condition),
        )

    def add_sent(
        self, own: DataFrame, messages: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Add to each row of ``own`` the weighted ``messages`` from the senders of its ``id``, matched on ``by``.

        The other columns of both DataFrames are the vector components. A sender without a row contributes nothing.
        """
        keys = ["id", *by]
        vector_cols = [name for name in own.columns if name not in keys]

        def aggregate_messages(
            edges: DataFrame, vectors: DataFrame, join_keys: list[str]
        ) -> DataFrame:
            joined = edges.join(
                vectors.withColumnRenamed("id", "src"), join_keys
            ).withColumnRenamed("dst", "id")
            return joined.groupBy("home", *keys).agg(
                *(expr(f"sum({name} * weight) AS new_{name}") for name in vector_cols)
            )

        def add_increments(base: DataFrame, increments: DataFrame) -> DataFrame:
            totals = (
                f"{name} + coalesce(new_{name}, 0D) AS {name}" for name in vector_cols
            )
            return self._joined(base, increments, keys).selectExpr(*keys, *totals)

        if self.hubs is not None:
            own = add_increments(
                own,
                aggregate_messages(self.from_hubs, self._of_hubs(messages), ["src"]),
            )
        elif self.close_ids:
            with self._caching(messages):
                messages.count()
        shuffle_edges = self.ordinary
        senders = self._with_home(messages).hint("shuffle_hash")
        if self.close_ids:
            is_local = col("home") == self.homes.of("dst")
            own = add_increments(
                own,
                aggregate_messages(
                    self.ordinary.where(is_local), senders, ["home", "src"]
                ),
            )
            shuffle_edges = self.ordinary.where(~is_local)
        # Each row joins with one partial sum per sending partition. The row id distinguishes rows with the same keys.
        indexed = own.withColumn("_row", monotonically_increasing_id())
        joined = self._joined(
            indexed,
            self._with_home(
                aggregate_messages(shuffle_edges, senders, ["home", "src"])
            ),
            keys,
        )
        totals = (
            expr(f"first({name}) + coalesce(sum(new_{name}), 0D) AS {name}")
            for name in vector_cols
        )
        return (
            self._with_home(joined)
            .groupBy("home", "_row", *keys)
            .agg(*totals)
            .drop("home", "_row")
        )

    def _with_home(self, vectors: DataFrame) -> DataFrame:
        return vectors.withColumn("home", self.homes.of("id"))

    def _joined(
        self, vectors: DataFrame, others: DataFrame, keys: list[str]
    ) -> DataFrame:
        return (
            self._with_home(vectors)
            .join(others.hint("shuffle_hash"), ["home", *keys], "left")
            .drop("home")
        )

    def _of_hubs(self, messages: DataFrame) -> DataFrame:
        with self._caching(messages):
            return broadcast(
                materialize(messages.join(broadcast(self.hubs), "id", "left_semi"))
            )

    @contextmanager
    def _caching(self, messages: DataFrame) -> Iterator[None]:
        """Cache ``messages`` when read inside the block, then unpersist those of the previous iteration."""
        with self.last_sent.pop_all():
            self.last_sent.enter_context(cached(messages))
            yield


@contextmanager
def weighted_edges(
    edges: DataFrame, values_per_vertex: int, close_ids: bool = False
) -> Iterator[WeightedEdges]:
    """Partition and cache ``edges``, which have a ``weight`` column, and size shuffles inside the block to match.

    More partitions mean more partial sums, so their number exceeds the core count only if task size requires it.
    Set ``close_ids`` if many edges connect ids in the same ``IDS_PER_RUN`` block, so local aggregation pays off.
    """
    spark = edges.sparkSession
    snapshot = write_snapshot(edges)
    partitions = partition_count(
        snapshot, values_per_vertex, enough=spark.sparkContext.defaultParallelism
    )
    partitioner = Homes.of_partitions(spark, partitions)
    is_large = snapshot.row_count >= EDGES_WORTH_BROADCASTS
    hubs = (
        _find_high_degree_senders(snapshot.rows, BROADCAST_VALUES // values_per_vertex)
        if is_large
        else None
    )
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # Co-partitioning by home is sufficient for a join on home and id.
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
        "spark.sql.constraintPropagation.enabled": "false",
    }
    with scoped_settings(
        spark, settings
    ), ExitStack() as edge_caches, ExitStack() as message_cache:
        non_hub_edges, hub_edges = snapshot.rows, snapshot.rows.limit(0)
        if hubs is not None:
            senders = broadcast(hubs.toDF("src"))
            non_hub_edges, hub_edges = (
                snapshot.rows.join(senders, "src", how)
                for how in ("left_anti", "left_semi")
            )
            hub_edges = edge_caches.enter_context(
                cached(partitioner.with_edges(hub_edges, "dst"))
            )
        non_hub_edges = edge_caches.enter_context(
            cached(partitioner.with_edges(non_hub_edges, "src"))
        )
        yield WeightedEdges(
            non_hub_edges,
            hub_edges,
            hubs,
            partitioner,
            close_ids and is_large,
            message_cache,
        )
    snapshot.discard()


def _find_high_degree_senders(edges: DataFrame, at_most: int) -> DataFrame | None:
    degrees = materialize(
        edges.groupBy("src")
        .count()
        .where(col("count") >= HUB_DEGREE)
        .toDF("id", "degree")
    )
    min_degree = None
    # Safe to collect: a graph with n edges has fewer than sqrt(2n) distinct degrees.
    for degree, sender_count in sorted(
        degrees.groupBy("degree").count().collect(), reverse=True
    ):
        at_most -= sender_count
        if at_most < 0:
            break
        min_degree = degree
    return (
        degrees.where(col("degree") >= min_degree).select("id") if min_degree else None
    )
