"""Low-dimensional address embeddings in which nearby graph vertices have high cosine similarity."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, expr, lit

from transferlens.graph.address_graph import AddressGraph, to_bidirectional
from transferlens.graph.neighbourhoods import renumber_by_neighbourhood
from transferlens.graph.weighted_sums import weighted_edges
from transferlens.learning.moments import centred_dot_product_sql, compute_moments
from transferlens.learning.training import SEED
from transferlens.runtime.scratch import materialize
from transferlens.runtime.session import cached
from transferlens.scaling.joins import join_lookup
from transferlens.scaling.ordering import top_n_per_group

DIMENSIONS = 16


def address_embeddings(
    graph: AddressGraph,
    dimensions: int = DIMENSIONS,
    epochs: int = 3,
    steps_per_epoch: int = 3,
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each address by subspace iteration on the undirected graph.

    Vectors are randomly initialised. Each step replaces a vector with the sum of itself and its
    neighbours' vectors, down-weighting high-degree vertices. After each epoch the vectors are centred and
    decorrelated so they do not collapse to a single direction. They converge to the graph's low-frequency
    components, so the dot product of two embeddings measures how close the addresses are.
    """
    vector_cols = [f"axis_{index}" for index in range(dimensions)]
    vertices, links = renumber_by_neighbourhood(graph)
    edges = to_bidirectional(links)
    degree_weights = materialize(
        edges.groupBy("src").agg(expr("1 / sqrt(count(*) + 1)")).toDF("id", "influence")
    )
    with (
        weighted_edges(
            edges.withColumn("weight", lit(1.0)), dimensions, close_ids=True
        ) as adjacency,
        cached(adjacency.place(degree_weights)) as partitioned_weights,
        cached(adjacency.place(vertices)) as addresses,
    ):
        embeddings = addresses.selectExpr(
            "id",
            "address",
            *(
                f"xxhash64({SEED}, '{name}', address) / pow(2, 63) AS {name}"
                for name in vector_cols
            ),
        )
        vectors = embeddings.drop("address")
        for _ in range(epochs):
            for _ in range(steps_per_epoch):
                weighted = adjacency.beside(vectors, partitioned_weights).selectExpr(
                    "id",
                    *(
                        f"{name} * coalesce(influence, 1D) AS {name}"
                        for name in vector_cols
                    ),
                )
                vectors = _normalize_vectors(
                    adjacency.add_sent(weighted, weighted), vector_cols
                )
            # Materialize the vectors with their addresses to avoid a final shuffle to map IDs to addresses.
            embeddings = _decorrelate_vectors(
                materialize(adjacency.beside(vectors, addresses)), vector_cols
            )
            vectors = adjacency.place(embeddings.drop("address"))
    return embeddings.select("address", array(*vector_cols).alias("embedding"))


def _non_vector_columns(vectors: DataFrame, vector_cols: list[str]) -> list[str]:
    return [name for name in vectors.columns if name not in vector_cols]


def _normalize_vectors(vectors: DataFrame, vector_cols: list[str]) -> DataFrame:
    l2_norm = expr(f"sqrt({' + '.join(f'{name} * {name}' for name in vector_cols)})")
    normalized_exprs = (
        f"if(length > 0, {name} / length, 1 / sqrt({len(vector_cols)})) AS {name}"
        for name in vector_cols
    )
    return vectors.withColumn("length", l2_norm).selectExpr(
        *_non_vector_columns(vectors, vector_cols), *normalized_exprs
    )


def _decorrelate_vectors(vectors: DataFrame, vector_cols: list[str]) -> DataFrame:
    moments = compute_moments(vectors, vector_cols)
    whitening = np.tril(
        np.linalg.inv(
            np.linalg.cholesky(moments.covariance + 1e-9 * np.eye(len(vector_cols)))
        )
    )
    whitened_exprs = (
        f"{centred_dot_product_sql(vector_cols, moments.mean, row)} AS {name}"
        for name, row in zip(vector_cols, whitening)
    )
    return _normalize_vectors(
        vectors.selectExpr(*_non_vector_columns(vectors, vector_cols), *whitened_exprs),
        vector_cols,
    )


def nearest_addresses(embeddings: DataFrame, address: str, n: int = 10) -> DataFrame:
    """Return the ``n`` nearest neighbours of ``address`` by cosine ``similarity``, excluding the address itself."""
    target = embeddings.where(col("address") == address).selectExpr(
        "embedding AS target"
    )
    cosine_sql = "aggregate(zip_with(embedding, target, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    candidates = join_lookup(
        embeddings.where(col("address") != address), target, []
    ).where("target IS NOT NULL")
    scored = candidates.selectExpr("address", f"{cosine_sql} AS similarity")
    return top_n_per_group(scored, [desc("similarity"), "address"], n, "rank").select(
        "rank", "address", "similarity"
    )
