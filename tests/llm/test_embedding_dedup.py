import numpy as np
import pytest

from tests.comparison import assert_matches_sql
from tests.llm import plain
from tests.llm.samples import collect_sorted_by_id, table, with_conflicting_columns
from transferlens.llm import queries
from transferlens.llm.corpus import read_corpus_table
from transferlens.llm.embedding_dedup import near_duplicate_vectors
from transferlens.llm.subspaces import (
    Grid,
    split_into_subspaces,
    quantize_vectors,
    rotate_vectors,
)

NAN, INFINITY = float("nan"), float("inf")


def expected_groups(vectors):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    labels = plain.connected_components(
        len(unit_vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, label, label == i) for i, label in enumerate(labels)
    ]


def make_clustered_vectors(dims):
    """Generate vectors that exercise the similarity threshold, transitive matches and skew.

    Includes noisy pairs and a cluster near the threshold, a chain of similar vectors, and a hot cluster
    of exact and near duplicates that makes up a third of the rows.
    """
    rng = np.random.default_rng(dims)
    base_vectors, (cluster_center, hot_vector, x, y) = rng.normal(
        size=(250, dims)
    ), rng.normal(size=(4, dims))
    angles = np.arange(0, 3, 0.25)[:, None]
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors + 0.33 * rng.normal(size=base_vectors.shape),
            cluster_center + 0.24 * rng.normal(size=(100, dims)),
            np.cos(angles) * x + np.sin(angles) * y,
            hot_vector + 0.01 * rng.normal(size=(200, dims)),
        ]
    )
    scaled = vectors * rng.uniform(0.01, 100, (len(vectors), 1))
    return rng.permutation(np.vstack([scaled, np.tile(hot_vector, (100, 1))])).astype(
        np.float32
    )


@pytest.mark.parametrize(("dims", "cell_rows"), [(64, 8192), (64, 30), (13, 12)])
def test_matches_brute_force_regardless_of_partitioning(spark, dims, cell_rows):
    vectors = make_clustered_vectors(dims)
    input_df = table(
        spark, list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>"
    )
    rows = collect_sorted_by_id(
        near_duplicate_vectors(
            with_conflicting_columns(input_df, "id label copies kept n_links"),
            cell_rows=cell_rows,
        ),
        "vec_id",
    )
    assert list(map(tuple, rows)) == expected_groups(vectors)


def test_invalid_vectors_never_match_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, INFINITY],
        [-INFINITY, 1.0],
    ]
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e290]),
        (22, [1e-300, -0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [-1.0, 0.0]),
    ]
    input_df = table(
        spark,
        [*enumerate(invalid_vectors * 2), *valid_rows, (None, [1.0, 0.0])],
        "vec_id long, embedding array<double>",
    )
    assert list(
        map(
            tuple,
            collect_sorted_by_id(
                near_duplicate_vectors(input_df, cell_rows=2), "vec_id"
            ),
        )
    ) == [
        *((i, 0, i, True) for i in range(14)),
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 3, 20, False),
        (23, 0, 23, True),
        (24, 0, 24, True),
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(
            table(spark, [], "vec_id long, embedding array<float>")
        ).collect()
        == []
    )


def test_embedding_duplicates_query_matches_brute_force_and_sql(spark, small_data):
    vectors = np.array(
        [
            row.embedding
            for row in collect_sorted_by_id(
                read_corpus_table(spark, small_data, "embeddings"), "vec_id"
            )
        ]
    )
    groups_df = queries.embedding_duplicates(spark, small_data)
    assert list(
        map(tuple, collect_sorted_by_id(groups_df, "vec_id"))
    ) == expected_groups(vectors)
    assert_matches_sql(groups_df, queries.EMBEDDING_DUPLICATES_SQL, small_data)


@pytest.mark.parametrize("dims", [1, 7, 64])
def test_rotation_is_orthogonal(dims):
    rotation = rotate_vectors(np.eye(dims))
    assert rotation @ rotation.T == pytest.approx(np.eye(dims))


@pytest.mark.parametrize("resident_count", [0, 1, 1500])
def test_range_join_returns_each_pair_within_distance_threshold_once(resident_count):
    rng = np.random.default_rng(1)
    codes = quantize_vectors(
        np.vstack([make_clustered_vectors(64), rng.normal(size=(1500, 64))])
    )
    subspace = split_into_subspaces(64, 8, 0.95)[3]
    probe_indices = np.arange(len(codes))
    build_indices = rng.permutation(len(codes))[:resident_count]
    all_pairs = np.stack(np.meshgrid(probe_indices, build_indices)).reshape(2, -1)
    actual_pairs = [
        pair
        for batch in subspace.range_join(codes, probe_indices, build_indices)
        for pair in zip(*batch)
    ]
    assert sorted(actual_pairs) == sorted(
        zip(*all_pairs[:, subspace.finds(codes, *all_pairs)])
    )


def test_unrelated_vectors_yield_few_candidates_and_balanced_cells():
    vectors = np.random.default_rng(0).normal(size=(4000, 64)) + 0.5
    codes = quantize_vectors(vectors)
    row_indices = np.arange(4000)
    subspace = split_into_subspaces(64, 8, 0.95)[0]
    assert (
        sum(
            len(probe_indices)
            for probe_indices, _ in subspace.range_join(codes, row_indices, row_indices)
        )
        < 4000**2 / 1000
    )
    mean = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).mean(0)
    _, cells, is_primary_cell = Grid.around(mean, 16).cells(codes, subspace)
    assert (
        is_primary_cell.sum() == 4000
        and np.bincount(cells[is_primary_cell]).max() < 1.3 * 4000 / 16
    )
