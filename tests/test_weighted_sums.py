"""Test weighted vector sums over edges against a matrix product, and check their shuffle count."""

import numpy as np
import pytest

from tests.comparison import get_final_plan
from transferlens.graph import weighted_sums


@pytest.mark.parametrize(
    ("broadcast_values", "hubs"), [(4, {0, 1}), (2, {0}), (1, None)]
)
def test_step_shuffles_once_and_broadcasts_hubs_within_limit(
    spark, monkeypatch, broadcast_values, hubs
):
    monkeypatch.setattr(weighted_sums, "EDGES_WORTH_BROADCASTS", 0)
    monkeypatch.setattr(weighted_sums, "BROADCAST_VALUES", broadcast_values)
    weights = 0.5 * np.eye(30, k=1)
    weights[0, 1:], weights[1, 10:] = 2, 3
    edge_rows = [
        (int(src), int(dst), float(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    with weighted_sums.weighted_edges(
        spark.createDataFrame(edge_rows, "src long, dst long, weight double"), 2
    ) as edges:
        vectors = edges.place(
            spark.range(30).selectExpr("id", "id + 1D AS x", "1D AS y")
        )
        updated_vectors = edges.add_sent(vectors, vectors)
        assert get_final_plan(updated_vectors).count("ENSURE_REQUIREMENTS") == 1
        assert (edges.hubs and {row.id for row in edges.hubs.collect()}) == hubs
        before, after = (
            np.array(sorted(df.collect()))[:, 1:] for df in (vectors, updated_vectors)
        )
    assert after == pytest.approx(before + weights.T @ before)
