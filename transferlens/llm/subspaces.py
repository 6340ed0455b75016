"""Vector rotation, subspace splitting and grid partitioning for a pigeonhole-based similarity join.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. If that budget is
split across subspaces in proportion to their dimensions, at least one subspace must be within its share.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

import numpy as np

from transferlens.llm.words import mix64

# Rotated coordinates are quantized to integer multiples of 1 / SCALE. Squared distances are then exact even
# in single precision, so all tasks agree on which subspaces match a pair.
SCALE = 1024
ROTATION_ROUNDS = 3

# Finer bins would be much narrower than the search radius and would only increase replication.
MAX_SPLITS_PER_AXIS = 2

LEAF_ROWS = 128
PROBE_BATCH_SIZE = 2048


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to double precision and scale each vector by a power of two so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def rotate_vectors(vectors: np.ndarray) -> np.ndarray:
    """Apply a fixed random rotation (sign flips and Hartley transforms) to balance variance across subspaces."""
    dims = vectors.shape[-1]
    for sign_flips in (
        mix64(np.arange(1, ROTATION_ROUNDS * dims + 1)).reshape(-1, dims) & 1
    ):
        spectrum = np.fft.fft(np.where(sign_flips, -vectors, vectors), norm="ortho")
        vectors = spectrum.real - spectrum.imag
    return vectors


def quantize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rotate and normalize each vector, then quantize it to int16 codes."""
    vectors = rescale_vectors(vectors)
    return np.rint(
        rotate_vectors(vectors)
        * (SCALE / np.linalg.norm(vectors, axis=1, keepdims=True))
    ).astype("<i2")


@dataclass(frozen=True)
class Subspace:
    """A slice of the code dimensions and its squared-distance budget, including a margin for quantization error."""

    axes: slice
    budget: int

    def finds(
        self, codes: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of rows in ``codes`` is within the distance budget."""
        differences = (
            codes[left_rows, self.axes] - codes[right_rows, self.axes]
        ).astype(np.int32)
        return np.einsum("ij,ij->i", differences, differences) <= self.budget

    def range_join(
        self, codes: np.ndarray, probe_rows: np.ndarray, build_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs from ``probe_rows`` and ``build_rows`` within the distance budget, in bounded batches."""
        points = codes[:, self.axes].astype(np.float32)
        sq_norms = np.einsum("ij,ij->i", points, points)
        ones = np.ones(len(points), np.float32)
        # Augment the points so the dot product of a probe row and a build row is their squared distance.
        probe_matrix = np.column_stack([points, sq_norms, ones])
        build_matrix = np.column_stack([-2 * points, ones, sq_norms])
        for leaf_probes, leaf_rows in self._boxes(
            points.T.copy(), probe_rows, build_rows
        ):
            leaf_matrix = build_matrix.take(leaf_rows, 0).T.copy()
            for start in range(0, len(leaf_probes), PROBE_BATCH_SIZE):
                probe_batch = leaf_probes[start : start + PROBE_BATCH_SIZE]
                matches = np.flatnonzero(
                    probe_matrix.take(probe_batch, 0) @ leaf_matrix <= self.budget
                )
                if len(matches):
                    yield probe_batch[matches // len(leaf_rows)], leaf_rows[
                        matches % len(leaf_rows)
                    ]

    def _boxes(
        self, columns: np.ndarray, probe_rows: np.ndarray, build_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each leaf of a k-d tree over ``build_rows``, yield the probes within range and the rows in the leaf.

        All probes traverse the tree together, each tracking its squared distance to the node's bounding box.
        """
        root_bounds = np.float32([[-np.inf, np.inf]] * len(columns))
        stack = [
            (root_bounds, build_rows, probe_rows, np.zeros(len(probe_rows), np.float32))
        ]
        while stack:
            bounds, node_rows, node_probes, sq_dists = stack.pop()
            if len(node_rows) <= LEAF_ROWS:
                yield node_probes, node_rows
                continue
            axis = columns.take(node_rows, 1).var(1).argmax()
            values = columns[axis].take(node_probes)
            other_axes_sq_dists = sq_dists - (values - values.clip(*bounds[axis])) ** 2
            for child_rows in np.array_split(
                node_rows[np.argsort(columns[axis].take(node_rows))], 2
            ):
                child_bounds = bounds.copy()
                child_bounds[axis] = columns[axis, child_rows[[0, -1]]]
                child_sq_dists = (
                    other_axes_sq_dists
                    + (values - values.clip(*child_bounds[axis])) ** 2
                )
                in_range = np.flatnonzero(child_sq_dists <= self.budget)
                stack.append(
                    (
                        child_bounds,
                        child_rows,
                        node_probes.take(in_range),
                        child_sq_dists.take(in_range),
                    )
                )


def split_into_subspaces(dims: int, block_dims: int, cosine: float) -> list[Subspace]:
    bounds = (
        np.linspace(0, dims, math.ceil(dims / block_dims) + 1)
        .round()
        .astype(int)
        .tolist()
    )
    radius_per_dim = SCALE * math.sqrt((2 - 2 * cosine) / dims) + 1
    return [
        Subspace(slice(start, end), math.ceil((end - start) * radius_per_dim**2))
        for start, end in pairwise(bounds)
    ]


@dataclass(frozen=True)
class Grid:
    """Partitions each subspace into cells with similar numbers of vectors by bisecting it ``halvings`` times."""

    halvings: int = 0
    centre: np.ndarray | None = None
    spread: float = 0.0

    @classmethod
    def around(cls, mean_direction: np.ndarray, n_cells: float) -> "Grid":
        variance = max(1 - mean_direction @ mean_direction, 0) / len(mean_direction)
        return cls(
            math.ceil(math.log2(n_cells)),
            SCALE * rotate_vectors(mean_direction),
            SCALE * math.sqrt(variance),
        )

    def cells(
        self, codes: np.ndarray, subspace: Subspace
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign rows of ``codes`` to cells, returning row indices, cell ids and whether each is the row's primary cell.

        A row is also replicated to every higher-numbered cell within its search radius, so each nearby
        pair is compared in exactly one cell.
        """
        rows = np.arange(len(codes))
        primary_cell_ids = np.zeros_like(rows)
        cell_ids = np.zeros_like(rows)
        sq_dists = np.zeros(len(codes))
        axes = range(subspace.axes.start, subspace.axes.stop)
        for index, axis in enumerate(axes[: self.halvings]):
            n_bins = 2 ** min(
                len(range(index, self.halvings, len(axes))), MAX_SPLITS_PER_AXIS
            )
            quantiles = np.array(
                [NormalDist().inv_cdf(edge / n_bins) for edge in range(1, n_bins)]
            )
            bin_edges = self.centre[axis] + self.spread * quantiles
            values = codes[:, axis, None]
            gaps = values - np.clip(
                values, np.append(-np.inf, bin_edges), np.append(bin_edges, np.inf)
            )
            bin_sq_dists = sq_dists[:, None] + gaps[rows] ** 2
            in_range, bin_ids = np.nonzero(bin_sq_dists <= subspace.budget)
            rows = rows[in_range]
            cell_ids = cell_ids[in_range] * n_bins + bin_ids
            sq_dists = bin_sq_dists[in_range, bin_ids]
            primary_cell_ids = primary_cell_ids * n_bins + np.searchsorted(
                bin_edges, codes[:, axis]
            )
        keep_mask = cell_ids >= primary_cell_ids[rows]
        return (
            rows[keep_mask],
            cell_ids[keep_mask],
            (cell_ids == primary_cell_ids[rows])[keep_mask],
        )
