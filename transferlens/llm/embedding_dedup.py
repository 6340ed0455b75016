"""Near-duplicate detection for embeddings, using a subspace pigeonhole join with no false negatives.

Each block of the rotated vectors is range-joined on a grid: rows in the same cell go to the same task, and
oversized cells are split across tasks. A task finds candidate pairs with a k-d tree and verifies them
immediately, each only in the first block that finds it. It emits just counts and a spanning forest, so
pairs are never shuffled. Identical vectors are deduplicated before the join.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
)

from transferlens.graph.components import component_labels
from transferlens.llm.batches import (
    binary_array,
    unpack_binary_array,
    list_array,
    unpack_list_array,
    map_batches,
    lengths_to_offsets,
    iter_group_slices,
    with_computed_columns,
)
from transferlens.llm.corpus import store
from transferlens.llm.subspaces import (
    Grid,
    split_into_subspaces,
    quantize_vectors,
    rescale_vectors,
)
from transferlens.runtime.session import get_shuffle_partitions
from transferlens.scaling.joins import join_lookup, broadcast_snapshot_if_small

COSINE_THRESHOLD = 0.95
BLOCK_DIMS = 8

# Target number of home rows per grid cell. A cell is split once it exceeds CELLS_PER_PART times this many rows.
CELL_ROWS = 16_384
CELLS_PER_PART = 4

MAX_VALUES_PER_BATCH = 1 << 18

CELL_KEY = ["dims", "block", "cell"]
CELL_ASSIGNMENT_SCHEMA = (
    "codes binary, cells array<struct<block: int, cell: long, is_home: boolean>>"
)


def near_duplicate_vectors(
    embeddings: DataFrame,
    cosine: float = COSINE_THRESHOLD,
    block_dims: int = BLOCK_DIMS,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Cluster rows whose ``embedding`` vectors have a cosine similarity of at least ``cosine``, in double precision.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of direct matches), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    A row has no matches and is kept if its id is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite value. Vectors of different lengths never match, and identical vectors always do,
    including duplicate rows. Other columns are ignored. ``block_dims`` and ``cell_rows`` affect only how the
    work is partitioned, not the result.
    """
    is_valid = expr(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    cleaned_df = embeddings.select(
        "vec_id", when(is_valid, col("embedding")).alias("embedding")
    )
    distinct_df = (
        cleaned_df.dropna()
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    vectors = store(distinct_df.withColumn("id", monotonically_increasing_id()))

    assign_fn = partial(
        _assign_cells, _fit_grids(vectors.rows, cell_rows), block_dims, cosine
    )
    assignments = store(
        with_computed_columns(
            vectors.rows,
            ["embedding"],
            CELL_ASSIGNMENT_SCHEMA,
            assign_fn,
            MAX_VALUES_PER_BATCH,
        ),
        [vectors],
    )
    entries_df = assignments.rows.selectExpr(
        "id", "copies", "embedding", "codes", "size(embedding) AS dims", "inline(cells)"
    )
    oversized_cells = store(
        _find_oversized_cells(entries_df, CELLS_PER_PART * cell_rows)
    )
    tasks_df = _assign_to_tasks(
        join_lookup(
            entries_df, broadcast_snapshot_if_small(oversized_cells), CELL_KEY, "left"
        )
    )
    matches = store(
        map_batches(
            tasks_df,
            "id long, links long, root long",
            partial(_similarity_join, block_dims, cosine),
        ),
        [oversized_cells],
    )

    components = component_labels(matches.rows.selectExpr("root AS src", "id AS dst"))
    linked_df = (
        matches.rows.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(components.rows, "id")
    )
    component_ids_df = (
        linked_df.join(assignments.rows, "id")
        .groupBy("label")
        .agg(F.min("first_id").alias("name"))
    )
    vector_results_df = assignments.rows.join(
        join_lookup(linked_df, component_ids_df, ["label"]), "id", "left"
    ).selectExpr(
        "embedding",
        "copies - 1 + coalesce(links, 0) AS links",
        "coalesce(name, first_id) AS name",
    )
    return join_lookup(cleaned_df, vector_results_df, ["embedding"], "left").selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(name, vec_id) AS component_id",
        "coalesce(name = vec_id, true) AS kept",
    )


def _fit_grids(vectors_df: DataFrame, cell_rows: int) -> dict[int, Grid]:
    """Fit a grid, centered on the mean normalized vector, for each vector length that needs more than one cell."""
    norm = expr("sqrt(aggregate(embedding, 0D, (sum, x) -> sum + pow(x, 2)))")
    means_df = (
        vectors_df.select(
            size("embedding").alias("dims"), norm.alias("norm"), "embedding"
        )
        .select("dims", "norm", posexplode("embedding"))
        .groupBy("dims", "pos")
        .agg(
            expr("coalesce(avg(try_divide(col, norm)), 0D) AS mean"),
            F.count("*").alias("vectors"),
        )
        .where(col("vectors") > cell_rows)
        .groupBy("dims", "vectors")
        .agg(expr("sort_array(collect_list(struct(pos, mean))).mean"))
    )
    return {
        dims: Grid.around(np.array(mean), count / cell_rows)
        for dims, count, mean in means_df.collect()
    }


def _assign_cells(
    grids: dict[int, Grid], block_dims: int, cosine: float, embeddings: pa.Array
) -> tuple:
    offsets, values = unpack_list_array(embeddings)
    all_codes = np.empty(len(values), "<i2")
    entries = []
    for dims in np.unique(np.diff(offsets)).tolist():
        vector_indices = np.flatnonzero(np.diff(offsets) == dims)
        value_indices = offsets[vector_indices, None] + np.arange(dims)
        all_codes[value_indices] = codes = quantize_vectors(values[value_indices])
        for block_index, block in enumerate(
            split_into_subspaces(dims, block_dims, cosine)
        ):
            rows, cells, is_home = grids.get(dims, Grid()).cells(codes, block)
            entries.append(
                (vector_indices[rows], np.full(len(rows), block_index), cells, is_home)
            )
    rows, *fields = map(np.concatenate, zip(*entries))
    cells = pa.StructArray.from_arrays(fields, ["block", "cell", "is_home"]).take(
        np.argsort(rows, kind="stable")
    )
    return binary_array(2 * offsets, all_codes), list_array(
        lengths_to_offsets(np.bincount(rows)), cells
    )


def _find_oversized_cells(entries_df: DataFrame, rows_per_part: int) -> DataFrame:
    return (
        entries_df.groupBy(*CELL_KEY)
        .agg(
            ceil(count_if("is_home") / rows_per_part).alias("resident_parts"),
            ceil(F.count("*") / rows_per_part).alias("probe_parts"),
        )
        .where("probe_parts > 1")
    )


def _assign_to_tasks(entries_df: DataFrame) -> DataFrame:
    """Salt and replicate rows so each cell gets one task per pair of probe part and resident part.

    The probe side is all rows in the cell, and the resident (build) side is its home rows.
    """
    part_counts = {
        name: greatest(name, lit(1)) for name in ("resident_parts", "probe_parts")
    }
    probe_salts = "sequence(probe_part, resident_parts * probe_parts - 1, probe_parts)"
    resident_salts = (
        "sequence(resident_part * probe_parts, (resident_part + 1) * probe_parts - 1)"
    )
    return (
        entries_df.withColumns(part_counts)
        .withColumn("resident_part", expr("pmod(xxhash64(id), resident_parts)"))
        .withColumn("probe_part", expr("pmod(xxhash64(id), probe_parts)"))
        .withColumn(
            "part",
            expr(
                f"explode(if(is_home, array_union({probe_salts}, {resident_salts}), {probe_salts}))"
            ),
        )
        .selectExpr(
            "xxhash64(dims, block, cell, part) AS task",
            "is_home AND part DIV probe_parts = resident_part AS is_resident",
            "part % probe_parts = probe_part AS is_probe",
            *("is_home", "block", "id", "copies", "embedding", "codes"),
        )
        .repartition(get_shuffle_partitions(entries_df.sparkSession), "task")
        .sortWithinPartitions("task", "id")
    )


def _similarity_join(
    block_dims: int, cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """For each task, yield the matched vector ids, their counts of matching rows and their union-find root ids."""
    for task_batch in iter_group_slices(batches, "task", "codes", 1):
        ids = task_batch["id"].to_numpy()
        copies = task_batch["copies"].to_numpy()
        link_counts = np.zeros_like(copies)
        roots = np.arange(len(task_batch))
        for left, right in _iter_verified_pairs(task_batch, block_dims, cosine):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = _union_pairs(roots, left, right)
        yield ids[link_counts > 0], link_counts[link_counts > 0], ids[
            roots[link_counts > 0]
        ]


def _iter_verified_pairs(
    batch: pa.RecordBatch, block_dims: int, cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    is_probe, is_resident, is_home = (
        np.asarray(batch[name]) for name in ("is_probe", "is_resident", "is_home")
    )
    vectors = rescale_vectors(
        unpack_list_array(batch["embedding"])[1].reshape(len(batch), -1)
    )
    norms = np.linalg.norm(vectors, axis=1)
    codes = unpack_binary_array(batch["codes"])[1].view("<i2").reshape(vectors.shape)
    *previous_blocks, block = split_into_subspaces(
        vectors.shape[1], block_dims, cosine
    )[: batch["block"][0].as_py() + 1]
    for probes, residents in block.range_join(
        codes, np.flatnonzero(is_probe), np.flatnonzero(is_resident)
    ):
        pairs = np.stack([probes, residents]).compress(
            ~is_home[probes] | (probes < residents), 1
        )
        for previous_block in previous_blocks:
            pairs = pairs.compress(~previous_block.finds(codes, *pairs), 1)
        for left, right in np.array_split(
            pairs, pairs.shape[1] * vectors.shape[1] // MAX_VALUES_PER_BATCH + 1, 1
        ):
            is_match = (
                np.einsum("ij,ij->i", vectors[left], vectors[right])
                / (norms[left] * norms[right])
                >= cosine
            )
            yield left[is_match], right[is_match]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each pair and return the updated ``roots``. A set's root is its smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
