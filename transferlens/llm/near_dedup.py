"""Near-duplicate detection with HyperMinHash LSH banding, Jaccard estimation and exact verification.

Documents that share a band are candidates, but candidate pairs are never materialized. Each band that
spans several groups is assigned to its largest group (the ``host``). The documents of the other groups
(the guests) are hash-partitioned into blocks of bounded size. Each task compares a pair of blocks and
emits only the edges that connect different groups.

The initial passes compare each guest with one block of one host. This has linear cost and merges a group
of duplicates of any size. The final pass compares all block pairs of a host, except pairs of the host's
own blocks, so no edge between candidates is missed. When that would be expensive, because many distinct
documents share a passage, a linear-cost count first prunes documents with too many shingles that occur
in no other group.
"""

import itertools
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    min_by,
    struct,
    xxhash64,
)

from transferlens.functions.names import quote_identifier
from transferlens.graph.components import component_labels
from transferlens.llm.batches import (
    list_array,
    map_batches,
    lengths_to_offsets,
    iter_group_slices,
    with_computed_columns,
)
from transferlens.llm.corpus import store
from transferlens.llm.hyperminhash import (
    Shingles,
    compute_band_keys,
    estimate_jaccard,
    may_reach_threshold,
)
from transferlens.runtime.scratch import Snapshot
from transferlens.runtime.session import get_shuffle_partitions
from transferlens.scaling.joins import join_lookup, broadcast_snapshot_if_small

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Target block size. Each document counts as its text size plus a fixed overhead.
BLOCK_BYTES = 2 << 20
DOCUMENT_OVERHEAD_BYTES = 1000

# The final pass can start once it would replicate each block to at most this many tasks on average.
AFFORDABLE_COPIES = 4

# Counting a block's shingles for pruning costs about as much as replicating it to this many tasks.
SCREENING_COPIES = 8


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents by linking those whose shingle sets have a Jaccard similarity of at least ``similarity``.

    For each input row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether ``doc_id`` equals ``component_id``). Shingling is ASCII case-insensitive,
    and a text with fewer than ``shingle_words`` words forms a single shingle. Every edge is verified exactly.
    Banding has a false negative rate of about one in a million at the threshold, and far lower above it.

    A null or empty text has no shingles and is never matched. Rows with a null id are never matched either,
    and are kept. Rows that share an id are treated as one document with several texts. Other columns are
    ignored. ``block_bytes`` only affects how the work is partitioned.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "Shingles need at least one word, and a similarity above 0 and at most 1"
        )
    texts = documents.select(col("doc_id").cast("long"), "text")
    schema = "n_shingles long, bytes long, bands array<long>"
    sketches = store(
        with_computed_columns(
            texts,
            ["text"],
            schema,
            partial(_compute_sketches, shingle_words, similarity),
        ).drop("text")
    )
    doc_bands = sketches.rows.where("doc_id IS NOT NULL").selectExpr(
        "doc_id", "bytes", "explode(bands) AS band"
    )
    shared_bands = (
        doc_bands.groupBy("band")
        .agg(expr("min(doc_id) < max(doc_id) AS shared"))
        .where("shared")
        .select("band")
    )
    candidates = store(
        join_lookup(doc_bands, shared_bands.hint("shuffle_hash"), ["band"])
    )

    groups, previous_cost = None, math.inf
    for iteration in itertools.count():
        cross_group = store(_find_cross_group_candidates(candidates.rows, groups))
        cost, num_blocks = (
            _estimate_all_pairs_cost(cross_group.rows, block_bytes)
            if iteration
            else (math.inf, 0)
        )
        if not cost:
            break
        is_final_pass = (
            cost <= AFFORDABLE_COPIES * num_blocks or cost > previous_cost / 2
        )
        if is_final_pass and cost > SCREENING_COPIES * num_blocks:
            candidate_texts = texts.join(
                broadcast_snapshot_if_small(cross_group).select("doc_id", "label"),
                "doc_id",
            )
            candidates = _prune_candidates(
                candidates, candidate_texts, shingle_words, similarity
            )
            cross_group = store(
                _find_cross_group_candidates(candidates.rows, groups), [cross_group]
            )
        assignments = store(
            _assign_block_pairs(
                cross_group.rows, block_bytes, iteration, is_final_pass
            ),
            [cross_group],
        )
        links = store(
            _links(
                texts.join(broadcast_snapshot_if_small(assignments), "doc_id"),
                shingle_words,
                similarity,
            ),
            [assignments],
        )
        groups = _merge_components(groups, links)
        previous_cost = cost
        if is_final_pass:
            break
    cross_group.discard()
    candidates.discard()
    component_id = coalesce("label", "doc_id")
    return join_lookup(sketches.rows, groups.rows, ["doc_id"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts first.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, similarity).where(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = store(
        groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    columns = [quote_identifier(name) for name in documents.columns]
    unique_docs = documents.join(
        broadcast_snapshot_if_small(duplicate_ids).select("doc_id"),
        "doc_id",
        "left_anti",
    ).select(*columns)
    repeated_ids = (
        broadcast_snapshot_if_small(duplicate_ids).where("kept").select("doc_id")
    )
    if repeated_ids.isEmpty():
        return unique_docs
    first_row = min_by(struct(*columns), coalesce("text", lit(""))).alias("first")
    return unique_docs.union(
        documents.join(repeated_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("first.*")
    )


def _find_cross_group_candidates(
    candidates: DataFrame, groups: Snapshot | None
) -> DataFrame:
    """Return each document in a band that spans several groups, with its ``label`` and ``hosts`` (largest first)."""
    if groups:
        with_groups = join_lookup(candidates, groups.rows, ["doc_id"], "left")
    else:
        with_groups = candidates.withColumns(
            {"label": col("doc_id"), "members": lit(1)}
        )
    labelled = with_groups.withColumn("label", coalesce("label", "doc_id"))
    band_hosts = labelled.groupBy("band").agg(
        expr("min(struct(-coalesce(members, 1), label)) AS host"),
        expr("min(label) < max(label) AS is_open"),
    )
    return (
        join_lookup(labelled, band_hosts.where("is_open"), ["band"])
        .groupBy("doc_id", "label")
        .agg(
            F.max("bytes").alias("bytes"),
            expr("sort_array(collect_set(host)).label AS hosts"),
        )
    )


def _prune_candidates(
    candidates: Snapshot,
    candidate_texts: DataFrame,
    shingle_words: int,
    similarity: float,
) -> Snapshot:
    """Keep the candidates that can still match: at least ``similarity`` of their shingles must occur in other groups."""
    shingled = with_computed_columns(
        candidate_texts,
        ["text"],
        "shingles array<long>",
        partial(_list_shingles, shingle_words),
    )
    shingle = explode(array_distinct("shingles")).alias("shingle")
    doc_shingles = shingled.withColumn("text_hash", xxhash64("text")).select(
        "doc_id", "text_hash", "label", shingle
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        expr("min(label) < max(label) AS is_shared")
    )
    shared_shingles = store(shingle_flags.where("is_shared"))
    eligible_docs = (
        join_lookup(
            doc_shingles,
            broadcast_snapshot_if_small(shared_shingles),
            ["shingle"],
            "left",
        )
        .groupBy("doc_id", "text_hash")
        .agg((count("is_shared") >= floor(similarity * count("*"))).alias("may_link"))
        .where("may_link")
    )
    return store(
        candidates.rows.join(eligible_docs, "doc_id", "left_semi"),
        [candidates, shared_shingles],
    )


def _count_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    return members.groupBy("host").agg(
        expr(f"ceil(sum(if(label = host, 0, bytes)) / {block_bytes}) AS guest_blocks"),
        expr(f"ceil(sum(if(label = host, bytes, 0)) / {block_bytes}) AS host_blocks"),
    )


def _estimate_all_pairs_cost(
    candidates: DataFrame, block_bytes: int
) -> tuple[int, int]:
    """Return the number of block copies the final pass would shuffle and the number of distinct blocks."""
    block_counts = _count_blocks(
        candidates.withColumn("host", explode("hosts")), block_bytes
    )
    copies_expr = "guest_blocks * (guest_blocks - 1 + 2 * host_blocks)"
    return block_counts.selectExpr(
        f"coalesce(sum({copies_expr}), 0)",
        "coalesce(sum(guest_blocks + host_blocks), 0)",
    ).first()


def _assign_block_pairs(
    candidates: DataFrame, block_bytes: int, seed: int, all_pairs: bool
) -> DataFrame:
    """Return one row per document and block pair (keyed by ``meeting``). Guest blocks are numbered before host blocks.

    Documents within a block are compared with each other in only one of that block's pairs, where ``side``
    is -1. In its other pairs they share a non-negative ``side``, which skips the redundant comparisons.
    """
    hosts_expr = (
        "hosts"
        if all_pairs
        else "filter(hosts, (host, place) -> place = 0 OR host = label)"
    )
    members = candidates.selectExpr(
        "doc_id", "label", "bytes", f"explode({hosts_expr}) AS host"
    )
    hash_expr = f"xxhash64({seed}, doc_id)"
    block_expr = f"if(label = host, guest_blocks + pmod({hash_expr}, host_blocks), pmod({hash_expr}, guest_blocks))"
    first_partner_expr = "guest_blocks + block % host_blocks"
    if all_pairs:
        partners_expr = "array_remove(sequence(0L, guest_blocks + if(label = host, 0, host_blocks) - 1), block)"
    else:
        guests_expr = "if(block < 2 * guest_blocks, sequence(block - guest_blocks, guest_blocks - 1, host_blocks), array())"
        partners_expr = f"if(label = host, {guests_expr}, array({first_partner_expr}))"
    return (
        join_lookup(
            members,
            _count_blocks(members, block_bytes).where("guest_blocks > 0"),
            ["host"],
        )
        .withColumn("block", expr(block_expr))
        .withColumn("partner", expr(f"explode({partners_expr})"))
        .selectExpr(
            "doc_id",
            "label",
            "xxhash64(host, least(block, partner), greatest(block, partner)) AS meeting",
            f"if(partner = {first_partner_expr}, -1, block) AS side",
        )
    )


def _links(seated: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Return verified edges between labels, forming a spanning forest of the matches in each block pair."""
    partitioned = seated.repartition(
        get_shuffle_partitions(seated.sparkSession), "meeting"
    )
    verify = partial(_verify_candidates, shingle_words, similarity)
    return map_batches(
        partitioned.sortWithinPartitions("meeting", "label"),
        "src long, dst long",
        verify,
    )


def _merge_components(groups: Snapshot | None, links: Snapshot) -> Snapshot:
    """Merge ``links`` into ``groups``, returning each linked ``doc_id`` with its group's ``label`` and size (``members``)."""
    components = component_labels(links.rows)
    roots = components.rows.toDF("doc_id", "root")
    if groups:
        remapped = join_lookup(
            groups.rows, components.rows.toDF("label", "root"), ["label"], "left"
        )
        roots = roots.union(
            remapped.selectExpr("doc_id", "coalesce(root, label)")
        ).distinct()
    group_stats = roots.groupBy("root").agg(
        F.min("doc_id").alias("label"), count("*").alias("members")
    )
    return store(
        join_lookup(roots, group_stats, ["root"]).drop("root"),
        [groups, links, components],
    )


def _compute_sketches(shingle_words: int, similarity: float, texts: pa.Array) -> tuple:
    shingles = Shingles.of(texts, shingle_words)
    has_words = shingles.counts > 0
    band_keys = compute_band_keys(shingles.registers()[has_words], similarity)
    doc_bytes = pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(
        DOCUMENT_OVERHEAD_BYTES
    )
    return (
        shingles.set_sizes(),
        doc_bytes,
        list_array(
            lengths_to_offsets(has_words * band_keys.shape[1]), band_keys.ravel()
        ),
    )


def _list_shingles(shingle_words: int, texts: pa.Array) -> list[pa.ListArray]:
    shingles = Shingles.of(texts, shingle_words)
    return [
        list_array(lengths_to_offsets(shingles.counts), shingles.prints.view(np.int64))
    ]


def _verify_candidates(
    shingle_words: int, similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for rows in iter_group_slices(batches, "meeting", "text", BLOCK_BYTES):
        pair_keys = rows["meeting"].to_numpy()
        labels = rows["label"].to_numpy()
        comparison = _BlockComparison(
            Shingles.of(rows["text"], shingle_words),
            labels,
            rows["side"].to_numpy(),
            similarity,
        )
        starts = np.searchsorted(pair_keys, pair_keys)
        ends = np.searchsorted(pair_keys, pair_keys, "right")
        for doc_index, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
            if doc_index + 1 < end:
                comparison.link_to_later(doc_index, slice(start, end))
        relabelled = comparison.labels != labels
        yield np.unique(
            np.stack([comparison.labels[relabelled], labels[relabelled]]), axis=1
        )


class _BlockComparison:
    """Compares the documents in a batch of block pairs, merging ``labels`` within each pair as matches are verified."""

    def __init__(
        self,
        shingles: Shingles,
        labels: np.ndarray,
        sides: np.ndarray,
        similarity: float,
    ):
        self.labels = labels.copy()
        self.sides = sides
        self.similarity = similarity
        self.ratio = Fraction(similarity).limit_denominator(10**6)
        self.registers = shingles.registers()
        self.bands = compute_band_keys(self.registers, similarity)
        self.sets = shingles.sets()
        self.sizes = np.array([len(shingle_set) for shingle_set in self.sets])
        self.marks = np.zeros(len(shingles.prints), bool)

    def link_to_later(self, doc_index: int, block_pair: slice) -> None:
        labels = self.labels
        later_rows = slice(doc_index + 1, block_pair.stop)
        unlinked = (labels[later_rows] != labels[doc_index]) & (
            self.sizes[later_rows] > 0
        )
        should_compare = (self.sides[later_rows] != self.sides[doc_index]) | (
            self.sides[later_rows] < 0
        )
        candidates = later_rows.start + np.flatnonzero(unlinked & should_compare)
        candidates = candidates[
            (self.bands[candidates] == self.bands[doc_index]).any(1)
        ]
        if not len(candidates):
            return
        estimates, used_registers = estimate_jaccard(
            self.registers[doc_index],
            self.sizes[doc_index],
            self.registers[candidates],
            self.sizes[candidates],
        )
        candidates = candidates[
            may_reach_threshold(self.similarity, estimates, used_registers)
        ]
        if len(candidates) and len(
            matches := candidates[self._are_similar(doc_index, candidates)]
        ):
            labels_to_merge = np.append(labels[matches], labels[doc_index])
            labels[block_pair][
                np.isin(labels[block_pair], labels_to_merge)
            ] = labels_to_merge.min()

    def _are_similar(self, doc_index: int, candidates: np.ndarray) -> np.ndarray:
        self.marks[self.sets[doc_index]] = True
        hits = self.marks[
            np.concatenate([self.sets[candidate] for candidate in candidates.tolist()])
        ]
        self.marks[self.sets[doc_index]] = False
        intersection_sizes = np.add.reduceat(
            hits, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
        union_sizes = (
            self.sizes[doc_index] + self.sizes[candidates] - intersection_sizes
        )
        return (
            intersection_sizes * self.ratio.denominator
            >= union_sizes * self.ratio.numerator
        )
