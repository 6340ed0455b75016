"""Pack documents into fixed-length training sequences with a grouping genetic algorithm.

Pieces that fill a whole sequence skip the search. The rest are sorted by length and distributed round-robin
into pools of bounded size, so every pool has the same length distribution as the corpus. Each pool is
optimized with an island model: islands evolve packings in separate tasks, and between epochs a shuffle
migrates each island's best packing to its neighbour.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    sort_array,
)

from transferlens.llm.batches import (
    list_array,
    unpack_list_array,
    map_batches,
    lengths_to_offsets,
    iter_group_slices,
)
from transferlens.llm.bpe import Codec, encode_documents, with_token_columns
from transferlens.llm.corpus import low_footprint_writes, store
from transferlens.llm.genetic import Island
from transferlens.runtime.scratch import scratch_scope
from transferlens.runtime.session import get_shuffle_partitions
from transferlens.scaling.joins import join_lookup
from transferlens.scaling.ordering import top_n_per_group

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2

PIECES_SCHEMA = "pieces array<struct<start: long, length: long, ids_crc32: long>>"
ISLANDS_SCHEMA = "pool long, island int, lengths array<int>, packings array<array<int>>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each island generates ``children`` offspring packings per epoch and pool."""

    pool_size: int = 8192
    islands: int = 3
    epochs: int = 2
    children: int = 60
    seed: int = 0


def pack_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
    evolution: EvolutionConfig = EvolutionConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack each document's tokens, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are split; every piece but the first is then full length.
    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` in the document, ``length``,
    ``ids_crc32`` (of its token ids as little-endian 32-bit integers), ``sequence_id`` and ``offset`` in
    that sequence.

    A null or empty text yields a piece containing only ``end_id``. Every row is packed, even with a null or
    duplicate ``doc_id``. Other columns are ignored, empty input gives empty output, and the packing is
    deterministic.
    """
    split_docs = with_token_columns(
        documents.select("doc_id", "text"),
        PIECES_SCHEMA,
        partial(_split_into_pieces, capacity, end_id),
        tokenizer_path,
    )
    pieces = split_docs.select(
        "doc_id", posexplode("pieces").alias("piece", "fields")
    ).select("doc_id", "piece", "fields.*")
    return pack_pieces(pieces, capacity, evolution)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``. Every ``length`` must be between 1 and ``capacity``."""
    input_df = pieces.drop("sequence_id", "offset")
    columns = [
        "length" if name.lower() == "length" else f"given_{i}"
        for i, name in enumerate(input_df.columns)
    ]
    with low_footprint_writes(pieces.sparkSession), scratch_scope() as scope:
        ranked = top_n_per_group(
            input_df.toDF(*columns), ["length", *columns], None, "_item"
        )
        items = scope.keep(store(ranked.withColumn("_item", col("_item") - 1))).rows
    short_count, invalid_count = items.selectExpr(
        f"count_if(length < {capacity})",
        f"count_if((length BETWEEN 1 AND {capacity}) IS NOT TRUE)",
    ).first()
    if invalid_count:
        raise ValueError(f"Every length must be from 1 to {capacity}")

    pools = max(math.ceil(short_count / evolution.pool_size), 1)
    islands = (
        items.where(col("length") < capacity)
        .groupBy((col("_item") % pools).alias("pool"))
        .agg(sort_array(collect_list(col("length").cast("int"))).alias("lengths"))
        .withColumn("island", explode(sequence(lit(0), lit(evolution.islands - 1))))
        .withColumn("packings", array().cast("array<array<int>>"))
    )
    for epoch in range(evolution.epochs):
        partitioned = _repartition_islands(
            islands, f"pool * {evolution.islands} + island"
        )
        islands = map_batches(
            partitioned,
            ISLANDS_SCHEMA,
            partial(_evolve_islands, capacity, evolution, epoch),
        )
    placements = map_batches(
        _repartition_islands(islands, "pool"),
        "_item long, sequence_id long, offset long",
        partial(_apply_best_packing, capacity, pools),
    )
    # Each sequence takes the id of one of its items, which keeps sequence ids unique across pools.
    return (
        items.join(placements, "_item", "left")
        .select(*columns, coalesce("sequence_id", "_item"), coalesce("offset", lit(0)))
        .toDF(*input_df.columns, "sequence_id", "offset")
    )


def assemble_sequences(
    documents: DataFrame,
    placements: DataFrame,
    end_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Build the token sequences from the ``placements`` returned by ``pack_documents``. Document ids must be unique.

    Returns ``sequence_id``, its token ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces in order.
    """
    pieces_by_doc = placements.groupBy("doc_id").agg(
        expr("collect_list(struct(sequence_id, offset, start, length)) AS pieces")
    )
    encoded = encode_documents(
        join_lookup(documents.select("doc_id", "text"), pieces_by_doc, ["doc_id"]),
        tokenizer_path,
    )
    pieces = encoded.withColumn("ids", array_append("ids", end_id)).selectExpr(
        "doc_id", "ids", "inline(pieces)"
    )
    return (
        pieces.selectExpr(
            "sequence_id",
            "struct(offset, doc_id, slice(ids, start + 1, length) AS ids) AS piece",
        )
        .groupBy("sequence_id")
        .agg(sort_array(collect_list("piece")).alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _split_into_pieces(
    capacity: int, end_id: int, _: Codec, lists: pa.ListArray
) -> list[list]:
    offsets, ids = unpack_list_array(lists)
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
    pieces_by_doc = []
    for doc_start, doc_end in pairwise((offsets + np.arange(len(offsets))).tolist()):
        boundaries = [doc_start, *range(doc_end, doc_start, -capacity)[::-1]]
        pieces_by_doc.append(
            [
                (start - doc_start, end - start, zlib.crc32(ids[start:end]))
                for start, end in pairwise(boundaries)
            ]
        )
    return [pieces_by_doc]


def _repartition_islands(islands: DataFrame, key_expr: str) -> DataFrame:
    """Repartition and sort by ``key_expr``. The partition count is fixed because rows are small but compute-heavy."""
    keyed = islands.withColumn("key", expr(key_expr))
    return keyed.repartition(
        get_shuffle_partitions(islands.sparkSession), "key"
    ).sortWithinPartitions("key")


def _iter_populations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray, list[np.ndarray]]]:
    for rows in iter_group_slices(batches, "key", "lengths", 1):
        lengths = rows["lengths"][0].values.to_numpy()
        packings = (
            rows["packings"].flatten().flatten().to_numpy().reshape(-1, len(lengths))
        )
        yield rows["pool"][0].as_py(), rows["island"][0].as_py(), lengths, sorted(
            packings, key=np.ndarray.tobytes
        )


def _evolve_islands(
    capacity: int,
    evolution: EvolutionConfig,
    epoch: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    """Evolve each island for one epoch, emitting its population and a copy of its elite for the next island in the ring."""
    for pool, island_id, lengths, packings in _iter_populations(batches):
        island = Island(
            lengths, capacity, packings, [evolution.seed, pool, island_id, epoch]
        )
        island.evolve(evolution.children)
        output_packings = np.stack([*island.population, island.population[0]]).astype(
            np.int32
        )
        rows = list_array(
            np.arange(len(output_packings) + 1) * len(lengths), output_packings.ravel()
        )
        destinations = [island_id, (island_id + 1) % evolution.islands]
        yield [pool] * 2, destinations, [lengths] * 2, list_array(
            np.array([0, len(rows) - 1, len(rows)]), rows
        )


def _apply_best_packing(
    capacity: int, pools: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for pool, _, lengths, packings in _iter_populations(batches):
        best_packing = Island(lengths, capacity, packings, [0]).population[0]
        order = np.argsort(best_packing, kind="stable")
        bin_starts = np.searchsorted(best_packing[order], best_packing[order])
        item_ids = order * pools + pool
        offsets = lengths_to_offsets(lengths[order])[:-1]
        yield item_ids, item_ids[bin_starts], offsets - offsets[bin_starts]
