import math
import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from transferlens.llm import queries
from transferlens.llm.genetic import Island
from transferlens.llm.packing import (
    EOS_TOKEN_ID,
    EvolutionConfig,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each one's pieces are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == list(accumulate(lengths, initial=0))[:-1]
        assert sum(lengths) <= capacity
    return len(sequences)


def expected_pieces(tokenizer, texts, capacity):
    pieces = []
    for doc_id, text in enumerate(texts):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        boundaries = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity),
        ]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(struct.pack(f"<{end - start}I", *token_ids[start:end])),
                )
            )
    return pieces


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        if not any(space >= length for space in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    return len(free_space)


def make_triplet_lengths(num_bins, seed):
    """Return lengths that exactly fill ``num_bins`` bins of capacity 1000, with three items per bin.

    Best-fit decreasing performs poorly on these instances.
    """
    rng, lengths = random.Random(seed), []
    for _ in range(num_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return lengths


def test_full_table_packing_is_no_worse_than_best_fit_decreasing(
    spark, small_data, small_texts, tokenizer
):
    rows = queries.packed_pieces(spark, small_data).collect()
    assert sorted(row[:5] for row in rows) == expected_pieces(
        tokenizer, small_texts, 1024
    )
    lengths = [row.length for row in rows]
    assert (
        math.ceil(sum(lengths) / 1024)
        <= count_sequences(rows, 1024)
        <= best_fit_decreasing(lengths, 1024)
    )


def test_edge_case_and_long_texts_round_trip_through_sequences(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        prose(1, 20_000),
        *(prose(seed, 12) for seed in range(30)),
    ]
    input_df = with_conflicting_columns(
        make_documents_df(spark, texts),
        "piece pieces length offset sequence_id pool _item ids",
    )
    packed_df = pack_documents(
        input_df, capacity=64, evolution=EvolutionConfig(pool_size=16)
    )
    rows = packed_df.collect()
    assert sorted(row[:5] for row in rows) == expected_pieces(tokenizer, texts, 64)
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(input_df, packed_df).collect()
    }
    assert len(sequences) == count_sequences(rows, 64)
    for row in rows:
        token_ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert zlib.crc32(struct.pack(f"<{row.length}I", *token_ids)) == row.ids_crc32


def test_packs_all_rows_with_null_and_duplicate_ids(spark):
    rows = pack_documents(
        make_documents_df(spark, ["a b"] * 5, [1, 1, 1, None, None]), capacity=6
    ).collect()
    assert (len(rows), count_sequences(rows, 6)) == (5, 3)


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []


def test_genetic_search_beats_best_fit_decreasing_and_is_independent_of_partitioning(
    spark,
):
    lengths = make_triplet_lengths(200, seed=1)
    pieces_df = table(spark, list(enumerate(lengths)), "id long, length long")
    baseline_rows, repartitioned_rows = (
        sorted(pack_pieces(df, 1000, EvolutionConfig(pool_size=300)).collect())
        for df in (pieces_df, pieces_df.repartition(7))
    )
    assert baseline_rows == repartitioned_rows
    assert (
        count_sequences(baseline_rows, 1000) <= 212 < best_fit_decreasing(lengths, 1000)
    )


def test_evolution_improves_on_initial_population():
    lengths = np.array(make_triplet_lengths(60, seed=2))
    island = Island(lengths, 1000, [np.arange(180), np.arange(180) // 2], [0])
    island.evolve(300)
    bin_loads = np.bincount(island.population[0], lengths)
    assert len(bin_loads) < 72 and 0 < bin_loads.min() <= bin_loads.max() <= 1000


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(table(spark, [(11,)], "length long"), 10)
