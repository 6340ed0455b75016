import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_matches_sql
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from transferlens.llm import queries
from transferlens.llm.fm_index import SEPARATOR, FmIndex, WaveletTree
from transferlens.llm.substring_dedup import remove_repeats


def expected_kept_words(texts, window):
    repeated_positions = plain.find_repeated_positions(texts, window)
    return [
        [word for i, word in enumerate(plain.words(text)) if i not in removed]
        for text, removed in zip(texts, repeated_positions)
    ]


def assert_removes_only_duplicates(rows, texts, window):
    repeated_positions = plain.find_repeated_positions(texts, window)
    assert [
        {i for start, end in row.removed for i in range(start, end)} for row in rows
    ] == repeated_positions
    assert [plain.words(row.text) for row in rows] == expected_kept_words(texts, window)
    assert [(row.n_words, row.n_removed) for row in rows] == [
        (len(plain.words(text)), len(removed))
        for text, removed in zip(texts, repeated_positions)
    ]
    assert all(row.text == text for row, text in zip(rows, texts) if not row.n_removed)


@settings(max_examples=120, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=220),
    st.lists(st.integers(0, 3), max_size=400),
    st.integers(1, 12),
    st.integers(1, 3),
)
def test_matching_statistics_match_brute_force_search(
    text, query, max_length, min_occurrences
):
    text = [*text, 1, 2, 3, SEPARATOR]
    query = [*query, *text]

    def longest_match_length(start):
        substrings = (
            query[start : start + length]
            for length in range(1, min(max_length, len(query) - start) + 1)
        )
        matches = (
            substring
            for substring in substrings
            if SEPARATOR not in substring
            and plain.sliding_windows(text, len(substring)).count(tuple(substring))
            >= min_occurrences
        )
        return max(map(len, matches), default=0)

    index = FmIndex(np.array(text, np.int32), np.zeros(len(text), bool), max_length)
    assert index.matching_statistics(np.array(query), min_occurrences).tolist() == list(
        map(longest_match_length, range(len(query)))
    )


def test_wavelet_tree_answers_rank_queries_in_near_entropy_space():
    rng = np.random.default_rng(0)
    symbols = np.unique(np.minimum(rng.zipf(1.5, 50_000), 3000), return_inverse=True)[1]
    tree = WaveletTree(symbols)
    probabilities = np.bincount(symbols) / len(symbols)
    query_symbols = rng.choice(symbols, 200)
    positions = rng.integers(len(symbols) + 1, size=(1, 200))
    expected = [
        np.sum(symbols < symbol) + np.sum(symbols[:end] == symbol)
        for symbol, end in zip(query_symbols, positions[0])
    ]
    assert tree.sorted_positions(query_symbols, positions)[0].tolist() == expected
    assert (
        8 * tree.bits.words.nbytes / len(symbols)
        < -probabilities @ np.log2(probabilities) + 1
        < np.log2(len(probabilities))
    )


@pytest.mark.parametrize(
    ("most_windows", "shard_bytes"), [(4096, 1 << 20), (60, 2000), (0, 300)]
)
def test_removes_duplicate_passages_regardless_of_sharding(
    spark, most_windows, shard_bytes
):
    shared_passage = prose(100, 60)
    base_text = prose(101, 400)
    long_text = prose(102, 30_000)
    at_threshold, below_threshold = (
        " ".join(plain.words(prose(seed, 40))[:count])
        for seed, count in ((103, 35), (104, 34))
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(seed, seed)} {shared_passage} {prose(-seed - 500, 3 * seed)}"
            for seed in range(25)
        ),
        *(apply_random_edits(base_text, 4, seed) for seed in range(8)),
        f"a {at_threshold} b {below_threshold} c",
        f"d {below_threshold} e\n" + at_threshold.replace(" ", " \t\n"),
        f"{prose(105, 50)} between {prose(105, 50)}",
        "tick tock " * 18 + "tick",
        "tock tack " * 18,
        long_text,
        long_text[5000:40_000],
    ]
    input_df = with_conflicting_columns(
        make_documents_df(spark, texts),
        "removed n_words start shard digest routes _text_hash",
    )
    rows = collect_sorted_by_id(remove_repeats(input_df, 35, most_windows, shard_bytes))
    assert_removes_only_duplicates(rows, texts, 35)
    assert {row.extra for row in rows} == {"mine"}


@pytest.mark.parametrize("window", [1, 9])
def test_deduplicates_texts_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("aab" + "c" * (i % 2), k=rng.randrange(60))) + f" own{i}"
        for i in range(60)
    ]
    rows = collect_sorted_by_id(
        remove_repeats(
            make_documents_df(spark, texts),
            window,
            most_windows_per_anchor=100,
            shard_bytes=60,
        )
    )
    assert_removes_only_duplicates(rows, texts, window)


def test_deduplicates_rows_with_null_and_duplicate_ids(spark):
    duplicate_text, unique_text, prefix, shared_passage = (
        prose(seed, 50) for seed in range(4)
    )
    texts = [
        duplicate_text,
        duplicate_text,
        unique_text,
        f"{prefix} {shared_passage}",
        shared_passage,
        prose(5, 50),
    ]
    rows = remove_repeats(
        make_documents_df(spark, texts, [1, 1, 1, None, None, None])
    ).collect()
    assert sorted(plain.words(row.text) for row in rows) == sorted(
        expected_kept_words(texts, 35)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_digests_match_reference_on_full_table(spark, small_data, small_texts):
    expected = [
        (
            len(plain.words(text)),
            len(plain.words(text)) - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for text, kept_words in zip(small_texts, expected_kept_words(small_texts, 35))
    ]
    digests_df = queries.repeated_passages(spark, small_data)
    assert [row[1:] for row in collect_sorted_by_id(digests_df)] == expected
    assert_matches_sql(digests_df, queries.REPEATED_PASSAGES_SQL, small_data)
