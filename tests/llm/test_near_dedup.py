import numpy as np
import pyarrow as pa
import pytest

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
from transferlens.llm import hyperminhash, near_dedup, queries
from transferlens.llm.hyperminhash import (
    Shingles,
    compute_band_keys,
    estimate_jaccard,
    may_reach_threshold,
)
from transferlens.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups


def expected_groups(texts, shingle_size, threshold):
    shingle_sets = [plain.shingles(text, shingle_size) for text in texts]
    labels = plain.connected_components(
        len(shingle_sets), plain.find_similar_pairs(shingle_sets, threshold)
    )
    return [
        (i, len(shingle_sets[i]), label, label == i) for i, label in enumerate(labels)
    ]


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def test_groups_match_reference_on_full_table(spark, small_data, small_texts):
    groups_df = queries.near_duplicates(spark, small_data)
    assert list(map(tuple, collect_sorted_by_id(groups_df))) == expected_groups(
        small_texts, 3, "0.85"
    )
    assert_matches_sql(groups_df, queries.NEAR_DUPLICATES_SQL, small_data)


def test_shared_passage_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    passage = prose(1, 120)
    unrelated = [f"{passage} {prose(seed, 60)}" for seed in range(100, 1000)]
    texts = [
        *unrelated,
        *(apply_random_edits(text, 2, seed=0) for text in unrelated[:20]),
        passage,
        f"{passage} and more",
    ]
    candidate_counts = []
    original_links = near_dedup._links

    def links_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_links(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    rows = collect_sorted_by_id(
        find_near_duplicate_groups(make_documents_df(spark, texts), block_bytes=6000)
    )
    assert list(map(tuple, rows)) == expected_groups(texts, 5, "0.8")
    assert max(candidate_counts) < 2 * len(texts)


@pytest.mark.parametrize("block_bytes", [1 << 21, 6000])
def test_groups_are_independent_of_block_size(spark, block_bytes):
    base_text = prose(1, 200)
    passage = prose(2, 100)
    long_text = prose(3, 30_000)
    texts = [
        apply_random_edits(base_text, 9, seed=0),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nWORDS",
        "É",
        "é",
        *(apply_random_edits(base_text, 1 + seed % 5, seed) for seed in range(150)),
        *[base_text] * 30,
        *(f"{passage} {prose(seed, seed % 30 + 1)}" for seed in range(100, 160)),
        *(
            make_numbered_words("chain", 8 * step, 8 * step + 100)
            for step in (*range(0, 30, 2), *range(29, 0, -2))
        ),
        long_text,
        apply_random_edits(long_text, 100, seed=1),
    ]
    input_df = with_conflicting_columns(
        make_documents_df(spark, texts),
        "label band bands kept component_id n_shingles meeting",
    )
    rows = collect_sorted_by_id(
        find_near_duplicate_groups(input_df, block_bytes=block_bytes)
    )
    assert list(map(tuple, rows)) == expected_groups(texts, 5, "0.8")


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        make_numbered_words("a", 0, 102),
        make_numbered_words("a", 0, 87),
        make_numbered_words("b", 0, 102),
        make_numbered_words("b", 0, 86),
    ]
    assert [
        row.component_id
        for row in collect_sorted_by_id(
            find_near_duplicate_groups(make_documents_df(spark, texts), 3, 0.85)
        )
    ] == [0, 0, 2, 3]


def test_deduplicates_rows_with_null_and_duplicate_ids(spark):
    text_a, text_b = prose(1, 80), prose(2, 80)
    input_df = make_documents_df(
        spark,
        [text_a, text_a, text_a, text_b, text_b, text_b, None, None],
        [4, 4, 9, 5, 2, None, 7, 8],
    )
    rows = collect_sorted_by_id(
        drop_near_duplicates(with_conflicting_columns(input_df, "kept count first"))
    )
    assert [(row.doc_id, row.text) for row in rows] == [
        (2, text_b),
        (4, text_a),
        (7, None),
        (8, None),
        (None, text_b),
    ]
    assert {row.kept for row in rows} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("size", [5, 20, 100, 2000])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_prefilter(size):
    texts = [
        make_numbered_words(f"w{pair_id}_", 0, count)
        for pair_id in range(200)
        for count in (size, size * 4 // 5)
    ]
    shingles = Shingles.of(pa.array(texts), 1)
    registers = shingles.registers()
    sizes = shingles.set_sizes()
    band_keys = compute_band_keys(registers, 0.8)
    assert (band_keys[::2] == band_keys[1::2]).any(1).all() and not (
        band_keys[:-2] == band_keys[2:]
    ).any()
    pair_results = (
        estimate_jaccard(registers[i], sizes[i], registers[[i + 1]], sizes[[i + 1]])
        for i in range(0, 400, 2)
    )
    estimates, registers_used = map(np.concatenate, zip(*pair_results))
    assert may_reach_threshold(
        0.8, estimates, registers_used
    ).all() and estimates.mean() == pytest.approx(0.8, abs=0.01)


def test_jaccard_estimate_corrects_for_collisions_in_short_registers(monkeypatch):
    monkeypatch.setattr(hyperminhash, "MANTISSA_BITS", 2)
    shingles = Shingles.of(
        pa.array(
            [make_numbered_words(f"w{doc_id}_", 0, 1500) for doc_id in range(200)]
        ),
        1,
    )
    registers = shingles.registers()
    sizes = shingles.set_sizes()
    estimates = [
        estimate_jaccard(registers[i], sizes[i], registers[100:], sizes[100:])[0]
        for i in range(100)
    ]
    assert (
        np.mean(registers[:100] == registers[100:]) > 0.04
        and abs(np.mean(estimates)) < 0.003
    )
