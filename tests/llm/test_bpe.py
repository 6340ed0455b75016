import hashlib
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.comparison import get_final_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from transferlens.llm import bpe, queries
from transferlens.llm.pair_index import Merges

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000",
    *[
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "'",
        "a",
        "aaa",
        "The",
        "é",
        "漢",
        "😀",
        "0",
        "2024",
        "²",
        ".",
        "...",
        "-",
        "<",
        "|>",
    ],
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec.load()


def expected_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=20),
        max_size=8,
    )
)
@example(["a\n\n", "b  ", "", "c", ".", "<|endof", "text|>"])
def test_encoding_matches_tokenizers_library(codec, tokenizer, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected_ids(tokenizer, texts)
    assert codec.decode(ids) == texts


def test_character_classes_match_tokenizers_library(codec, tokenizer):
    # An apostrophe starts a new pre-token after a letter or digit, but is grouped with any other symbol.
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x40000, 7)]
    texts = [
        "".join(
            f" {chr(code_point)}'s" for code_point in code_points[start : start + 500]
        )
        for start in range(0, len(code_points), 500)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected_ids(tokenizer, texts)


def test_word_cache_eviction_does_not_change_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 3000)
    codec = bpe.Codec.load()
    for seed in range(6):
        texts = [prose(seed, 100)]
        assert codec.encode(pa.array(texts)).to_pylist() == expected_ids(
            tokenizer, texts
        )


def test_round_trips_edge_case_long_and_duplicate_texts(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, prose(1, 60_000), "-" * 70_001, "same", "same"]
    encoded_df = bpe.encode_documents(
        with_conflicting_columns(make_documents_df(spark, texts), "ids _computed")
    )
    decoded_df = bpe.decode_documents(encoded_df)
    rows = collect_sorted_by_id(decoded_df)
    assert [row.ids for row in rows] == expected_ids(tokenizer, texts)
    assert [(row.text, row.extra) for row in rows] == [
        (text or "", "mine") for text in texts
    ]
    assert "Exchange" not in get_final_plan(decoded_df)


def test_decoding_invalid_and_unknown_ids_matches_tokenizers_library(spark, tokenizer):
    id_lists = [[127], [47249, 64], [50256, 99_999, 65], []]
    input_df = table(
        spark,
        list(enumerate([*id_lists, None, [None, -1, 65]])),
        "doc_id long, ids array<int>",
    )
    texts = [row.text for row in collect_sorted_by_id(bpe.decode_documents(input_df))]
    assert texts == [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "b",
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.decode_documents(
            bpe.encode_documents(make_documents_df(spark, []))
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="must come after"):
        Merges.of([(2, 0, 3), (0, 1, 2)])


def test_round_trip_query_digests_match_reference(
    spark, small_data, small_texts, tokenizer
):
    expected = [
        (
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in zip(small_texts, expected_ids(tokenizer, small_texts))
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.bpe_round_trip(spark, small_data))
    ] == expected
