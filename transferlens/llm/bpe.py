"""Byte-level BPE encoding and decoding using the vocabulary from a tokenizer file.

Each task splits its texts into words and applies merges to all uncached words at once, using a pair
occurrence index. Token ids match the ``tokenizers`` library without added special tokens, truncation
or padding. No shuffle is needed, and only the vocabulary is broadcast.
"""

import json
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from transferlens.llm.batches import (
    binary_array,
    unpack_binary_array,
    list_array,
    unpack_list_array,
    iter_array_slices,
    with_computed_columns,
)
from transferlens.llm.pair_index import Merges, apply_merges
from transferlens.llm.words import SPACE, is_one_of, is_white_space

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization pattern. BPE merges never cross the boundary of a match (a "piece").
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A word of only Latin letters is a single piece, and these punctuation marks end a piece after a letter.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
CLOSING_SIGNS = ".,;:!?"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"

# Bytes of text encoded per call. Their words share one pair index.
INDEXED_BYTES = 8 << 20

# A worker clears its cache of encoded words once it exceeds this size.
REMEMBERED_BYTES = 48 << 20


def encode_documents(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize the full ``text`` of each row into an ``ids`` column.

    Null or empty text produces an empty list. A special token in the text is encoded as that token. Rows
    are encoded independently, so duplicates are preserved. Other columns are kept, and ``ids`` is replaced.
    """
    return with_token_columns(
        documents, "ids array<int>", lambda _, ids: [ids], tokenizer_path
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode ``ids``, including special tokens, and add or replace the ``text`` column.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    codec = encoded_df.sparkSession.sparkContext.broadcast(Codec.load(tokenizer_path))
    return with_computed_columns(
        encoded_df, ["ids"], "text string", lambda ids: [codec.value.decode(ids)]
    )


def with_token_columns(
    documents: DataFrame,
    schema: str,
    compute_fn: Callable[["Codec", pa.ListArray], Sequence],
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Encode ``text`` and add the columns in ``schema``, as computed by ``compute_fn(codec, ids)``.

    Token ids are larger than their text, so computing counts or checksums in the same UDF call avoids
    transferring them.
    """
    codec = documents.sparkSession.sparkContext.broadcast(Codec.load(tokenizer_path))
    return with_computed_columns(
        documents,
        ["text"],
        schema,
        lambda texts: compute_fn(codec.value, codec.value.encode(texts)),
        INDEXED_BYTES,
    )


class Codec:
    """A byte-level BPE tokenizer that encodes and decodes Arrow arrays."""

    def __init__(self, config: dict):
        _require_byte_level(config)
        vocabulary = config["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._merges = Merges.of(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        alphabet = _byte_alphabet()
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)

        self._special_ids = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            "(" + ("|".join(map(regex.escape, longest_first)) or "(?!)") + ")"
        )
        self._begins_word = np.arange(256) > SPACE
        self._begins_word[
            [*WIDE_SPACE_LEADS, *(text.encode()[0] for text in self._special_ids)]
        ] = False
        self._closing_signs = [
            ord(char)
            for char in CLOSING_SIGNS
            if char not in "".join(self._special_ids)
        ]

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1", "replace")
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: text.encode() for text, token_id in self._special_ids.items()
        }
        # The last entry is an empty placeholder for unknown ids.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )
        self._forget()

    @classmethod
    def load(cls, path: str | None = None) -> "Codec":
        """Load a ``tokenizers`` JSON file. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(json.loads(file.read_bytes()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        text_offsets, data = unpack_binary_array(texts)
        word_offsets = self._word_cuts(text_offsets, data)
        words = binary_array(word_offsets, data).dictionary_encode()
        word_ids = self._ids_of(words.dictionary).take(words.indices)
        return list_array(
            word_ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
            word_ids.values,
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        unknown_id = len(self._spellings) - 1
        texts = []
        for chunk in iter_array_slices(id_lists):
            offsets, ids = unpack_list_array(chunk)
            ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
                np.int32
            )
            token_offsets, data = unpack_binary_array(self._spellings.take(ids))
            texts += [
                text.decode(errors="replace")
                for text in binary_array(token_offsets[offsets], data).to_pylist()
            ]
        return texts

    def _word_cuts(self, text_offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return byte offsets that are piece boundaries in any context, without running the regex.

        The last whitespace character before a word starts a piece, and is a piece of its own unless it is
        a space. Also splitting off trailing punctuation greatly reduces the number of distinct words.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        spaces = np.flatnonzero(is_white_space(data[:-1]))
        last_spaces = spaces[
            self._begins_word[data[spaces + 1]] & ~is_boundary[spaces + 1]
        ]
        is_boundary[last_spaces] = is_boundary[
            last_spaces[data[last_spaces] != SPACE] + 1
        ] = True
        before_punct = np.flatnonzero(is_one_of(data[1:], self._closing_signs))
        is_boundary[
            before_punct[(data[before_punct] | 0x20) - np.uint8(ord("a")) < 26] + 1
        ] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, encoding and caching any cache misses."""
        if self._known_words.nbytes + self._known_ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._merge_words, iter_array_slices(new_words))]
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        return self._known_ids.take(cache_indices)

    def _merge_words(self, words: pa.Array) -> pa.ListArray:
        pieces = self._cut_into_pieces(words.cast(pa.string()))
        distinct_pieces = pieces.values.dictionary_encode()
        offsets, data = unpack_binary_array(distinct_pieces.dictionary)
        merged = list_array(*apply_merges(self._merges, offsets, self._byte_ids[data]))

        special_indices = pc.index_in(
            pieces.values, pa.array(list(self._special_ids), pa.string())
        )
        id_lookup = pa.concat_arrays(
            [
                merged,
                pa.array(
                    [[token_id] for token_id in self._special_ids.values()], merged.type
                ),
            ]
        )
        piece_ids = id_lookup.take(
            pc.coalesce(pc.add(special_indices, len(merged)), distinct_pieces.indices)
        )
        return list_array(
            piece_ids.offsets.to_numpy()[pieces.offsets.to_numpy()], piece_ids.values
        )

    def _cut_into_pieces(self, words: pa.Array) -> pa.ListArray:
        is_plain = np.asarray(pc.match_substring_regex(words, PLAIN_WORD))
        for text in self._special_ids:
            is_plain = is_plain & ~np.asarray(pc.match_substring(words, text))
        plain_pieces = list_array(np.arange(is_plain.sum() + 1), words.filter(is_plain))
        other_pieces = pa.array(
            [self._pieces(word) for word in words.filter(~is_plain).to_pylist()],
            plain_pieces.type,
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_pieces) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_pieces, other_pieces]).take(indices)

    def _pieces(self, word: str) -> list[str]:
        if not any(map(word.__contains__, self._special_ids)):
            return _pre_tokenize(word)
        segments = enumerate(self._special.split(word))
        return [
            piece
            for i, segment in segments
            for piece in ([segment] if i % 2 else _pre_tokenize(segment))
        ]

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))


def _pre_tokenize(text: str) -> list[str]:
    if text.isascii() or text.isprintable():
        return PIECE.findall(text)
    # Regex engines disagree on which recently added Unicode characters are letters, so defer to tokenizers.
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, otherwise a code point from U+0100 up."""
    invisible_bytes = [
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(flag)
            for token in config.get("added_tokens", [])
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "Only plain byte-level BPE tokenizers, without normalizer or prefix space, are supported"
        )
