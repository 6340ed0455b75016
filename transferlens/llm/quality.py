"""Quality filtering: classify each line as content or boilerplate, and keep documents that are mostly content."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from transferlens.llm.batches import (
    binary_array,
    list_array,
    map_batches,
    lengths_to_offsets,
    lengths_to_run_ids,
    iter_batch_slices,
    with_computed_columns,
)
from transferlens.llm.line_crf import ChainCrf
from transferlens.llm.words import (
    NEWLINE,
    Words,
    count_per_segment,
    interval_mask,
    is_one_of,
    mix64,
    rolling_fingerprints,
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
MIN_CONTENT_SHARE = 0.5

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".?!\"'"

# Per-line features, each in [0, 1], and their initial weights for training.
INITIAL_WEIGHTS = {
    "constant": 0.5,
    "length": 2.0,
    "ends_sentence": 1.0,
    "symbols_per_word": -10.0,
    "exclamations_per_word": -5.0,
    "capital_share": -4.0,
    "digit_share": -4.0,
    "overlong_words": -2.0,
    "stutter_share": -6.0,
    "repeat_share": -2.0,
    "is_duplicate": -1.5,
}
UNTRAINED_MODEL = ChainCrf(
    np.array(list(INITIAL_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

TRAINING_DOCUMENTS = 2000
TRAINING_LINES_PER_DOCUMENT = 8
TRAINING_SEQUENCE_LINES = 24

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, boilerplate_lines array<int>"
)


def assess_quality(
    documents: DataFrame,
    model: ChainCrf = UNTRAINED_MODEL,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Add quality metrics and filter flags computed over each full ``text``, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by 5-grams that occur more than once in the text;
    - ``boilerplate_lines``: zero-based indices of the lines that ``model`` labels as boilerplate;
    - ``content_share``: the fraction of ``word_chars`` in the remaining lines;
    - ``base_failed``: fewer than 10 words, or more than 20% of them repeated;
    - ``kept``: not ``base_failed``, and a ``content_share`` of at least ``min_content_share``.

    Null or empty texts get 0 for all metrics and are not kept. Label ties resolve to content.
    Rows are scored independently. Input columns are preserved unless they have one of these names.
    """
    metrics_df = with_computed_columns(
        documents, ["text"], METRICS_SCHEMA, partial(_compute_quality_metrics, model)
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    passes_filter = ~base_failed & (col("content_share") >= min_content_share)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_filter})


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = TRAINING_DOCUMENTS,
    lines_per_document: int = TRAINING_LINES_PER_DOCUMENT,
) -> ChainCrf:
    """Train the line classifier on the document-level ``quality`` labels (0 or 1) in ``labels``.

    Samples up to ``lines_per_document`` consecutive lines from each of at most ``max_documents``
    documents, selected by a hash of their id. Lines inherit their document's label. The samples are
    concatenated so the model also sees transitions between content and boilerplate. Null labels are ignored
    and conflicting labels resolve to the minimum. Returns ``UNTRAINED_MODEL`` unless both classes are present.
    """
    doc_labels_df = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sample_df = (
        doc_labels_df.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    examples_df = documents.select("doc_id", "text").join(
        broadcast(sample_df), "doc_id"
    )
    schema = "draw long, quality int, features array<double>"
    features_df = map_batches(
        examples_df, schema, partial(_sample_training_sequences, lines_per_document)
    )
    rows = features_df.orderBy("draw", "features").limit(max_documents).collect()

    n_features = len(INITIAL_WEIGHTS)
    features = np.array([value for row in rows for value in row.features]).reshape(
        -1, n_features
    )
    line_labels = np.array(
        [row.quality for row in rows for _ in range(len(row.features) // n_features)]
    )
    if len(set(line_labels)) < 2:
        return UNTRAINED_MODEL
    shape = (-(-len(line_labels) // TRAINING_SEQUENCE_LINES), TRAINING_SEQUENCE_LINES)
    return UNTRAINED_MODEL.fitted(
        np.resize(features, (*shape, n_features)), np.resize(line_labels, shape)
    )


@dataclass(frozen=True)
class _LineFeatures:
    """Counts and features of the non-blank lines in a batch. Text t spans lines ``first[t]:first[t + 1]``."""

    first: np.ndarray
    numbers: np.ndarray
    words: np.ndarray
    chars: np.ndarray
    symbols: np.ndarray
    is_duplicate: np.ndarray
    repeat_words: np.ndarray
    features: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[self.first])


def _compute_quality_metrics(model: ChainCrf, texts: pa.Array) -> list:
    lines = _extract_line_features(texts)
    is_content = model.decode(lines.features, lines.first)
    counts = (
        lines.words,
        lines.chars,
        lines.symbols,
        lines.is_duplicate,
        lines.repeat_words,
    )
    content_share = lines.per_text(lines.chars * is_content) / np.maximum(
        lines.per_text(lines.chars), 1
    )
    boilerplate_lines = list_array(
        lengths_to_offsets(lines.per_text(~is_content)), lines.numbers[~is_content]
    )
    return [*map(lines.per_text, counts), content_share, boilerplate_lines]


def _sample_training_sequences(
    run_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in iter_batch_slices(batches, "text"):
        lines = _extract_line_features(batch["text"])
        lengths = np.minimum(np.diff(lines.first), run_length)
        starts = lines.first[:-1] + batch["draw"].to_numpy() % (
            np.diff(lines.first) - lengths + 1
        )
        yield batch["draw"], batch["quality"], [
            lines.features[start:end].ravel()
            for start, end in zip(starts, starts + lengths)
        ]


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    words = Words.of(texts)
    data = words.data
    line_starts = np.append(0, np.flatnonzero(data == NEWLINE) + 1)
    raw_text_offsets = np.searchsorted(line_starts, words.text_starts)
    nonblank_lines = np.flatnonzero(np.diff(np.searchsorted(words.starts, line_starts)))
    text_offsets = np.searchsorted(nonblank_lines, raw_text_offsets)
    text_ids = lengths_to_run_ids(np.diff(text_offsets))
    # Blank lines don't affect any count, so each line's range can extend to the next non-blank line.
    byte_offsets = np.append(line_starts[nonblank_lines], len(data))
    word_offsets = np.searchsorted(words.starts, byte_offsets)

    line_codes = (
        binary_array(line_starts, data)
        .dictionary_encode()
        .indices.to_numpy()[nonblank_lines]
    )
    is_duplicate = np.ones(len(nonblank_lines), bool)
    is_duplicate[np.unique(text_ids << 32 | line_codes, return_index=True)[1]] = False

    fingerprints = words.fingerprints()
    repeats_previous_word = np.append(False, fingerprints[1:] == fingerprints[:-1])
    repeats_previous_word[word_offsets[:-1]] = False
    n_words = np.diff(word_offsets)
    n_continuation_bytes = count_per_segment(data & 0xC0 == 0x80, byte_offsets)
    n_chars = (
        np.diff(lengths_to_offsets(words.ends - words.starts)[word_offsets])
        - n_continuation_bytes
    )
    n_symbols = count_per_segment(is_one_of(data, SYMBOLS), byte_offsets)
    n_repeat_words = count_per_segment(
        _in_repeated_window(words, fingerprints), word_offsets
    )
    features = {
        "constant": np.ones(len(nonblank_lines)),
        "length": np.log(n_chars) / np.log(400),
        "ends_sentence": is_one_of(
            data[words.ends[word_offsets[1:] - 1] - 1], SENTENCE_ENDS
        ),
        "symbols_per_word": n_symbols / n_words,
        "exclamations_per_word": count_per_segment(data == ord("!"), byte_offsets)
        / n_words,
        "capital_share": count_per_segment(data - np.uint8(ord("A")) < 26, byte_offsets)
        / n_chars,
        "digit_share": count_per_segment(data - np.uint8(ord("0")) < 10, byte_offsets)
        / n_chars,
        "overlong_words": n_chars / n_words / 12 - 1,
        "stutter_share": count_per_segment(repeats_previous_word, word_offsets)
        / n_words,
        "repeat_share": n_repeat_words / n_words,
        "is_duplicate": is_duplicate,
    }
    feature_matrix = np.clip(
        np.stack([features[name] for name in INITIAL_WEIGHTS], 1), 0, 1
    )
    return _LineFeatures(
        text_offsets,
        nonblank_lines - raw_text_offsets[text_ids],
        n_words,
        n_chars,
        n_symbols,
        is_duplicate,
        n_repeat_words,
        feature_matrix,
    )


def _in_repeated_window(words: Words, fingerprints: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    text_salts = np.repeat(
        mix64(np.arange(len(words.counts))), words.window_counts(REPEAT_WINDOW)
    )
    window_hashes = (
        rolling_fingerprints(fingerprints, REPEAT_WINDOW)[starts] ^ text_salts
    )
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[order[np.append(duplicate_indices, duplicate_indices + 1)]]
    return interval_mask(
        repeated_starts, repeated_starts + REPEAT_WINDOW, len(fingerprints)
    )
