"""Substring deduplication: remove passages that occur more than once, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the text is sharded by content. The anchor
of a window is its minimizer: the word n-gram with the smallest fingerprint. Equal windows have equal
anchors, and all windows with the same anchor go to the same shard. A passage therefore only has to be queried
against the index of its own shard, and text whose anchor occurs once is not indexed at all.

The shard key is derived from a document span that contains the shard's anchors, so a long duplicated passage
stays in one shard. A frequent anchor gets its own shard, and identical passages are indexed once. A shard that
is still too large is indexed in parts, and a second pass compares the distinct windows across all parts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    isnotnull,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from transferlens.functions.names import unique_column_name
from transferlens.llm.batches import (
    binary_array,
    list_array,
    map_batches,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    iter_batch_slices,
    run_start_mask,
    iter_group_slices,
    with_computed_columns,
)
from transferlens.llm.corpus import store
from transferlens.llm.fm_index import SEPARATOR, FmIndex
from transferlens.llm.words import (
    Words,
    count_per_segment,
    interval_mask,
    mix64,
    rolling_fingerprints,
)
from transferlens.runtime.scratch import Snapshot
from transferlens.runtime.session import get_shuffle_partitions
from transferlens.scaling.joins import join_lookup, broadcast_snapshot_if_small

WINDOW_WORDS = 35

# Anchors within a span of consecutive windows share a shard, unless they exceed the corpus-wide window limit.
SHARD_SPAN_WINDOWS = 1024
MAX_WINDOWS_PER_ANCHOR = 4096

# Large shards are split into parts of at most about SHARD_BYTES; small ones share an index up to INDEX_BYTES.
SHARD_BYTES = 1 << 20
INDEX_BYTES = 3 << 20

# The text hash distinguishes rows with null or duplicate ids.
DOCUMENT_KEY = ["doc_id", "_text_hash"]


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    most_windows_per_anchor: int = MAX_WINDOWS_PER_ANCHOR,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, even within one document, and duplicates are detected on the original input.
    Each word is removed with its trailing whitespace; the rest of the text is unchanged. Adds ``n_words``
    (before removal), ``n_removed`` and ``removed``, the word intervals as ``start`` and exclusive ``end``.

    Null texts and texts shorter than the window are unchanged. Every row is a separate document regardless
    of its ``doc_id``, so duplicate rows match each other. Other columns are preserved unless their names
    collide with the added ones. The last two arguments only affect partitioning, not the result.
    """
    if window < 1:
        raise ValueError("A window holds at least one word")
    texts = documents.select(
        col("doc_id").cast("long"), xxhash64("text").alias("_text_hash"), "text"
    )
    intervals = _find_repeated_intervals(
        _shard_passages(texts, window, most_windows_per_anchor), window, shard_bytes
    )
    text_hash_col = unique_column_name("_text_hash", documents)
    keyed_docs = documents.withColumn(text_hash_col, xxhash64("text")).drop("removed")
    keyed_intervals = intervals.rows.withColumnRenamed(
        "_text_hash", text_hash_col
    ).hint("shuffle_hash")
    joined = join_lookup(keyed_docs, keyed_intervals, ["doc_id", text_hash_col], "left")
    schema = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"
    return with_computed_columns(
        joined, ["text", "removed"], schema, _remove_intervals
    ).drop(text_hash_col)


def _shard_passages(
    texts: DataFrame, window: int, max_windows_per_anchor: int
) -> Snapshot:
    """Return candidate duplicate passages with their ``start`` in the document and their ``shard``.

    Each window belongs to at most one passage.
    """
    schema = "doc_id long, _text_hash long, anchor long, start int, windows int, sightings int"
    anchors = store(map_batches(texts, schema, partial(_find_anchors, window)))
    span_hash_sql = f"xxhash64(doc_id, _text_hash, start DIV {SHARD_SPAN_WINDOWS})"
    shards = anchors.rows.groupBy("anchor").agg(
        expr("sum(sightings) > 1 AS recurs"),
        expr(
            f"if(sum(windows) <= {max_windows_per_anchor}, min({span_hash_sql}), anchor) AS shard"
        ),
    )
    by_document = join_lookup(
        anchors.rows, shards.where("recurs").hint("shuffle_hash"), ["anchor"]
    ).groupBy(*DOCUMENT_KEY)
    routes = store(
        by_document.agg(
            expr("sort_array(collect_set(struct(start, windows, shard))) AS routes")
        ),
        [anchors],
    )
    passages = map_batches(
        join_lookup(texts, routes.rows.hint("shuffle_hash"), DOCUMENT_KEY),
        "doc_id long, _text_hash long, start int, shard long, text string",
        partial(_extract_passages, window),
    )
    return store(
        passages.withColumns({"digest": _text_digest(), "bytes": octet_length("text")}),
        [routes],
    )


def _find_repeated_intervals(
    passages: Snapshot, window: int, shard_bytes: int
) -> Snapshot:
    """Return the word intervals to be ``removed`` from each document with repeats. Intervals may overlap."""
    by_shard = (
        passages.rows.select("digest", "shard", "bytes").distinct().groupBy("shard")
    )
    oversized_shards = store(
        by_shard.agg(ceil(F.sum("bytes") / shard_bytes).alias("parts")).where(
            "parts > 1"
        )
    )
    distinct_passages = passages.rows.groupBy("digest", "shard", "text").agg(
        count("*").alias("copies")
    )
    salted = join_lookup(
        distinct_passages,
        broadcast_snapshot_if_small(oversized_shards),
        ["shard"],
        "left",
    ).withColumns(
        {
            "shard": expr("xxhash64(shard, pmod(xxhash64(digest), parts))"),
            "in_part": isnotnull("parts"),
        }
    )
    first_pass = store(_search_passages(salted, window), [oversized_shards])

    part_windows = first_pass.rows.where("text IS NOT NULL").withColumns(
        {"passage": col("digest"), "digest": _text_digest()}
    )
    cross_part_candidates = (
        part_windows.groupBy("digest", "text")
        .agg(F.sum("copies").alias("copies"), expr("min(copies) = 1 AS is_missed"))
        .where("copies > 1 AND is_missed")
        .withColumns({"shard": xxhash64("digest"), "in_part": lit(False)})
    )
    confirmed_digests = _search_passages(cross_part_candidates, window).select("digest")
    cross_part_repeats = join_lookup(
        part_windows.where("copies = 1"), confirmed_digests, ["digest"], "left_semi"
    )
    local_repeats = first_pass.rows.where("text IS NULL").select(
        "digest", "first", "end"
    )
    document_repeats = join_lookup(
        passages.rows.select(*DOCUMENT_KEY, "start", "digest"),
        local_repeats.union(cross_part_repeats.select("passage", "first", "end")),
        ["digest"],
    )
    removed = expr(
        "collect_set(named_struct('start', start + first, 'end', start + end)) AS removed"
    )
    return store(
        document_repeats.groupBy(*DOCUMENT_KEY).agg(removed), [passages, first_pass]
    )


def _search_passages(passages: DataFrame, window: int) -> DataFrame:
    """Return each passage's repeated intervals, plus a row with ``text`` for each distinct window of a shard part."""
    shards = (
        passages.select("shard", "in_part", "digest", "text", "copies")
        .repartition(get_shuffle_partitions(passages.sparkSession), "shard")
        .sortWithinPartitions("shard")
    )
    schema = "digest binary, first int, end int, text string, copies int"
    return map_batches(shards, schema, partial(_search_shards, window))


def _text_digest() -> Column:
    return unhex(substring(sha2("text", 256), 1, 32))


def _find_anchors(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield one row per run of windows sharing an anchor. ``sightings`` is 2 if the anchor recurs within the run."""
    anchor_length = max(window // 3, 1)
    for batch in iter_batch_slices(batches, "text"):
        words = Words.of(batch["text"])
        ngram_hashes = rolling_fingerprints(words.fingerprints(), anchor_length)
        anchor_positions = _sliding_argmin(ngram_hashes, window - anchor_length + 1)[
            words.window_starts(window)
        ]
        window_counts = words.window_counts(window)
        anchors = ngram_hashes[anchor_positions].view(np.int64)
        starts = concat_ranges(0, window_counts)
        run_starts = np.flatnonzero(
            run_start_mask(anchors) | (starts % SHARD_SPAN_WINDOWS == 0)
        )
        run_lengths = np.diff(run_starts, append=len(anchors))
        keys = batch.select(DOCUMENT_KEY).take(
            lengths_to_run_ids(window_counts)[run_starts]
        )
        occurrences = 1 + (
            anchor_positions[run_starts]
            != anchor_positions[run_starts + run_lengths - 1]
        )
        yield *keys.columns, anchors[run_starts], starts[
            run_starts
        ], run_lengths, occurrences


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` values, comparing the upper 32 bits; leftmost on ties."""
    minima = values >> 32 << 32 | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima.astype(np.uint32)


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Merge adjacent runs of windows assigned to the same shard and extract their text."""
    for batch in iter_batch_slices(batches, "text"):
        words = Words.of(batch["text"])
        routes = batch["routes"].flatten()
        doc_indices = lengths_to_run_ids(batch["routes"].value_lengths().to_numpy())
        starts = words.first[doc_indices] + routes.field("start").to_numpy()
        ends = starts + routes.field("windows").to_numpy()
        shards = routes.field("shard")
        first_runs = np.flatnonzero(
            run_start_mask(shards.to_numpy())
            | run_start_mask(doc_indices)
            | (starts != np.roll(ends, 1))
        )
        texts = words.stretches(
            starts[first_runs],
            ends[np.append(first_runs[1:], len(ends)) - 1] + window - 1,
        )
        keys = batch.select(DOCUMENT_KEY).take(doc_indices[first_runs])
        yield *keys.columns, routes.field("start").take(first_runs), shards.take(
            first_runs
        ), texts


def _search_shards(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Query each shard's index with its own passages. Every window matches itself, so a repeat needs two matches."""
    for batch in iter_group_slices(batches, "shard", "text", INDEX_BYTES):
        words = Words.of(batch["text"])
        word_ids = words.numbers()
        frequency_ranks = (
            np.argsort(np.argsort(-np.bincount(word_ids))).astype(np.int32) + 1
        )
        tokens = np.insert(frequency_ranks[word_ids], words.first[1:], SEPARATOR)
        index = FmIndex(
            tokens, np.repeat(batch["copies"].to_numpy() > 1, words.counts + 1), window
        )
        is_repeat = index.matching_statistics(tokens, occurrences=2) >= window
        yield _repeats_by_passage(batch, words, is_repeat, window)
        if batch["in_part"].true_count:
            yield _distinct_windows(batch, words, tokens, is_repeat, window)


def _repeats_by_passage(
    batch: pa.RecordBatch, words: Words, is_repeat: np.ndarray, window: int
) -> tuple:
    repeat_starts = np.flatnonzero(is_repeat)
    offsets = lengths_to_offsets(words.counts + 1)
    starts, ends = _flags_to_intervals(
        interval_mask(repeat_starts, repeat_starts + window, len(is_repeat))
    )
    passage_indices = np.searchsorted(offsets, starts, "right") - 1
    nulls = pa.nulls(len(starts))
    return (
        batch["digest"].take(passage_indices),
        starts - offsets[passage_indices],
        ends - offsets[passage_indices],
        nulls,
        nulls,
    )


def _distinct_windows(
    batch: pa.RecordBatch,
    words: Words,
    tokens: np.ndarray,
    is_repeat: np.ndarray,
    window: int,
) -> tuple:
    """Deduplicate the windows of ``in_part`` passages: one position and text each, with 2 copies if repeated locally."""
    window_counts = words.window_counts(window) * np.asarray(batch["in_part"])
    starts = concat_ranges(lengths_to_offsets(words.counts + 1)[:-1], window_counts)
    unique_indices = np.unique(
        rolling_fingerprints(mix64(tokens), window)[starts], return_index=True
    )[1]
    passage_indices = lengths_to_run_ids(window_counts)[unique_indices]
    positions = concat_ranges(0, window_counts)[unique_indices]
    first_words = words.first[passage_indices] + positions
    normalized_texts = [
        b" ".join(span.split())
        for span in words.stretches(first_words, first_words + window)
    ]
    return (
        batch["digest"].take(passage_indices),
        positions,
        positions + window,
        normalized_texts,
        1 + is_repeat[starts[unique_indices]],
    )


def _flags_to_intervals(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _remove_intervals(texts: pa.Array, removed: pa.ListArray) -> tuple:
    words = Words.of(texts)
    intervals = removed.flatten()
    # Pad each text by one position so that intervals of adjacent texts do not merge.
    offsets = lengths_to_offsets(words.counts + 1)
    shift = np.repeat(offsets[:-1], removed.value_lengths().fill_null(0).to_numpy())
    is_removed = interval_mask(
        shift + intervals.field("start").to_numpy(),
        shift + intervals.field("end").to_numpy(),
        offsets[-1],
    )
    starts, ends = _flags_to_intervals(is_removed)
    text_indices = np.searchsorted(offsets, starts, "right") - 1

    text_ends = words.text_starts[1:] - 1
    removal_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends - text_indices],
        text_ends[text_indices],
    )
    keep_starts = np.sort(np.append(words.text_starts[:-1], removal_ends))
    keep_ends = np.sort(np.append(words.starts[starts - text_indices], text_ends))
    retained_bytes = np.concatenate(
        [
            words.data[start:end]
            for start, end in zip(keep_starts.tolist(), keep_ends.tolist())
        ]
    )
    interval_offsets = np.searchsorted(starts, offsets)
    rewritten = binary_array(
        lengths_to_offsets(keep_ends - keep_starts)[
            interval_offsets + np.arange(len(offsets))
        ],
        retained_bytes,
    )
    with_nulls = rewritten.take(
        pa.array(
            np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
        )
    )
    merged_intervals = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], ends - offsets[text_indices]], ["start", "end"]
    )
    return (
        with_nulls,
        words.counts,
        count_per_segment(is_removed, offsets),
        list_array(interval_offsets, merged_intervals),
    )
