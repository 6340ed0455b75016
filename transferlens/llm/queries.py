"""Queries that run each operator over a full table in a dataset directory, replacing long outputs with digests."""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    lit,
    regexp_replace,
    sha1,
    sha2,
    transform,
    trim,
)

from transferlens.llm import (
    bpe,
    embedding_dedup,
    html_extraction,
    near_dedup,
    packing,
    pii,
    quality,
    substring_dedup,
    warc_archive,
)
from transferlens.llm.batches import unpack_list_array
from transferlens.llm.corpus import read_corpus_table
from transferlens.llm.line_crf import ChainCrf
from transferlens.llm.words import WHITE_SPACE
from transferlens.runtime import files
from transferlens.runtime.scratch import new_scratch_path
from transferlens.sources.tables import table_path

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id <> original THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 1000 AND page_id <> original THEN original END AS refers_to
FROM payloads
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, vec_id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS (
    SELECT * FROM numbered
    WHERE vec_id IS NOT NULL AND len([x FOR x IN vector IF x <> 0]) > 0
      AND len([x FOR x IN vector IF isfinite(x)]) = len(vector)
), links AS MATERIALIZED (
    SELECT a.row_id AS src, b.row_id AS dst
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.row_id <> b.row_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached AS (
    SELECT row_id, vec_id AS other FROM numbered
    UNION
    SELECT dst, other FROM reached JOIN links ON src = row_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE src = row_id) AS n_links, min(other) AS component_id,
       min(other) IS NOT DISTINCT FROM vec_id AS kept
FROM numbered JOIN reached USING (row_id)
GROUP BY row_id, vec_id
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT row_id, len(words) AS last_place, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT *, CASE WHEN place + 34 <= last_place THEN string_agg(word, ' ') OVER onward END AS passage
    FROM places
    WINDOW onward AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT row_id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (row_id)
GROUP BY row_id, doc_id
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingled AS MATERIALIZED (
    SELECT row_id, doc_id, CASE WHEN len(words) > 0 THEN list_distinct([
        concat_ws(' ', words[i], words[i + 1], words[i + 2]) FOR i IN generate_series(1, greatest(len(words) - 2, 1))
    ]) ELSE [] END AS shingles, len(shingles) AS n_shingles
    FROM texts
), held AS (
    SELECT row_id, doc_id, n_shingles, unnest(shingles) AS shingle FROM shingled WHERE doc_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.row_id, a.doc_id, a.n_shingles, b.row_id, b.doc_id, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM shingled
    UNION
    SELECT dst, other FROM reached JOIN links ON src = doc_id
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) IS NOT DISTINCT FROM doc_id AS kept
FROM shingled LEFT JOIN reached USING (doc_id)
GROUP BY row_id, doc_id, n_shingles
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and connected component at a cosine similarity threshold of 0.95."""
    return embedding_dedup.near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each page as a WARC record, then read the archive back and summarize the reconstructed records."""
    path = new_scratch_path(spark, "archive")
    warc_archive.archive_pages(read_corpus_table(spark, data_dir, "pages"), path)
    record = col("record")
    return warc_archive.read_archive(spark, path).select(
        warc_archive.warc_field(record, warc_archive.PAGE_ID_FIELD)
        .cast("long")
        .alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        warc_archive.warc_field(record, "WARC-Type").alias("record_type"),
        warc_archive.warc_field(record, warc_archive.REFERS_TO_PAGE_FIELD)
        .cast("long")
        .alias("refers_to"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    return html_extraction.extract_main_text(pages_df).select(
        "page_id", "url", "text", "n_chars"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return bpe.with_token_columns(
        _read_texts(spark, data_dir), schema, _round_trip_digests
    ).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter flags, using a line model trained on the labels."""
    scored_df = quality.assess_quality(
        _read_texts(spark, data_dir), line_model(spark, data_dir)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def line_model(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Fit the quality model to the dataset's labels, or return the untrained model if there is no labels table."""
    if not files.exists(spark, table_path(data_dir, "labels")):
        return quality.UNTRAINED_MODEL
    return quality.fit_line_model(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a digest of the remaining text."""
    normalized_text = trim(
        regexp_replace("text", rf"{WHITE_SPACE}{{2,}}|[\x09-\x0D]", " ")
    )
    return substring_dedup.remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each document chunk."""
    return packing.pack_documents(_read_texts(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 3-word shingles and a Jaccard threshold of 0.85."""
    return near_dedup.find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, similarity=0.85
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the rule-based spans."""
    pii_df = pii.find_personal_data(
        _read_texts(spark, data_dir), pii.default_span_model(spark)
    )
    count_cols = (
        expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}")
        for kind in pii.RULE_KINDS
    )
    rule_spans = F.filter("spans", lambda span: span["kind"].isin(*pii.RULE_KINDS))
    return pii_df.select(
        "doc_id",
        *count_cols,
        sha2(_format_spans(rule_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _round_trip_digests(codec: bpe.Codec, lists: pa.ListArray) -> list:
    offsets, token_ids = unpack_list_array(lists)
    token_ids = token_ids.astype("<u4")
    return [
        lists.value_lengths(),
        [
            hashlib.sha256(token_ids[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ],
        [hashlib.sha256(text.encode()).hexdigest() for text in codec.decode(lists)],
    ]
