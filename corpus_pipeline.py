"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and processes the full
output of the previous stage. All but the last return the ``documents`` columns and drop any others. Every
stage accepts an empty table and nulls in any column.

    python corpus_pipeline.py --data-dir data/ --output out/corpus
"""

import argparse
import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from transferlens.llm.corpus import read_corpus_table, store
from transferlens.llm.near_dedup import drop_near_duplicates
from transferlens.llm.packing import pack_documents
from transferlens.llm.pii import default_span_model, redact_personal_data
from transferlens.llm.quality import assess_quality
from transferlens.llm.queries import line_model
from transferlens.llm.stages import publish_stages
from transferlens.llm.substring_dedup import remove_repeats
from transferlens.runtime.scratch import scratch_scope
from transferlens.runtime.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    The line model is trained on the dataset's labels.
    """
    model = line_model(spark, sf_dir)
    return (
        assess_quality(docs.select(*DOCUMENT_COLUMNS), model)
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id in each near-duplicate cluster.

    Documents are clustered by five-word shingle similarity with a threshold of 0.8.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages of 35 or more words, and drop documents that become empty as a result."""
    deduped_df = remove_repeats(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_n_chars(deduped_df.where("n_removed = 0 OR n_removed < n_words"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholders. No rows are dropped."""
    return _recompute_n_chars(
        redact_personal_data(docs.select(*DOCUMENT_COLUMNS), default_span_model(spark))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences. Return one row per document chunk."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_quality),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("pii_redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    snapshot = None
    for _, stage in STAGES:
        with scratch_scope() as scope:
            snapshot = scope.keep(
                store(stage(spark, docs, sf_dir), replacing=[snapshot])
            )
        docs = snapshot.rows
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Keep every stage's table under the output folder, resuming an unfinished run, and print what each holds."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents.parquet and maybe labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' tables; a new one for each input",
    )
    args = parser.parse_args(arguments)
    for report in publish_stages(build_session(), STAGES, args.data_dir, args.output):
        print(json.dumps(asdict(report)))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    main()
