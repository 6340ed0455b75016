"""Run a pipeline of stages over a corpus, checkpointing each so an interrupted job resumes after the last completed stage."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from transferlens.llm.corpus import low_footprint_writes, read_corpus_table
from transferlens.runtime import files
from transferlens.runtime.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageReport:
    """Summary of a stage's output. ``chars`` sums ``n_chars``, if present; ``reused`` is true if a previous run wrote it."""

    stage: str
    path: str
    rows: int
    chars: int | None
    reused: bool


def publish_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str, output: str
) -> list[StageReport]:
    """Apply ``stages`` in order to the dataset's ``documents``, writing each result to ``<output>/<number>_<name>``.

    Each table is renamed to its final path only once it is complete, and stages whose table exists are skipped.
    Repeating the call therefore resumes an interrupted job. Use a new ``output`` if the documents or stages change.
    """
    docs_df = read_corpus_table(spark, data_dir, "documents")
    reports = []
    for number, (name, stage) in enumerate(stages, 1):
        path = f"{output.rstrip('/')}/{number}_{name}"
        output_exists = files.exists(spark, path)
        if not output_exists:
            staging_dir = files.ManagedDirectory(spark, output, "_unfinished")
            try:
                with scratch_scope(), low_footprint_writes(spark):
                    stage(spark, docs_df, data_dir).write.parquet(staging_dir.path)
                files.rename(spark, staging_dir.path, path)
            finally:
                staging_dir.remove()
        docs_df = spark.read.parquet(path)
        n_rows, n_chars = docs_df.select(
            count("*"), F.sum("n_chars") if "n_chars" in docs_df.columns else lit(None)
        ).first()
        reports.append(StageReport(name, path, n_rows, n_chars, output_exists))
    return reports
