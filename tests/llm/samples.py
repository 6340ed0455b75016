"""Test data builders for the corpus operators. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "an ble ch é ed en er ha ing ion ly nd ñ on or ou re sh st th ü".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words ",
    "\n\nline\n\nline\nline \n",
    "no\xa0break\u2003space\x1cand\x00null \ufeffmark",
    "😀 astral 𝒳 and 漢字 の 文",
    "x" * 5000,
    "again " * 80,
]


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words with occasional line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 16 + [", ", ". ", ". ", ".\n"]
    body = "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(num_words)
    )
    return body.rstrip(" ,.\n") + "."


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(3)


def make_documents_df(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    return table(
        spark, list(zip(ids or range(len(texts)), texts)), "doc_id long, text string"
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses, plus a non-colliding ``extra`` column."""
    return df.withColumns(
        {name: lit("mine") for name in [*column_names.split(), "extra"]}
    )


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))
