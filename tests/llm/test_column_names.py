import pytest
from pyspark.sql.functions import col, length

from tests.llm.samples import make_documents_df, prose, with_conflicting_columns
from transferlens.llm import (
    bpe,
    html_extraction,
    near_dedup,
    packing,
    quality,
    substring_dedup,
)

CONFLICTING_NAMES = "_computed _TEXT_HASH _lookup_doc_id _item _place _slab running count first meta.source odd`name"

OPERATORS = {
    "quality": quality.assess_quality,
    "near copies": near_dedup.drop_near_duplicates,
    "repeats": substring_dedup.remove_repeats,
    "tokens": bpe.encode_documents,
    "articles": lambda df: html_extraction.extract_main_text(
        df.withColumn("html", col("text"))
    ),
    "packing": lambda df: packing.pack_pieces(df.withColumn("length", length("text"))),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_preserves_columns_named_like_internal_columns_or_nested_fields(
    spark, operator
):
    input_df = with_conflicting_columns(
        make_documents_df(spark, [prose(1, 60), prose(1, 60), prose(2, 60)], [1, 1, 2]),
        CONFLICTING_NAMES,
    )
    rows = operator(input_df).collect()
    assert {row.doc_id for row in rows} == {1, 2}
    assert {row[name] for row in rows for name in CONFLICTING_NAMES.split()} == {"mine"}
