import pytest

import corpus_pipeline
from tests.comparison import count_snapshots
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic test data, including the email address.
CLEAN = prose(1, 120)
COPIED = prose(2, 300)
PASSAGE = prose(3, 60)
LONG = prose(4, 30_000)
TEXTS = {
    1: CLEAN,
    2: COPIED,
    3: COPIED,
    4: apply_random_edits(COPIED, 2, seed=0),
    5: f"{prose(5, 80)}\n{PASSAGE}",
    6: f"{PASSAGE}\n{prose(6, 80)}",
    7: PASSAGE,
    8: f"{prose(8, 40)} Write to ann@example.org today.",
    9: " | ".join(plain.words(prose(9, 80))),
    10: LONG,
    None: prose(11, 50),
    **dict(enumerate(EDGE_CASE_TEXTS, 20)),
}


def run_stages(spark, rows, data_dir, output_dir):
    """Run all pipeline stages and return the output of each.

    Each stage's input gets extra columns whose names conflict with those the operators use.
    """
    docs_df, outputs = table(spark, rows, SCHEMA), []
    for name, stage in corpus_pipeline.STAGES:
        stage(
            spark,
            with_conflicting_columns(docs_df, "kept spans removed length"),
            data_dir,
        ).write.parquet(f"{output_dir}/{name}")
        docs_df = spark.read.parquet(f"{output_dir}/{name}")
        outputs.append(docs_df)
    return outputs


@pytest.fixture(scope="module")
def outputs(spark, small_data, tmp_path_factory):
    rows = [
        (doc_id, text, None, "made-up", None if text is None else len(text))
        for doc_id, text in TEXTS.items()
    ]
    return run_stages(
        spark, [*rows, rows[0]], small_data, tmp_path_factory.mktemp("stages")
    )


def test_each_stage_drops_only_expected_documents(outputs):
    ids_by_stage = [
        sorted(row.doc_id or 0 for row in output_df.collect())
        for output_df in outputs[:4]
    ]
    assert ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 5, 6, 7, 8, 10],
        [0, 1, 2, 5, 6, 7, 8, 10],
        *[[0, 1, 2, 5, 6, 8, 10]] * 2,
    ]


def test_removes_only_duplicate_passages_and_pii_from_texts(outputs):
    rows = outputs[3].collect()
    changed_texts = {
        5: f"{prose(5, 80)}\n",
        6: prose(6, 80),
        8: f"{prose(8, 40)} Write to [EMAIL] today.",
    }
    assert {row.doc_id: row.text for row in rows} == {
        doc_id: TEXTS[doc_id] for doc_id in (None, 1, 2, 10)
    } | changed_texts
    assert all(
        (row.n_chars, row.lang, row.source) == (len(row.text), None, "made-up")
        for row in rows
    )
    assert all(
        output_df.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        for output_df in outputs[:4]
    )


def test_final_stage_packs_all_remaining_tokens(outputs, tokenizer):
    token_counts = {
        row.doc_id: len(tokenizer.encode(row.text).ids) + 1
        for row in outputs[3].collect()
    }
    assert dict(outputs[4].groupBy("doc_id").sum("length").collect()) == token_counts


def test_all_stages_handle_empty_input(spark, small_data, tmp_path):
    assert [
        output_df.count() for output_df in run_stages(spark, [], small_data, tmp_path)
    ] == [0] * 5


def test_full_run_retains_only_result_snapshot(spark, small_data):
    snapshots_before = count_snapshots(spark)
    packed_df = corpus_pipeline.run(spark, small_data)
    assert 700 < packed_df.select("doc_id").distinct().count() < 900
    assert count_snapshots(spark) == snapshots_before + 1
