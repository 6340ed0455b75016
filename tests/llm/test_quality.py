from itertools import product

import numpy as np

from tests.comparison import get_final_plan
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from transferlens.llm import queries
from transferlens.llm.corpus import read_corpus_table
from transferlens.llm.line_crf import ChainCrf
from transferlens.llm.quality import UNTRAINED_MODEL, assess_quality, fit_line_model


def counts(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )


def test_quality_counts_match_reference_on_full_table(spark, small_data, small_texts):
    rows = collect_sorted_by_id(queries.document_quality(spark, small_data))
    assert list(map(counts, rows)) == list(map(plain.quality_counts, small_texts))
    assert all(
        row.base_failed == (row.n_words < 10 or 5 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_assesses_edge_case_long_and_duplicate_texts_independently(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a|b\r\na|b\n a|b\na|b",
        prose(1, 250_000),
        prose(2, 50),
        prose(2, 50),
    ]
    assessed_df = assess_quality(
        with_conflicting_columns(
            make_documents_df(spark, texts), "kept n_words content_share"
        )
    )
    rows = collect_sorted_by_id(assessed_df)
    assert list(map(counts, rows)) == list(map(plain.quality_counts, texts))
    assert [row.kept for row in rows] == [False] * (len(texts) - 3) + [True] * 3
    assert [(row.text, row.extra) for row in rows] == [(text, "mine") for text in texts]
    plan = get_final_plan(assessed_df.where("kept"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_content_share_determines_whether_document_is_kept(spark):
    article = prose(3, 60).replace("\n", " ")
    menus = [" | ".join(prose(seed, 25).upper().split()) for seed in range(5)]
    mostly_article = f"{menus[0]}\n\n{article}\n{menus[1][:40]}"
    mostly_menus = "\n".join([*menus, article])
    article_row, menus_row = collect_sorted_by_id(
        assess_quality(make_documents_df(spark, [mostly_article, mostly_menus]))
    )
    assert (article_row.boilerplate_lines, article_row.kept) == ([0, 3], True)
    assert (menus_row.boilerplate_lines, menus_row.base_failed, menus_row.kept) == (
        [0, 1, 2, 3, 4],
        False,
        False,
    )


def test_fitted_model_classifies_held_out_documents(spark, large_data):
    docs_df, labels_df = (
        read_corpus_table(spark, large_data, name) for name in ("documents", "labels")
    )
    model = fit_line_model(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_documents=1000
    )
    held_out_df = assess_quality(
        docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), model
    ).where("NOT base_failed")
    keep_rate_by_label = dict(
        held_out_df.selectExpr("quality", "double(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] >= 0.995 and keep_rate_by_label[0] <= 0.03


def test_falls_back_to_untrained_model_without_usable_labels_or_documents(
    spark, tmp_path
):
    assert queries.line_model(spark, str(tmp_path)) is UNTRAINED_MODEL
    labels_df = table(
        spark, [(0, 1), (1, None), (None, 0), (2, 0)], "doc_id long, quality int"
    )
    assert (
        fit_line_model(
            make_documents_df(spark, [prose(1, 30), prose(2, 30), None]), labels_df
        )
        is UNTRAINED_MODEL
    )
    assert fit_line_model(make_documents_df(spark, []), labels_df) is UNTRAINED_MODEL
    assert assess_quality(make_documents_df(spark, [])).collect() == []


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    for _ in range(30):
        model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
        features = rng.normal(size=(8, 3))
        labellings = np.array(list(product((0, 1), repeat=8)))
        scores = labellings @ features @ model.weights + model.transitions[
            labellings[:, :-1], labellings[:, 1:]
        ].sum(1)
        decoded = model.decode(np.vstack([features, features]), np.array([0, 8, 8, 16]))
        assert decoded.tolist() == 2 * labellings[scores.argmax()].tolist()


def test_decode_breaks_ties_in_favor_of_content():
    assert (
        ChainCrf(np.zeros(1), np.zeros((2, 2)))
        .decode(np.ones((3, 1)), np.array([0, 3]))
        .all()
    )


def test_training_learns_label_transitions():
    rng = np.random.default_rng(1)
    labels = np.cumsum(rng.random((400, 20)) < 0.05, axis=1) % 2 ^ rng.integers(
        2, size=(400, 1)
    )
    features = (labels - 0.5 + rng.normal(0, 0.7, labels.shape))[:, :, None]
    model = ChainCrf(np.zeros(1), np.zeros((2, 2))).fitted(features[:200], labels[:200])
    decoded = model.decode(features[200:].reshape(-1, 1), np.arange(0, 4001, 20))
    assert (
        np.mean(decoded == labels[200:].ravel())
        > 0.9
        > np.mean((features[200:, :, 0] > 0) == labels[200:]) + 0.1
    )
