"""Tests for model accuracy on held-out data, absence of data leakage, and agreement with NumPy reference results."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.builders import make_dataframe, transfer
from tests.comparison import assert_same_rows
from tests.plain_graph import ReferenceGraph
from transferlens.functions.scores import COMPONENT_COLUMNS
from transferlens.functions.time import MS_PER_DAY, day_start_ms
from transferlens.graph.address_graph import AddressGraph
from transferlens.learning import classifiers, embeddings, unsupervised
from transferlens.learning.new_payees import next_counterparties
from transferlens.learning.returning_senders import next_week_senders
from transferlens.learning.weights import fit_score_weights
from transferlens.operators.features import address_features
from transferlens.operators.records import conform_to_schema
from transferlens.operators.scoring import score_transfers
from transferlens.plans.standing import FORECAST_START, HOLDOUT_START
from transferlens.schema import FEATURE_COLUMNS, TABLE_SCHEMAS
from transferlens.sources.tables import load_table, load_transfers

FORECAST_MS = day_start_ms(FORECAST_START)


def to_pandas_by_address(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("address").sort_index()


def roc_area(scores: pd.Series, is_positive) -> float:
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def load_expected_labels(spark, data_dir: str) -> pd.DataFrame:
    labels = to_pandas_by_address(
        load_table(spark, data_dir, "address_labels")
    ).groupby("address")
    label_summary = labels.agg(
        label=("label", "first"), kinds=("label", "nunique"), last=("labeled_on", "max")
    )
    return label_summary[label_summary.kinds == 1].assign(
        held_out=lambda df: df["last"].astype(str) >= HOLDOUT_START
    )


def load_inputs(spark, data_dir: str):
    return load_transfers(spark, data_dir), load_table(
        spark, data_dir, "address_labels"
    )


def load_inputs_with_huge_amounts(spark, data_dir: str):
    """Load the inputs and add transfers between training addresses with amounts that overflow float32."""
    transfers, labels = load_inputs(spark, data_dir)
    train_addresses = load_expected_labels(spark, data_dir).query("not held_out").index
    huge_transfers = [
        transfer(train_addresses[i % 3], train_addresses[i + 3], amount=amount)
        for i, amount in enumerate([1e308, 1e39, 1e77, 1e308])
    ]
    return (
        transfers.unionByName(conform_to_schema(make_dataframe(spark, huge_transfers))),
        labels,
    )


def test_bot_classifier_has_high_auc_on_holdout(spark, large_data):
    predictions, metrics = classifiers.bot_classifier(
        *load_inputs_with_huge_amounts(spark, large_data), HOLDOUT_START
    )
    holdout = to_pandas_by_address(predictions).join(
        load_expected_labels(spark, large_data).query("held_out"), how="inner"
    )
    auc = roc_area(holdout.bot_probability, holdout.label == "bot")
    assert auc > 0.95
    assert metrics.first().roc_area == pytest.approx(auc, abs=1e-3)


def test_kind_classifier_has_high_accuracy_and_recall_on_holdout(spark, large_data):
    predictions, metrics = classifiers.address_kind_classifier(
        *load_inputs_with_huge_amounts(spark, large_data), HOLDOUT_START
    )
    holdout = to_pandas_by_address(predictions).join(
        load_expected_labels(spark, large_data).query("held_out"), how="inner"
    )
    is_correct = holdout.predicted_label == holdout.label
    mean_recall = is_correct.groupby(holdout.label).mean().mean()
    assert is_correct.mean() > 0.9 and mean_recall > 0.85
    assert tuple(metrics.first()) == pytest.approx(
        (len(holdout), is_correct.mean(), mean_recall)
    )


def test_kind_classifier_learns_all_classes_with_high_cardinality_labels(spark):
    # Classes differ in receiver count and transfer amount. The last class has the fewest examples.
    kinds = {
        f"x.{kind}.{member}": kind
        for kind in range(130)
        for member in range(3 if kind == 129 else 6)
    }
    rows = [
        transfer(address, f"shop.{i}", amount=kind + 1.0)
        for address, kind in kinds.items()
        for i in range(kind % 13 + 1)
    ]
    labels = [
        {"address": address, "label": f"kind {kind}", "labeled_on": dt.date(2024, 2, 1)}
        for address, kind in kinds.items()
    ]
    inputs = make_dataframe(spark, rows), make_dataframe(
        spark, labels, TABLE_SCHEMAS["address_labels"]
    )
    predicted = to_pandas_by_address(
        classifiers.address_kind_classifier(*inputs, HOLDOUT_START).rows
    ).predicted_label
    assert predicted[list(kinds)].tolist() == [label["label"] for label in labels]


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_data):
    transfers, labels = load_inputs(spark, awkward_data)
    expected_labels = load_expected_labels(spark, awkward_data)
    predictions = classifiers.bot_classifier(transfers, labels, HOLDOUT_START).rows
    splits = to_pandas_by_address(predictions).split
    assert splits.equals(
        expected_labels.held_out.map({True: "test", False: "train"})
        .reindex(splits.index)
        .fillna("unlabelled")
    )

    is_held_out = col("address").isin(list(expected_labels.query("held_out").index))
    altered_labels = labels.withColumn(
        "label", when(is_held_out, "bot").otherwise(col("label"))
    )
    assert_same_rows(
        classifiers.bot_classifier(transfers, altered_labels, HOLDOUT_START).rows,
        predictions,
    )


def test_kind_classifier_predicts_null_without_training_labels(spark):
    empty_labels = make_dataframe(spark, [], TABLE_SCHEMAS["address_labels"])
    predictions, _ = classifiers.address_kind_classifier(
        make_dataframe(spark, [transfer("x.a", None)]), empty_labels, HOLDOUT_START
    )
    assert tuple(predictions.first()) == ("x.a", "unlabelled", None)


def test_fitted_weights_match_least_squares_solution(spark, small_data):
    transfers, labels = load_inputs(spark, small_data)
    scores = score_transfers(transfers)
    examples = to_pandas_by_address(scores).join(
        load_expected_labels(spark, small_data), how="inner"
    )
    design_matrix = np.c_[
        examples[list(COMPONENT_COLUMNS)] / 100, np.ones(len(examples))
    ]
    solution, (squared_error,), *_ = np.linalg.lstsq(
        design_matrix, (examples.label == "bot").astype(float)
    )
    expected = (len(examples), *solution, np.sqrt(squared_error / len(examples)))
    assert tuple(fit_score_weights(scores, labels).first()) == pytest.approx(
        expected, rel=1e-8
    )


@pytest.mark.parametrize("third", ["0.1D", "id * 0.1D + id * id"])
def test_weights_are_null_when_design_matrix_is_rank_deficient(spark, third):
    scores = spark.range(7).selectExpr(
        "string(id)", "double(id)", "double(id * id)", third
    )
    labels = spark.range(7).selectExpr(
        "string(id) AS address", "'bot' AS label", "current_date() AS labeled_on"
    )
    assert tuple(
        fit_score_weights(scores.toDF("address", *COMPONENT_COLUMNS), labels).first()
    ) == (7, *[None] * 5)


def test_anomaly_scores_are_mahalanobis_distances(spark, awkward_data):
    features = address_features(load_transfers(spark, awkward_data))
    log_features = np.log1p(to_pandas_by_address(features).to_numpy(float))
    centred = log_features - log_features.mean(axis=0)
    inverse_cov = np.linalg.inv(
        np.cov(log_features.T, bias=True) + 0.001 * np.eye(len(FEATURE_COLUMNS))
    )
    expected = np.sqrt((centred @ inverse_cov * centred).sum(axis=1))
    assert to_pandas_by_address(
        unsupervised.address_anomalies(features)
    ).anomaly_score.to_numpy() == pytest.approx(expected)


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, small_data):
    features = address_features(load_transfers(spark, small_data))
    log_features = np.log1p(to_pandas_by_address(features))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    segments = to_pandas_by_address(unsupervised.address_segments(features))
    centroids = points.groupby(segments.segment).mean().to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments.segment).mean() > 0.97
    assert (
        squared_distances[np.arange(len(segments)), segments.segment].sum()
        < 0.3 * (points**2).sum().sum()
    )
    assert segments.segment_size.equals(
        segments.groupby("segment").segment.transform("size")
    )


def test_addresses_with_identical_features_share_one_segment(spark):
    features = address_features(
        make_dataframe(spark, [transfer("x.a", "x.b"), transfer("x.b", "x.a")])
    )
    assert [row[1:] for row in unsupervised.address_segments(features).collect()] == [
        (0, 2),
        (0, 2),
    ]


def test_returning_sender_forecast_has_high_auc_and_is_calibrated(spark, large_data):
    transfers = load_transfers(spark, large_data)
    predictions, metrics = next_week_senders(transfers, FORECAST_START)
    forecast = to_pandas_by_address(predictions)
    next_week_transfers = transfers.where(
        col("timestamp").between(FORECAST_MS, FORECAST_MS + 7 * MS_PER_DAY - 1)
    )
    did_send = forecast.index.isin(
        [
            row.fromAddress
            for row in next_week_transfers.select("fromAddress").distinct().collect()
        ]
    )
    auc = roc_area(forecast.send_probability, did_send)
    assert auc > 0.82 and abs(forecast.send_probability.mean() - did_send.mean()) < 0.06
    assert metrics.first().roc_area == pytest.approx(auc, abs=1e-3)


def test_payee_recommendations_beat_popularity_baseline(spark, large_data):
    transfers = load_transfers(spark, large_data)
    recommendations, metrics = next_counterparties(transfers, FORECAST_START)
    future_pairs = set(
        transfers.where(col("timestamp") >= FORECAST_MS)
        .select("fromAddress", "toAddress")
        .collect()
    )
    metrics_row = metrics.first()
    assert metrics_row.hits == len(
        future_pairs & set(recommendations.select("address", "candidate").collect())
    )
    assert metrics_row.hits > 1.5 * metrics_row.baseline_hits > 0


def test_every_sender_gets_all_eligible_candidates_up_to_limit(spark):
    rng = random.Random(3)
    addresses = [f"x.{i}" for i in range(14)]
    history = [
        transfer(sender, payee)
        for out_degree, sender in enumerate(addresses)
        for payee in rng.sample(addresses, out_degree)
    ]
    ignored = [
        transfer("x.1", "undated", timestamp=None),
        transfer("self", "self"),
        transfer(None, "orphan"),
    ]
    recommendations, _ = next_counterparties(
        make_dataframe(spark, history + ignored), FORECAST_START
    )
    ranks_by_sender = defaultdict(dict)
    for sender, rank, candidate in recommendations.collect():
        ranks_by_sender[sender][candidate] = rank
    reference = ReferenceGraph(history)
    for sender in reference.addresses:
        eligible = (
            set(reference.addresses) - reference.receivers[sender] - {sender}
            if reference.receivers[sender]
            else set()
        )
        assert ranks_by_sender[sender].keys() <= eligible
        assert sorted(ranks_by_sender[sender].values()) == list(
            range(1, min(len(eligible), 10) + 1)
        )


def test_recommendations_match_brute_force_on_graph_with_hub(spark):
    rng = random.Random(6)
    addresses = [f"x.{i}" for i in range(150)]
    pairs = [
        *(("hub", address) for address in addresses),
        *((address, "sink") for address in addresses[:60]),
    ]
    history = [
        transfer(*pair)
        for pair in pairs
        + [rng.sample(addresses, 2) for _ in range(200)]
        + rng.choices(pairs, k=90)
    ]
    reference = ReferenceGraph(history)
    in_degrees = Counter(receiver for _, receiver in reference.weights)
    undirected_weights = {
        a: {
            b: reference.weights[a, b] + reference.weights[b, a]
            for b in reference.links[a]
        }
        for a in reference.addresses
    }
    shares = {
        a: Counter({b: weight / sum(edges.values()) for b, weight in edges.items()})
        for a, edges in undirected_weights.items()
    }

    def sort_key(sender, candidate):
        two_hop_score = max(
            share * shares[via][candidate] for via, share in shares[sender].items()
        )
        return (
            -max(
                0.5 * shares[sender][candidate],
                two_hop_score,
                in_degrees[candidate] / len(reference.weights),
            ),
            -in_degrees[candidate],
            candidate,
        )

    expected = [
        (sender, rank, candidate)
        for sender, payees in reference.receivers.items()
        for rank, (*_, candidate) in enumerate(
            sorted(
                sort_key(sender, other)
                for other in {*reference.addresses} - payees - {sender}
            )[:10],
            1,
        )
    ]
    assert sorted(
        next_counterparties(
            make_dataframe(spark, history), FORECAST_START
        ).rows.collect()
    ) == sorted(expected)


@pytest.mark.parametrize("forecast", [next_week_senders, next_counterparties])
def test_future_and_undated_transfers_do_not_leak_into_forecast(
    spark, awkward_data, forecast
):
    transfers = load_transfers(spark, awkward_data)
    history = transfers.where(col("timestamp") < FORECAST_MS).repartition(3)
    assert_same_rows(
        forecast(transfers, FORECAST_START).rows, forecast(history, FORECAST_START).rows
    )


def test_embedding_nearest_neighbours_are_in_same_community(spark):
    rng = random.Random(2)

    def sample_member(community: str) -> str:
        return f"{community}.{rng.randrange(30)}"

    communities = "abcdefghijklmnopqrst"
    intra_community = [
        transfer(sample_member(community), sample_member(community))
        for community in communities * 120
    ]
    inter_community = [
        transfer(
            sample_member(rng.choice(communities)),
            sample_member(rng.choice(communities)),
        )
        for _ in range(100)
    ]
    graph = AddressGraph.from_transfers(
        make_dataframe(
            spark, [*intra_community, *inter_community, transfer("alone", None)]
        )
    )
    embeddings_df = embeddings.address_embeddings(graph)

    embeddings_pdf = to_pandas_by_address(embeddings_df)
    vectors = np.stack(embeddings_pdf.embedding)
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)
    nearest = (vectors @ vectors.T - 2 * np.eye(len(embeddings_pdf))).argmax(axis=1)
    assert (
        embeddings_pdf.index.str[:2] == embeddings_pdf.index[nearest].str[:2]
    ).mean() > 0.95
    assert {
        row.address[:2]
        for row in embeddings.nearest_addresses(embeddings_df, "c.1", 5).collect()
    } == {"c."}
