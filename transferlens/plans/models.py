"""Query plans for machine learning models. Predictive models also write and log holdout evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from transferlens.functions.time import Day
from transferlens.graph.address_graph import AddressGraph
from transferlens.jobs import models
from transferlens.learning import embeddings, unsupervised, weights
from transferlens.operators.features import address_features
from transferlens.operators.scoring import score_transfers
from transferlens.plans.standing import TARGET_ADDRESS, FORECAST_START, HOLDOUT_START
from transferlens.runtime.scratch import materialize, new_scratch_path
from transferlens.sources.tables import load_table, load_transfers, table_path


def bot_classifier(
    spark: SparkSession, data_dir: str, *, holdout_from: Day = HOLDOUT_START
) -> DataFrame:
    """Train a classifier on analyst labels and predict the probability that each address is a bot."""
    source = table_path(data_dir, "transfers")
    labels = load_table(spark, data_dir, "address_labels")
    return models.classify_bots(
        spark, source, new_scratch_path(spark, "bots"), labels, holdout_from
    ).rows


def address_kind_classifier(
    spark: SparkSession, data_dir: str, *, holdout_from: Day = HOLDOUT_START
) -> DataFrame:
    """Train a classifier on analyst labels and predict the owner type of each address."""
    source = table_path(data_dir, "transfers")
    labels = load_table(spark, data_dir, "address_labels")
    return models.classify_kinds(
        spark, source, new_scratch_path(spark, "kinds"), labels, holdout_from
    ).rows


def fit_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three ranking weights so the score best separates labelled bots from other addresses."""
    scores = score_transfers(load_transfers(spark, data_dir))
    return weights.fit_score_weights(
        scores, load_table(spark, data_dir, "address_labels")
    )


def address_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses into eight behavioural segments, an unsupervised alternative to the four tiers."""
    return unsupervised.address_segments(
        address_features(load_transfers(spark, data_dir))
    )


def address_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each address from its features."""
    return unsupervised.address_anomalies(
        address_features(load_transfers(spark, data_dir))
    )


def next_week_senders(
    spark: SparkSession, data_dir: str, *, start: Day = FORECAST_START
) -> DataFrame:
    """Predict the probability that each sender sends again in the next week."""
    return models.forecast_senders(
        spark,
        table_path(data_dir, "transfers"),
        new_scratch_path(spark, "senders"),
        start,
    ).rows


def next_counterparties(
    spark: SparkSession, data_dir: str, *, start: Day = FORECAST_START
) -> DataFrame:
    """Predict the 10 most likely new receivers for each sender."""
    return models.forecast_payees(
        spark,
        table_path(data_dir, "transfers"),
        new_scratch_path(spark, "payees"),
        start,
    ).rows


def address_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a low-dimensional embedding for each address from the transfer graph."""
    return embeddings.address_embeddings(
        AddressGraph.from_transfers(load_transfers(spark, data_dir))
    )


def nearest_addresses(
    spark: SparkSession, data_dir: str, *, address: str = TARGET_ADDRESS
) -> DataFrame:
    """Return the 10 nearest neighbours of an address in the graph embedding space."""
    return embeddings.nearest_addresses(
        materialize(address_embeddings(spark, data_dir)), address
    )
