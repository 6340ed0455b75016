"""Streaming aggregations of transfers: per sender, per chain and token, and per address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis, unix_millis, window
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from transferlens.functions.scores import DEFAULT_WEIGHTS, SCORED_FEATURES, Weights
from transferlens.operators.accounts import sender_totals, volume_aggregates
from transferlens.operators.ranking import DEFAULT_TOP_N, top_nodes
from transferlens.operators.running_features import (
    DISTINCT_KEY_SCHEMA,
    TOTALS_SCHEMA,
    feature_totals,
    features_from_totals,
    extract_distinct_count_keys,
)
from transferlens.operators.scoring import score_addresses
from transferlens.schema import build_schema
from transferlens.sources.stored_tables import UnpartitionedTable
from transferlens.streaming.inputs import deduplicate_stream
from transferlens.streaming.job import UpsertJob


class SenderStats(UpsertJob):
    """Maintains the transfer count, total amount and average amount per sender."""

    keys = ("fromAddress",)
    schema = build_schema(
        fromAddress=StringType(),
        tx_count=LongType(),
        total_value=DoubleType(),
        avg_value=DoubleType(),
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return sender_totals(stream_df)


class ChainVolume(UpsertJob):
    """Maintains volume per source chain and token in 1-hour windows of block time, sliding every 15 minutes."""

    keys = ("period_start_ms", "fromChain", "denom")
    schema = build_schema(
        period_start_ms=LongType(),
        fromChain=StringType(),
        denom=StringType(),
        tx_count=LongType(),
        total_value=DoubleType(),
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sliding_window = window(timestamp_millis("timestamp"), "1 hour", "15 minutes")
        volumes_df = stream_df.groupBy(sliding_window, "fromChain", "denom").agg(
            *volume_aggregates()
        )
        return volumes_df.withColumn("period_start_ms", unix_millis("window.start"))


class AddressFeatures(UpsertJob):
    """Maintains the twelve features for each address, with exact distinct counts.

    Each micro-batch updates only the state and rows of the addresses it contains.
    """

    keys = ("address",)
    schema = TOTALS_SCHEMA

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return feature_totals(
            stream_df,
            deduplicate_stream(
                extract_distinct_count_keys(stream_df), DISTINCT_KEY_SCHEMA.names
            ),
        )

    def result(self) -> DataFrame:
        return features_from_totals(self.table.read())


class TopNodes(AddressFeatures):
    """Publishes the top-ranked addresses after each micro-batch.

    All addresses are rescored each time, since a new minimum or maximum also changes the scores of inactive ones.
    """

    leaderboard_schema = build_schema(
        rank=IntegerType(),
        address=StringType(),
        final_score=DoubleType(),
        tier=StringType(),
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weights: Weights = DEFAULT_WEIGHTS,
        top_n: int = DEFAULT_TOP_N,
    ):
        super().__init__(spark, folder)
        self.weights = weights
        self.top_n = top_n
        self.leaderboard = UnpartitionedTable(
            spark, f"{self.folder}/leaderboard", self.leaderboard_schema
        )

    def store(self, batch_df: DataFrame, tag: str) -> None:
        super().store(batch_df, tag)
        features_df = super().result().select("address", *SCORED_FEATURES)
        self.leaderboard.replace(
            top_nodes(score_addresses(features_df, self.weights), self.top_n)
        )

    def result(self) -> DataFrame:
        return self.leaderboard.read()
