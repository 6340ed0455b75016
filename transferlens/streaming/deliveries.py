"""Streaming jobs that process an indexer's delivery feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, unix_millis, when
from pyspark.sql.types import LongType, StringType

from transferlens.functions.time import MS_PER_HOUR, time_bucket
from transferlens.operators.feed import has_transfer_key, latest_delivery_agg
from transferlens.runtime.session import cached
from transferlens.schema import (
    FEED_SCHEMA,
    IDENTITY_COLUMNS,
    TRANSFER_SCHEMA,
    extend_schema,
    build_schema,
)
from transferlens.sources.stored_tables import UnpartitionedTable
from transferlens.streaming.inputs import deduplicate_stream
from transferlens.streaming.job import UpsertJob

LATE_THRESHOLD_MS = MS_PER_HOUR


class FeedUpsert(UpsertJob):
    """Upserts the latest version of each transfer and quarantines deliveries without a transfer key.

    Tombstones are retained in state, so an out-of-order delivery cannot restore a deleted transfer.
    """

    input_schema = FEED_SCHEMA
    keys = IDENTITY_COLUMNS
    schema = extend_schema(
        TRANSFER_SCHEMA, delivery_id=LongType(), version_count=LongType()
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = UnpartitionedTable(
            spark, f"{self.folder}/quarantine", FEED_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # Group deliveries without a transfer key by delivery_id so that each is emitted exactly once.
        fallback_key = when(~has_transfer_key(), col("delivery_id"))
        return (
            deduplicate_stream(stream, ["delivery_id"])
            .groupBy(*IDENTITY_COLUMNS, fallback_key)
            .agg(
                latest_delivery_agg().alias("newest"), count("*").alias("version_count")
            )
            .select(*IDENTITY_COLUMNS, "newest.*", "version_count")
        )

    def apply(self, batch: DataFrame, tag: str) -> None:
        with cached(batch):
            if not self.quarantine.newest(tag):
                self.quarantine.append(batch.where(~has_transfer_key()), tag)
            self.table.upsert(
                batch.where(has_transfer_key()).withColumn(
                    "deleted", expr("removed IS TRUE")
                ),
                tag,
            )


class LateDeliveries(UpsertJob):
    """Tracks delivery latency relative to block time, per source chain and hour of receipt."""

    input_schema = FEED_SCHEMA
    keys = ("fromChain", "hour_start_ms")
    schema = build_schema(
        fromChain=StringType(),
        hour_start_ms=LongType(),
        delivery_count=LongType(),
        undated_count=LongType(),
        late_count=LongType(),
        max_delay_ms=LongType(),
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        received_ms = unix_millis("received_at")
        delays_df = stream.select(
            "delivery_id",
            "fromChain",
            (time_bucket(MS_PER_HOUR, received_ms) * MS_PER_HOUR).alias(
                "hour_start_ms"
            ),
            (received_ms - col("timestamp")).alias("delay"),
        )
        return (
            deduplicate_stream(delays_df, ["delivery_id"])
            .groupBy(*self.keys)
            .agg(
                count("*").alias("delivery_count"),
                count_if(isnull("delay")).alias("undated_count"),
                count_if(col("delay") > LATE_THRESHOLD_MS).alias("late_count"),
                F.max("delay").alias("max_delay_ms"),
            )
        )
