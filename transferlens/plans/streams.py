"""Streaming queries, each run by replaying a stored table as multiple micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from transferlens.plans.accounts import ADDRESS_FEATURES_SQL, SENDER_STATS_SQL
from transferlens.plans.records import LOAD_TRANSFER_CSV_SQL
from transferlens.plans.sql_parts import (
    LATEST_DELIVERIES_SQL,
    LEADERS_SQL,
    TRANSFER_FIELDS_SQL,
)
from transferlens.runtime.scratch import new_scratch_path
from transferlens.schema import TABLE_SCHEMAS
from transferlens.sources.tables import load_table, table_path
from transferlens.streaming import activity, csv_ingest, deliveries, patterns
from transferlens.streaming.inputs import replay_file_names, replay_table


def _replay(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay_table(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


STREAM_CSV_INGEST_SQL = f"""
    SELECT file_name, count(*) FILTER (is_valid) AS valid_count, count(*) FILTER (NOT is_valid) AS invalid_count,
           coalesce(sum(amount) FILTER (is_valid), 0) AS total_value
    FROM ({LOAD_TRANSFER_CSV_SQL}) GROUP BY file_name"""


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports as they arrive and return per-file ingestion statistics."""
    lines_df = load_table(spark, data_dir, "transfer_csv_lines")
    job = csv_ingest.CsvIngest(
        spark,
        new_scratch_path(spark, "ingest"),
        csv_ingest.make_archive_loader(lines_df),
    )
    return job.catch_up(
        replay_file_names(lines_df.where("line_no = 1").select("file_name"))
    )


STREAM_FEED_UPSERT_SQL = f"""
    SELECT {TRANSFER_FIELDS_SQL}, delivery_id, version_count FROM {LATEST_DELIVERIES_SQL} WHERE removed IS NOT TRUE"""


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streaming feed and return the latest version of each transfer."""
    job = deliveries.FeedUpsert(spark, new_scratch_path(spark, "deliveries"))
    return job.catch_up(_replay(spark, data_dir, "transfer_feed"))


STREAM_LATE_DELIVERIES_SQL = """
    SELECT fromChain, received_ms // 3600000 * 3600000 AS hour_start_ms, count(*) AS delivery_count,
           count(*) FILTER (timestamp IS NULL) AS undated_count,
           count(*) FILTER (received_ms - timestamp > 3600000) AS late_count,
           max(received_ms - timestamp) AS max_delay_ms
    FROM (SELECT DISTINCT *, epoch_us(received_at) // 1000 AS received_ms FROM transfer_feed) GROUP BY 1, 2"""


def stream_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feed lag relative to block time, per chain and hour."""
    job = deliveries.LateDeliveries(spark, new_scratch_path(spark, "lateness"))
    return job.catch_up(_replay(spark, data_dir, "transfer_feed"))


STREAM_SENDER_STATS_SQL = SENDER_STATS_SQL


def stream_sender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each sender's transfer count, total amount and average amount."""
    job = activity.SenderStats(spark, new_scratch_path(spark, "senders"))
    return job.catch_up(_replay(spark, data_dir, "transfers"))


STREAM_CHAIN_VOLUME_SQL = """
    SELECT (timestamp // 900000 - quarters_back) * 900000 AS period_start_ms, fromChain, denom,
           count(txhash) AS tx_count, sum(amount) AS total_value
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters_back FROM transfers WHERE timestamp IS NOT NULL)
    GROUP BY 1, 2, 3"""


def stream_chain_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume per source chain and token in one-hour windows that slide every 15 minutes of block time."""
    job = activity.ChainVolume(spark, new_scratch_path(spark, "volume"))
    return job.catch_up(_replay(spark, data_dir, "transfers"))


STREAM_ADDRESS_FEATURES_SQL = ADDRESS_FEATURES_SQL


def stream_address_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the twelve features for each address."""
    job = activity.AddressFeatures(spark, new_scratch_path(spark, "features"))
    return job.catch_up(_replay(spark, data_dir, "transfers"))


STREAM_TOP_NODES_SQL = f"SELECT rank, address, final_score, tier FROM {LEADERS_SQL}"


def stream_top_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live leaderboard of the top 10 addresses by score."""
    job = activity.TopNodes(spark, new_scratch_path(spark, "leaderboard"))
    return job.catch_up(_replay(spark, data_dir, "transfers"))


STREAM_SENDER_SESSIONS_SQL = """
    WITH pauses AS (
        SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY fromAddress ORDER BY timestamp) AS pause
        FROM transfers WHERE fromAddress IS NOT NULL AND timestamp IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY fromAddress ORDER BY timestamp) AS session
        FROM pauses)
    SELECT fromAddress, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
           count(*) AS transfer_count, sum(amount) AS total_value
    FROM numbered GROUP BY fromAddress, session"""


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's transfers as they arrive."""
    job = patterns.SenderSessions(spark, new_scratch_path(spark, "sessions"))
    return job.catch_up(_replay(spark, data_dir, "transfers"))


STREAM_WATCHED_ADDRESSES_SQL = f"""
    WITH watched AS (SELECT address, epoch_us(min(requested_at)) AS since FROM node_requests GROUP BY address),
    ends AS (SELECT unnest(list_distinct([fromAddress, toAddress])) AS address, * FROM transfers)
    SELECT address AS watched_address,
           CASE WHEN fromAddress = toAddress THEN 'self' WHEN address = toAddress THEN 'in' ELSE 'out' END AS direction,
           {TRANSFER_FIELDS_SQL}
    FROM ends JOIN watched USING (address) WHERE timestamp * 1000 >= since"""


def stream_watched_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each transfer involving a previously looked-up address."""
    requests_df = load_table(spark, data_dir, "node_requests")
    job = patterns.WatchedAddresses(
        spark, new_scratch_path(spark, "alerts"), requests_df
    )
    return job.catch_up(_replay(spark, data_dir, "transfers"))


STREAM_ROUND_TRIPS_SQL = """
    WITH moves AS (
        SELECT DISTINCT fromAddress, toAddress, denom, amount, timestamp
        FROM transfers WHERE amount > 0 AND fromAddress <> toAddress)
    SELECT moves.*, min(back.timestamp) AS return_timestamp
    FROM moves JOIN moves AS back
    ON back.fromAddress = moves.toAddress AND back.toAddress = moves.fromAddress AND back.denom = moves.denom
       AND back.amount = moves.amount AND back.timestamp - moves.timestamp BETWEEN 1 AND 3600000
    GROUP BY ALL"""


def stream_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect round trips in the stream, where the same amount is returned to the sender within an hour."""
    job = patterns.RoundTrips(spark, new_scratch_path(spark, "returns"))
    return job.catch_up(_replay(spark, data_dir, "transfers"))
