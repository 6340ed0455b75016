"""Query plans for account reports, individual address features and the full feature table."""

from pyspark.sql import DataFrame, SparkSession

from transferlens.functions.time import Day
from transferlens.jobs import feature_store, searches
from transferlens.operators import accounts, features, profiles
from transferlens.operators.accounts import DEFAULT_ACCOUNT_LIMIT, DEFAULT_NODE_LIMIT
from transferlens.plans.sql_parts import (
    DATE_SQL,
    HOUR_SQL,
    LATEST_DELIVERIES_SQL,
    TRANSFER_FIELDS_SQL,
    features_sql,
)
from transferlens.plans.standing import FEED_START
from transferlens.runtime.scratch import new_scratch_path
from transferlens.sources.tables import load_table, load_transfers, table_path

SENDER_STATS_SQL = """
    SELECT fromAddress, count(txhash) AS tx_count, sum(amount) AS total_value, avg(amount) AS avg_value
    FROM transfers GROUP BY fromAddress"""


def sender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfer count, total amount and average amount per sender, sorted by count descending."""
    return accounts.sender_stats(load_transfers(spark, data_dir))


LIST_NODES_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY tx_count DESC, fromAddress) AS INTEGER) AS rank, *
    FROM ({SENDER_STATS_SQL}) QUALIFY rank <= 100"""


def list_nodes(
    spark: SparkSession, data_dir: str, *, limit: int | None = DEFAULT_NODE_LIMIT
) -> DataFrame:
    """Write the top senders by transfer count (100 by default) as JSON records and read them back."""
    return searches.list_nodes(
        spark,
        table_path(data_dir, "transfers"),
        new_scratch_path(spark, "nodes"),
        limit,
    ).rows


HOURLY_ACTIVITY_SQL = (
    f"SELECT {HOUR_SQL} AS hour, count(txhash) AS tx_count FROM transfers GROUP BY 1"
)


def hourly_activity(
    spark: SparkSession, data_dir: str, *, epoch_unit: str = "ms"
) -> DataFrame:
    """Count transfers by hour of day."""
    return accounts.hourly_activity(load_transfers(spark, data_dir), epoch_unit)


TOP_SENDERS_SQL = """
    SELECT fromAddress, count(txhash) AS tx_count, sum(amount) AS total_value
    FROM transfers GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""


def top_senders(
    spark: SparkSession, data_dir: str, *, top_n: int = DEFAULT_ACCOUNT_LIMIT
) -> DataFrame:
    """Return the top N senders by transfer count (10 by default)."""
    return accounts.top_senders(load_transfers(spark, data_dir), top_n)


TOP_RECEIVERS_SQL = """
    SELECT toAddress, count(txhash) AS tx_count, sum(amount) AS total_value
    FROM transfers GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""


def top_receivers(
    spark: SparkSession, data_dir: str, *, top_n: int = DEFAULT_ACCOUNT_LIMIT
) -> DataFrame:
    """Return the top N receivers by transfer count (10 by default)."""
    return accounts.top_receivers(load_transfers(spark, data_dir), top_n)


TOP_ACCOUNTS_SQL = f"""
    SELECT role, CAST(row_number() OVER (PARTITION BY role ORDER BY tx_count DESC, address) AS INTEGER) AS rank,
           address, tx_count, total_value
    FROM (SELECT 'sender', * FROM ({TOP_SENDERS_SQL}) UNION ALL SELECT 'receiver', * FROM ({TOP_RECEIVERS_SQL}))
         AS busiest(role, address, tx_count, total_value)"""


def top_accounts(
    spark: SparkSession, data_dir: str, *, top_n: int = DEFAULT_ACCOUNT_LIMIT
) -> DataFrame:
    """Return the union of the top N senders and top N receivers by transfer count (10 each by default)."""
    return accounts.top_accounts(load_transfers(spark, data_dir), top_n)


SENT_TOTALS_SQL = """
    SELECT fromAddress, count(txhash) AS sent_tx_count, sum(amount) AS total_sent FROM transfers GROUP BY 1"""


def sent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfer count and total amount per sender."""
    return profiles.sent_totals(load_transfers(spark, data_dir))


RECEIVED_TOTALS_SQL = """
    SELECT toAddress, count(txhash) AS recv_tx_count, sum(amount) AS total_received FROM transfers GROUP BY 1"""


def received_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfer count and total amount per receiver."""
    return profiles.received_totals(load_transfers(spark, data_dir))


SENDER_HOUR_SHARE_SQL = f"""
    SELECT fromAddress, {HOUR_SQL} AS hour, count(*) AS count,
           CAST(sum(count(*)) OVER (PARTITION BY fromAddress) AS BIGINT) AS total, count(*) / total AS probability
    FROM transfers GROUP BY 1, 2"""


def sender_hour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each sender's transfers in each hour of the day."""
    return profiles.sender_hour_share(load_transfers(spark, data_dir))


HOUR_ENTROPY_SQL = f"SELECT fromAddress, entropy(coalesce({HOUR_SQL}, -1)) AS hour_entropy FROM transfers GROUP BY 1"


def hour_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Shannon entropy, in bits, of each sender's hour-of-day distribution."""
    return profiles.hour_entropy(load_transfers(spark, data_dir))


ACTIVE_DAYS_SQL = f"SELECT fromAddress, count(DISTINCT {DATE_SQL}) AS active_days_count FROM transfers GROUP BY 1"


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active days per sender."""
    return profiles.active_days(load_transfers(spark, data_dir))


COUNTERPARTIES_SENT_SQL = """
    SELECT fromAddress, count(DISTINCT toAddress) AS counterparty_count_sent FROM transfers GROUP BY 1"""


def counterparties_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct receivers per sender."""
    return profiles.counterparties_sent(load_transfers(spark, data_dir))


COUNTERPARTIES_RECEIVED_SQL = """
    SELECT toAddress, count(DISTINCT fromAddress) AS counterparty_count_recv FROM transfers GROUP BY 1"""


def counterparties_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct senders per receiver."""
    return profiles.counterparties_received(load_transfers(spark, data_dir))


CROSS_CHAIN_SENT_SQL = """
    SELECT fromAddress, count(txhash) AS external_sent_tx_count, sum(amount) AS external_sent_tx_amount
    FROM transfers WHERE fromChain <> toChain GROUP BY 1"""


def cross_chain_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of cross-chain transfers per sender."""
    return profiles.cross_chain_sent(load_transfers(spark, data_dir))


CROSS_CHAIN_RECEIVED_SQL = """
    SELECT toAddress, count(txhash) AS external_recv_tx_count, sum(amount) AS external_recv_tx_amount
    FROM transfers WHERE fromChain <> toChain GROUP BY 1"""


def cross_chain_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of cross-chain transfers per receiver."""
    return profiles.cross_chain_received(load_transfers(spark, data_dir))


ADDRESS_FEATURES_SQL = f"SELECT * EXCLUDE (cohort) FROM {features_sql()}"


def address_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12 behavioural features for each address."""
    return features.address_features(load_transfers(spark, data_dir))


_HISTORY_AND_ADDITIONS = f"""(
    SELECT {TRANSFER_FIELDS_SQL} FROM transfers
    UNION ALL
    SELECT {TRANSFER_FIELDS_SQL} FROM {LATEST_DELIVERIES_SQL}
    WHERE removed IS NOT TRUE AND {DATE_SQL} >= '{FEED_START}')"""

REFRESH_ADDRESS_FEATURES_SQL = (
    f"SELECT * EXCLUDE (cohort) FROM {features_sql(_HISTORY_AND_ADDITIONS)}"
)


def refresh_address_features(
    spark: SparkSession, data_dir: str, *, start: Day = FEED_START
) -> DataFrame:
    """Build the feature store from historical transfers, then refresh it incrementally from the feed."""
    output = new_scratch_path(spark, "features")
    feature_store.build_features(spark, table_path(data_dir, "transfers"), output)
    return feature_store.refresh_features(
        spark, load_table(spark, data_dir, "transfer_feed"), output, start
    ).rows
