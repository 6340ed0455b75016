"""Query plans for sketch-based estimates. Results are approximate, with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from transferlens.jobs.storage import summarise_activity
from transferlens.operators import sketches
from transferlens.runtime.scratch import new_scratch_path
from transferlens.sources.tables import load_transfers, table_path


def approx_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct receivers, senders and overall counterparties per address."""
    return sketches.approx_counterparties(load_transfers(spark, data_dir))


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active addresses per chain from stored daily sketches."""
    return summarise_activity(
        spark, table_path(data_dir, "transfers"), new_scratch_path(spark, "sketches")
    ).rows


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transfer amount quantiles per token."""
    return sketches.approx_amount_quantiles(load_transfers(spark, data_dir))


def approx_hub_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: addresses estimated to account for at least 0.1% of all transfers."""
    return sketches.approx_hub_addresses(load_transfers(spark, data_dir))


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of addresses reachable from each sender within two hops."""
    return sketches.approx_two_hop_reach(load_transfers(spark, data_dir))
