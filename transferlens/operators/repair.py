"""Normalise inconsistently formatted addresses and chains, and fill in missing values."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    instr,
    last,
    struct,
    substring_index,
    translate,
    trim,
    when,
)

from transferlens.functions.time import MS_PER_HOUR, time_bucket
from transferlens.scaling.joins import join_lookup, broadcast_if_small
from transferlens.schema import TRANSFER_COLUMNS

_ENDPOINTS = ("from", "to")


def repair_transfers(transfers: DataFrame) -> DataFrame:
    """Clean transfers in four sequential steps and flag changed rows as ``repaired``.

    1. Trim hashes, addresses and chains, and replace empty strings with null. Convert ASCII letters to
       upper case in hashes and to lower case in addresses and chains.
    2. Add a missing chain prefix to an address if its id appears elsewhere with exactly one distinct prefix.
    3. Fill a missing chain from the prefix of the corresponding address.
    4. Forward-fill a missing chain id with the latest id seen for that chain at or before the timestamp,
       breaking ties by greatest id.
    """
    with_original = transfers.select(
        *TRANSFER_COLUMNS, struct(*TRANSFER_COLUMNS).alias("original")
    )
    lowercase_cols = [
        f"{endpoint}{suffix}"
        for endpoint in _ENDPOINTS
        for suffix in ("Address", "Chain")
    ]
    df = with_original.withColumns(
        {
            name: _normalize_text(name, ascii_uppercase, ascii_lowercase)
            for name in lowercase_cols
        }
    )
    df = df.withColumn(
        "txhash", _normalize_text("txhash", ascii_lowercase, ascii_uppercase)
    )

    address_lookup = broadcast_if_small(_build_address_lookup(df))
    for endpoint in _ENDPOINTS:
        address_col = f"{endpoint}Address"
        chain_col = f"{endpoint}Chain"
        df = join_lookup(
            df, address_lookup.toDF(address_col, "whole"), [address_col], "left"
        )
        df = df.withColumn(address_col, coalesce("whole", address_col)).drop("whole")
        df = df.withColumn(chain_col, coalesce(chain_col, _address_prefix(address_col)))

    chain_id_lookup = broadcast_if_small(_forward_fill_ids(df))
    for endpoint in _ENDPOINTS:
        chain_col = f"{endpoint}Chain"
        chain_id_col = f"{endpoint}ChainId"
        df = join_lookup(
            df,
            chain_id_lookup.toDF(chain_col, "timestamp", "known"),
            [chain_col, "timestamp"],
            "left",
        )
        df = df.withColumn(chain_id_col, coalesce(chain_id_col, "known")).drop("known")
    return df.select(
        *TRANSFER_COLUMNS,
        (struct(*TRANSFER_COLUMNS) != col("original")).alias("repaired"),
    )


def _normalize_text(name: str, from_chars: str, to_chars: str) -> Column:
    return when(trim(name) != "", translate(trim(name), from_chars, to_chars))


def _address_prefix(address_col: str) -> Column:
    return when(instr(address_col, ".") > 1, substring_index(address_col, ".", 1))


def _build_address_lookup(transfers: DataFrame) -> DataFrame:
    """Map unprefixed addresses to their fully qualified form. An id has at most two unprefixed variants."""
    addresses = transfers.selectExpr(
        "explode(array(fromAddress, toAddress)) AS address"
    ).dropna()
    return (
        addresses.withColumn("prefix", _address_prefix("address"))
        .groupBy(expr("substr(address, instr(address, '.') + 1) AS id"))
        .agg(
            expr("if(min(prefix) = max(prefix), min(prefix), NULL) AS prefix"),
            expr("collect_set(address) FILTER (WHERE prefix IS NULL) AS spellings"),
        )
        .where("prefix IS NOT NULL")
        .selectExpr("explode(spellings)", "concat(prefix, '.', id)")
    )


def _forward_fill_ids(transfers: DataFrame) -> DataFrame:
    """Return the last known chain id for each chain and timestamp at which an id is missing.

    Ids are forward-filled within each hour and across hours, so a busy chain never lands in one window partition.
    """
    endpoints = transfers.selectExpr(
        "timestamp",
        "stack(2, fromChain, fromChainId, toChain, toChainId) AS (chain, id)",
    )
    ids_by_timestamp = (
        endpoints.dropna(subset=["chain", "timestamp"])
        .groupBy("chain", "timestamp")
        .agg(F.max("id").alias("id"), expr("count(id) < count(*) AS has_gap"))
        .withColumn("hour", time_bucket(MS_PER_HOUR))
    )
    prior_hours_window = (
        Window.partitionBy("chain")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hour_start_ids = (
        ids_by_timestamp.groupBy("chain", "hour")
        .agg(
            expr("max_by(id, timestamp) FILTER (WHERE id IS NOT NULL) AS closing"),
            F.max("has_gap").alias("needed"),
        )
        .select(
            "chain",
            "hour",
            "needed",
            last("closing", ignorenulls=True).over(prior_hours_window).alias("opening"),
        )
        .where("needed")
    )
    last_id_in_hour = last("id", ignorenulls=True).over(
        Window.partitionBy("chain", "hour").orderBy("timestamp")
    )
    gaps = ids_by_timestamp.withColumn("id", last_id_in_hour).where("has_gap")
    return join_lookup(gaps, hour_start_ids, ["chain", "hour"]).select(
        "chain", "timestamp", coalesce("id", "opening").alias("id")
    )
