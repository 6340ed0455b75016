"""Change feed processing for a live indexer: inserts, replays, updates and deletes."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, struct, when

from transferlens.functions.transfers import all_not_null
from transferlens.operators.records import with_date
from transferlens.schema import IDENTITY_COLUMNS, TRANSFER_COLUMNS


def has_transfer_key() -> Column:
    """Return whether all transfer key columns are non-null, which is required to apply a delivery."""
    return all_not_null(*IDENTITY_COLUMNS)


def latest_delivery_agg() -> Column:
    """Aggregate to the non-key fields of the latest delivery, breaking ties by highest delivery id."""
    non_key_cols = (name for name in TRANSFER_COLUMNS if name not in IDENTITY_COLUMNS)
    return F.max(struct("received_at", "delivery_id", "removed", *non_key_cols))


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery for each transfer key, including deletes."""
    latest = (
        feed.where(has_transfer_key())
        .groupBy(*IDENTITY_COLUMNS)
        .agg(latest_delivery_agg().alias("newest"))
    )
    return latest.select(*IDENTITY_COLUMNS, "newest.*")


def get_active_transfers(latest: DataFrame) -> DataFrame:
    """Return the transfer records whose latest delivery is not a delete."""
    return with_date(latest.where("removed IS NOT TRUE").select(*TRANSFER_COLUMNS))


def apply_deliveries(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``latest`` to ``stored``, replacing all rows with a matching key."""
    unchanged = with_date(stored).join(latest, list(IDENTITY_COLUMNS), "left_anti")
    return get_active_transfers(latest).unionByName(unchanged, allowMissingColumns=True)


def find_affected_dates(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the dates on which rows are added or removed. An update can move a transfer to another date.

    The upserted dates are known from ``latest`` alone, so only the other dates of ``stored`` are scanned.
    """
    # Safe to collect: there is at most one value per calendar day.
    upsert_dates = [
        row.date
        for row in get_active_transfers(latest).select("date").distinct().collect()
    ]
    single_row_df = stored.sparkSession.range(1, numPartitions=1)
    upsert_dates_df = single_row_df.select(
        explode(lit(upsert_dates).cast("array<date>")).alias("date")
    )
    remaining_rows = with_date(stored).where(~is_in_dates(upsert_dates))
    if remaining_rows.select("date").isEmpty():
        return upsert_dates_df
    superseded_rows = remaining_rows.join(latest, list(IDENTITY_COLUMNS), "left_semi")
    return superseded_rows.select("date").union(upsert_dates_df).distinct()


def is_in_dates(dates: Collection[dt.date | None]) -> Column:
    """Return whether ``date`` is in ``dates``, where ``None`` matches null dates. The result is never null."""
    return when(isnull("date"), None in dates).otherwise(
        col("date").isin([date for date in dates if date])
    )
