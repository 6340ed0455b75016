"""FIFO cost basis: match the tokens an address sends to those it received, oldest first.

No queue of lots is maintained. Under FIFO the first x tokens received are the first x matched, so every
metric can be derived from running totals. The cumulative shortfall is the running maximum of cumulative sends
minus cumulative receipts, floored at zero.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from transferlens.functions.time import MS_PER_HOUR, time_bucket
from transferlens.functions.transfers import all_not_null
from transferlens.operators.flows import MAX_LEDGER_AMOUNT
from transferlens.operators.records import explode_endpoints
from transferlens.operators.valuation import valued_transfers
from transferlens.runtime.scratch import materialize, write_snapshot
from transferlens.scaling.joins import join_lookup, broadcast_snapshot_if_small

# An account (an address and token pair) with more entries than this is treated as a hot key.
ENTRIES_PER_WINDOW = 100_000

_ACCOUNT = "PARTITION BY address, denom"
_SO_FAR = f"{_ACCOUNT} ORDER BY timestamp"
_EARLIER_HOURS = (
    f"{_ACCOUNT} ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_WITHIN_HOUR = f"{_ACCOUNT}, hour ORDER BY timestamp"


def token_cost_basis(transfers: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the FIFO cost basis and exact ``matched``, ``uncovered`` and ``held`` quantities per address and token.

    Balances start at zero, receipts precede sends with the same timestamp, and an uncovered send creates no
    debt. ``avg_hold_ms`` is the mean holding time of matched tokens. ``cost_basis`` and ``proceeds`` value
    matched tokens at the receipt price and the send price respectively, excluding tokens unpriced at receipt.
    Self-transfers are excluded, and amounts are rounded to six decimals.

    An account's entries are shuffled once, into one window partition. Hot accounts are partitioned by hour instead.
    """
    valid_transfers = transfers.where(
        all_not_null("denom", "timestamp") & (col("amount") < MAX_LEDGER_AMOUNT)
    )
    valid_transfers = valid_transfers.where("NOT fromAddress <=> toAddress")
    priced_transfers = valued_transfers(valid_transfers, prices).withColumn(
        "amount", col("amount").try_cast("decimal(26,6)")
    )
    # Accounts with colliding hashes are counted together, which at worst treats a regular account as hot.
    account_hash = xxhash64("address", "denom")
    entry_counts = (
        explode_endpoints(valid_transfers)
        .groupBy(account_hash.alias("account"))
        .count()
    )
    hot_accounts = write_snapshot(
        entry_counts.where(col("count") > ENTRIES_PER_WINDOW).select("account")
    )
    entries = explode_endpoints(priced_transfers.where("amount > 0")).withColumn(
        "account", account_hash
    )
    if not hot_accounts.row_count:
        return _summarize_accounts(_running_totals_single_window(entries))
    regular_entries, hot_entries = (
        entries.join(broadcast_snapshot_if_small(hot_accounts), "account", how)
        for how in ("left_anti", "left_semi")
    )
    return _summarize_accounts(
        _running_totals_single_window(regular_entries)
    ).unionByName(_summarize_accounts(_running_totals_by_hour(hot_entries)))


def _summarize_accounts(running_totals: DataFrame) -> DataFrame:
    """Aggregate per-timestamp running totals into one result row per account."""
    matched_totals = running_totals.selectExpr(
        "*",
        "all_sent - all_short AS all_matched",
        "sent_so_far - short_so_far AS matched_so_far",
        "sent_so_far - sent - short_before AS matched_before",
        "least(received_so_far, all_sent - all_short) AS used_so_far",
        "least(received_so_far - received, all_sent - all_short) AS used_before",
    )
    # Prices never expire, so unpriced tokens are always the first that an address received.
    priced_outflow_sql = "greatest(matched_so_far, all_unpriced) - greatest(matched_before, all_unpriced)"
    hold_time_sql = "double(used_before - matched_before) * (timestamp - time_before)"
    return matched_totals.groupBy("address", "denom").agg(
        expr("CAST(max(all_matched) AS decimal(38,6)) AS matched"),
        expr("CAST(max(all_short) AS decimal(38,6)) AS uncovered"),
        expr("CAST(max(received_so_far - all_matched) AS decimal(38,6)) AS held"),
        expr(
            f"try_divide(coalesce(sum({hold_time_sql}), 0D), double(max(all_matched))) AS avg_hold_ms"
        ),
        expr(
            "coalesce(sum(double(used_so_far - used_before) * price), 0D) AS cost_basis"
        ),
        expr(f"coalesce(sum(double({priced_outflow_sql}) * price), 0D) AS proceeds"),
    )


def _aggregate_by_timestamp(entries: DataFrame) -> DataFrame:
    """Return the ``received`` and ``sent`` amounts and the ``price`` per address, token and timestamp."""
    return entries.groupBy(
        "address", "denom", time_bucket(MS_PER_HOUR).alias("hour"), "timestamp"
    ).agg(
        expr("sum(if(outgoing, 0, amount)) AS received"),
        expr("sum(if(outgoing, amount, 0)) AS sent"),
        F.max("price").alias("price"),
    )


def _running_totals_single_window(entries: DataFrame) -> DataFrame:
    """Compute running totals with a single shuffle and one window partition per account."""
    return (
        _aggregate_by_timestamp(entries.repartition("address", "denom"))
        .selectExpr(
            "*",
            f"sum(received) OVER ({_SO_FAR}) AS received_so_far",
            f"sum(sent) OVER ({_SO_FAR}) AS sent_so_far",
        )
        .selectExpr(
            "*",
            f"greatest(max(sent_so_far - received_so_far) OVER ({_SO_FAR}), 0) AS short_so_far",
        )
        .selectExpr(
            "*",
            f"coalesce(lag(short_so_far) OVER ({_SO_FAR}), 0) AS short_before",
            f"lag(timestamp) OVER ({_SO_FAR}) AS time_before",
            f"max(short_so_far) OVER ({_ACCOUNT}) AS all_short",
            f"sum(sent) OVER ({_ACCOUNT}) AS all_sent",
            f"sum(if(price IS NULL, received, 0)) OVER ({_ACCOUNT}) AS all_unpriced",
        )
    )


def _running_totals_by_hour(entries: DataFrame) -> DataFrame:
    """Compute running totals per hour and carry them forward, so no window partition holds an entire hot account."""
    intra_hour_totals = materialize(
        _aggregate_by_timestamp(entries).selectExpr(
            "*",
            f"sum(received) OVER ({_WITHIN_HOUR}) AS hour_received",
            f"sum(sent) OVER ({_WITHIN_HOUR}) AS hour_sent",
        )
    )
    hourly_summary = intra_hour_totals.groupBy("address", "denom", "hour").agg(
        expr("sum(received) AS received"),
        expr("sum(sent) AS sent"),
        expr("max(hour_sent - hour_received) AS excess"),
        expr("sum(if(price IS NULL, received, 0)) AS unpriced"),
        expr("max(timestamp) AS last_time"),
    )
    opening_totals = hourly_summary.selectExpr(
        "*",
        f"coalesce(sum(received) OVER ({_EARLIER_HOURS}), 0) AS opening_received",
        f"coalesce(sum(sent) OVER ({_EARLIER_HOURS}), 0) AS opening_sent",
    ).selectExpr(
        *("address", "denom", "hour", "opening_received", "opening_sent"),
        f"greatest(max(opening_sent - opening_received + excess) OVER ({_EARLIER_HOURS}), 0) AS opening_short",
        f"max(last_time) OVER ({_EARLIER_HOURS}) AS opening_time",
        f"greatest(max(opening_sent - opening_received + excess) OVER ({_ACCOUNT}), 0) AS all_short",
        f"sum(sent) OVER ({_ACCOUNT}) AS all_sent",
        f"sum(unpriced) OVER ({_ACCOUNT}) AS all_unpriced",
    )
    return (
        join_lookup(intra_hour_totals, opening_totals, ["address", "denom", "hour"])
        .selectExpr(
            "*",
            "opening_received + hour_received AS received_so_far",
            "opening_sent + hour_sent AS sent_so_far",
        )
        .selectExpr(
            "*",
            f"greatest(max(sent_so_far - received_so_far) OVER ({_WITHIN_HOUR}), opening_short) AS short_so_far",
        )
        .selectExpr(
            "*",
            f"coalesce(lag(short_so_far) OVER ({_WITHIN_HOUR}), opening_short) AS short_before",
            f"coalesce(lag(timestamp) OVER ({_WITHIN_HOUR}), opening_time) AS time_before",
        )
    )
