"""Sender behaviour metrics: cadence, batch payouts, retention, forwarding and amount outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lag

from transferlens.functions.time import (
    MS_PER_DAY,
    MS_PER_HOUR,
    time_bucket,
    transfer_week,
)
from transferlens.functions.transfers import all_not_null
from transferlens.operators.records import explode_endpoints
from transferlens.scaling.joins import broadcast_if_small
from transferlens.scaling.ordering import next_answer, with_running_total

FORWARDING_HORIZON_MS = MS_PER_HOUR
OUTLIER_FACTOR = 16
OUTLIER_MIN_ROWS = 10


def sender_cadence(transfers: DataFrame) -> DataFrame:
    """Summarize the gaps between each sender's distinct send timestamps, for senders with at least two gaps.

    ``gap_variation`` is the coefficient of variation (standard deviation / mean), near 0 for scheduled senders.

    The exact median is computed from a histogram of gap lengths. The distinct lengths sum to at most the
    sender's time span, so a span of T milliseconds has fewer than sqrt(2T) of them: under a million
    for a decade, regardless of the sender's transfer count.
    """
    gap_counts = (
        _compute_send_gaps(transfers)
        .groupBy("address", "gap")
        .agg(count("*").alias("times"))
    )
    sender_window = Window.partitionBy("address").orderBy("gap")
    unbounded_window = sender_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = gap_counts.withColumns(
        {
            "so_far": F.sum("times").over(sender_window),
            "gaps": F.sum("times").over(unbounded_window),
            "span": F.sum(expr("gap * times")).over(unbounded_window),
        }
    )
    middle_sum_sql = "min(gap) FILTER (WHERE 2 * so_far >= gaps) + min(gap) FILTER (WHERE 2 * so_far > gaps)"
    stddev_sql = "sqrt(sum(times * pow(gap - span / gaps, 2)) / sum(times))"
    return (
        cumulative_counts.where("gaps >= 2")
        .groupBy("address")
        .agg(
            expr("sum(times) AS gap_count"),
            expr("max(span / gaps) AS mean_gap_ms"),
            expr(f"({middle_sum_sql}) / 2 AS median_gap_ms"),
            expr("max(gap) AS max_gap_ms"),
            expr(f"{stddev_sql} / max(span / gaps) AS gap_variation"),
        )
    )


def _compute_send_gaps(transfers: DataFrame) -> DataFrame:
    """Compute intraday and interday gaps separately, so no window partition holds a sender's full history."""
    send_times = (
        transfers.selectExpr("fromAddress AS address", "timestamp").dropna().distinct()
    )
    send_times = send_times.withColumn("day", time_bucket(MS_PER_DAY))
    intraday_window = Window.partitionBy("address", "day").orderBy("timestamp")
    intraday_gaps = send_times.select(
        "address",
        (col("timestamp") - lag("timestamp").over(intraday_window)).alias("gap"),
    )
    daily_bounds = send_times.groupBy("address", "day").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    interday_window = Window.partitionBy("address").orderBy("day")
    interday_gaps = daily_bounds.select(
        "address", (col("first") - lag("last").over(interday_window)).alias("gap")
    )
    return intraday_gaps.unionByName(interday_gaps).where("gap IS NOT NULL")


def batch_transactions(transfers: DataFrame) -> DataFrame:
    """Find batch payouts: transactions in which one sender pays at least two distinct receivers."""
    return (
        transfers.where(all_not_null("txhash", "fromAddress"))
        .groupBy("txhash", "fromAddress")
        .agg(
            count_distinct("toAddress").alias("receiver_count"),
            count("*").alias("transfer_count"),
            F.sum("amount").alias("total_value"),
            expr("coalesce(min(amount) = max(amount), false) AS equal_amounts"),
            F.min("timestamp").alias("first_timestamp"),
        )
        .where("receiver_count >= 2")
    )


def sender_retention(transfers: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, assigning each sender to the week of their first transfer."""
    active_weeks = (
        transfers.select("fromAddress", transfer_week().alias("week"))
        .dropna()
        .distinct()
    )
    # Partitions of both windows hold one row per week, so their size is bounded by the date range.
    cohorts = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("fromAddress"))
        )
        .groupBy(
            "cohort_week",
            expr("CAST(datediff(week, cohort_week) DIV 7 AS int) AS weeks_since"),
        )
        .agg(count("*").alias("active_senders"))
    )
    with_cohort_size = cohorts.withColumn(
        "cohort_size", F.max("active_senders").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.withColumn(
        "retention", expr("active_senders / cohort_size")
    )


def pass_through_addresses(
    transfers: DataFrame, horizon_ms: int = FORWARDING_HORIZON_MS
) -> DataFrame:
    """Find addresses that forward a token within ``horizon_ms`` of receiving it, and how often they do.

    Hold time runs from a receipt to the address's next send of that token. Amounts are ignored.
    """
    valid_transfers = transfers.where(
        all_not_null("denom", "timestamp") & expr("fromAddress != toAddress")
    )
    event_counts = (
        explode_endpoints(valid_transfers)
        .groupBy("address", "denom", "timestamp", "outgoing")
        .agg(count("*").alias("rows"))
    )
    receipts = next_answer(
        event_counts, ["address", "denom"], col("outgoing"), horizon_ms
    )
    totals = receipts.groupBy("address").agg(
        expr("sum(rows) AS receipt_count"),
        expr("sum(rows) FILTER (WHERE answered_at IS NOT NULL) AS forwarded_count"),
        expr("sum(CAST(rows AS double) * (answered_at - timestamp)) AS held_ms"),
    )
    return totals.where("forwarded_count > 0").selectExpr(
        "address",
        "receipt_count",
        "forwarded_count",
        "forwarded_count / receipt_count AS forwarded_share",
        "held_ms / forwarded_count AS avg_hold_ms",
    )


def amount_outliers(
    transfers: DataFrame,
    factor: float = OUTLIER_FACTOR,
    min_rows: int = OUTLIER_MIN_ROWS,
) -> DataFrame:
    """Return transfers above ``factor`` times their sender's exact (lower) median amount in that token.

    Only positive amounts are considered, and a sender needs at least ``min_rows`` of them in that token.
    """
    group_keys = ["fromAddress", "denom"]
    valid_transfers = transfers.where(all_not_null(*group_keys) & (col("amount") > 0))
    amount_counts = valid_transfers.groupBy(*group_keys, "amount").agg(
        count("*").alias("times")
    )
    medians = (
        with_running_total(amount_counts, group_keys, ["amount"], col("times"))
        .where(col("group_total") >= min_rows)
        .where("2 * running >= group_total AND 2 * (running - times) < group_total")
        .select(*group_keys, col("amount").alias("usual_amount"))
    )
    return (
        valid_transfers.join(broadcast_if_small(medians), group_keys)
        .where(col("amount") > col("usual_amount") * factor)
        .select(
            *transfers.columns, "usual_amount", expr("amount / usual_amount AS ratio")
        )
    )
