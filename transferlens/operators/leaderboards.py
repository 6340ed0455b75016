"""Leaderboards and score summaries: per chain, per token, over time and under alternative weights."""

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    desc,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from transferlens.functions.scores import (
    COMPONENT_COLUMNS,
    DEFAULT_WEIGHTS,
    RANK_DECIMALS,
    Weights,
    final_score,
    rank_key,
)
from transferlens.functions.time import transfer_date, transfer_week
from transferlens.operators.ranking import DEFAULT_TOP_N, top_nodes
from transferlens.operators.running_features import rolling_features
from transferlens.operators.scoring import score_addresses, score_transfers
from transferlens.runtime.scratch import materialize
from transferlens.scaling.joins import join_lookup
from transferlens.scaling.ordering import with_running_total

# The tier of an address in a week in which it has no transfers.
ABSENT_TIER = "none"

# The percentages tried for each weight in the sensitivity analysis.
WEIGHT_STEPS = (0.0, 25.0, 50.0, 75.0, 100.0)


def top_nodes_per_chain(scores: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top addresses of each chain, using scores computed across all chains."""
    return top_nodes(scores, top_n, ["chain"]).select(
        "chain", "rank", "address", "final_score", "tier"
    )


def top_nodes_per_denom(
    transfers: DataFrame, weights: Weights = DEFAULT_WEIGHTS, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top addresses of each token, scored separately so that different units are never summed."""
    scores = score_transfers(transfers.where("denom IS NOT NULL"), weights, ["denom"])
    return top_nodes(scores, top_n, ["denom"]).select(
        "denom", "rank", "address", "final_score", "tier"
    )


def rolling_top_nodes(
    transfers: DataFrame,
    window_days: int = 7,
    weights: Weights = DEFAULT_WEIGHTS,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top addresses over the ``window_days`` calendar days ending on each date with a transfer."""
    features = materialize(rolling_features(transfers, window_days))
    ranked = top_nodes(
        score_addresses(features, weights, ["end_date"]), top_n, ["end_date"]
    )
    end_dates = transfers.select(transfer_date().alias("end_date")).distinct()
    return _filter_to_dates(ranked, end_dates).select(
        "end_date", "rank", "address", "final_score"
    )


def _filter_to_dates(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Keep the rows whose date occurs in the single-column DataFrame ``dates``.

    This uses an inner join because Spark would push a semi-join down into only one of the two branches
    of the scoring plan, which would prevent shuffle reuse between them.
    """
    return join_lookup(df, dates, dates.columns)


def weekly_tier_moves(
    transfers: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Count the addresses in each week-over-week tier transition, for every week that has transfers.

    Weeks start on Monday and are scored independently.
    """
    weekly_transfers = transfers.where("timestamp IS NOT NULL").withColumn(
        "week_start", transfer_week()
    )
    tiers = score_transfers(weekly_transfers, weights, ["week_start"]).select(
        "address", "week_start", "tier"
    )

    # Each address has one row per week, so the window partition size is bounded by the number of weeks.
    address_window = Window.partitionBy("address").orderBy("week_start")
    next_week = date_add("week_start", 7)
    active_previous_week = lag("week_start").over(address_window) == date_sub(
        "week_start", 7
    )
    tier_history = tiers.withColumns(
        {
            "previous_tier": when(
                active_previous_week, lag("tier").over(address_window)
            ).otherwise(ABSENT_TIER),
            "leaves": ~lead("week_start").over(address_window).eqNullSafe(next_week),
        }
    )
    current_transition = struct("week_start", "previous_tier", "tier")
    churn_transition = struct(
        next_week.alias("week_start"),
        col("tier").alias("previous_tier"),
        lit(ABSENT_TIER).alias("tier"),
    )
    transitions = when(
        col("leaves"), array(current_transition, churn_transition)
    ).otherwise(array(current_transition))
    counts = (
        tier_history.select(inline(transitions))
        .groupBy("week_start", "previous_tier", "tier")
        .agg(count("*").alias("address_count"))
    )
    return _filter_to_dates(counts, weekly_transfers.select("week_start").distinct())


def tier_summary(scores: DataFrame) -> DataFrame:
    """Return the address count, share of the chain's addresses and mean score per chain and tier."""
    tier_stats = scores.groupBy("chain", "tier").agg(
        count("*").alias("address_count"), avg("final_score").alias("avg_score")
    )
    share = col("address_count") / F.sum("address_count").over(
        Window.partitionBy("chain")
    )
    return tier_stats.select(
        "chain", "tier", "address_count", share.alias("chain_share"), "avg_score"
    )


def address_leaderboard(scores: DataFrame) -> DataFrame:
    """Return each address's exact ``rank`` and ``percentile``, the share of addresses that score no higher."""
    keyed_scores = scores.select("address", "final_score", rank_key().alias("rank_key"))
    ranked = with_running_total(keyed_scores, [], [desc("rank_key"), "address"], lit(1))
    higher_score_counts = ranked.groupBy("rank_key").agg(
        (F.min("running") - 1).alias("ahead")
    )
    return join_lookup(ranked, higher_score_counts, ["rank_key"]).selectExpr(
        "address",
        "final_score",
        "running AS rank",
        "(group_total - ahead) / group_total AS percentile",
    )


def weight_sensitivity(
    scores: DataFrame, steps: Sequence[float] = WEIGHT_STEPS, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each address's top-N frequency and best and worst rank over a weight grid built from ``steps``.

    Sorting every address for every weight combination would be expensive. Instead, the top addresses of
    each individual component are ranked first, and their N-th best score is a lower bound for the true
    top N of that combination. Only addresses that reach the bound are sorted.
    """
    components = materialize(scores.select("address", *COMPONENT_COLUMNS))
    score = final_score(Weights(*(col(name) for name in Weights._fields)))
    weight_grid = [
        combo
        for combo in itertools.product(steps, repeat=len(Weights._fields))
        if any(combo)
    ]
    grid_sql = ", ".join(
        f"struct({', '.join(f'{weight}D' for weight in combo)})"
        for combo in weight_grid
    )

    top_per_component = reduce(
        DataFrame.union,
        (components.orderBy(desc(name)).limit(top_n) for name in COMPONENT_COLUMNS),
    ).distinct()
    seed_candidates = top_per_component.selectExpr(
        "*", f"inline(array({grid_sql})) AS ({', '.join(Weights._fields)})"
    )
    lower_bounds = (
        top_nodes(
            seed_candidates.withColumn("final_score", score), top_n, Weights._fields
        )
        .groupBy(*Weights._fields)
        .agg((F.min("final_score") - 2 * 10.0**-RANK_DECIMALS).alias("floor"))
        .select(collect_list(struct(*Weights._fields, "floor")).alias("floors"))
    )
    candidates = (
        join_lookup(components, lower_bounds, [])
        .select(*components.columns, inline("floors"))
        .withColumn("final_score", score)
        .where("final_score >= floor")
    )
    return (
        top_nodes(candidates, top_n, Weights._fields)
        .groupBy("address")
        .agg(
            count("*").alias("settings_in_top"),
            F.min("rank").alias("best_rank"),
            F.max("rank").alias("worst_rank"),
        )
    )
