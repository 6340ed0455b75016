"""Address scoring queries, covering the individual steps and the full pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession

from transferlens.functions import scores
from transferlens.functions.scores import DEFAULT_WEIGHTS, SCORED_FEATURES, Weights
from transferlens.operators import drift, leaderboards, ranking, scoring
from transferlens.operators.features import address_features
from transferlens.plans.sql_parts import SCORES_SQL, WEEK_SQL, features_sql
from transferlens.schema import FEATURE_COLUMNS
from transferlens.sources.tables import load_transfers

_BOUNDS = " UNION ALL ".join(
    f"SELECT '{name}', CAST(min({name}) AS DOUBLE), CAST(max({name}) AS DOUBLE) FROM features"
    for name in FEATURE_COLUMNS
)

FEATURE_BOUNDS_SQL = f"""
    WITH features AS {features_sql()}
    SELECT *, coalesce(nullif(max_value - min_value, 0), 1) AS value_range
    FROM ({_BOUNDS}) AS bounds(feature, min_value, max_value)"""


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and range used to normalize each feature."""
    return scoring.feature_bounds(address_features(load_transfers(spark, data_dir)))


MINMAX_NORMALIZE_SQL = (
    f"SELECT address, {', '.join(FEATURE_COLUMNS)}, COLUMNS('^norm_') FROM {SCORES_SQL}"
)


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's raw features and their values min-max scaled to [0, 1]."""
    return scoring.minmax_normalize(address_features(load_transfers(spark, data_dir)))


def _normalized_score_component(
    spark: SparkSession, data_dir: str, component: Column, *inputs: str
) -> DataFrame:
    features_df = address_features(load_transfers(spark, data_dir), columns=inputs)
    return scoring.minmax_normalize(features_df, inputs).select("address", component)


BATCH_QUANT_SCORE_SQL = f"SELECT address, batch_quant_score FROM {SCORES_SQL}"


def batch_quant_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each address by how automated its activity appears."""
    inputs = (
        "sent_tx_count",
        "hour_entropy",
        "active_days_count",
        "counterparty_count_sent",
    )
    return _normalized_score_component(
        spark, data_dir, scores.batch_quant_score().alias("batch_quant_score"), *inputs
    )


TX_COUNT_SCORE_SQL = f"SELECT address, tx_count_score FROM {SCORES_SQL}"


def tx_count_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each address by its transfer count relative to other addresses."""
    inputs = ("sent_tx_count", "recv_tx_count")
    return _normalized_score_component(
        spark, data_dir, scores.tx_count_score().alias("tx_count_score"), *inputs
    )


TX_AMOUNT_SCORE_SQL = f"SELECT address, tx_amount_score FROM {SCORES_SQL}"


def tx_amount_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each address by its transfer volume relative to other addresses."""
    inputs = ("total_sent", "total_received")
    return _normalized_score_component(
        spark, data_dir, scores.tx_amount_score().alias("tx_amount_score"), *inputs
    )


FINAL_SCORE_SQL = f"SELECT address, final_score FROM {SCORES_SQL}"


def final_score(
    spark: SparkSession, data_dir: str, *, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the weighted score for each address."""
    return scoring.score_transfers(load_transfers(spark, data_dir), weights).select(
        "address", "final_score"
    )


TIER_SQL = f"SELECT address, final_score, tier FROM {SCORES_SQL}"


def tier(
    spark: SparkSession, data_dir: str, *, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the score and tier for each address."""
    scored_df = scoring.score_transfers(load_transfers(spark, data_dir), weights)
    return scored_df.select("address", "final_score", "tier")


ADDRESS_SCORES_SQL = f"SELECT * EXCLUDE (cohort, rank) FROM {SCORES_SQL}"


def address_scores(
    spark: SparkSession, data_dir: str, *, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return each address's raw and normalized features, component scores, final score and tier."""
    return scoring.score_addresses(
        address_features(load_transfers(spark, data_dir)), weights
    )


NODE_SCORE_RECORDS_SQL = f"""
    SELECT address, chain, tier, final_score, sent_tx_count, recv_tx_count, total_sent, total_received
    FROM {SCORES_SQL}"""


def node_score_records(
    spark: SparkSession, data_dir: str, *, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the public score fields for each address."""
    return ranking.select_score_fields(
        scoring.score_transfers(load_transfers(spark, data_dir), weights)
    )


TIER_SUMMARY_SQL = f"""
    SELECT chain, tier, count(*) AS address_count,
           count(*) / sum(count(*)) OVER (PARTITION BY chain) AS chain_share, avg(final_score) AS avg_score
    FROM {SCORES_SQL} GROUP BY chain, tier"""


def tier_summary(
    spark: SparkSession, data_dir: str, *, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Summarize the distribution of each chain's addresses across the four tiers."""
    return leaderboards.tier_summary(
        scoring.score_transfers(load_transfers(spark, data_dir), weights)
    )


ADDRESS_LEADERBOARD_SQL = f"""
    SELECT address, final_score, CAST(rank AS BIGINT) AS rank,
           cume_dist() OVER (ORDER BY round(final_score, 9)) AS percentile
    FROM {SCORES_SQL}"""


def address_leaderboard(
    spark: SparkSession, data_dir: str, *, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the exact rank and percentile for each address."""
    return leaderboards.address_leaderboard(
        scoring.score_transfers(load_transfers(spark, data_dir), weights)
    )


_WEEKLY_VALUES = " UNION ALL ".join(
    f"SELECT cohort, '{name}' AS feature, round(CAST({name} AS DOUBLE), 6) AS value FROM weekly"
    for name in SCORED_FEATURES
)

FEATURE_DRIFT_SQL = f"""
    WITH weekly AS MATERIALIZED {features_sql("(FROM transfers WHERE timestamp IS NOT NULL)", WEEK_SQL)},
    pooled AS (SELECT *, unnest([cohort, cohort + 7]) AS week_start FROM ({_WEEKLY_VALUES})),
    shares AS (
        SELECT week_start, feature,
               count(*) FILTER (cohort = week_start) OVER series AS address_count,
               count(*) FILTER (cohort < week_start) OVER series AS previous_count,
               count(*) FILTER (cohort = week_start) OVER (series ORDER BY value) / address_count
                   - count(*) FILTER (cohort < week_start) OVER (series ORDER BY value) / previous_count AS gap
        FROM pooled WINDOW series AS (PARTITION BY week_start, feature))
    SELECT week_start, feature, address_count, previous_count, max(abs(gap)) AS drift
    FROM shares WHERE address_count > 0 AND previous_count > 0 GROUP BY ALL"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week distribution drift (Kolmogorov-Smirnov statistic) of each scored feature."""
    return drift.feature_drift(load_transfers(spark, data_dir))
