"""Query plans for address rankings and their related transfers."""

from pyspark.sql import DataFrame, SparkSession

from transferlens.functions.scores import DEFAULT_WEIGHTS, Weights
from transferlens.functions.time import Day
from transferlens.jobs import rankings
from transferlens.operators import leaderboards, ranking, valuation
from transferlens.operators.features import address_features
from transferlens.operators.ranking import DEFAULT_TOP_N
from transferlens.operators.scoring import score_addresses, score_transfers
from transferlens.plans.records import LOAD_TRANSFER_CSV_SQL
from transferlens.plans.sql_parts import (
    LEADERS_SQL,
    RECORDS_SQL,
    SCORES_SQL,
    TRANSFER_ORDER_SQL,
    WEEK_SQL,
    scores_sql,
    related_transfers_sql,
)
from transferlens.plans.standing import RANKING_END, RANKING_START, RANKING_WEIGHTS
from transferlens.runtime.scratch import new_scratch_path
from transferlens.sources.tables import (
    load_exports,
    load_table,
    load_transfers,
    table_path,
)

TOP_NODES_SQL = f"SELECT * EXCLUDE (cohort, rank) FROM {LEADERS_SQL}"


def top_nodes(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Weights = DEFAULT_WEIGHTS,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top N addresses (10 by default) with their full score breakdown."""
    scores = score_addresses(address_features(load_transfers(spark, data_dir)), weights)
    return ranking.top_nodes(scores, top_n).drop("rank")


_PERIOD = f"(SELECT * FROM {RECORDS_SQL} WHERE date BETWEEN '{RANKING_START}' AND '{RANKING_END}')"
_PERIOD_LEADERS = (
    f"(SELECT * FROM {scores_sql(_PERIOD, weights=RANKING_WEIGHTS)} WHERE rank <= 10)"
)

RANK_ADDRESSES_SQL = f"""
    SELECT rank, left(address, 5) AS address, chain, tier, final_score,
           sent_tx_count, recv_tx_count, total_sent, total_received
    FROM {_PERIOD_LEADERS}"""


def rank_addresses(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = RANKING_START,
    end: Day = RANKING_END,
    weights: Weights = RANKING_WEIGHTS,
) -> DataFrame:
    """Write the top 10 addresses for a date range as JSON in the public format and read them back."""
    source = table_path(data_dir, "transfers")
    output = new_scratch_path(spark, "ranking")
    return rankings.rank_addresses(spark, source, output, start, end, weights).rows


RANKING_RELATED_TRANSFERS_SQL = f"""
    SELECT * REPLACE (left(txhash, 5) AS txhash) FROM {related_transfers_sql(_PERIOD, _PERIOD_LEADERS)}"""


def ranking_related_transfers(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = RANKING_START,
    end: Day = RANKING_END,
    weights: Weights = RANKING_WEIGHTS,
) -> DataFrame:
    """Write the first 100 transfers involving a date range's top addresses as JSON and read them back."""
    source = table_path(data_dir, "transfers")
    output = new_scratch_path(spark, "related")
    return rankings.related_transfers(spark, source, output, start, end, weights).rows


RELATED_TRANSFERS_SQL = (
    f"SELECT * FROM {related_transfers_sql(RECORDS_SQL, LEADERS_SQL)}"
)


def related_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 transfers involving the all-time top 10 addresses, with untruncated hashes."""
    transfers = load_transfers(spark, data_dir)
    return ranking.related_transfers(
        transfers, ranking.materialize_top_nodes(transfers)
    )


RANKING_DOCUMENT_SQL = f"""
    WITH entries AS (
        SELECT 'nodes' AS section, rank AS position, left(address, 5) AS short_id, final_score AS value
        FROM {LEADERS_SQL}
        UNION ALL
        SELECT 'related_transactions', position, left(txhash, 5), amount FROM ({RELATED_TRANSFERS_SQL}))
    SELECT *, true AS success,
           printf('{ranking.RANKING_MESSAGE}', count(*) FILTER (section = 'nodes') OVER ()) AS message
    FROM entries"""


def ranking_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the default ranking as a single nested JSON document, then read it back and flatten it."""
    source = table_path(data_dir, "transfers")
    output = new_scratch_path(spark, "document")
    return ranking.flatten_ranking_document(
        rankings.publish_ranking(spark, source, output).rows
    )


RANK_CSV_EXPORTS_SQL = f"""
    SELECT rank, address, final_score, tier FROM {scores_sql(f"({LOAD_TRANSFER_CSV_SQL})")} WHERE rank <= 10"""


def rank_csv_exports(
    spark: SparkSession, data_dir: str, *, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Write the top 10 addresses from the raw CSV exports as JSON records and read them back."""
    exports = load_exports(spark, data_dir)
    output = new_scratch_path(spark, "ranking")
    return rankings.rank_csv_exports(spark, exports, output, weights=weights).rows


_REQUESTED_RECORDS = f"""(
    SELECT request_id, records.* FROM ranking_requests JOIN {RECORDS_SQL} AS records
    ON (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date))"""

RANKING_REQUESTS_BATCH_SQL = f"""
    WITH weighted AS (
        SELECT request_id, address,
               (batch_quant_score * coalesce(batch_quant_weight, 50) + tx_count_score * coalesce(tx_count_weight, 50)
                + tx_amount_score * coalesce(tx_amount_weight, 50)) / 100 AS final_score
        FROM {scores_sql(_REQUESTED_RECORDS, "request_id")} JOIN ranking_requests ON request_id = cohort)
    SELECT request_id,
           CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(final_score, 9) DESC, address)
                AS INTEGER) AS rank,
           address, final_score
    FROM weighted QUALIFY rank <= 10"""


def ranking_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all ranking requests, write the results as JSON records and read them back."""
    source = table_path(data_dir, "transfers")
    output = new_scratch_path(spark, "rankings")
    return rankings.answer_rankings(
        spark, source, output, load_table(spark, data_dir, "ranking_requests")
    ).rows


RELATED_TRANSFERS_PER_NODE_SQL = f"""
    SELECT rank, address,
           CAST(row_number() OVER (PARTITION BY rank ORDER BY {TRANSFER_ORDER_SQL}) AS INTEGER) AS position,
           records.*
    FROM {LEADERS_SQL} JOIN {RECORDS_SQL} AS records ON address IN (fromAddress, toAddress)
    QUALIFY position <= 10"""


def related_transfers_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 transfers for each of the top 10 addresses."""
    transfers = load_transfers(spark, data_dir)
    return ranking.transfers_per_node(
        transfers, ranking.materialize_top_nodes(transfers).select("rank", "address")
    )


TOP_NODES_PER_CHAIN_SQL = f"""
    SELECT chain, CAST(place AS INTEGER) AS rank, address, final_score, tier
    FROM (SELECT *, row_number() OVER (PARTITION BY chain ORDER BY rank) AS place FROM {SCORES_SQL})
    WHERE place <= 10"""


def top_nodes_per_chain(
    spark: SparkSession, data_dir: str, *, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top N addresses per chain (10 by default), ranked by their global score."""
    return leaderboards.top_nodes_per_chain(
        score_transfers(load_transfers(spark, data_dir)), top_n
    )


TOP_NODES_PER_DENOM_SQL = f"""
    SELECT cohort AS denom, rank, address, final_score, tier
    FROM {scores_sql("(FROM transfers WHERE denom IS NOT NULL)", "denom")} WHERE rank <= 10"""


def top_nodes_per_denom(
    spark: SparkSession, data_dir: str, *, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top N addresses per token (10 by default), scored only on that token's transfers."""
    return leaderboards.top_nodes_per_denom(
        load_transfers(spark, data_dir), top_n=top_n
    )


VALUED_TRANSFERS_SQL = """
    WITH quotes AS (
        SELECT denom, epoch_us(quoted_at) AS since, max(price) AS price,
               lead(since) OVER (PARTITION BY denom ORDER BY since) AS until
        FROM token_prices WHERE price IS NOT NULL GROUP BY 1, 2)
    SELECT transfers.*, price, amount * price AS value
    FROM transfers LEFT JOIN quotes
    ON transfers.denom = quotes.denom AND timestamp * 1000 >= since AND (until IS NULL OR timestamp * 1000 < until)"""


def valued_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transfer with its token price and value using an as-of join on the transfer timestamp."""
    prices = load_table(spark, data_dir, "token_prices")
    return valuation.valued_transfers(
        load_transfers(spark, data_dir).drop("date"), prices
    )


TOP_NODES_BY_VALUE_SQL = f"""
    SELECT rank, address, final_score, total_sent AS value_sent, total_received AS value_received
    FROM {scores_sql(f"(SELECT * REPLACE (value AS amount) FROM ({VALUED_TRANSFERS_SQL}))")} WHERE rank <= 10"""


def top_nodes_by_value(
    spark: SparkSession, data_dir: str, *, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the top 10 addresses after converting amounts to a common currency."""
    prices = load_table(spark, data_dir, "token_prices")
    return valuation.top_nodes_by_value(
        load_transfers(spark, data_dir), prices, weights
    )


_ROLLING_WEEKS = f"""(
    SELECT * FROM (SELECT DISTINCT date AS end_date FROM {RECORDS_SQL})
    JOIN {RECORDS_SQL} ON date BETWEEN end_date - 6 AND end_date)"""

ROLLING_WEEK_TOP_NODES_SQL = f"""
    SELECT cohort AS end_date, rank, address, final_score
    FROM {scores_sql(_ROLLING_WEEKS, "end_date")} WHERE rank <= 10"""


def rolling_week_top_nodes(
    spark: SparkSession, data_dir: str, *, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the top 10 addresses for each day over a trailing seven-day window."""
    return leaderboards.rolling_top_nodes(
        load_transfers(spark, data_dir), weights=weights
    )


WEEKLY_TIER_MOVES_SQL = f"""
    WITH tiers AS (
        SELECT cohort AS week_start, address, tier
        FROM {scores_sql("(FROM transfers WHERE timestamp IS NOT NULL)", WEEK_SQL)}),
    earlier AS (SELECT week_start + 7 AS week_start, address, tier AS previous_tier FROM tiers)
    SELECT week_start, coalesce(previous_tier, 'none') AS previous_tier, coalesce(tier, 'none') AS tier,
           count(*) AS address_count
    FROM tiers FULL JOIN earlier USING (week_start, address)
    WHERE week_start IN (SELECT {WEEK_SQL} FROM transfers) GROUP BY 1, 2, 3"""


def weekly_tier_moves(
    spark: SparkSession, data_dir: str, *, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Count addresses for each week-over-week tier transition."""
    return leaderboards.weekly_tier_moves(load_transfers(spark, data_dir), weights)


WEIGHT_SENSITIVITY_SQL = f"""
    WITH tried AS (SELECT *, unnest(range(1, 125)) AS setting FROM {SCORES_SQL}),
    weighted AS (
        SELECT setting, address,
               ((setting // 25) * batch_quant_score + (setting // 5 % 5) * tx_count_score
                + (setting % 5) * tx_amount_score) / 4 AS score
        FROM tried),
    placed AS (
        SELECT address,
               CAST(row_number() OVER (PARTITION BY setting ORDER BY round(score, 9) DESC, address) AS INTEGER) AS place
        FROM weighted QUALIFY place <= 10)
    SELECT address, count(*) AS settings_in_top, min(place) AS best_rank, max(place) AS worst_rank
    FROM placed GROUP BY address"""


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each address ranks in the top 10 across a grid of weight combinations."""
    return leaderboards.weight_sensitivity(
        score_transfers(load_transfers(spark, data_dir))
    )
