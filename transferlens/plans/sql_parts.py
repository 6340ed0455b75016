"""DuckDB SQL fragments shared by multiple query definitions."""

from transferlens.schema import FEATURE_COLUMNS

DATE_SQL = "CAST(epoch_ms(timestamp) AS DATE)"
HOUR_SQL = "CAST(hour(epoch_ms(timestamp)) AS INTEGER)"
WEEK_SQL = f"CAST(date_trunc('week', {DATE_SQL}) AS DATE)"

TRANSFER_FIELDS_SQL = (
    "txhash, fromAddress, toAddress, amount, timestamp, type, denom, dpDenom, "
    "fromChain, fromChainId, toChain, toChainId"
)
TRANSFER_ORDER_SQL = (
    "timestamp, txhash, fromAddress, toAddress, amount, type, denom, dpDenom, "
    "fromChain, fromChainId, toChain, toChainId"
)
IDENTIFIED_SQL = (
    "txhash IS NOT NULL AND fromAddress IS NOT NULL AND toAddress IS NOT NULL"
)
VALID_SQL = f"({IDENTIFIED_SQL} AND amount IS NOT NULL)"
RECORDS_SQL = f"(SELECT {TRANSFER_FIELDS_SQL}, {DATE_SQL} AS date FROM transfers)"

LATEST_DELIVERIES_SQL = f"""(
    SELECT *, count(*) OVER identity AS version_count
    FROM (SELECT DISTINCT * FROM transfer_feed WHERE {IDENTIFIED_SQL})
    WINDOW identity AS (PARTITION BY txhash, fromAddress, toAddress)
    QUALIFY row_number() OVER (identity ORDER BY received_at DESC, delivery_id DESC) = 1)"""


def earliest_transfers_sql(records: str, limit: int = 100) -> str:
    """Build a subquery for the first ``limit`` rows of ``records`` in transfer order, with their position."""
    return f"""(
        SELECT CAST(row_number() OVER (ORDER BY {TRANSFER_ORDER_SQL}) AS INTEGER) AS position, *
        FROM {records} QUALIFY position <= {limit})"""


def features_sql(transfers: str = "transfers", cohort_expr: str = "0") -> str:
    """Build a subquery for address features, grouped by ``cohort_expr`` and address."""
    coalesced_cols = ", ".join(
        f"coalesce({name}, 0) AS {name}" for name in FEATURE_COLUMNS
    )
    return f"""(
        WITH counted AS (SELECT *, {cohort_expr} AS cohort FROM {transfers}),
        sends AS (
            SELECT cohort, fromAddress AS address,
                   count(txhash) AS sent_tx_count,
                   sum(amount) AS total_sent,
                   count(DISTINCT {DATE_SQL}) AS active_days_count,
                   count(DISTINCT toAddress) AS counterparty_count_sent,
                   count(txhash) FILTER (fromChain <> toChain) AS external_sent_tx_count,
                   sum(amount) FILTER (fromChain <> toChain) AS external_sent_tx_amount
            FROM counted WHERE fromAddress IS NOT NULL GROUP BY 1, 2),
        receipts AS (
            SELECT cohort, toAddress AS address,
                   count(txhash) AS recv_tx_count,
                   sum(amount) AS total_received,
                   count(DISTINCT fromAddress) AS counterparty_count_recv,
                   count(txhash) FILTER (fromChain <> toChain) AS external_recv_tx_count,
                   sum(amount) FILTER (fromChain <> toChain) AS external_recv_tx_amount
            FROM counted WHERE toAddress IS NOT NULL GROUP BY 1, 2),
        shares AS (
            SELECT cohort, fromAddress AS address,
                   count(*) / sum(count(*)) OVER (PARTITION BY cohort, fromAddress) AS share
            FROM counted GROUP BY cohort, fromAddress, {HOUR_SQL}),
        entropies AS (SELECT cohort, address, 0 - sum(share * log2(share)) AS hour_entropy FROM shares GROUP BY 1, 2)
        SELECT cohort, address, {coalesced_cols}
        FROM sends FULL JOIN receipts USING (cohort, address) LEFT JOIN entropies USING (cohort, address))"""


def scores_sql(
    transfers: str = "transfers", cohort_expr: str = "0", weights: tuple = (50, 50, 50)
) -> str:
    """Build a subquery for each address's raw and normalized features, scores, tier, chain and rank per cohort."""
    norm_cols = ", ".join(
        f"""coalesce(({name} - min({name}) OVER peers)
                     / nullif(max({name}) OVER peers - min({name}) OVER peers, 0), 0) AS norm_{name}"""
        for name in FEATURE_COLUMNS
    )
    automation_weight, count_weight, amount_weight = weights
    return f"""(
        WITH normalised AS (
            SELECT *, {norm_cols} FROM {features_sql(transfers, cohort_expr)} WINDOW peers AS (PARTITION BY cohort)),
        scored AS (
            SELECT *,
                   0.5 * (1 - norm_hour_entropy) + 0.3 * norm_active_days_count
                       + 0.2 * norm_sent_tx_count / (norm_counterparty_count_sent + 0.001) AS batch_quant_score,
                   (norm_sent_tx_count + norm_recv_tx_count) / 2 AS tx_count_score,
                   (norm_total_sent + norm_total_received) / 2 AS tx_amount_score,
                   batch_quant_score * ({automation_weight} / 100) + tx_count_score * ({count_weight} / 100)
                       + tx_amount_score * ({amount_weight} / 100) AS final_score
            FROM normalised)
        SELECT *,
               CASE WHEN final_score >= 0.75 THEN '다이아몬드' WHEN final_score >= 0.5 THEN '골드'
                    WHEN final_score >= 0.25 THEN '실버' ELSE '브론즈' END AS tier,
               split_part(address, '.', 1) AS chain,
               CAST(row_number() OVER (PARTITION BY cohort ORDER BY round(final_score, 9) DESC, address)
                    AS INTEGER) AS rank
        FROM scored)"""


SCORES_SQL = scores_sql()
LEADERS_SQL = f"(SELECT * FROM {SCORES_SQL} WHERE rank <= 10)"


def related_transfers_sql(records: str, top_addresses: str) -> str:
    """Build a subquery for the earliest 100 ``records`` whose sender or recipient is in ``top_addresses``."""
    return earliest_transfers_sql(
        f"""(WITH chosen AS (SELECT address FROM {top_addresses})
             SELECT * FROM {records} WHERE fromAddress IN (FROM chosen) OR toAddress IN (FROM chosen))"""
    )
