"""Query plans for token flows and behavioural patterns."""

from pyspark.sql import DataFrame, SparkSession

from transferlens.jobs import analyses
from transferlens.operators import behaviour, cost_basis, flows, similarity, swaps
from transferlens.plans.sql_parts import DATE_SQL, RECORDS_SQL, WEEK_SQL
from transferlens.runtime.scratch import new_scratch_path
from transferlens.sources.tables import load_table, load_transfers, table_path

GRAPH_EDGES_SQL = """
    WITH edges AS (
        SELECT fromAddress, toAddress, count(txhash) AS tx_count, sum(amount) AS total_value,
               min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
        FROM transfers WHERE fromAddress IS NOT NULL AND toAddress IS NOT NULL GROUP BY 1, 2)
    SELECT *, fromAddress <> toAddress AND EXISTS (
        FROM edges AS back WHERE back.fromAddress = edges.toAddress AND back.toAddress = edges.fromAddress
    ) AS is_mutual
    FROM edges"""


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transfer graph as a table of weighted, directed edges and read it back."""
    return analyses.graph_edges(
        spark, table_path(data_dir, "transfers"), new_scratch_path(spark, "edges")
    ).rows


CHAIN_FLOW_MATRIX_SQL = """
    WITH flows AS (
        SELECT fromChain, toChain, denom, count(txhash) AS tx_count, count(DISTINCT fromAddress) AS sender_count,
               count(DISTINCT toAddress) AS receiver_count, coalesce(sum(amount), 0) AS total_value
        FROM transfers WHERE fromChain <> toChain GROUP BY 1, 2, 3)
    SELECT flows.*, coalesce(back.total_value, 0) AS reverse_value
    FROM flows LEFT JOIN flows AS back
    ON back.fromChain = flows.toChain AND back.toChain = flows.fromChain
       AND back.denom IS NOT DISTINCT FROM flows.denom"""


def chain_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cross-chain volume by chain pair and token, including the volume in the reverse direction."""
    return flows.chain_flow_matrix(load_transfers(spark, data_dir))


DAILY_CHAIN_ACTIVITY_SQL = f"""
    WITH numbered AS MATERIALIZED (
        SELECT *, row_number() OVER () AS transfer FROM {RECORDS_SQL} WHERE date IS NOT NULL),
    ends AS (
        SELECT transfer, txhash, date, fromChain AS chain, fromAddress AS address FROM numbered
        UNION ALL SELECT transfer, txhash, date, toChain, toAddress FROM numbered),
    visits AS (SELECT *, min(date) OVER (PARTITION BY chain, address) AS first_date FROM ends)
    SELECT chain, date, count(DISTINCT transfer) FILTER (txhash IS NOT NULL) AS tx_count,
           count(DISTINCT address) AS active_addresses,
           count(DISTINCT address) FILTER (date = first_date) AS new_addresses
    FROM visits WHERE chain IS NOT NULL GROUP BY chain, date"""


def daily_chain_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers, active addresses and new addresses per chain and day."""
    return flows.daily_chain_activity(load_transfers(spark, data_dir))


RUNNING_NET_FLOW_SQL = """
    WITH booked AS (
        SELECT *, CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 6)) AS exact
        FROM transfers WHERE denom IS NOT NULL AND timestamp IS NOT NULL AND amount < 1e20),
    instants AS (
        SELECT address, denom, timestamp, sum(credit) AS received, sum(debit) AS sent
        FROM (SELECT toAddress AS address, denom, timestamp, exact AS credit, 0 AS debit FROM booked
              UNION ALL SELECT fromAddress, denom, timestamp, 0, exact FROM booked)
        WHERE address IS NOT NULL GROUP BY 1, 2, 3)
    SELECT *, sum(received - sent) OVER (PARTITION BY address, denom ORDER BY timestamp) AS balance FROM instants"""


def running_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running balance per address and token, assuming an opening balance of zero."""
    return flows.running_net_flow(load_transfers(spark, data_dir))


RECEIVER_CONCENTRATION_SQL = """
    WITH totals AS (
        SELECT denom, sum(amount) AS x,
               row_number() OVER (PARTITION BY denom ORDER BY x) AS i, count(*) OVER (PARTITION BY denom) AS n
        FROM transfers WHERE denom IS NOT NULL AND toAddress IS NOT NULL AND amount > 0 GROUP BY denom, toAddress)
    SELECT denom, n AS receiver_count, sum(x) AS total_value, sum(x) FILTER (i > n - 10) / sum(x) AS top_ten_share,
           sum((2 * i - n - 1) * x) / (n * sum(x)) AS gini
    FROM totals GROUP BY denom, n"""


def receiver_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient and top-10 share of receiver totals per token."""
    return flows.receiver_concentration(load_transfers(spark, data_dir))


SENDER_CADENCE_SQL = """
    WITH gaps AS (
        SELECT fromAddress AS address,
               timestamp - lag(timestamp) OVER (PARTITION BY fromAddress ORDER BY timestamp) AS gap
        FROM (SELECT DISTINCT fromAddress, timestamp FROM transfers)
        WHERE fromAddress IS NOT NULL AND timestamp IS NOT NULL)
    SELECT address, count(gap) AS gap_count, avg(gap) AS mean_gap_ms, median(gap) AS median_gap_ms,
           max(gap) AS max_gap_ms, stddev_pop(gap) / avg(gap) AS gap_variation
    FROM gaps GROUP BY address HAVING gap_count >= 2"""


def sender_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-arrival time statistics for each sender's transfers."""
    return behaviour.sender_cadence(load_transfers(spark, data_dir))


BATCH_TRANSACTIONS_SQL = """
    SELECT txhash, fromAddress, count(DISTINCT toAddress) AS receiver_count, count(*) AS transfer_count,
           sum(amount) AS total_value, count(DISTINCT amount) = 1 AS equal_amounts,
           min(timestamp) AS first_timestamp
    FROM transfers WHERE txhash IS NOT NULL AND fromAddress IS NOT NULL GROUP BY 1, 2 HAVING receiver_count >= 2"""


def batch_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batch payouts: transactions in which one sender pays multiple receivers."""
    return behaviour.batch_transactions(load_transfers(spark, data_dir))


SENDER_RETENTION_SQL = f"""
    WITH weeks AS (
        SELECT DISTINCT fromAddress, {WEEK_SQL} AS week
        FROM transfers WHERE fromAddress IS NOT NULL AND timestamp IS NOT NULL),
    members AS (
        SELECT fromAddress, min(week) AS cohort_week, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
        FROM weeks GROUP BY fromAddress)
    SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, count(*) AS active_senders,
           cohort_size, count(*) / cohort_size AS retention
    FROM weeks JOIN members USING (fromAddress) GROUP BY 1, 2, 4"""


def sender_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, grouping senders by their first active week."""
    return behaviour.sender_retention(load_transfers(spark, data_dir))


PASS_THROUGH_ADDRESSES_SQL = """
    WITH moves AS (FROM transfers WHERE fromAddress <> toAddress AND denom IS NOT NULL AND timestamp IS NOT NULL),
    holds AS (
        SELECT toAddress AS address, (
            SELECT min(send.timestamp) FROM moves AS send
            WHERE send.fromAddress = moves.toAddress AND send.denom = moves.denom
                  AND send.timestamp - moves.timestamp BETWEEN 1 AND 3600000) - timestamp AS hold
        FROM moves)
    SELECT address, count(*) AS receipt_count, count(hold) AS forwarded_count,
           count(hold) / count(*) AS forwarded_share, avg(hold) AS avg_hold_ms
    FROM holds GROUP BY address HAVING forwarded_count > 0"""


def pass_through_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that forward tokens within an hour of receiving them."""
    return behaviour.pass_through_addresses(load_transfers(spark, data_dir))


AMOUNT_OUTLIERS_SQL = """
    WITH usual AS (
        SELECT fromAddress, denom, list_sort(list(amount))[(count(*) + 1) // 2] AS usual_amount
        FROM transfers WHERE amount > 0 GROUP BY 1, 2 HAVING count(*) >= 10)
    SELECT transfers.*, usual_amount, amount / usual_amount AS ratio
    FROM transfers JOIN usual USING (fromAddress, denom) WHERE amount > 16 * usual_amount"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers that exceed 16 times the sender's median amount for that token."""
    return behaviour.amount_outliers(load_transfers(spark, data_dir).drop("date"))


_RECEIVER_SETS = """(
    SELECT fromAddress AS address, list_sort(list(DISTINCT toAddress)) AS receivers
    FROM transfers WHERE fromAddress IS NOT NULL AND toAddress IS NOT NULL
    GROUP BY fromAddress HAVING count(DISTINCT toAddress) >= 5)"""

SIMILAR_SENDERS_SQL = f"""
    WITH payments AS (SELECT address, len(receivers) AS size, unnest(receivers) AS receiver FROM {_RECEIVER_SETS})
    SELECT a.address AS address_a, b.address AS address_b, count(*) AS shared_receivers,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM payments AS a JOIN payments AS b ON a.receiver = b.receiver AND a.address < b.address
    GROUP BY a.address, b.address, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))"""


def similar_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sender pairs whose receiver sets have a Jaccard similarity of at least 0.7."""
    return similarity.find_similar_senders(load_transfers(spark, data_dir))


TWIN_SENDERS_SQL = f"""
    SELECT address, min(address) OVER twins AS family, count(*) OVER twins AS family_size,
           len(receivers) AS receiver_count
    FROM {_RECEIVER_SETS} WINDOW twins AS (PARTITION BY receivers) QUALIFY family_size > 1"""


def twin_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of senders with identical receiver sets."""
    return similarity.find_identical_senders(load_transfers(spark, data_dir))


TOKEN_COST_BASIS_SQL = """
    WITH quotes AS (
        SELECT denom, epoch_us(quoted_at) AS micros, max(price) AS price
        FROM token_prices WHERE price IS NOT NULL GROUP BY 1, 2),
    booked AS (
        SELECT *, timestamp * 1000 AS micros, TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 6)) AS exact
        FROM transfers WHERE denom IS NOT NULL AND timestamp IS NOT NULL AND amount < 1e20
                             AND fromAddress IS DISTINCT FROM toAddress),
    events AS (
        SELECT address, denom, timestamp, price, sends, sum(exact) AS quantity
        FROM (SELECT *, unnest([toAddress, fromAddress]) AS address, unnest([false, true]) AS sends
              FROM booked ASOF LEFT JOIN quotes USING (denom, micros))
        WHERE address IS NOT NULL AND exact > 0 GROUP BY ALL),
    totals AS (
        SELECT *, sum(if(sends, 0, quantity)) OVER history AS came, sum(if(sends, quantity, 0)) OVER history AS went
        FROM events WINDOW history AS (PARTITION BY address, denom ORDER BY timestamp, sends)),
    covered AS (
        SELECT *, went - greatest(max(went - came) OVER history, 0) AS taken
        FROM totals WINDOW history AS (PARTITION BY address, denom ORDER BY timestamp, sends)),
    sales AS (
        SELECT *, lag(taken, 1, 0) OVER (PARTITION BY address, denom ORDER BY timestamp) AS taken_before
        FROM covered WHERE sends),
    matches AS (
        SELECT address, denom, sales.timestamp - lots.timestamp AS hold, lots.price AS paid, sales.price AS got,
               CAST(least(lots.came, taken) - greatest(lots.came - lots.quantity, taken_before) AS DOUBLE) AS part
        FROM sales JOIN (FROM totals WHERE NOT sends) AS lots USING (address, denom)
        WHERE lots.came > taken_before AND lots.came - lots.quantity < taken),
    valued AS (
        SELECT address, denom, sum(part * hold) / sum(part) AS avg_hold_ms, sum(part * paid) AS cost,
               sum(part * got) FILTER (paid IS NOT NULL) AS gain
        FROM matches GROUP BY 1, 2)
    SELECT address, denom, max(taken) AS matched, max(went - taken) AS uncovered, max(came) - max(taken) AS held,
           max(avg_hold_ms) AS avg_hold_ms, coalesce(max(cost), 0) AS cost_basis, coalesce(max(gain), 0) AS proceeds
    FROM covered LEFT JOIN valued USING (address, denom) GROUP BY 1, 2"""


def token_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holding time, cost basis and proceeds per address and token using FIFO lot matching."""
    return cost_basis.token_cost_basis(
        load_transfers(spark, data_dir), load_table(spark, data_dir, "token_prices")
    )


SWAP_RATES_SQL = f"""
    WITH legs AS (
        FROM (SELECT DISTINCT txhash, fromAddress, toAddress, denom, amount, timestamp FROM transfers
              WHERE type = 'swap' AND amount > 0 AND fromAddress <> toAddress
                    AND denom IS NOT NULL AND timestamp IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY txhash) = 2),
    swaps AS (
        SELECT a.txhash, a.denom AS base_denom, b.denom AS quote_denom, least(a.timestamp, b.timestamp) AS timestamp,
               a.amount AS base, b.amount AS quote, b.amount / a.amount AS rate
        FROM legs AS a JOIN legs AS b ON a.txhash = b.txhash AND a.denom < b.denom
             AND a.fromAddress = b.toAddress AND a.toAddress = b.fromAddress)
    SELECT base_denom, quote_denom, {DATE_SQL} AS date, count(*) AS swap_count, sum(base) AS base_volume,
           sum(quote) AS quote_volume, sum(quote) / sum(base) AS avg_rate,
           first(rate ORDER BY timestamp, txhash) AS open_rate, max(rate) AS high_rate, min(rate) AS low_rate,
           last(rate ORDER BY timestamp, txhash) AS close_rate
    FROM swaps GROUP BY 1, 2, 3"""


def swap_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OHLC exchange rates and volume per token pair by matching the two legs of each swap."""
    return swaps.swap_rates(load_transfers(spark, data_dir))
