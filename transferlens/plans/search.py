"""Transfer search and lookup queries."""

from pyspark.sql import DataFrame, SparkSession

from transferlens.functions.time import Day
from transferlens.jobs import searches
from transferlens.operators import requests, search
from transferlens.plans.sql_parts import (
    RECORDS_SQL,
    TRANSFER_FIELDS_SQL,
    TRANSFER_ORDER_SQL,
    earliest_transfers_sql,
)
from transferlens.plans.standing import (
    EARLY_END,
    TARGET_ADDRESS,
    TARGET_CHAIN,
    RECENT_START,
    REPORT_END,
    REPORT_START,
)
from transferlens.runtime.scratch import new_scratch_path
from transferlens.sources.tables import load_table, load_transfers, table_path

_IN_REPORT_WEEK = f"date BETWEEN '{REPORT_START}' AND '{REPORT_END}'"
_ON_FOCUS_CHAIN = f"'{TARGET_CHAIN}' IN (fromChain, toChain)"

FILTER_DATE_BETWEEN_SQL = f"SELECT * FROM {RECORDS_SQL} WHERE {_IN_REPORT_WEEK}"


def filter_date_between(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = REPORT_START,
    end: Day = REPORT_END,
) -> DataFrame:
    """Return transfers dated between ``start`` and ``end``, inclusive."""
    return search.filter_date_between(load_transfers(spark, data_dir), start, end)


FILTER_DATE_FROM_SQL = f"SELECT * FROM {RECORDS_SQL} WHERE date >= '{RECENT_START}'"


def filter_date_from(
    spark: SparkSession, data_dir: str, *, start: Day = RECENT_START
) -> DataFrame:
    """Return transfers dated on or after ``start``."""
    return search.filter_date_from(load_transfers(spark, data_dir), start)


FILTER_DATE_UNTIL_SQL = f"SELECT * FROM {RECORDS_SQL} WHERE date <= '{EARLY_END}'"


def filter_date_until(
    spark: SparkSession, data_dir: str, *, end: Day = EARLY_END
) -> DataFrame:
    """Return transfers dated on or before ``end``."""
    return search.filter_date_until(load_transfers(spark, data_dir), end)


FILTER_CHAIN_SQL = f"SELECT * FROM {RECORDS_SQL} WHERE {_ON_FOCUS_CHAIN}"


def filter_chain(
    spark: SparkSession, data_dir: str, *, chain: str = TARGET_CHAIN
) -> DataFrame:
    """Return transfers whose source or destination is ``chain``."""
    return search.filter_chain(load_transfers(spark, data_dir), chain)


FILTER_ADDRESS_SQL = (
    f"SELECT * FROM {RECORDS_SQL} WHERE '{TARGET_ADDRESS}' IN (fromAddress, toAddress)"
)


def filter_address(
    spark: SparkSession, data_dir: str, *, address: str = TARGET_ADDRESS
) -> DataFrame:
    """Return all transfers sent or received by ``address``."""
    return search.filter_address(load_transfers(spark, data_dir), address)


FILTER_CROSS_CHAIN_SQL = f"SELECT * FROM {RECORDS_SQL} WHERE fromChain <> toChain"


def filter_cross_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers whose source and destination chains differ."""
    return search.filter_cross_chain(load_transfers(spark, data_dir))


TRANSFERS_LIMIT_SQL = (
    f"SELECT * FROM {RECORDS_SQL} ORDER BY {TRANSFER_ORDER_SQL} LIMIT 100"
)


def transfers_limit(
    spark: SparkSession, data_dir: str, *, limit: int = search.DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the earliest ``limit`` transfers in the table."""
    return search.limit_transfers(load_transfers(spark, data_dir), limit)


TRANSFERS_BETWEEN_DATES_SQL = FILTER_DATE_BETWEEN_SQL


def transfers_between_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = REPORT_START,
    end: Day = REPORT_END,
) -> DataFrame:
    """Export all transfers in a date range as JSON records and read them back."""
    source_path = table_path(data_dir, "transfers")
    output_path = new_scratch_path(spark, "period")
    return searches.transfers_between_dates(
        spark, source_path, output_path, start, end
    ).rows


SEARCH_TRANSFERS_SQL = (
    f"SELECT * FROM {RECORDS_SQL} WHERE {_IN_REPORT_WEEK} AND {_ON_FOCUS_CHAIN}"
)


def search_transfers(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = REPORT_START,
    end: Day = REPORT_END,
    chain: str = TARGET_CHAIN,
) -> DataFrame:
    """Export all transfers matching a date range and chain as JSON records and read them back."""
    source_path = table_path(data_dir, "transfers")
    output_path = new_scratch_path(spark, "search")
    return searches.search_transfers(
        spark, source_path, output_path, start, end, chain
    ).rows


MATCH_COUNT_SQL = f"SELECT count(*) AS match_count, count(*) > 0 AS found FROM ({SEARCH_TRANSFERS_SQL})"


def match_count(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Day = REPORT_START,
    end: Day = REPORT_END,
    chain: str = TARGET_CHAIN,
) -> DataFrame:
    """Count the transfers matching a search and flag whether any were found."""
    return search.match_count(
        search.search_transfers(load_transfers(spark, data_dir), start, end, chain)
    )


NODE_TRANSFERS_SQL = (
    f"SELECT * FROM {earliest_transfers_sql(f'({FILTER_ADDRESS_SQL})')}"
)


def node_transfers(
    spark: SparkSession, data_dir: str, *, address: str = TARGET_ADDRESS
) -> DataFrame:
    """Export the earliest 100 transfers for ``address`` as JSON records and read them back."""
    source_path = table_path(data_dir, "transfers")
    output_path = new_scratch_path(spark, "lookup")
    return searches.node_transfers(spark, source_path, output_path, address).rows


_SEARCH_MATCHES = f"""(
    SELECT request_id, row_limit, records.* FROM search_requests JOIN {RECORDS_SQL} AS records
    ON (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)
       AND (coalesce(chain, '') = '' OR chain IN (fromChain, toChain)))"""

SEARCH_MATCH_COUNTS_SQL = f"""
    SELECT request_id, count(matches.request_id) AS match_count, match_count > 0 AS found
    FROM search_requests LEFT JOIN {_SEARCH_MATCHES} AS matches USING (request_id) GROUP BY request_id"""


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching transfers for each saved search."""
    requests_df = load_table(spark, data_dir, "search_requests")
    return requests.search_match_counts(load_transfers(spark, data_dir), requests_df)


SEARCH_REQUESTS_BATCH_SQL = f"""
    SELECT * EXCLUDE (row_limit) FROM {_SEARCH_MATCHES}
    QUALIFY row_limit IS NULL
            OR row_number() OVER (PARTITION BY request_id ORDER BY {TRANSFER_ORDER_SQL}) <= row_limit"""


def search_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the results of all saved searches, one directory per request, and read them back."""
    source_path = table_path(data_dir, "transfers")
    output_path = new_scratch_path(spark, "searches")
    return searches.answer_searches(
        spark, source_path, output_path, load_table(spark, data_dir, "search_requests")
    ).rows


NODE_REQUESTS_BATCH_SQL = f"""
    WITH ends AS (
        SELECT unnest(list_distinct([fromAddress, toAddress])) AS address, * FROM {RECORDS_SQL}),
    answers AS (
        SELECT *, row_number() OVER (PARTITION BY address ORDER BY {TRANSFER_ORDER_SQL}) AS place
        FROM ends QUALIFY place <= 100)
    SELECT request_id, CAST(coalesce(place, 0) AS INTEGER) AS position, place IS NOT NULL AS found,
           {TRANSFER_FIELDS_SQL}, date
    FROM node_requests LEFT JOIN answers USING (address)"""


def node_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the results of all address lookups as JSON records and read them back."""
    source_path = table_path(data_dir, "transfers")
    output_path = new_scratch_path(spark, "lookups")
    return searches.answer_lookups(
        spark, source_path, output_path, load_table(spark, data_dir, "node_requests")
    ).rows
