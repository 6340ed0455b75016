"""Filter transfers by date, chain and address. All string comparisons are exact matches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from transferlens.functions.time import MS_PER_DAY, Day, as_date, day_start_ms
from transferlens.functions.transfers import is_cross_chain, transfer_sort_keys
from transferlens.operators.records import with_date
from transferlens.scaling.ordering import (
    LARGEST_SORTED_LIMIT,
    limit_per_group,
    top_n_per_group,
)
from transferlens.schema import RECORD_COLUMNS

DEFAULT_ROW_LIMIT = 100


def filter_date_from(transfers: DataFrame, start: Day) -> DataFrame:
    """Return transfers on or after the UTC day ``start``.

    The raw timestamp predicate is pushed down to the file scan; the ``date`` predicate enables
    partition pruning on date-partitioned tables.
    """
    return with_date(transfers).where(
        (col("timestamp") >= day_start_ms(start)) & (col("date") >= as_date(start))
    )


def filter_date_until(transfers: DataFrame, end: Day) -> DataFrame:
    """Return transfers on or before the UTC day ``end``."""
    return with_date(transfers).where(
        (col("timestamp") < day_start_ms(end) + MS_PER_DAY)
        & (col("date") <= as_date(end))
    )


def filter_date_between(
    transfers: DataFrame, start: Day | None = None, end: Day | None = None
) -> DataFrame:
    """Return transfers from ``start`` to ``end``, inclusive.

    ``None`` leaves that side unbounded, and reversed bounds return no rows. Transfers with a null
    timestamp are kept only when both bounds are ``None``.
    """
    df = with_date(transfers)
    if start is not None:
        df = filter_date_from(df, start)
    if end is not None:
        df = filter_date_until(df, end)
    return df


def filter_chain(transfers: DataFrame, chain: str | None) -> DataFrame:
    """Return transfers from or to ``chain``. ``None`` or an empty string disables the filter."""
    return (
        _filter_either_endpoint(transfers, "fromChain", "toChain", chain)
        if chain
        else transfers
    )


def filter_address(transfers: DataFrame, address: str) -> DataFrame:
    """Return transfers sent or received by ``address``; a self-transfer appears once."""
    return _filter_either_endpoint(transfers, "fromAddress", "toAddress", address)


def _filter_either_endpoint(
    transfers: DataFrame, from_column: str, to_column: str, value: str
) -> DataFrame:
    return transfers.where((col(from_column) == value) | (col(to_column) == value))


def filter_cross_chain(transfers: DataFrame) -> DataFrame:
    """Return transfers whose source and destination chains are both known and differ."""
    return transfers.where(is_cross_chain())


def limit_transfers(transfers: DataFrame, n: int | None = None) -> DataFrame:
    """Return the ``n`` earliest transfers. Only ``None`` disables the limit; 0 or less returns no rows."""
    if n is None:
        return transfers
    if n <= LARGEST_SORTED_LIMIT:
        return transfers.orderBy(*transfer_sort_keys()).limit(max(n, 0))
    return limit_per_group(transfers, [], transfer_sort_keys(), lit(n))


def first_transfers(transfers: DataFrame, n: int | None) -> DataFrame:
    """Return the record columns of the ``n`` earliest transfers, with a 1-based ``position``."""
    return top_n_per_group(
        with_date(transfers), transfer_sort_keys(), n, "position"
    ).select("position", *RECORD_COLUMNS)


def search_transfers(
    transfers: DataFrame,
    start: Day | None = None,
    end: Day | None = None,
    chain: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return transfers that match all the given filters, with a ``date`` column."""
    return limit_transfers(
        filter_chain(filter_date_between(transfers, start, end), chain), limit
    )


def node_transfers(
    transfers: DataFrame, address: str, limit: int | None = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return an address's earliest transfers across all dates, numbered by ``position``. ``None`` means no limit."""
    return first_transfers(filter_address(transfers, address), limit)


def match_count(matches: DataFrame) -> DataFrame:
    """Return a single row with a search's match count and a ``found`` flag."""
    return matches.selectExpr("count(*) AS match_count", "count(*) > 0 AS found")
