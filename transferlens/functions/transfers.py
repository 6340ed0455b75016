"""Row-level expressions for transfer identifiers, validation and sort order."""

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, expr, substring, substring_index

from transferlens.functions import ColumnOrName
from transferlens.schema import REQUIRED_FIELDS, TRANSFER_COLUMNS

# Published rankings truncate addresses and hashes to this many characters.
SHORT_ID_LENGTH = 5


def address_chain(address: ColumnOrName = "address") -> Column:
    """Extract the chain prefix before the first dot, or return the whole address if it has no dot."""
    return substring_index(address, ".", 1)


def short_address(
    address: ColumnOrName = "address", length: int = SHORT_ID_LENGTH
) -> Column:
    """Truncate an address for display. The result is not unique, so it cannot be used as a key."""
    return substring(address, 1, length)


def short_txhash(
    txhash: ColumnOrName = "txhash", length: int = SHORT_ID_LENGTH
) -> Column:
    """Truncate a transaction hash for display, preserving nulls."""
    return substring(txhash, 1, length)


def all_not_null(*columns: str) -> Column:
    """Return true when all of the columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def is_valid() -> Column:
    """Return true when a record has a hash, both addresses and an amount. The result is never null."""
    return all_not_null(*REQUIRED_FIELDS)


def is_cross_chain() -> Column:
    """Return true when the source and destination chains differ, or null if either is null."""
    return expr("fromChain != toChain")


def transfer_endpoints() -> Column:
    """Return the sender and receiver addresses as an array. The second element is null for self-transfers."""
    return expr("array(fromAddress, nullif(toAddress, fromAddress))")


def transfer_sort_keys() -> list[Column]:
    """Return the sort keys for all row limits: timestamp, hash, then the remaining columns, nulls last.

    The keys define a total order on distinct rows, so limited results are deterministic.
    """
    leading_columns = ("timestamp", "txhash")
    remaining_columns = (
        name for name in TRANSFER_COLUMNS if name not in leading_columns
    )
    return [asc_nulls_last(name) for name in (*leading_columns, *remaining_columns)]
