"""Rank addresses by score, find their related transfers and build the output document."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    format_string,
    lit,
    size,
    sort_array,
    struct,
)

from transferlens.functions.scores import DEFAULT_WEIGHTS, Weights, rank_key
from transferlens.functions.time import Day
from transferlens.functions.transfers import (
    SHORT_ID_LENGTH,
    short_address,
    short_txhash,
    transfer_endpoints,
    transfer_sort_keys,
)
from transferlens.operators.records import with_date
from transferlens.operators.scoring import score_transfers
from transferlens.operators.search import (
    DEFAULT_ROW_LIMIT,
    filter_date_between,
    first_transfers,
)
from transferlens.scaling.joins import join_lookup, broadcast_if_small
from transferlens.scaling.ordering import top_n_per_group
from transferlens.schema import RECORD_COLUMNS

DEFAULT_TOP_N = 10
TRANSFERS_PER_NODE = 10

# The public output columns of a ranked address.
NODE_COLUMNS = (
    "address",
    "chain",
    "tier",
    "final_score",
    "sent_tx_count",
    "recv_tx_count",
    "total_sent",
    "total_received",
)

# Message template for the ranking document; the placeholder is the number of nodes.
RANKING_MESSAGE = "Retrieved top %d nodes based on weighted criteria"


class Ranking(NamedTuple):
    """The top addresses, numbered by ``rank``, and their earliest transfers, numbered by ``position``."""

    nodes: DataFrame
    related: DataFrame


def top_nodes(
    scores: DataFrame, top_n: int = DEFAULT_TOP_N, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top_n`` highest-scoring rows per group with their ``rank``, breaking ties by ascending address."""
    keyed_scores = scores.withColumn("_rank_key", rank_key())
    return top_n_per_group(
        keyed_scores, [desc("_rank_key"), "address"], top_n, "rank", group_cols
    ).drop("_rank_key")


def select_score_fields(scores: DataFrame) -> DataFrame:
    """Select the public output columns from ``scores``."""
    return scores.select(*NODE_COLUMNS)


def rank_top_nodes(
    transfers: DataFrame, weights: Weights = DEFAULT_WEIGHTS, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Score ``transfers`` and return the top addresses with their ``rank`` and public output columns."""
    return top_nodes(
        select_score_fields(score_transfers(transfers, weights)), top_n
    ).select("rank", *NODE_COLUMNS)


def materialize_top_nodes(
    transfers: DataFrame, weights: Weights = DEFAULT_WEIGHTS, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Eagerly compute the top addresses once, for reuse in joins with large tables."""
    return broadcast_if_small(rank_top_nodes(transfers, weights, top_n), at_most=top_n)


def related_transfers(
    transfers: DataFrame, nodes: DataFrame, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the earliest transfers sent or received by any of ``nodes``, up to ``limit`` rows in total."""
    # One IN subquery per address column gives two hash joins; an OR join condition would be a nested loop join.
    addresses = nodes.select("address")
    matched = transfers.where(
        col("fromAddress").isin(addresses) | col("toAddress").isin(addresses)
    )
    return first_transfers(matched, limit)


def transfers_per_node(
    transfers: DataFrame, nodes: DataFrame, limit: int = TRANSFERS_PER_NODE
) -> DataFrame:
    """Return the earliest ``limit`` transfers per ``address`` in ``nodes``, so no high-volume address dominates.

    ``nodes`` must have one row per address. Its columns come first in the result.
    """
    endpoints = (
        with_date(transfers)
        .withColumn("address", explode(transfer_endpoints()))
        .dropna(subset="address")
    )
    earliest = top_n_per_group(
        join_lookup(endpoints, nodes, ["address"]),
        transfer_sort_keys(),
        limit,
        "position",
        ["address"],
    )
    return earliest.select(*nodes.columns, "position", *RECORD_COLUMNS)


def rank_addresses(
    transfers: DataFrame,
    start: Day | None = None,
    end: Day | None = None,
    weights: Weights = DEFAULT_WEIGHTS,
    top_n: int = DEFAULT_TOP_N,
    prefix_len: int | None = SHORT_ID_LENGTH,
) -> Ranking:
    """Rank the addresses in a date range and find the transfers related to the top ones.

    Features, normalisation bounds and related transfers are computed from that range only. Node addresses
    and transfer hashes are then truncated to ``prefix_len`` characters; ``None`` disables truncation.
    """
    transfers_in_range = filter_date_between(transfers, start, end)
    nodes = materialize_top_nodes(transfers_in_range, weights, top_n)
    related = related_transfers(transfers_in_range, nodes)
    if prefix_len is not None:
        nodes = nodes.withColumn("address", short_address(length=prefix_len))
        related = related.withColumn("txhash", short_txhash(length=prefix_len))
    return Ranking(nodes, related)


def ranking_document(ranking: Ranking) -> DataFrame:
    """Build one row of ``success``, ``data`` and ``message``, nesting nodes and transfers as ordered arrays."""
    data = struct(
        _collect_ordered_list(ranking.nodes, "rank", NODE_COLUMNS).alias("nodes"),
        _collect_ordered_list(ranking.related, "position", RECORD_COLUMNS).alias(
            "related_transactions"
        ),
    )
    single_row_df = ranking.nodes.sparkSession.range(1, numPartitions=1)
    document = single_row_df.select(lit(True).alias("success"), data.alias("data"))
    return document.withColumn(
        "message", format_string(RANKING_MESSAGE, size("data.nodes"))
    )


def _collect_ordered_list(
    df: DataFrame, order_col: str, fields: Sequence[str]
) -> Column:
    entries = collect_list(struct(order_col, struct(*fields).alias("entry")))
    return df.select(sort_array(entries).getField("entry")).scalar()


def flatten_ranking_document(document: DataFrame) -> DataFrame:
    """Flatten a ranking document to one row per array element, with its short id and value."""
    sections = (
        ("nodes", "address", "final_score"),
        ("related_transactions", "txhash", "amount"),
    )
    arrays_sql = ", ".join(
        f"""transform(data.{section}, (entry, index) -> struct(
            '{section}' AS section, index + 1 AS position, entry.{id_field} AS short_id, entry.{value_field} AS value))"""
        for section, id_field, value_field in sections
    )
    return document.selectExpr(f"inline(concat({arrays_sql}))", "success", "message")
