"""Batch processing for tables of saved searches, address lookups and ranking requests.

Date ranges are expanded into time buckets so that requests can be matched to transfers with equi-joins.
"""

from functools import reduce
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from transferlens.functions.scores import (
    COMPONENT_COLUMNS,
    DEFAULT_WEIGHT,
    SCORED_FEATURES,
    Weights,
    final_score,
)
from transferlens.functions.time import (
    MS_PER_DAY,
    MS_PER_HOUR,
    time_bucket,
    transfer_date,
)
from transferlens.functions.transfers import transfer_sort_keys
from transferlens.operators.features import (
    PARTIAL_AGG_KEYS,
    merge_partials,
    features_from_partials,
    compute_partials,
)
from transferlens.operators.ranking import DEFAULT_TOP_N, top_nodes, transfers_per_node
from transferlens.operators.records import with_date
from transferlens.operators.scoring import score_addresses
from transferlens.operators.search import DEFAULT_ROW_LIMIT
from transferlens.runtime.scratch import materialize
from transferlens.runtime.session import scoped_settings, get_shuffle_partitions
from transferlens.scaling.joins import join_lookup, broadcast_if_small, salted_join
from transferlens.scaling.ordering import limit_per_group
from transferlens.schema import RECORD_COLUMNS

# Sentinel bucket for null timestamps. It is larger than any real bucket because nulls sort last.
_UNDATED = 2**62

# Maximum number of time ranges that searches push down to the file scan.
SCAN_RANGES = 32

# Lookups for the same address are salted into groups of roughly this size.
LOOKUPS_PER_TASK = 1_000

# Target rows per ranking task: transfers counted once per period, or addresses counted once per request.
RANKED_ROWS_PER_TASK = 200_000

# A sender with more than this fraction of a task's rows is a hub (a skewed key). Only the largest hubs are
# handled separately, which leaves no other sender with more than 1 / ``MOST_HUBS`` of all rows.
HUB_SHARE_OF_TASK = 0.1
MOST_HUBS = 10_000


def _slot(bucket_ms: int) -> Column:
    return coalesce(time_bucket(bucket_ms), lit(_UNDATED))


def _with_slot_range(requests: DataFrame, bucket_ms: int) -> DataFrame:
    """Add ``first_slot`` and ``last_slot``. Only a fully unbounded range includes null timestamps."""
    buckets_per_day = MS_PER_DAY // bucket_ms
    default_last_slot = f"if(start_date IS NULL, {_UNDATED}, {_UNDATED - 1})"
    return requests.selectExpr(
        "*",
        f"coalesce(unix_date(start_date) * {buckets_per_day}L, {-_UNDATED}) AS first_slot",
        f"coalesce((unix_date(end_date) + 1L) * {buckets_per_day} - 1, {default_last_slot}) AS last_slot",
    )


def _with_search_keys(transfers: DataFrame, bucket_ms: int) -> DataFrame:
    """Explode each transfer into one row per matching ``chain`` join key. The empty string is the wildcard."""
    chains = "array('', nullif(fromChain, ''), nullif(nullif(toChain, fromChain), ''))"
    keyed = transfers.withColumn("slot", _slot(bucket_ms)).selectExpr(
        "*", f"explode({chains}) AS chain"
    )
    return keyed.where("chain IS NOT NULL")


def _count_matches_per_slot(
    transfers: DataFrame, searches: DataFrame, bucket_ms: int
) -> DataFrame:
    """Return the number of ``matches`` per search and non-empty time bucket, using pre-aggregated counts."""
    counts = (
        _with_search_keys(transfers, bucket_ms)
        .groupBy("chain", "slot")
        .agg(count("*").alias("matches"))
    )
    ranges = _with_slot_range(searches.fillna({"chain": ""}), bucket_ms)
    return join_lookup(ranges, counts, ["chain"]).where(
        "slot BETWEEN first_slot AND last_slot"
    )


def search_match_counts(transfers: DataFrame, searches: DataFrame) -> DataFrame:
    """Count the transfers matching each saved search's date range and chain, and add a ``found`` flag."""
    totals = (
        _count_matches_per_slot(transfers, searches, MS_PER_DAY)
        .groupBy("request_id")
        .agg(F.sum("matches").alias("matches"))
    )
    return searches.join(totals, "request_id", "left").selectExpr(
        "request_id",
        "coalesce(matches, 0) AS match_count",
        "matches IS NOT NULL AS found",
    )


def answer_searches(transfers: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the transfers matching each saved search's date range and chain, up to its ``row_limit``.

    Hourly counts identify the hour in which each limit is reached. Matches from earlier hours are all
    kept and later hours are not rescanned, so only the cutoff hour needs sorting.
    """
    preceding_hours = (
        Window.partitionBy("request_id")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_limit = col("row_limit") - coalesce(
        F.sum("matches").over(preceding_hours), lit(0)
    )
    required_slots = broadcast_if_small(
        _count_matches_per_slot(transfers, searches, MS_PER_HOUR)
        .withColumn("places", remaining_limit)
        .where("places IS NULL OR places > 0")
        .selectExpr(
            "request_id", "chain", "slot", "if(places < matches, places, NULL) AS quota"
        )
    )
    cutoff_matches = _join_matching_transfers(
        transfers, required_slots.where("quota IS NOT NULL")
    )
    limited = limit_per_group(
        cutoff_matches, ["request_id"], transfer_sort_keys(), col("quota")
    )
    return (
        _join_matching_transfers(transfers, required_slots.where("quota IS NULL"))
        .unionByName(limited)
        .drop("quota")
    )


def _join_matching_transfers(
    transfers: DataFrame, required_slots: DataFrame
) -> DataFrame:
    # Safe to collect: there is at most one value per calendar hour.
    hours = {row.slot for row in required_slots.select("slot").distinct().collect()}
    keyed = _with_search_keys(
        with_date(transfers).where(_build_pushdown_filter(hours)), MS_PER_HOUR
    )
    return keyed.join(required_slots, ["chain", "slot"]).select(
        "request_id", *RECORD_COLUMNS, "quota"
    )


def _build_pushdown_filter(hours: set[int]) -> Column:
    """Build a pushdown predicate on timestamp and date that covers ``hours`` and skips the longest gaps."""
    sorted_hours = sorted(hours - {_UNDATED})
    gaps = sorted(
        (gap for gap in pairwise(sorted_hours) if gap[1] > gap[0] + 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            *sorted_hours[:1],
            *(hour for gap in gaps[: SCAN_RANGES - 1] for hour in gap),
            *sorted_hours[-1:],
        ]
    )
    condition = isnull("timestamp") if _UNDATED in hours else lit(False)
    for first, last in batched(bounds, 2):
        start = lit(first * MS_PER_HOUR)
        end = lit((last + 1) * MS_PER_HOUR - 1)
        condition |= col("timestamp").between(start, end) & col("date").between(
            *map(transfer_date, (start, end))
        )
    return condition


def resolve_lookup_requests(
    transfers: DataFrame, lookups: DataFrame, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the earliest transfers for each lookup's address, or one row with position 0 if it has none.

    Addresses are deduplicated first, so each is resolved only once.
    """
    results = transfers_per_node(
        transfers, broadcast_if_small(lookups.select("address").distinct()), limit
    )
    requests = lookups.select("request_id", "address")
    return salted_join(
        requests, results, "address", "request_id", LOOKUPS_PER_TASK, "left"
    ).selectExpr(
        "request_id",
        "coalesce(position, 0) AS position",
        "position IS NOT NULL AS found",
        *RECORD_COLUMNS,
    )


def resolve_ranking_requests(
    transfers: DataFrame, rankings: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top addresses for each ranking request's date range and weights (null weights default to 50).

    Transfers are aggregated once per segment (``stretch``), the days between consecutive request boundaries.
    Requests with the same dates share features and component scores. Rows fan out to periods and requests after
    a shuffle, where adaptive query execution cannot see the growth, so it is counted up front to size partitions.
    """
    requests = _with_slot_range(rankings, MS_PER_DAY)
    range_columns = ["first_slot", "last_slot"]
    periods = requests.groupBy(*range_columns).agg(F.min("request_id").alias("period"))

    # Safe to collect: there is at most one boundary per calendar day.
    bounds = (
        periods.selectExpr("explode(array(first_slot, last_slot + 1)) AS day")
        .distinct()
        .collect()
    )
    segment_starts = sorted({-_UNDATED, *(row.day for row in bounds)})
    covered_starts = F.filter(
        lit(segment_starts),
        lambda start: start.between(col("first_slot"), col("last_slot")),
    )
    segments = broadcast_if_small(
        periods.select("period", explode(covered_starts).alias("stretch"))
    )
    features = _period_features(transfers, segment_starts, segments)
    components = score_addresses(features, by=["period"]).select(
        "period", "address", *COMPONENT_COLUMNS
    )

    request_weights = broadcast_if_small(
        join_lookup(requests, periods, range_columns).select(
            "period", "request_id", *Weights._fields
        )
    )
    weights = Weights(
        *(coalesce(name, lit(DEFAULT_WEIGHT)) for name in Weights._fields)
    )
    repartitioned = components.repartition(
        _estimate_join_partitions(features, request_weights, "period"),
        "period",
        "address",
    )
    scores = join_lookup(repartitioned, request_weights, ["period"]).withColumn(
        "final_score", final_score(weights)
    )
    return top_nodes(scores, top_n, ["request_id"]).select(
        "request_id", "rank", "address", "final_score"
    )


def _period_features(
    transfers: DataFrame, segment_starts: list[int], segments: DataFrame
) -> DataFrame:
    """Compute the scored features for each ``period`` in ``segments``, whose first days are ``segment_starts``.

    When all segments of an aggregation key share a partition, their per-period copies are merged map-side.
    For most senders, one repartition by sender achieves this and yields one partial aggregate per key and
    period. A hub would skew its partition, so hubs are pre-aggregated and their partials are repartitioned.
    """
    spark = transfers.sparkSession

    def with_segment(rows: DataFrame) -> DataFrame:
        return rows.withColumn("day", _slot(MS_PER_DAY)).withColumn(
            "stretch", _binary_search_floor(segment_starts, col("day"))
        )

    # The hash is compact and never null. A collision only causes a non-hub sender to be treated as a hub.
    sender_hash = F.hash("fromAddress")
    total_rows, hub_counts = _count_hub_rows(
        with_segment(transfers).withColumn("sender", sender_hash), segments
    )
    is_hub = sender_hash.isin(list(hub_counts))
    hub_rows = sum(hub_counts.values())

    # Transaction hashes are only counted, so replace them with a flag before the shuffle.
    non_hub_transfers = transfers.where(~is_hub).withColumn(
        "txhash", when(isnotnull("txhash"), True)
    )
    # These tasks hold both per-segment and per-period partials, so they get a third of the usual rows.
    by_sender = non_hub_transfers.repartition(
        _partitions_for_rows(spark, 3 * (total_rows - hub_rows)), "fromAddress"
    )
    partials = [compute_partials(with_segment(by_sender), ["stretch"])]
    if hub_counts:
        hub_partials = compute_partials(
            with_segment(transfers.where(is_hub)), ["stretch"]
        )
        partials.append(
            hub_partials.repartition(
                _partitions_for_rows(spark, hub_rows), *PARTIAL_AGG_KEYS
            )
        )
    merged = reduce(
        DataFrame.union,
        (
            merge_partials(join_lookup(df, segments, ["stretch"]), ["period"])
            for df in partials
        ),
    )

    num_partitions = _partitions_for_rows(spark, total_rows)
    settings = {
        "spark.sql.files.minPartitionNum": str(num_partitions),
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings):
        return materialize(features_from_partials(merged, ["period"], SCORED_FEATURES))


def _count_hub_rows(
    segmented_transfers: DataFrame, segments: DataFrame
) -> tuple[int, dict[int, int]]:
    """Return the total row count and the count per hub ``sender``, counting each transfer once per period."""
    # Safe to broadcast: one row per segment, and at most one segment per calendar day.
    fanout = broadcast(segments.groupBy("stretch").count())
    counts = (
        join_lookup(segmented_transfers, fanout, ["stretch"])
        .groupBy("sender")
        .agg(F.sum("count").alias("rows"))
    )
    hub_key = when(
        col("rows") > HUB_SHARE_OF_TASK * RANKED_ROWS_PER_TASK, col("sender")
    )
    # Every sender also contributes to the grand total, stored under the null key.
    exploded = counts.select(
        "rows", explode(array_distinct(array(lit(None), hub_key))).alias("hub")
    )
    totals = exploded.groupBy("hub").agg(F.sum("rows").alias("rows"))
    top_counts = dict(
        totals.orderBy(desc("rows"), "hub").limit(MOST_HUBS + 1).collect()
    )
    return top_counts.pop(None, 0), top_counts


def _estimate_join_partitions(rows: DataFrame, lookup: DataFrame, key: str) -> int:
    """Estimate the number of partitions for the output of a join on ``key``, using per-key counts."""
    (output_rows,) = (
        join_lookup(rows.groupBy(key).count(), lookup, [key])
        .selectExpr("coalesce(sum(count), 0)")
        .first()
    )
    return _partitions_for_rows(rows.sparkSession, output_rows)


def _partitions_for_rows(spark: SparkSession, rows: int) -> int:
    return max(get_shuffle_partitions(spark), rows // RANKED_ROWS_PER_TASK + 1)


def _binary_search_floor(sorted_values: list[int], value: Column) -> Column:
    """Build a binary search expression for the largest of ``sorted_values`` that does not exceed ``value``."""
    mid = len(sorted_values) // 2
    if not mid:
        return lit(sorted_values[0])
    lower = _binary_search_floor(sorted_values[:mid], value)
    upper = _binary_search_floor(sorted_values[mid:], value)
    return when(value < sorted_values[mid], lower).otherwise(upper)
