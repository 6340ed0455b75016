"""Top-k, running totals, per-group limits and next-event lookups over ordered groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from transferlens.functions.time import time_bucket
from transferlens.runtime.scratch import materialize
from transferlens.runtime.session import get_shuffle_partitions
from transferlens.scaling.joins import join_lookup

SortOrder = Sequence[Column | str]

TOP_K_SALTS = 64
NUMBERS_PER_CHUNK = 100_000

# Spark runs the final step of orderBy().limit() in a single task, which is fine up to this size.
LARGEST_SORTED_LIMIT = 10_000
LARGEST_INT = 2**31 - 1


def top_n_per_group(
    rows: DataFrame,
    order_by: SortOrder,
    n: int | None,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows of each ``by`` group, sorted by ``order_by`` and ranked from 1 in ``rank_col``.

    Each task keeps its local top ``n`` rows. These are then reduced per salted key, so at most
    ``TOP_K_SALTS * n`` rows of a group reach one task, however many partitions the group spans.
    For a large ``n``, or ``None`` (all rows), rows are ranked using range partitioning instead.
    The rank column is a long if it could overflow an int.
    """
    if n is None or n > LARGEST_SORTED_LIMIT:
        limit = col("group_total") if n is None else lit(n)
        # Materialize first: a recomputed floating-point sum may differ in its last bit.
        ranked_df = _limit_with_row_number(materialize(rows), by, order_by, limit)
        rank_type = "int" if n and n <= LARGEST_INT else "long"
        return ranked_df.withColumn(rank_col, col("_place").cast(rank_type)).drop(
            "_place"
        )
    n = max(n, 0)
    if not by:
        # The unpartitioned window is safe because it only sees the n rows left by the limit.
        top_df = rows.orderBy(*order_by).limit(n)
        return top_df.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    top_df = rows.withColumn("_salt", spark_partition_id() % TOP_K_SALTS)
    for partition_keys in ([*by, "_salt"], by):
        window = Window.partitionBy(*partition_keys).orderBy(*order_by)
        top_df = top_df.withColumn(rank_col, row_number().over(window)).where(
            col(rank_col) <= n
        )
    return top_df.drop("_salt")


def with_running_total(
    rows: DataFrame, by: Sequence[str], order_by: SortOrder, weight: Column
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``weight`` including the current row, and ``group_total``.

    Rows must be unique on ``by`` and ``order_by`` combined. They are range-partitioned, so a skewed
    group spans many partitions and no window covers more than one. A group's totals from its other
    partitions are joined in from an offsets table. Only the first and last group of a partition can
    cross its boundaries, which limits that broadcast table to two rows per partition.
    """
    partitioned_df = materialize(
        rows.withColumn("_weight", weight)
        .repartitionByRange(*by, *order_by)
        .withColumn("_slab", spark_partition_id())
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slab").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*by, "_slab")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *by,
            "_slab",
            F.sum("_weight").over(preceding_window).alias("_before"),
            F.sum("_weight").over(group_window).alias("_total"),
            F.count("*").over(group_window).alias("_slabs"),
        )
        .where("_slabs > 1")
    )
    partition_window = Window.partitionBy(*by, "_slab").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return join_lookup(
        partitioned_df, broadcast(offsets_df), [*by, "_slab"], "left"
    ).select(
        *rows.columns,
        (F.sum("_weight").over(running_window) + coalesce("_before", lit(0))).alias(
            "running"
        ),
        coalesce("_total", F.sum("_weight").over(total_window)).alias("group_total"),
    )


def limit_per_group(
    rows: DataFrame, by: Sequence[str], order_by: SortOrder, limit: Column
) -> DataFrame:
    """Return the first ``limit`` rows of each group, for limits of any size. Duplicates count toward the limit.

    ``order_by`` must break all ties between distinct rows of a group. Duplicates are collapsed into
    one row with a count and expanded again at the end.
    """
    return _limit_with_row_number(rows, by, order_by, limit).drop("_place")


def _limit_with_row_number(
    rows: DataFrame, by: Sequence[str], order_by: SortOrder, limit: Column
) -> DataFrame:
    distinct_df = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    cumulative_df = with_running_total(
        distinct_df, by, order_by, col("_copies")
    ).withColumn("_ahead", expr("running - _copies"))
    limited_df = cumulative_df.withColumn(
        "_copies", least("_copies", limit - col("_ahead"))
    ).where("_copies > 0")
    return replicate_rows(limited_df, "_copies", "_copy").select(
        *rows.columns, expr("_ahead + _copy AS _place")
    )


def replicate_rows(rows: DataFrame, count: str, number: str) -> DataFrame:
    """Repeat each row ``count`` (at least 1) times, numbering the copies from 1 in column ``number``.

    Large counts are split into chunks, which are repartitioned across the cluster before being exploded.
    """
    chunks_df = rows.selectExpr(
        "*", f"explode(sequence(1L, {count}, {NUMBERS_PER_CHUNK})) AS _first"
    )
    repartitioned_df = chunks_df.withColumn(
        "_origin", spark_partition_id()
    ).repartition(get_shuffle_partitions(rows.sparkSession), "_origin", "_first")
    chunk_end = f"least({count}, _first + {NUMBERS_PER_CHUNK - 1})"
    return repartitioned_df.select(
        *rows.columns, expr(f"explode(sequence(_first, {chunk_end})) AS {number}")
    )


def next_answer(
    events: DataFrame, by: Sequence[str], is_answer: Column, horizon_ms: int
) -> DataFrame:
    """Return the non-answer events with ``answered_at``, the timestamp of the next answer in their group.

    The answer must be strictly later by ``timestamp`` and at most ``horizon_ms`` later; otherwise the
    column is null. Events are assigned to time buckets of ``horizon_ms``, and each answer is also copied
    to the previous bucket. Given at most one event of each kind per group and millisecond, a window
    holds no more than ``3 * horizon_ms`` rows, however skewed the group.
    """
    bucket = time_bucket(horizon_ms)
    bucketed_df = events.withColumn(
        "_slot",
        explode(when(is_answer, array(bucket, bucket - 1)).otherwise(array(bucket))),
    )
    # Sort descending so the window frame only grows; on timestamp ties, answers sort after other events.
    lookahead_window = (
        Window.partitionBy(*by, "_slot")
        .orderBy(desc("timestamp"), is_answer)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_next_df = bucketed_df.withColumn(
        "_next", F.min(when(is_answer, col("timestamp"))).over(lookahead_window)
    )
    answered_at = when(col("_next") - col("timestamp") <= horizon_ms, col("_next"))
    return with_next_df.where(~is_answer).select(
        *events.columns, answered_at.alias("answered_at")
    )
