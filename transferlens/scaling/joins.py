"""Joins between a large, potentially skewed table and a lookup table of per-key values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from transferlens.functions.names import unique_column_name
from transferlens.runtime.scratch import Snapshot, write_snapshot
from transferlens.runtime.session import get_shuffle_partitions

# A table is broadcast only if it is within both thresholds. The byte limit applies to its Parquet file size.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 32 * 1024 * 1024

# Bloom filter sizing in 64-bit words. Once the size is capped, extra keys only raise the false positive rate.
KEYS_PER_FILTER_WORD = 4
MOST_FILTER_WORDS = 2_000_000


def broadcast_if_small(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the thresholds.

    Measuring the size before the join avoids shuffling the large side. A table over the thresholds
    is returned without a hint and uses a shuffle join, where Spark splits skewed partitions.
    ``at_most`` is a known upper bound on the row count, which avoids running a count.
    """
    return broadcast_snapshot_if_small(write_snapshot(df), at_most)


def broadcast_snapshot_if_small(
    snapshot: Snapshot, at_most: int | None = None
) -> DataFrame:
    """Return the snapshot's DataFrame, with a broadcast hint if its measured size is within the thresholds."""
    if (
        snapshot.folder.size_bytes() <= BROADCAST_BYTES
        and (at_most or snapshot.row_count) <= BROADCAST_ROWS
    ):
        return broadcast(snapshot.rows)
    return snapshot.rows


def flag_bloom_filter_matches(
    rows: DataFrame, build_side: Snapshot, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for all rows whose ``keys`` occur in ``build_side``, with possible false positives.

    Broadcasts a size-bounded Bloom filter, so ``rows`` is not shuffled and a subsequent exact join
    only needs the flagged rows. The key columns must have the same types in both tables.
    """
    num_words = min(build_side.row_count // KEYS_PER_FILTER_WORD + 1, MOST_FILTER_WORDS)
    hashed, word, bits = (
        unique_column_name(name, rows) for name in ("_hashed", "_word", "_bits")
    )
    word_idx = expr(f"pmod(shiftright({hashed}, 24), {num_words})")
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hashed}, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    hashes = build_side.rows.select(xxhash64(*keys).alias(hashed))
    bloom = write_snapshot(
        hashes.groupBy(word_idx.alias(word)).agg(expr(f"bit_or({bit_mask}) AS {bits}"))
    )
    probed = rows.withColumn(hashed, xxhash64(*keys)).join(
        broadcast(bloom.rows), word_idx == col(word), "left"
    )
    return probed.withColumn(
        flag_col, expr(f"(({bit_mask}) & ~coalesce({bits}, 0L)) = 0")
    ).drop(hashed, word, bits)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``rows`` using a null-safe join on ``keys``.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's output partitioning. A plain equi-join adjacent to an aggregation or
    window on the same keys reuses their shuffle, which disables skew handling. A null-safe join is
    partitioned by derived expressions, so it stays splittable anywhere in the plan.

    If ``keys`` is empty, ``lookup_df`` must have one row, which is added to all rows via a scalar subquery.
    """
    if not keys:
        tmp_col = unique_column_name("_lookup", rows, lookup_df)
        return (
            rows.withColumn(tmp_col, lookup_df.select(struct("*")).scalar())
            .select("*", f"{tmp_col}.*")
            .drop(tmp_col)
        )
    aliases = {
        key: unique_column_name(f"_lookup_{key}", rows, lookup_df) for key in keys
    }
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    key: str,
    salt_by: str,
    rows_per_salt: int,
    how: str = "inner",
) -> DataFrame:
    """Salt each key in proportion to its row count, for joins where each row matches many or large ``right_df`` rows.

    The output of such a join can be far larger than its input, but AQE only measures input size.
    Each key gets one salt bucket per ``rows_per_salt`` rows. ``rows`` is distributed across buckets by
    hashing ``salt_by``, and the matching ``right_df`` rows are replicated to each. ``rows`` is scanned twice.
    """
    salts = rows.groupBy(key).agg(ceil(count("*") / rows_per_salt).alias("_salts"))
    salts = broadcast_if_small(salts.where("_salts > 1"))
    salt_count = coalesce("_salts", lit(1))
    salted_df = join_lookup(rows, salts, [key], "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), salt_count)
    )
    replicated_df = join_lookup(right_df, salts, [key], "left").withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), salt_count - 1))
    )
    repartitioned_df = salted_df.drop("_salts").repartition(
        get_shuffle_partitions(rows.sparkSession), key, "_salt"
    )
    return repartitioned_df.join(
        replicated_df.drop("_salts"), [key, "_salt"], how
    ).drop("_salt")
