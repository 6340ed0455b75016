"""Jobs that build and maintain the transfer tables and daily summary tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, hll_union

from transferlens.jobs.outcome import Outcome, with_scratch_cleanup, report_result
from transferlens.operators import feed as deliveries
from transferlens.operators import sketches
from transferlens.runtime.scratch import write_snapshot
from transferlens.scaling.joins import flag_bloom_filter_matches
from transferlens.schema import (
    ANALYSIS_COLUMNS,
    FEED_SCHEMA,
    IDENTITY_COLUMNS,
    LOADED_RECORD_SCHEMA,
)
from transferlens.sources.csv_exports import CsvExports
from transferlens.sources.loaded_records import LoadedRecordStore
from transferlens.sources.stored_tables import (
    DatePartitionedTable,
    KeyedTable,
    is_in_small_file,
)
from transferlens.sources.tables import Source, read_exports, read_transfers


@with_scratch_cleanup
def load_csv_exports(
    spark: SparkSession, source: str | CsvExports, output: str
) -> Outcome:
    """Load raw CSV exports: valid records into the date-partitioned ``transfers``, the rest into ``quarantine``.

    Both tables are stored under ``output`` and fully overwritten, so reruns do not create duplicates.
    """
    store = LoadedRecordStore(spark, output)
    store.replace(read_exports(spark, source).records())
    records = store.read()
    valid_count, invalid_count = records.selectExpr(
        "count_if(is_valid)", "count_if(NOT is_valid)"
    ).first()
    return report_result(
        records, output, f"Loaded {valid_count} records and quarantined {invalid_count}"
    )


@with_scratch_cleanup
def store_transfers(spark: SparkSession, source: Source, output: str) -> Outcome:
    """Overwrite the date-partitioned ``transfers`` table under ``output`` with the source transfers."""
    table = DatePartitionedTable(spark, f"{output}/transfers")
    table.replace(read_transfers(spark, source))
    return report_result(table.read(), table.path, "Stored the transfers by date")


@with_scratch_cleanup
def merge_feed(spark: SparkSession, feed: DataFrame, output: str) -> Outcome:
    """Merge the feed's inserts, updates and deletes into the ``transfers`` table under ``output``.

    Only date partitions that lose or gain a row are rewritten. Deliveries with an incomplete transfer key
    go to ``feed_quarantine``. The merge is idempotent. A table that is not partitioned by date is
    rejected.

    Existing rows are shuffled only if their key may match a delivery or they are in a small file. The rest
    are copied without a shuffle, in the same scan that splits off the possible matches.
    """
    # Read with ``file_name`` so that rows loaded from CSV exports keep it when their partition is rewritten.
    table = DatePartitionedTable(spark, f"{output}/transfers", LOADED_RECORD_SCHEMA)
    existing = table.read().withColumn("scattered", is_in_small_file())
    quarantine = KeyedTable(
        spark, f"{output}/feed_quarantine", FEED_SCHEMA, ["delivery_id"]
    )
    quarantine.upsert(feed.where(~deliveries.has_transfer_key()).distinct())

    latest = write_snapshot(deliveries.get_latest_deliveries(feed))
    flagged = flag_bloom_filter_matches(existing, latest, IDENTITY_COLUMNS, "named")
    # Safe to collect: there is at most one row per calendar day.
    dates = [
        row.date
        for row in deliveries.find_affected_dates(
            flagged.where("named"), latest.rows
        ).collect()
    ]
    is_affected = deliveries.is_in_dates(dates)
    in_small_file = col("scattered")
    with table.split(flagged.where(is_affected & ~in_small_file), "named") as (
        candidates,
        unchanged,
    ):
        rows_to_merge = candidates.unionByName(
            existing.where(is_affected & in_small_file).drop("scattered")
        )
        table.replace_dates(
            deliveries.apply_deliveries(rows_to_merge, latest.rows), dates, unchanged
        )
    return report_result(
        table.read().drop("file_name"),
        table.path,
        f"Merged the feed into {len(dates)} dates",
    )


@with_scratch_cleanup
def summarise_activity(spark: SparkSession, source: Source, output: str) -> Outcome:
    """Merge transfers into the stored daily HLL sketches and estimate active addresses from the sketches.

    Sketch unions are idempotent, so overlapping inputs and reruns do not double count addresses.
    """
    keys = ["chain", "date"]
    table = KeyedTable(spark, output, sketches.ACTIVITY_SKETCH_SCHEMA, keys)
    new_sketches = sketches.activity_sketches(
        read_transfers(spark, source, ANALYSIS_COLUMNS)
    )
    joined = new_sketches.join(
        table.read().withColumnRenamed("sketch", "stored"), keys, "left"
    )
    table.upsert(
        joined.withColumn("sketch", coalesce(hll_union("sketch", "stored"), "sketch"))
    )
    return report_result(
        sketches.approx_active_addresses(table.read()),
        table.path,
        "Updated the daily sketches",
    )
