"""Tests that a feed merge produces the complete table while shuffling few of the stored rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, udf

from tests.builders import MONDAY_MS, make_delivery, make_dataframe, transfer
from tests.comparison import assert_matches_sql
from transferlens.functions.time import MS_PER_DAY
from transferlens.jobs import storage
from transferlens.operators import feed
from transferlens.plans.catalog import PLANS
from transferlens.runtime.scratch import write_snapshot
from transferlens.scaling import joins
from transferlens.schema import FEED_SCHEMA
from transferlens.sources import stored_tables


@pytest.fixture
def no_small_files(monkeypatch):
    monkeypatch.setattr(stored_tables, "SMALL_FILE_BYTES", 0)


def test_rows_without_matching_delivery_bypass_the_join(
    spark, tmp_path, monkeypatch, no_small_files
):
    join_input_counts = []
    original_apply_deliveries = feed.apply_deliveries

    def spy_apply_deliveries(stored, latest):
        join_input_counts.append(stored.count())
        return original_apply_deliveries(stored, latest)

    monkeypatch.setattr(feed, "apply_deliveries", spy_apply_deliveries)
    rows = [transfer("a", "b", txhash=f"H{i}") for i in range(1000)]
    deliveries = [
        make_delivery(1, MONDAY_MS, rows[0], removed=True),
        make_delivery(2, MONDAY_MS, rows[1] | {"amount": 5.0}),
    ]
    storage.store_transfers(spark, make_dataframe(spark, rows), str(tmp_path))
    merged = storage.merge_feed(
        spark, make_dataframe(spark, deliveries, FEED_SCHEMA), str(tmp_path)
    ).rows
    expected = [("H1", 5.0), *((f"H{i}", 1.0) for i in range(2, 1000))]
    assert sorted(merged.select("txhash", "amount").collect()) == sorted(expected)
    assert 2 <= sum(join_input_counts) < 30


@pytest.mark.parametrize("small_file_bytes", [0, 2**30])
def test_partition_receiving_an_upsert_is_read_once(
    spark, tmp_path, monkeypatch, small_file_bytes
):
    rows_read = spark.sparkContext.accumulator(0)
    original_read = stored_tables.DatePartitionedTable.read

    @udf("string")
    def count_reads(txhash):
        rows_read.add(1)
        return txhash

    rows = [transfer("a", "b", txhash=f"H{i}") for i in range(1000)]
    storage.store_transfers(spark, make_dataframe(spark, rows), str(tmp_path))
    monkeypatch.setattr(stored_tables, "SMALL_FILE_BYTES", small_file_bytes)
    monkeypatch.setattr(
        stored_tables.DatePartitionedTable,
        "read",
        lambda table: original_read(table).withColumn("txhash", count_reads("txhash")),
    )
    storage.merge_feed(
        spark,
        make_dataframe(spark, [make_delivery(1, MONDAY_MS, rows[0])], FEED_SCHEMA),
        str(tmp_path),
    )
    assert rows_read.value == len(rows)


@pytest.mark.parametrize("moved_to", [MONDAY_MS, None])
def test_partitions_with_only_deletes_are_merged(
    spark, tmp_path, no_small_files, moved_to
):
    timestamps = {
        "KEPT": MONDAY_MS,
        "GONE": MONDAY_MS + MS_PER_DAY,
        "MOVED": MONDAY_MS + 2 * MS_PER_DAY,
        "UNDATED": None,
        None: None,
    }
    unchanged, deleted, moved, undated, null_hash = (
        transfer("a", "b", txhash=txhash, timestamp=ts)
        for txhash, ts in timestamps.items()
    )
    deletes = [
        make_delivery(i, MONDAY_MS, row, removed=True)
        for i, row in enumerate([deleted, undated, null_hash])
    ]
    update = make_delivery(3, MONDAY_MS, moved | {"timestamp": moved_to})
    storage.store_transfers(
        spark,
        make_dataframe(spark, [unchanged, deleted, moved, undated, null_hash] * 2),
        str(tmp_path),
    )
    for deliveries in (deletes, [update, update], []):
        merged = storage.merge_feed(
            spark, make_dataframe(spark, deliveries, FEED_SCHEMA), str(tmp_path)
        ).rows
    row_counts = Counter(merged.select("txhash", "timestamp").collect())
    assert row_counts == {
        ("KEPT", MONDAY_MS): 2,
        (None, None): 2,
        ("MOVED", moved_to): 1,
    }
    assert not list(tmp_path.glob("transfers/_staging*"))


def test_copied_and_merged_rows_form_complete_table(
    spark, awkward_data, no_small_files
):
    plan = PLANS["merge_transfer_feed"]
    assert_matches_sql(plan.run(spark, awkward_data), plan.sql, awkward_data)


@pytest.mark.parametrize(("words", "most_marked"), [(1000, 1300), (3, 20_000)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_marked
):
    monkeypatch.setattr(joins, "MOST_FILTER_WORDS", words)
    flagged_df = joins.flag_bloom_filter_matches(
        spark.range(20_000), write_snapshot(spark.range(1000)), ["id"], "marked"
    )
    flagged_ids = {row.id for row in flagged_df.where(col("marked")).collect()}
    assert flagged_ids >= set(range(1000)) and len(flagged_ids) <= most_marked
