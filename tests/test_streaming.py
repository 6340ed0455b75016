"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring_index, xxhash64

from tests.builders import (
    MONDAY_MS,
    make_arrow_table,
    make_edge_case_exports,
    make_edge_case_tables,
    make_delivery,
    make_dataframe,
    transfer,
    write_dataset,
)
from tests.comparison import assert_matches_sql, get_final_plan, count_snapshots
from tests.interruptions import stop_before_commit
from transferlens.functions.time import MS_PER_DAY, MS_PER_MINUTE
from transferlens.jobs.storage import merge_feed
from transferlens.jobs.streams import stream
from transferlens.plans.catalog import PLANS
from transferlens.scaling import joins
from transferlens.schema import FEED_SCHEMA, TABLE_SCHEMAS, TRANSFER_SCHEMA
from transferlens.sources.stored_tables import (
    DatePartitionedTable,
    UnpartitionedTable,
    TableLayoutError,
)
from transferlens.sources.tables import load_table, read_transfers
from transferlens.streaming import inputs, patterns
from transferlens.streaming.activity import SenderStats
from transferlens.streaming.csv_ingest import make_archive_loader
from transferlens.streaming.deliveries import FeedUpsert
from transferlens.streaming.inputs import replay_table
from transferlens.streaming.patterns import RETURN_HORIZON_MS, SESSION_GAP_MS


class Landing:
    """Test harness that runs a streaming job over a landing directory, one file per micro-batch."""

    def __init__(
        self, spark, base_dir: Path, job: str, schema=TRANSFER_SCHEMA, **options
    ):
        self.spark = spark
        self.job = job
        self.schema = schema
        self.options = options
        self.files = base_dir / "landing"
        self.output = str(base_dir / "output")
        self.files.mkdir()

    def deliver(self, rows: list[dict]) -> "Landing":
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.files / f"{len(list(self.files.iterdir()))}.parquet",
        )
        return self

    def run(self):
        return stream(
            self.spark,
            self.job,
            str(self.files),
            self.output,
            files_per_batch=1,
            **self.options,
        ).rows


@pytest.mark.parametrize(
    ("job", "source", "stopped_at"),
    [
        ("feed_upsert", "transfer_feed", "table"),
        ("late_deliveries", "transfer_feed", "table"),
        ("top_nodes", "transfers", "leaderboard"),
        ("sender_sessions", "transfers", "table"),
        ("round_trips", "transfers", "table"),
        ("watched_addresses", "transfers", "alerts"),
    ],
)
def test_job_recovers_from_mid_batch_failure(
    spark, awkward_data, tmp_path, job, source, stopped_at
):
    options = (
        {"lookups": load_table(spark, awkward_data, "node_requests")}
        if job == "watched_addresses"
        else {}
    )
    landing = Landing(spark, tmp_path, job, TABLE_SCHEMAS[source], **options)
    rows = make_edge_case_tables()[source]
    landing.deliver(rows[2::3]).deliver(rows[1::3]).deliver(rows[0::3])
    with stop_before_commit(stopped_at, "v0000000001"):
        landing.run()
    assert_matches_sql(landing.run(), PLANS[f"stream_{job}"].sql, awkward_data)


def test_csv_files_are_ingested_exactly_once_after_restart(
    spark, awkward_data, tmp_path
):
    landing = Landing(spark, tmp_path, "csv_ingest")
    (landing.files / "day 1").mkdir()
    for name, lines in make_edge_case_exports().items():
        (landing.files / "day 1" / name).write_text("\n".join(lines), encoding="utf-8")
    with stop_before_commit("ledger", "batch1"):
        landing.run()
    ledger = landing.run().withColumn(
        "file_name", substring_index("file_name", "/", -1)
    )
    assert_matches_sql(ledger, PLANS["stream_csv_ingest"].sql, awkward_data)


def test_interleaved_ingest_and_merge_do_not_drop_or_duplicate_rows(spark, tmp_path):
    def ingest(*txhashes):
        lines = [
            "txhash,fromAddress,toAddress,amount,timestamp",
            *(f"{txhash},x.a,x.b,1,{MONDAY_MS}" for txhash in txhashes),
        ]
        (landing.files / f"{txhashes[0]}.csv").write_text("\n".join(lines))
        landing.run()

    landing = Landing(spark, tmp_path, "csv_ingest")
    initial_snapshot_count = count_snapshots(spark)
    ingest("A", "GONE")
    ingest("B")
    changes = [
        make_delivery(n, MONDAY_MS, transfer("x.a", "x.b", txhash=txhash), n == 1)
        for n, txhash in enumerate(["C", "GONE"])
    ]
    merge_feed(spark, make_dataframe(spark, changes, FEED_SCHEMA), landing.output)
    ingest("D")
    assert sorted(
        row.txhash
        for row in read_transfers(spark, f"{landing.output}/transfers").collect()
    ) == list("ABCD")
    assert count_snapshots(spark) == initial_snapshot_count


def test_merge_feed_rejects_incompatible_table_layout(spark, tmp_path):
    UnpartitionedTable(spark, f"{tmp_path}/transfers", TRANSFER_SCHEMA).append(
        make_dataframe(spark, [transfer("x.a", "x.b")])
    )
    with pytest.raises(TableLayoutError):
        merge_feed(
            spark,
            make_dataframe(
                spark,
                [make_delivery(1, MONDAY_MS, transfer("x.c", "x.d"))],
                FEED_SCHEMA,
            ),
            str(tmp_path),
        )
    assert read_transfers(spark, f"{tmp_path}/transfers").count() == 1


def test_batch_file_names_are_pushed_down_to_archive_scan(spark, awkward_data):
    loader = make_archive_loader(load_table(spark, awkward_data, "transfer_csv_lines"))
    plan = get_final_plan(loader(spark.sql("SELECT 'plain.csv' AS file_name")).lines)
    assert "EqualTo(file_name,plain.csv)" in plan and "Join" not in plan


@pytest.mark.parametrize("job", ["round_trips", "sender_sessions"])
def test_long_stream_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch, job
):
    def make_transfer(day, minute, pair=("x.a", "x.b")):
        return transfer(
            *pair,
            timestamp=MONDAY_MS + day * MS_PER_DAY + (600 + minute) * MS_PER_MINUTE,
        )

    reverse_pair = ("x.b", "x.a")
    batches = [
        [make_transfer(day, 0) for day in range(4)],
        *([make_transfer(3, minute)] for minute in range(1, 17)),
    ]
    batches.append(
        [make_transfer(3, 20, reverse_pair), make_transfer(0, 5, reverse_pair)]
    )
    landing = Landing(spark, tmp_path, job)
    initial_snapshot_count = count_snapshots(spark)
    days_read = []
    original_scan = DatePartitionedTable._scan

    def spy_scan(table, paths):
        paths = list(paths)
        days_read.append({path[-2:] for path in paths})
        return original_scan(table, paths)

    monkeypatch.setattr(DatePartitionedTable, "_scan", spy_scan)
    for i, batch in enumerate(batches):
        os.utime(
            landing.deliver(batch).files / f"{i}.parquet", (0, time.time() - 100 + i)
        )
    full_dataset_dir = write_dataset(
        tmp_path, {"transfers": [row for batch in batches for row in batch]}
    )
    assert_matches_sql(landing.run(), PLANS[f"stream_{job}"].sql, full_dataset_dir)

    *earlier_batch_days, last_batch_days, _ = days_read
    assert (set().union(*earlier_batch_days), last_batch_days) == ({"11"}, {"08", "11"})
    assert [
        partition_dir.name
        for partition_dir in Path(landing.output).glob("table/*-patch-*/date=*")
    ] == ["date=2024-01-11"]
    assert count_snapshots(spark) == initial_snapshot_count


def test_session_can_span_multiple_days(spark, tmp_path):
    timestamps = range(MONDAY_MS - 1, MONDAY_MS + 2 * MS_PER_DAY, SESSION_GAP_MS)
    rows = [
        transfer("x.a", "x.b", timestamp=ts)
        for ts in (*timestamps, timestamps[-1] + SESSION_GAP_MS + 1)
    ]
    sessions = (
        Landing(spark, tmp_path, "sender_sessions")
        .deliver(rows[::2])
        .deliver(rows[1::2])
        .run()
        .collect()
    )
    assert sorted(row[1:4] for row in sessions) == [
        (timestamps[0], timestamps[-1], 97),
        (rows[-1]["timestamp"],) * 2 + (1,),
    ]


def test_late_row_merges_two_sessions(spark, tmp_path):
    def make_transfers(*timestamps):
        return [transfer("x.a", "x.b", timestamp=ts) for ts in timestamps]

    gap = SESSION_GAP_MS
    landing = Landing(spark, tmp_path, "sender_sessions")
    assert landing.deliver(make_transfers(gap, 3 * gap, 4 * gap + 1)).run().count() == 3
    sessions = landing.deliver(make_transfers(0, 2 * gap)).run().collect()
    assert sorted(row[1:] for row in sessions) == [
        (0, 3 * gap, 4, 4.0),
        (4 * gap + 1, 4 * gap + 1, 1, 1.0),
    ]


def test_late_return_with_earlier_timestamp_replaces_existing_match(spark, tmp_path):
    landing = Landing(spark, tmp_path, "round_trips")
    landing.deliver(
        [transfer("x.b", "x.a", timestamp=MONDAY_MS + RETURN_HORIZON_MS)]
    ).run()
    assert (
        landing.deliver([transfer("x.a", "x.b")]).run().first().return_timestamp
        == MONDAY_MS + RETURN_HORIZON_MS
    )
    (trip,) = (
        landing.deliver(
            [transfer("x.b", "x.a", timestamp=MONDAY_MS + delay) for delay in (0, 1)]
        )
        .run()
        .collect()
    )
    assert trip.return_timestamp == MONDAY_MS + 1


def test_sole_transfers_on_a_route_are_stored_but_skip_matching(
    spark, tmp_path, monkeypatch
):
    match_input_counts = []
    original_next_answer = patterns.next_answer

    def spy_next_answer(events, *args):
        match_input_counts.append(events.where("NOT opposite").count())
        return original_next_answer(events, *args)

    monkeypatch.setattr(patterns, "next_answer", spy_next_answer)
    outbound = [transfer("x.hub", f"x.{i}") for i in range(1000)]
    landing = Landing(spark, tmp_path, "round_trips")
    assert landing.deliver([*outbound, outbound[0]]).run().isEmpty()
    (trip,) = (
        landing.deliver(
            [outbound[1], transfer("x.7", "x.hub", timestamp=MONDAY_MS + 5)]
        )
        .run()
        .collect()
    )
    assert (trip.toAddress, trip.return_timestamp) == ("x.7", MONDAY_MS + 5)
    assert (
        patterns.RoundTrips(spark, landing.output).table.read_dates(None).count()
        == 1002
    )
    assert 4 <= sum(match_input_counts) < 30


@pytest.mark.parametrize("colliding", [False, True])
def test_finds_round_trips_across_midnight_with_duplicates_and_nulls(
    spark, tmp_path, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(joins, "MOST_FILTER_WORDS", 1)
        monkeypatch.setattr(patterns, "_route_day", lambda: xxhash64("denom"))
    horizon = RETURN_HORIZON_MS
    offsets = [
        (-horizon, 0),
        (-1, horizon - 1),
        (-1, horizon),
        (-horizon - 1, 0),
        (0, 0),
        (0, -1),
    ] * 3
    outbound = [
        transfer("x.a", f"x.{n}", timestamp=MONDAY_MS + send_offset)
        for n, (send_offset, _) in enumerate(offsets)
    ]
    inbound = [
        transfer(f"x.{n}", "x.a", timestamp=MONDAY_MS + return_offset)
        for n, (_, return_offset) in enumerate(offsets)
    ]
    null_key_rows = [
        row | {key: None}
        for row in (outbound[0], inbound[0])
        for key in patterns.RoundTrips.keys
    ]
    batches = [
        [*outbound[:12], *inbound[:6], *inbound[12:], outbound[1]],
        null_key_rows,
        [*outbound[12:], *inbound[6:12], outbound[0]],
    ]
    landing = Landing(spark, tmp_path, "round_trips")
    for batch in batches:
        landing.deliver(batch)
    trips = landing.run()
    full_dataset_dir = write_dataset(
        tmp_path, {"transfers": [row for batch in batches for row in batch]}
    )
    assert_matches_sql(trips, PLANS["stream_round_trips"].sql, full_dataset_dir)
    assert trips.count() == 9


def test_stale_delivery_does_not_restore_deleted_transfer(spark, tmp_path):
    record = transfer("x.a", "x.b")
    null_sender_delivery = make_delivery(3, MONDAY_MS, transfer(None, "x.b"))
    landing = Landing(spark, tmp_path, "feed_upsert", FEED_SCHEMA)
    landing.deliver(
        [make_delivery(1, MONDAY_MS + 1, record, removed=True), null_sender_delivery]
    ).run()
    assert (
        landing.deliver([make_delivery(2, MONDAY_MS, record), null_sender_delivery])
        .run()
        .isEmpty()
    )
    assert [
        row.delivery_id
        for row in FeedUpsert(spark, landing.output).quarantine.read().collect()
    ] == [3]


@pytest.mark.parametrize("file_count", [1, 6])
def test_replay_streams_all_rows_in_multiple_batches(
    spark, awkward_data, tmp_path, file_count
):
    table_path = str(tmp_path / "transfers")
    load_table(spark, awkward_data, "transfers").repartition(file_count).write.parquet(
        table_path
    )
    query = SenderStats(spark, str(tmp_path / "output")).start(
        replay_table(spark, table_path, TRANSFER_SCHEMA)
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == len(
        make_edge_case_tables()["transfers"]
    )


def test_replay_sizes_batches_without_listing_all_files(spark, tmp_path, monkeypatch):
    file_names = iter(range(1_000_000))
    monkeypatch.setattr(inputs, "data_files", lambda *_: file_names)
    assert replay_table(spark, str(tmp_path), TRANSFER_SCHEMA).isStreaming
    assert next(file_names) <= inputs.REPLAY_BATCHES * (inputs.FILES_PER_BATCH + 1)
