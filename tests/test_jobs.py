"""End-to-end tests for job summaries, output files and reruns after an interruption."""

import json
from pathlib import Path

import pytest

from tests.builders import (
    MONDAY_MS,
    make_edge_case_feed,
    make_edge_case_transfers,
    make_delivery,
    make_dataframe,
    transfer,
)
from tests.comparison import assert_same_rows, count_snapshots
from tests.interruptions import stop_before_commit
from transferlens import cli
from transferlens.functions.time import MS_PER_DAY
from transferlens.jobs import rankings, storage
from transferlens.jobs.feature_store import FeatureStore
from transferlens.operators.features import address_features
from transferlens.operators.feed import get_active_transfers, get_latest_deliveries
from transferlens.operators.ranking import NODE_COLUMNS
from transferlens.schema import FEED_SCHEMA, LOADED_RECORD_SCHEMA, RECORD_COLUMNS
from transferlens.sources.stored_tables import DatePartitionedTable, KeyedTable
from transferlens.sources.tables import load_exports, read_transfers


def read_output_records(output_dir: str) -> list[dict]:
    part_files = sorted(Path(output_dir).rglob("*.json"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a function that runs a CLI command and returns its exit code and summary."""

    def run(*args: str) -> tuple[int, dict]:
        exit_code = cli.main([*args, "--output", str(tmp_path / "output")], spark)
        return exit_code, json.loads(capsys.readouterr().out)

    return run


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "landing" / "export.csv"
    path.parent.mkdir()
    path.write_text(
        "timestamp,txhash,fromAddress,toAddress,amount,fromChain,toChain\n"
        f"{MONDAY_MS},AAAAAAA,x.alice,y.bob,5,x,y\n"
        f"{MONDAY_MS + MS_PER_DAY},BBBBBBB,x.alice,x.carol,,x,x\n"
    )
    return str(path)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["list_nodes"], "Retrieved 1 nodes"),
        (["list_nodes", "--limit", "0"], "Retrieved 0 nodes"),
        (["node_transfers", "--address", "y.bob"], "Retrieved 1 transactions"),
        (
            ["transfers_between_dates", "--end", "2024-01-08"],
            "Found 1 transactions between None and 2024-01-08",
        ),
        (
            ["search_transfers", "--chain", "y"],
            "Found 1 transactions matching criteria",
        ),
        (["search_transfers", "--chain", ""], "Found 2 transactions matching criteria"),
        (
            ["search_transfers", "--limit", "0"],
            "Found 0 transactions matching criteria",
        ),
        (
            ["rank_addresses", "--top-n", "2"],
            "Retrieved top 2 nodes based on weighted criteria",
        ),
        (
            ["rank_addresses", "--start", "2030-01-01"],
            "Retrieved top 0 nodes based on weighted criteria",
        ),
    ],
)
def test_cli_reports_result_counts(command, export, arguments, message):
    exit_code, summary = command(*arguments, "--source", export)
    assert (exit_code, summary["success"], summary["message"]) == (0, True, message)


def test_cli_reports_failure_for_unknown_address(command, export):
    exit_code, summary = command(
        "node_transfers", "--address", "Y.BOB", "--source", export
    )
    assert (exit_code, summary["success"], summary["message"]) == (
        1,
        False,
        "No transactions found",
    )


def test_cli_reports_failure_for_missing_column(command, tmp_path):
    (tmp_path / "bare.csv").write_text("txhash,fromAddress,toAddress,amount\n")
    exit_code, summary = command("list_nodes", "--source", str(tmp_path / "bare.csv"))
    assert exit_code == 1 and summary["message"].endswith(
        "lacks the needed column(s): timestamp"
    )


def test_cli_applies_custom_ranking_weights(command, export):
    _, summary = command(
        "top_nodes", "--source", export, "--weights", "0", "0", "-100", "--top-n", "1"
    )
    assert [record["address"] for record in read_output_records(summary["output"])] == [
        "x.carol"
    ]


def test_cli_runs_predefined_query(command, awkward_data):
    _, summary = command(
        "query", "top_senders", "--data-dir", awkward_data, "--top-n", "3"
    )
    assert len(read_output_records(summary["output"])) == 3


def test_saved_search_results_are_partitioned_by_request_id(command, awkward_data):
    input_args = (
        "--source",
        f"{awkward_data}/transfers.parquet",
        "--searches",
        f"{awkward_data}/search_requests.parquet",
    )
    _, summary = command("answer_searches", *input_args)
    assert len(list(Path(summary["output"]).glob("request_id=*"))) > 1


def test_cli_runs_streaming_job(spark, command, export):
    exit_code, summary = command(
        "stream", "--job", "csv_ingest", "--landing", str(Path(export).parent)
    )
    assert exit_code == 0
    assert [
        row.txhash
        for row in read_transfers(spark, f"{summary['output']}/transfers").collect()
    ] == ["AAAAAAA"]


def test_ranking_document_lists_nodes_and_transactions_in_order(
    spark, export, tmp_path
):
    (document,) = read_output_records(
        rankings.publish_ranking(spark, export, str(tmp_path / "output")).path
    )
    nodes = document["data"]["nodes"]
    related = document["data"]["related_transactions"]
    assert (document["success"], document["message"]) == (
        True,
        "Retrieved top 3 nodes based on weighted criteria",
    )
    assert [node["address"] for node in nodes] == ["x.ali", "y.bob", "x.car"]
    assert [(record["txhash"], record["amount"]) for record in related] == [
        ("AAAAA", 5.0),
        ("BBBBB", None),
    ]
    assert (tuple(nodes[0]), tuple(related[0])) == (NODE_COLUMNS, RECORD_COLUMNS)


def test_jobs_clean_up_intermediate_snapshots(spark, export, tmp_path):
    initial_snapshot_count = count_snapshots(spark)
    for _ in range(2):
        assert (
            rankings.related_transfers(
                spark, export, str(tmp_path / "output")
            ).rows.count()
            == 2
        )
    assert count_snapshots(spark) == initial_snapshot_count


def test_ranking_document_is_written_for_empty_input(spark, tmp_path):
    (document,) = read_output_records(
        rankings.publish_ranking(spark, make_dataframe(spark, []), str(tmp_path)).path
    )
    assert document["data"] == {"nodes": [], "related_transactions": []}


def test_rerunning_interrupted_load_writes_each_record_once(
    spark, awkward_data, tmp_path
):
    exports = load_exports(spark, awkward_data)
    with stop_before_commit("quarantine"):
        storage.load_csv_exports(spark, exports, str(tmp_path))
    assert_same_rows(
        storage.load_csv_exports(spark, exports, str(tmp_path)).rows, exports.records()
    )


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(spark, tmp_path):
    unchanged = transfer("x.a", "x.b", txhash="KEPT")
    deleted = transfer(
        "x.a", "x.b", txhash="WITHDRAWN", timestamp=MONDAY_MS + MS_PER_DAY
    )
    moved = transfer("x.a", "x.b", txhash="MOVED", timestamp=MONDAY_MS + 2 * MS_PER_DAY)
    deliveries = [
        make_delivery(1, MONDAY_MS, deleted, removed=True),
        make_delivery(2, MONDAY_MS, moved | {"timestamp": None}),
        *[make_delivery(4, MONDAY_MS, transfer(None, "x.b"))] * 2,
    ]
    feed = make_dataframe(spark, deliveries, FEED_SCHEMA)
    output_dir = str(tmp_path)

    storage.store_transfers(
        spark,
        make_dataframe(spark, [unchanged, unchanged, deleted, deleted, moved]),
        output_dir,
    )
    with stop_before_commit("transfers"):
        storage.merge_feed(spark, feed, output_dir)
    assert read_transfers(spark, f"{output_dir}/transfers").count() == 5
    for _ in range(2):
        merged = storage.merge_feed(spark, feed, output_dir).rows.select(
            "txhash", "timestamp"
        )
        assert sorted(merged.collect()) == [
            ("KEPT", MONDAY_MS),
            ("KEPT", MONDAY_MS),
            ("MOVED", None),
        ]
    assert len(list(tmp_path.glob("transfers/*/date=2024-01-08"))) == 1
    quarantine = KeyedTable(
        spark, f"{output_dir}/feed_quarantine", FEED_SCHEMA, ["delivery_id"]
    ).read()
    assert [row.delivery_id for row in quarantine.collect()] == [4]


def test_merge_preserves_source_file_names(spark, export, tmp_path):
    output_dir = str(tmp_path / "output")
    storage.load_csv_exports(spark, export, output_dir)
    storage.merge_feed(
        spark,
        make_dataframe(
            spark, [make_delivery(1, MONDAY_MS, transfer("x.a", "x.b"))], FEED_SCHEMA
        ),
        output_dir,
    )
    stored = DatePartitionedTable(
        spark, f"{output_dir}/transfers", LOADED_RECORD_SCHEMA
    ).read()
    assert dict(stored.select("txhash", "file_name").collect()) == {
        "AAAAAAA": f"file:{export}",
        "HASH": None,
    }


def test_incremental_refresh_matches_rebuild_despite_interruptions_and_overlaps(
    spark, tmp_path
):
    rows = make_edge_case_transfers(200)
    history = make_dataframe(spark, rows)
    new_transfers = get_active_transfers(
        get_latest_deliveries(
            make_dataframe(spark, make_edge_case_feed(rows), FEED_SCHEMA)
        )
    )
    store = FeatureStore(spark, str(tmp_path))
    store.build(history)

    with stop_before_commit("totals"):
        store.refresh(new_transfers)
    partial_count = store.refresh(new_transfers.where("type = 'send'"))
    remaining_count = store.refresh(new_transfers)
    assert (
        partial_count
        and remaining_count
        and partial_count + remaining_count == new_transfers.count()
    )
    assert store.refresh(new_transfers) == 0
    assert_same_rows(
        store.features(),
        address_features(history.unionByName(new_transfers.drop("date"))),
    )
    with pytest.raises(FileExistsError):
        store.build(history)
