"""Test that skew-resistant joins and orderings match standard Spark results and distribute hot keys."""

import datetime as dt
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from tests.builders import MONDAY_MS, make_edge_case_transfers, make_dataframe
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    written_plans,
)
from transferlens.functions.time import MS_PER_HOUR
from transferlens.operators import accounts, ranking, requests, search
from transferlens.plans.catalog import PLANS
from transferlens.runtime.session import scoped_settings
from transferlens.scaling import joins, ordering
from transferlens.schema import TABLE_SCHEMAS
from transferlens.sources.tables import load_table, load_transfers


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles are partitioned like large ones."""
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third of which have a null key."""
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 1000) AS key"
    )


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_total_matches_window_sum_across_partitions(skewed, uncoalesced, by):
    window = Window.partitionBy(*by)
    expected = skewed.withColumns(
        {
            "running": F.sum("id").over(window.orderBy(desc("id"))),
            "group_total": F.sum("id").over(window),
        }
    )
    assert_same_rows(
        ordering.with_running_total(skewed, by, [desc("id")], col("id")), expected
    )


def test_running_total_distributes_hot_key(spark, skewed, uncoalesced):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "96"}):
        totals = ordering.with_running_total(skewed, ["key"], ["id"], lit(1))
        assert (
            max_partition_fraction(totals.where("key IS NULL AND running > 0")) < 0.15
        )


@pytest.mark.parametrize("limit", [None, 20_000])
def test_list_nodes_numbers_large_input_across_partitions(skewed, uncoalesced, limit):
    transfers = skewed.selectExpr(
        "'HASH' AS txhash", "lpad(id, 5, '0') AS fromAddress", "1D AS amount"
    )
    nodes = accounts.list_nodes(transfers, limit)
    assert sorted(row[:2] for row in nodes.collect()) == [
        (n + 1, f"{n:05}") for n in range(limit or 30_000)
    ]
    assert (
        "TakeOrderedAndProject" not in get_final_plan(nodes)
        and max_partition_fraction(nodes) < 0.7
    )


def test_top_n_per_group_matches_row_number_window(skewed):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    expected = skewed.withColumn("place", row_number).where("place <= 3")
    assert_same_rows(
        ordering.top_n_per_group(skewed, [desc("id")], 3, "place", ["key"]), expected
    )


def test_large_and_small_limit_strategies_return_same_rows(
    spark, monkeypatch, uncoalesced
):
    rows = make_edge_case_transfers(100)
    transfers = make_dataframe(spark, rows + [rows[0] | {"timestamp": 1}] * 60)
    expected = search.limit_transfers(transfers, 40)
    monkeypatch.setattr(search, "LARGEST_SORTED_LIMIT", 0)
    monkeypatch.setattr(ordering, "NUMBERS_PER_CHUNK", 7)
    assert_same_rows(search.limit_transfers(transfers, 40), expected)


def test_join_with_aggregate_splits_skewed_partition(spark, skewed, no_broadcasts):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.shuffle.partitions": "64",
    }
    with scoped_settings(spark, small_partition_conf):
        joined = joins.join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(
            joined.groupBy("key").agg(F.sum(expr("id * count")))
        )
        assert joined.count() == 30_000


def test_broadcast_if_small_respects_row_threshold(
    spark, skewed, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    for row_count, expect_broadcast in ((100, True), (101, False)):
        joined = skewed.join(joins.broadcast_if_small(spark.range(row_count)), "id")
        assert ("BroadcastHashJoin" in get_final_plan(joined)) == expect_broadcast


def test_salted_join_distributes_hot_key_output(spark, skewed):
    left_df = skewed.where("id < 3000").fillna(-1)
    right_df = spark.range(60).selectExpr("if(id < 50, -1, id) AS key", "id AS match")
    joined = joins.salted_join(
        left_df, right_df, "key", "id", rows_per_salt=20, how="left"
    )
    assert_same_rows(joined, left_df.join(right_df, "key", "left"))
    assert max_partition_fraction(joined) < 0.3


@pytest.mark.parametrize(
    "name",
    [
        "address_leaderboard",
        "amount_outliers",
        "node_requests_batch",
        "rank_csv_exports",
        "ranking_requests_batch",
        "receiver_concentration",
        "running_net_flow",
        "search_requests_batch",
        "valued_transfers",
    ],
)
def test_results_match_sql_without_broadcasts_or_coalescing(
    spark, awkward_data, uncoalesced, no_broadcasts, name
):
    assert_matches_sql(
        PLANS[name].run(spark, awkward_data), PLANS[name].sql, awkward_data
    )


@pytest.mark.parametrize(
    "name", ["address_scores", "top_nodes", "tier_summary", "top_nodes_per_denom"]
)
def test_scoring_reuses_exchange_and_avoids_python_udfs_and_cross_joins(
    spark, awkward_data, name
):
    plan = get_final_plan(PLANS[name].run(spark, awkward_data))
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert "ReusedExchange" in plan


def test_building_top_nodes_query_triggers_no_spark_job(spark):
    transfers = make_dataframe(spark, make_edge_case_transfers(20))
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "building")
    try:
        ranking.related_transfers(transfers, ranking.rank_top_nodes(transfers))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tracker.getJobIdsForGroup("building") == []


def test_search_filters_are_pushed_down(spark, awkward_data):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(PLANS["match_count"].run(spark, awkward_data))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    for predicate in (
        "GreaterThanOrEqual(timestamp,",
        "LessThan(timestamp,",
        "Or(EqualTo(fromChain,",
    ):
        assert predicate in pushed_filters
    assert read_schema == "struct<timestamp:bigint,fromChain:string,toChain:string>"


def test_saved_search_hour_bounds_are_pushed_down(spark, awkward_data):
    searches = make_dataframe(
        spark,
        [{"request_id": 1, "start_date": dt.date(2024, 1, 8), "row_limit": 1}],
        TABLE_SCHEMAS["search_requests"],
    )
    transfers = load_transfers(spark, awkward_data)
    with written_plans(spark) as plans:
        plans.append(get_final_plan(requests.answer_searches(transfers, searches)))
    count_plan, fetch_plan = (plan for plan in plans if "transfers.parquet" in plan)
    assert (
        "ReadSchema: struct<timestamp:bigint,fromChain:string,toChain:string>"
        in count_plan
    )
    assert (
        f"GreaterThanOrEqual(timestamp,{MONDAY_MS}), LessThanOrEqual(timestamp,{MONDAY_MS + MS_PER_HOUR - 1})"
        in fetch_plan
    )


def test_ranking_requests_aggregate_transfers_before_join(spark, awkward_data):
    transfers = load_transfers(spark, awkward_data)
    ranking_requests = load_table(spark, awkward_data, "ranking_requests")
    with written_plans(spark) as plans:
        plans.append(
            get_final_plan(
                requests.resolve_ranking_requests(transfers, ranking_requests)
            )
        )
    (aggregation_plan,) = (plan for plan in plans if "transfers.parquet" in plan)
    above_scan, _ = aggregation_plan.split("transfers.parquet")
    assert "Join" in above_scan and "HashAggregate" in above_scan.rpartition("Join")[2]


def test_top_accounts_scans_transfers_once(spark, awkward_data):
    assert (
        get_final_plan(
            accounts.top_accounts(load_transfers(spark, awkward_data))
        ).count("FileScan")
        == 1
    )


@pytest.mark.parametrize("keys", [["id"], []])
def test_join_lookup_preserves_columns_with_special_names(spark, keys):
    column_names = ["_lookup", "_LOOKUP_id", "a.b"]
    df = spark.range(1).withColumns({name: lit("mine") for name in column_names})
    lookup = spark.range(1).select(*keys, lit(7).alias("value"))
    joined = joins.join_lookup(df, lookup, keys)
    assert joined.first().asDict() == {
        "id": 0,
        **dict.fromkeys(column_names, "mine"),
        "value": 7,
    }
