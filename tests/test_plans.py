"""Tests that each predefined query with a reference SQL statement returns the same result as that SQL."""

import pytest

from tests.comparison import assert_matches_sql
from transferlens.plans.catalog import PLANS

PLANS_WITH_SQL = [name for name, plan in PLANS.items() if plan.sql]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_reference_sql_on_edge_case_data(spark, awkward_data, name):
    assert_matches_sql(
        PLANS[name].run(spark, awkward_data), PLANS[name].sql, awkward_data
    )


@pytest.mark.parametrize(
    "name",
    [
        "address_scores",
        "feature_drift",
        "rank_addresses",
        "ranking_document",
        "repair_transfers",
        "search_transfers",
        "swap_rates",
        "token_cost_basis",
    ],
)
def test_matches_reference_sql_on_sample_dataset(spark, small_data, name):
    assert_matches_sql(PLANS[name].run(spark, small_data), PLANS[name].sql, small_data)


@pytest.mark.parametrize(
    "name",
    [
        "address_segments",
        "bot_classifier",
        "merge_transfer_feed",
        "search_requests_batch",
        "stream_sender_sessions",
        "top_nodes",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, name):
    assert PLANS[name].run(spark, empty_data).isEmpty()


def test_feature_bounds_are_null_with_unit_range_for_empty_input(spark, empty_data):
    assert {
        row[1:] for row in PLANS["feature_bounds"].run(spark, empty_data).collect()
    } == {(None, None, 1.0)}


def test_every_query_is_documented():
    assert [name for name, plan in PLANS.items() if not plan.run.__doc__] == []
