"""Tests for partition sizing, shuffles and skew handling in batched ranking requests."""

import re

import pytest

from tests.builders import make_dataframe, transfer
from tests.comparison import assert_matches_sql, get_final_plan, written_plans
from transferlens.operators import requests
from transferlens.plans.catalog import PLANS
from transferlens.schema import TABLE_SCHEMAS


def test_partition_counts_scale_with_transfer_and_score_counts(spark, monkeypatch):
    monkeypatch.setattr(requests, "RANKED_ROWS_PER_TASK", 10)
    transfers = make_dataframe(
        spark, [transfer("hub", f"payee.{i:03}") for i in range(100)]
    )
    ranking_requests = make_dataframe(
        spark, [{"request_id": 1}, {"request_id": 2}], TABLE_SCHEMAS["ranking_requests"]
    )
    with written_plans(spark) as plans:
        results = requests.resolve_ranking_requests(
            transfers, ranking_requests, top_n=2
        )
    assert re.search(
        r"hashpartitioning\(fromAddress.*, 11\), REPARTITION_BY_NUM", "".join(plans)
    )
    assert re.search(
        r"hashpartitioning\(period.*, 21\), REPARTITION_BY_NUM", get_final_plan(results)
    )
    expected = [
        (request_id, *ranked_address)
        for request_id in (1, 2)
        for ranked_address in ((1, "hub"), (2, "payee.000"))
    ]
    assert sorted(row[:3] for row in results.collect()) == expected


def test_features_of_low_volume_senders_require_two_shuffles(spark):
    transfers = make_dataframe(
        spark, [transfer(f"payer.{i}", "payee") for i in range(100)]
    )
    ranking_requests = make_dataframe(
        spark, [{"request_id": 1}], TABLE_SCHEMAS["ranking_requests"]
    )
    with written_plans(spark) as plans:
        requests.resolve_ranking_requests(transfers, ranking_requests)
    (aggregation_plan,) = (plan for plan in plans if "grain" in plan)
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", aggregation_plan)
    ]
    assert shuffle_keys == [["period", "address"], ["fromAddress"]]


@pytest.mark.parametrize("most_hubs", [3, 1000])
def test_rankings_do_not_depend_on_which_senders_are_hubs(
    spark, awkward_data, monkeypatch, most_hubs
):
    monkeypatch.setattr(requests, "HUB_SHARE_OF_TASK", 0)
    monkeypatch.setattr(requests, "MOST_HUBS", most_hubs)
    plan = PLANS["ranking_requests_batch"]
    assert_matches_sql(plan.run(spark, awkward_data), plan.sql, awkward_data)
