"""Check that low-volume accounts are shuffled once and that hourly bucketing of hot accounts preserves results."""

import pytest

from tests.comparison import assert_matches_sql, get_final_plan, written_plans
from transferlens.operators import cost_basis
from transferlens.plans.catalog import PLANS

PLAN = PLANS["token_cost_basis"]


def test_low_volume_account_entries_are_shuffled_once(spark, awkward_data):
    with written_plans(spark) as plans:
        plans.append(get_final_plan(PLAN.run(spark, awkward_data)))
    assert "".join(plans).count("hashpartitioning(address") == 1


@pytest.mark.parametrize("entries_per_window", [0, 5])
def test_hourly_bucketing_of_hot_accounts_matches_sql(
    spark, awkward_data, monkeypatch, entries_per_window
):
    monkeypatch.setattr(cost_basis, "ENTRIES_PER_WINDOW", entries_per_window)
    with written_plans(spark) as plans:
        assert_matches_sql(PLAN.run(spark, awkward_data), PLAN.sql, awkward_data)
    assert "hour_received" in "".join(plans)
