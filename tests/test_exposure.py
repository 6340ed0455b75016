"""Tests for label exposure, checked against a dense-matrix solution of the same random walks."""

import datetime as dt
import itertools
import re

import numpy as np
import pytest

from tests.builders import make_dataframe, transfer
from tests.comparison import written_plans
from transferlens.graph import exposure, weighted_sums
from transferlens.schema import TABLE_SCHEMAS
from transferlens.sources.tables import load_table


def test_exposure_is_within_tolerance_for_nearly_all_sample_receivers(
    spark, small_data
):
    transfers, labels = (
        load_table(spark, small_data, name) for name in ("transfers", "address_labels")
    )
    actual = (
        exposure.label_exposure(transfers, labels)
        .toPandas()
        .pivot(index="address", columns="label")
    )

    payments = transfers.where("amount > 0 AND fromAddress != toAddress").toPandas()
    amounts = payments.pivot_table(
        "amount", "toAddress", "fromAddress", "sum", fill_value=0
    )
    transitions = amounts.div(amounts.sum(axis=1), axis=0)
    labels_by_address = labels.toPandas().groupby("address").label
    consistent_labels = labels_by_address.first()[labels_by_address.nunique() == 1]
    direct = transitions.T.groupby(consistent_labels).sum().T
    transient = (
        transitions.drop(columns=consistent_labels.index, errors="ignore")
        .reindex(columns=transitions.index, fill_value=0)
        .to_numpy()
    )
    expected = np.linalg.solve(
        np.eye(len(transient)) - (1 - 1e-12) * transient, direct.to_numpy()
    )

    assert actual.direct_share.index.equals(
        direct.index
    ) and actual.direct_share.columns.equals(direct.columns)
    assert actual.direct_share.to_numpy() == pytest.approx(direct.to_numpy())
    assert (
        np.mean(
            np.abs(actual.exposure.to_numpy() - expected).sum(axis=1)
            <= exposure.TOLERANCE
        )
        >= exposure.COVERAGE
    )
    assert (actual.exposure >= actual.direct_share - 1e-12).all(
        axis=None
    ) and actual.exposure.sum(axis=1).max() < 1 + 1e-9


def test_exposure_handles_slowly_converging_and_closed_cycles(spark, monkeypatch):
    monkeypatch.setattr(exposure, "PATIENT_STEPS", 12)
    amounts = {
        ("a", "b"): 1e12,
        ("b", "a"): 1e12,
        ("bot", "a"): 3.0,
        ("farm", "b"): 1.0,
        ("b", "bot"): 1.0,
    }
    amounts |= {
        ("p", "q"): 1.0,
        ("q", "p"): 1.0,
        ("q", "mixed"): 1e308,
        ("farm", "mixed"): 1e308,
    }
    labels = [
        {"address": name, "label": name, "labeled_on": dt.date(2024, 2, 1)}
        for name in ("bot", "farm", "idle")
    ]
    transfers = make_dataframe(
        spark, [transfer(*pair, amount=amount) for pair, amount in amounts.items()]
    )
    rows = exposure.label_exposure(
        transfers, make_dataframe(spark, labels, TABLE_SCHEMAS["address_labels"])
    ).collect()
    expected = {
        "a": (0.75, 0.25),
        "b": (0.75, 0.25),
        "bot": (0.75, 0.25),
        "p": (0, 0),
        "q": (0, 0),
        "mixed": (0, 0.5),
    }
    assert {(row.address, row.label): row.exposure for row in rows} == pytest.approx(
        {
            (address, label): share
            for address in expected
            for label, share in zip(("bot", "farm"), expected[address])
        }
    )


def compute_exposures(spark, amounts: dict) -> dict:
    labels = [
        {"address": name, "label": name, "labeled_on": dt.date(2024, 2, 1)}
        for name in ("bot", "farm")
    ]
    transfers = make_dataframe(
        spark, [transfer(*pair, amount=amount) for pair, amount in amounts.items()]
    )
    rows = exposure.label_exposure(
        transfers, make_dataframe(spark, labels, TABLE_SCHEMAS["address_labels"])
    ).collect()
    return {(row.address, row.label): row.exposure for row in rows}


def test_hub_exposure_with_upstream_cycles_converging_at_different_rates(spark):
    amounts = {("bot", "a"): 1.0, ("a", "b"): 1e3, ("b", "a"): 1e3, ("b", "hub"): 1.0}
    amounts |= {("farm", "p"): 1.0, ("p", "q"): 1e6, ("q", "p"): 1e6, ("q", "hub"): 1.0}
    exposures = compute_exposures(spark, amounts)
    assert (exposures["hub", "bot"], exposures["hub", "farm"]) == pytest.approx(
        (0.5, 0.5)
    )


def test_few_slowly_converging_receivers_are_resolved_among_many_fast_ones(spark):
    ring = [f"ring.{i}" for i in range(11)]
    clique = [f"clique.{i}" for i in range(4)]
    amounts = {("bot", f"quick.{i}"): 1.0 for i in range(4000)}
    amounts |= dict.fromkeys(
        [*itertools.pairwise([*ring, ring[0]]), *itertools.permutations(clique, 2)],
        1e40,
    )
    amounts |= {
        ("quick.0", ring[0]): 1.0,
        ("farm", ring[1]): 2.0,
        ("unfunded", ring[2]): 1.0,
    }
    amounts |= {(ring[5], clique[0]): 1.0, ("bot", clique[1]): 1.0}
    exposures = compute_exposures(spark, amounts)
    for members, expected_shares in ((ring, (0.25, 0.5)), (clique, (0.625, 0.25))):
        for address in members:
            assert (
                exposures[address, "bot"],
                exposures[address, "farm"],
            ) == pytest.approx(expected_shares)


def make_intermediary_fan_out() -> dict:
    amounts = {("bot", "hub"): 2.0, ("farm", "hub"): 1.0, ("unfunded", "hub"): 1.0}
    for i in range(15):
        amounts |= dict.fromkeys(
            itertools.pairwise(["hub", f"near.{i}", f"far.{i}"]), 1.0
        )
    return amounts


def test_iterations_do_not_shuffle_one_row_per_label(spark):
    with written_plans(spark) as plans:
        exposures = compute_exposures(spark, make_intermediary_fan_out())
    assert len(exposures) == 62 and exposures == pytest.approx(
        {key: {"bot": 0.5, "farm": 0.25}[key[1]] for key in exposures}
    )
    iteration_plans = "".join(
        plan for plan in plans if "ShuffledHashJoin" in plan and "kind" in plan
    )
    assert iteration_plans and not re.search(
        r"hashpartitioning\(\w+#\w+, kind#", iteration_plans
    )


def test_labels_split_across_rows_propagate_through_broadcast_hub(spark, monkeypatch):
    monkeypatch.setattr(exposure, "KINDS_PER_ROW", 2)
    monkeypatch.setattr(weighted_sums, "EDGES_WORTH_BROADCASTS", 0)
    exposures = compute_exposures(spark, make_intermediary_fan_out())
    assert len(exposures) == 62 and exposures == pytest.approx(
        {key: {"bot": 0.5, "farm": 0.25}[key[1]] for key in exposures}
    )
