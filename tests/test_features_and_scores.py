"""Tests for features, scores and rankings, using hand-computed examples and property-based checks."""

import math
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, transform

from tests.builders import MONDAY_MS, make_edge_case_transfers, make_dataframe, transfer
from tests.comparison import assert_same_rows
from transferlens.functions.scores import TIER_LABELS, Weights, tier
from transferlens.functions.time import MS_PER_HOUR
from transferlens.operators import accounts, profiles, ranking
from transferlens.operators.features import address_features
from transferlens.operators.scoring import (
    feature_bounds,
    score_addresses,
    score_transfers,
)
from transferlens.schema import FEATURE_COLUMNS

DIAMOND, GOLD, SILVER, BRONZE = TIER_LABELS

# Columns: txhash, fromAddress, toAddress, amount, timestamp, fromChain, toChain.
WORKED_EXAMPLE = [
    ("AAAAA01", "cosmos.alice", "cosmos.bob", 10.0, 1614556800000, "cosmos", "cosmos"),
    (
        "AAAAA02",
        "cosmos.alice",
        "osmosis.carol",
        20.0,
        1614643199999,
        "cosmos",
        "osmosis",
    ),
    ("AAAAA02", "cosmos.alice", "cosmos.bob", 30.0, 1614643199999, "cosmos", "cosmos"),
    (
        "BBBBB04",
        "cosmos.alice",
        "cosmos.alice",
        40.0,
        1614643200000,
        "cosmos",
        "cosmos",
    ),
    ("CCCCC05", "iris.bot", "cosmos.bob", 5.0, 1614567600000, "iris", "cosmos"),
    ("CCCCC06", "iris.bot", "cosmos.bob", 5.0, 1614654000000, "iris", "cosmos"),
    ("CCCCC07", "iris.bot", "cosmos.bob", None, 1614740400000, "iris", "cosmos"),
    (None, "cosmos.bob", "nodot", 7.0, 1614772800000, "cosmos", None),
    ("DDDDD09", "cosmos.bob", "osmosis.carol", 1.0, None, "cosmos", "osmosis"),
]


@pytest.fixture
def worked(spark):
    columns = (
        "txhash",
        "fromAddress",
        "toAddress",
        "amount",
        "timestamp",
        "fromChain",
        "toChain",
    )
    return make_dataframe(spark, (dict(zip(columns, row)) for row in WORKED_EXAMPLE))


def collect_by_key(df) -> dict:
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_features_match_worked_example(worked):
    assert collect_by_key(address_features(worked)) == {
        "cosmos.alice": (4, 100, 1, 40, 1, 2, 3, 1, 1, 20, 0, 0),
        "iris.bot": (3, 10, 0, 0, 0, 3, 1, 0, 3, 10, 0, 0),
        "cosmos.bob": (1, 8, 5, 50, 1, 1, 2, 2, 1, 1, 3, 10),
        "osmosis.carol": (0, 0, 2, 21, 0, 0, 0, 2, 0, 0, 2, 21),
        "nodot": (0, 0, 0, 7, 0, 0, 0, 1, 0, 0, 0, 0),
    }


def test_ranking_matches_worked_example(worked):
    nodes, related = ranking.rank_addresses(worked)
    assert [
        (row.rank, row.address, row.chain, row.tier, round(row.final_score, 6))
        for row in nodes.collect()
    ] == [
        (1, "cosmo", "cosmos", DIAMOND, 0.9499),
        (2, "iris.", "iris", DIAMOND, 0.836827),
        (3, "cosmo", "cosmos", GOLD, 0.669944),
        (4, "osmos", "osmosis", SILVER, 0.455),
        (5, "nodot", "nodot", SILVER, 0.285),
    ]
    hashes = [row.txhash for row in related.orderBy("position").collect()]
    assert hashes == [
        "AAAAA",
        "CCCCC",
        "AAAAA",
        "AAAAA",
        "BBBBB",
        "CCCCC",
        "CCCCC",
        None,
        "DDDDD",
    ]


def test_ranking_keeps_full_identifiers_when_prefix_len_is_none(worked):
    amount_only_weights = Weights(0, 0, 1)
    nodes, related = ranking.rank_addresses(
        worked, end="2021-03-01", weights=amount_only_weights, top_n=1, prefix_len=None
    )
    assert [row.address for row in nodes.collect()] == ["cosmos.alice"]
    assert sorted(row.txhash for row in related.collect()) == [
        "AAAAA01",
        "AAAAA02",
        "AAAAA02",
    ]


def test_sender_average_ignores_null_amounts_and_count_ignores_null_hashes(worked):
    assert [tuple(row) for row in accounts.sender_stats(worked).collect()] == [
        ("cosmos.alice", 4, 100, 25),
        ("iris.bot", 3, 10, 5),
        ("cosmos.bob", 1, 8, 4),
    ]


@pytest.mark.parametrize(
    ("unit", "expected"),
    [
        ("ms", [(None, 1), (0, 2), (3, 3), (12, 0), (23, 2)]),
        ("s", [(None, 1), (0, 5), (23, 2)]),
    ],
)
def test_hourly_activity_in_both_epoch_units(worked, unit, expected):
    assert [
        tuple(row) for row in accounts.hourly_activity(worked, unit).collect()
    ] == expected


def test_hourly_activity_rejects_unknown_epoch_unit(worked):
    with pytest.raises(ValueError, match="epoch_unit"):
        accounts.hourly_activity(worked, "days")


def test_constant_features_normalise_to_zero(spark):
    scores = score_transfers(
        make_dataframe(spark, [transfer("x.a", "x.b"), transfer("x.b", "x.a")])
    )
    assert collect_by_key(scores.select("address", "final_score", "tier")) == {
        "x.a": (0.25, SILVER),
        "x.b": (0.25, SILVER),
    }


def test_entropies_differing_only_by_rounding_error_are_treated_as_constant(spark):
    pairs = [("x.a", "x.b")] * 1 + [("x.b", "x.c")] * 3 + [("x.c", "x.a")] * 7
    rows = [
        transfer(*pair, timestamp=MONDAY_MS + hour * MS_PER_HOUR)
        for pair in pairs
        for hour in range(3)
    ]
    assert (
        collect_by_key(feature_bounds(address_features(make_dataframe(spark, rows))))[
            "hour_entropy"
        ][2]
        == 1
    )
    assert {
        row.norm_hour_entropy
        for row in score_transfers(make_dataframe(spark, rows)).collect()
    } == {0}


@pytest.mark.parametrize("by", [[], ["denom"]])
def test_nearly_equal_large_amounts_normalise_to_full_range(spark, by):
    transfers = make_dataframe(
        spark,
        [
            transfer("x.a", "x.b", amount=1e18),
            transfer("x.b", "x.a", amount=1e18 + 4096),
        ],
    )
    assert (
        collect_by_key(feature_bounds(address_features(transfers)))["total_sent"][2]
        == 4096
    )
    scores = score_transfers(transfers, by=by).select(
        "address", "norm_total_sent", "final_score"
    )
    assert collect_by_key(scores) == {"x.a": (0, 0.5), "x.b": (1, 0.5)}


def test_automation_score_is_not_capped(spark):
    rows = [transfer("x.a", "x.b"), transfer("x.a", "x.b"), transfer("x.b", "x.a")]
    scores = score_transfers(make_dataframe(spark, rows)).select(
        "address", "batch_quant_score", "final_score", "tier"
    )
    assert collect_by_key(scores) == {
        "x.a": (200.5, 100.75, DIAMOND),
        "x.b": (0.5, 0.75, DIAMOND),
    }


def test_entropy_of_single_sending_hour_is_positive_zero(spark):
    transfers = make_dataframe(spark, [transfer("x.a", None)] * 7)
    for df in (address_features(transfers), profiles.hour_entropy(transfers)):
        assert repr(df.first().hour_entropy) == "0.0"


def test_tier_lower_bounds_are_inclusive(spark):
    scores = lit([None, -1.0, 0.2499, 0.25, 0.4999, 0.5, 0.7499, 0.75, 200.0])
    tiers = (
        spark.range(1)
        .select(transform(scores, lambda score: tier(score, "ABCD")))
        .first()[0]
    )
    assert "".join(tiers) == "DDDCCBBAA"


def test_features_match_join_of_individual_profiles(spark):
    transfers = make_dataframe(spark, make_edge_case_transfers(300))
    profile_fns = (
        profiles.sent_totals,
        profiles.received_totals,
        profiles.hour_entropy,
        profiles.active_days,
        profiles.counterparties_sent,
        profiles.counterparties_received,
        profiles.cross_chain_sent,
        profiles.cross_chain_received,
    )
    profile_dfs = (
        fn(transfers).withColumnsRenamed(
            {"fromAddress": "address", "toAddress": "address"}
        )
        for fn in profile_fns
    )
    addresses = profiles.distinct_addresses(transfers)
    joined = reduce(
        lambda left, right: left.join(right, "address", "left"), profile_dfs, addresses
    )
    assert_same_rows(
        address_features(transfers),
        joined.fillna(0).select("address", *FEATURE_COLUMNS),
    )


def test_ranking_is_independent_of_row_order_and_partitioning(spark):
    rows = make_edge_case_transfers(300)
    shuffled = make_dataframe(spark, reversed(rows)).repartition(11)
    assert_same_rows(
        ranking.rank_top_nodes(shuffled, top_n=50),
        ranking.rank_top_nodes(make_dataframe(spark, rows), top_n=50),
    )


def test_integer_amounts_do_not_overflow(spark):
    transfers = make_dataframe(spark, [transfer("x.a", None)] * 3).withColumn(
        "amount", lit(2**62)
    )
    assert address_features(transfers).first().total_sent == 3 * 2.0**62


transfer_strategy = st.builds(
    transfer,
    st.sampled_from("abcd"),
    st.sampled_from("cdef"),
    txhash=st.sampled_from([None, "HASH"]),
    amount=st.none() | st.floats(0, 1e12),
    timestamp=st.none() | st.integers(0, 2 * MONDAY_MS),
    toChain=st.sampled_from([None, "x", "y"]),
)
weights_strategy = st.builds(Weights, *[st.floats(-200, 200)] * 3)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(transfer_strategy, min_size=5, max_size=40), weights=weights_strategy
)
def test_scores_satisfy_invariants(spark, rows, weights):
    scores = score_addresses(
        address_features(make_dataframe(spark, rows)), weights
    ).collect()
    for sent_col, received_col in (
        ("sent_tx_count", "recv_tx_count"),
        ("total_sent", "total_received"),
        ("counterparty_count_sent", "counterparty_count_recv"),
        ("external_sent_tx_count", "external_recv_tx_count"),
    ):
        assert sum(row[sent_col] for row in scores) == pytest.approx(
            sum(row[received_col] for row in scores)
        )
    for row in scores:
        assert 0 <= row.hour_entropy <= math.log2(25)
        assert all(0 <= row[f"norm_{name}"] <= 1 for name in FEATURE_COLUMNS)
        components = (row.batch_quant_score, row.tx_count_score, row.tx_amount_score)
        assert row.final_score == pytest.approx(math.sumprod(components, weights) / 100)
