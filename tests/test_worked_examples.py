"""Test reports on small DataFrames against hand-computed expected results."""

import datetime as dt
import random
from collections import defaultdict, deque

import pytest

from tests.builders import (
    MONDAY_MS,
    make_archive_rows,
    make_dataframe,
    ms_to_datetime,
    transfer,
)
from transferlens.functions.scores import TIER_LABELS
from transferlens.functions.time import MS_PER_DAY, MS_PER_HOUR
from transferlens.graph.address_graph import AddressGraph
from transferlens.graph.cohesion import address_triangles
from transferlens.operators import behaviour, flows, leaderboards
from transferlens.operators.cost_basis import token_cost_basis
from transferlens.operators.drift import feature_drift
from transferlens.operators.repair import repair_transfers
from transferlens.operators.scoring import score_transfers
from transferlens.operators.swaps import swap_rates
from transferlens.operators.valuation import valued_transfers
from transferlens.schema import TABLE_SCHEMAS
from transferlens.sources.csv_exports import CsvExports

DIAMOND, GOLD, SILVER, BRONZE = TIER_LABELS


def day(offset: int) -> dt.date:
    return dt.date(2024, 1, 8) + dt.timedelta(offset)


def make_transfer_on_day(offset: int, sender: str, receiver: str) -> dict:
    return transfer(sender, receiver, timestamp=MONDAY_MS + offset * MS_PER_DAY)


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def make_prices_df(spark, *quotes):
    rows = [
        {"denom": "ux", "quoted_at": ms_to_datetime(ts), "price": price}
        for ts, price in quotes
    ]
    return make_dataframe(spark, rows, TABLE_SCHEMAS["token_prices"])


def test_weekly_tier_moves_include_new_and_churned_addresses(spark):
    # A single transfer scores 0.9999 for the sender and 0.75 for the receiver; reciprocal transfers score 0.25 each.
    rows = [
        make_transfer_on_day(6, "a", "b"),
        make_transfer_on_day(7, "a", "c"),
        make_transfer_on_day(7, "c", "a"),
        make_transfer_on_day(21, "a", "a"),
    ]
    assert set(
        collect_sorted(leaderboards.weekly_tier_moves(make_dataframe(spark, rows)))
    ) == {
        (day(0), "none", DIAMOND, 2),
        (day(7), DIAMOND, SILVER, 1),
        (day(7), DIAMOND, "none", 1),
        (day(7), "none", SILVER, 1),
        (day(21), "none", SILVER, 1),
    }


def test_rolling_window_spans_exactly_seven_days(spark):
    rows = [
        make_transfer_on_day(0, "a", "b"),
        make_transfer_on_day(6, "b", "a"),
        make_transfer_on_day(7, "b", "a"),
    ]
    sender_score = pytest.approx((0.5 + 0.3 + 0.2 / 1.001) / 2 + 0.5)
    assert collect_sorted(
        leaderboards.rolling_top_nodes(make_dataframe(spark, rows))
    ) == [
        (day(0), 1, "a", sender_score),
        (day(0), 2, "b", 0.75),
        (day(6), 1, "a", 0.25),
        (day(6), 2, "b", 0.25),
        (day(7), 1, "b", sender_score),
        (day(7), 2, "a", 0.75),
    ]


def test_largest_receiver_keeps_rank_unless_amount_weight_is_zero(spark):
    # The receivers differ only in amount. Its weight is 0 in 24 of the 124 combinations, where address breaks the tie.
    rows = [
        transfer("payer", f"r{i}", amount=2.0 if i == 9 else 1.0) for i in range(10)
    ]
    assert collect_sorted(
        leaderboards.weight_sensitivity(score_transfers(make_dataframe(spark, rows)))
    ) == [
        ("payer", 124, 1, 1),
        *((f"r{i}", 124, i + 2, i + 3) for i in range(8)),
        ("r8", 24, 10, 10),
        ("r9", 100, 2, 2),
    ]


def test_enrich_with_prices_uses_latest_price_as_of_transfer_time(spark):
    prices_df = make_prices_df(spark, (100, 2.0), (100, 3.0), (200, None), (300.5, 5.0))
    rows = [
        transfer("a", "b", timestamp=ts, amount=10.0)
        for ts in (99, 100, 300, 301, MONDAY_MS)
    ]
    enriched_df = valued_transfers(make_dataframe(spark, rows), prices_df).select(
        "timestamp", "price", "value"
    )
    assert collect_sorted(enriched_df) == [
        (99, None, None),
        (100, 3, 30),
        (300, 3, 30),
        (301, 5, 50),
        (MONDAY_MS, 5, 50),
    ]


def test_sender_cadence_uses_gaps_between_distinct_timestamps(spark):
    timestamps = {
        "even": [0, 5, 5, 10],
        "uneven": [0, 1, 4, 7, 16],
        "once": [0, 9, None],
    }
    rows = [
        transfer(sender, "b", timestamp=ts)
        for sender in timestamps
        for ts in timestamps[sender]
    ]
    assert collect_sorted(behaviour.sender_cadence(make_dataframe(spark, rows))) == [
        ("even", 2, 5, 5, 5, 0),
        ("uneven", 4, 4, 3, 9, pytest.approx(0.75)),
    ]


def test_pass_through_requires_later_send_of_same_token_within_one_hour(spark):
    receipts = [
        transfer("a", "m", timestamp=MONDAY_MS - offset_ms)
        for offset_ms in (MS_PER_HOUR + 1, MS_PER_HOUR, 2, 0)
    ]
    sends = [
        transfer("m", "z"),
        transfer("m", "z", timestamp=MONDAY_MS + 1, denom="uy"),
        transfer("m", "m", timestamp=MONDAY_MS + 1),
    ]
    assert collect_sorted(
        behaviour.pass_through_addresses(make_dataframe(spark, receipts + sends))
    ) == [("m", 4, 2, 0.5, 1_800_001)]


def test_balances_are_exact_and_may_be_negative(spark):
    rows = [
        transfer("a", None, timestamp=1, amount=0.1),
        transfer("a", "a", timestamp=2, amount=5.0),
        transfer(None, "a", timestamp=2, amount=0.3000005),
        transfer(None, "a", timestamp=3, amount=1e20),
    ]
    balances = [
        (row[2], *map(str, row[3:]))
        for row in collect_sorted(flows.running_net_flow(make_dataframe(spark, rows)))
    ]
    assert balances == [
        (1, "0.000000", "0.100000", "-0.100000"),
        (2, "5.300001", "5.000000", "0.200001"),
    ]


def test_receiver_concentration_with_one_dominant_receiver(spark):
    rows = [
        *(transfer("a", f"r{i}") for i in range(11)),
        transfer("a", "r0", amount=9.0),
        transfer("a", "b", denom="uy"),
    ]
    assert collect_sorted(
        flows.receiver_concentration(make_dataframe(spark, rows))
    ) == [
        ("ux", 11, 20, 0.95, pytest.approx(90 / 220)),
        ("uy", 1, 1, 1, 0),
    ]


def test_outliers_exceed_16x_lower_median_and_require_10_transfers(spark):
    amounts = {"a": [1, 1, 1, 1, 2, 3, 3, 3, 32, 33], "too few": [1] * 8 + [0, 500]}
    rows = [
        transfer(sender, "b", amount=float(amount))
        for sender in amounts
        for amount in amounts[sender]
    ]
    outliers_df = behaviour.amount_outliers(make_dataframe(spark, rows)).select(
        "fromAddress", "amount", "usual_amount", "ratio"
    )
    assert collect_sorted(outliers_df) == [("a", 33, 2, 16.5)]


def test_triangles_ignore_direction_duplicate_edges_and_self_loops(spark):
    rows = [transfer(*pair) for pair in ("ab", "ba", "bc", "ac", "cd", "dd", "ee")]
    assert collect_sorted(
        address_triangles(AddressGraph.from_transfers(make_dataframe(spark, rows)))
    ) == [
        ("a", 2, 1, 1),
        ("b", 2, 1, 1),
        ("c", 3, 1, pytest.approx(1 / 3)),
        ("d", 1, 0, 0),
        ("e", 0, 0, 0),
    ]


def test_csv_schema_inference_selects_narrowest_compatible_type(spark):
    lines = [
        "small,large,real,word,void",
        " -7 ,2147483648,1e3,1,",
        "",
        '+2,1,NaN,"1,5"',
        "3",
    ]
    exports = CsvExports.from_lines(
        make_dataframe(
            spark, make_archive_rows({"f": lines}), TABLE_SCHEMAS["transfer_csv_lines"]
        )
    )
    assert [row[1:] for row in collect_sorted(exports.inferred_schema())] == [
        (1, "small", "int", 3, 0),
        (2, "large", "bigint", 2, 1),
        (3, "real", "double", 2, 1),
        (4, "word", "string", 2, 1),
        (5, "void", "string", 0, 3),
    ]


def test_repair_rules_apply_in_sequence(spark):
    destination_fields = {"toChain": "y", "toChainId": "y-1"}
    rows = [
        transfer("x.a", "y.b", timestamp=5, fromChainId="x-1", **destination_fields),
        transfer("x.b", "y.É", timestamp=5, fromChainId="x-2", **destination_fields),
        transfer(
            " .A", "b", timestamp=MONDAY_MS, txhash="abé ", fromChain=" ", toChain=None
        ),
        transfer("a", "Y.É", timestamp=4, fromChain="X", toChain=None),
    ]
    repaired_df = repair_transfers(make_dataframe(spark, rows)).drop(
        "amount", "type", "denom", "dpDenom"
    )
    assert collect_sorted(repaired_df) == [
        ("ABé", "x.a", "b", MONDAY_MS, "x", "x-2", None, None, True),
        ("HASH", "x.a", "y.b", 5, "x", "x-1", "y", "y-1", False),
        ("HASH", "x.a", "y.É", 4, "x", None, "y", None, True),
        ("HASH", "x.b", "y.É", 5, "x", "x-2", "y", "y-1", False),
    ]


def test_swap_requires_exactly_two_opposite_legs_with_different_tokens(spark):
    def make_swap(
        txhash, amount_sent, amount_received, return_leg=("b", "a"), denom="uy"
    ):
        return [
            transfer("a", "b", txhash=txhash, type="swap", amount=amount_sent),
            transfer(
                *return_leg,
                txhash=txhash,
                type="swap",
                amount=amount_received,
                denom=denom,
                timestamp=MONDAY_MS + MS_PER_DAY,
            ),
        ]

    rows = [
        *make_swap("1", 1.0, 3.0) * 2,
        *make_swap("2", 1.0, 5.0),
        *make_swap("3", 2.0, 2.0),
    ]
    rows += [
        *make_swap("onward", 1.0, 9.0, ("b", "c")),
        *make_swap("same", 1.0, 9.0, denom="ux"),
        *make_swap("4", 1.0, 9.0),
        *make_swap("4", 1.0, 8.0),
    ]
    assert collect_sorted(swap_rates(make_dataframe(spark, rows))) == [
        ("ux", "uy", day(0), 3, 4, 10, 2.5, 3, 5, 1, 1)
    ]


def test_feature_drift_compares_consecutive_calendar_weeks(spark):
    rows = [
        make_transfer_on_day(0, "a", "b"),
        *(make_transfer_on_day(7, "a", receiver) for receiver in "bcd"),
        make_transfer_on_day(21, "a", "b"),
    ]
    drift_rows = feature_drift(make_dataframe(spark, rows)).collect()
    assert {
        (row.week_start, row.address_count, row.previous_count) for row in drift_rows
    } == {(day(7), 4, 2)}
    assert [row.feature for row in drift_rows if row.drift != 0.25] == ["hour_entropy"]
    assert (len(drift_rows), min(row.drift for row in drift_rows)) == (7, 0)


def test_cost_basis_matches_fifo_reference_implementation(spark):
    rng, step_ms = random.Random(2), MS_PER_HOUR // 3
    rows = [
        transfer(
            *rng.sample("abc", 2),
            timestamp=rng.randrange(40) * step_ms,
            amount=rng.randint(1, 9) / 4,
        )
        for _ in range(120)
    ]
    events = sorted(
        (
            row["timestamp"],
            is_send,
            row["fromAddress" if is_send else "toAddress"],
            row["amount"],
        )
        for row in rows
        for is_send in (0, 1)
    )
    lots = defaultdict(deque)
    totals_by_address = defaultdict(lambda: defaultdict(float))
    for ts, is_send, address, amount in events:
        price = 0 if ts < 10 * step_ms else 2 if ts < 25 * step_ms else 3
        if not is_send:
            lots[address].append((amount, ts, price))
            continue
        while amount and lots[address]:
            lot_size, acquired_at, unit_cost = lots[address].popleft()
            matched_amount = min(lot_size, amount)
            amount -= matched_amount
            lots[address].extendleft(
                [(lot_size - matched_amount, acquired_at, unit_cost)]
                * (lot_size > matched_amount)
            )
            for metric, factor in {
                "matched": 1,
                "time": ts - acquired_at,
                "cost": unit_cost,
                "proceeds": price * bool(unit_cost),
            }.items():
                totals_by_address[address][metric] += matched_amount * factor
        totals_by_address[address]["uncovered"] += amount

    actual = collect_sorted(
        token_cost_basis(
            make_dataframe(spark, rows),
            make_prices_df(spark, (10 * step_ms, 2.0), (25 * step_ms, 3.0)),
        )
    )
    for (address, _, *metrics), (_, totals) in zip(
        actual, sorted(totals_by_address.items()), strict=True
    ):
        held_amount = sum(lot_size for lot_size, _, _ in lots[address])
        expected = [
            totals["matched"],
            totals["uncovered"],
            held_amount,
            totals["time"] / totals["matched"],
            totals["cost"],
            totals["proceeds"],
        ]
        assert list(map(float, metrics)) == pytest.approx(expected)
