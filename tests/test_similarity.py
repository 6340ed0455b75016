"""Test that the filtered similarity join returns the same pairs as a brute-force comparison of all senders."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.builders import make_dataframe, transfer
from transferlens.operators import similarity


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(7, 10)])
def test_matches_brute_force_when_hot_receivers_are_salted(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "ROWS_PER_SALT", 3)
    rng = random.Random(4)
    pool = [f"x.{i}" for i in range(12)]
    receivers = {f"x.{i}": set(rng.sample(pool, rng.randint(3, 11))) for i in range(80)}
    receivers |= {f"twin.{i}": set(pool[:7]) for i in range(10)}
    rows = [
        transfer(sender, receiver)
        for sender, receiver_set in receivers.items()
        for receiver in [*receiver_set, *receiver_set, None]
    ]

    expected = []
    for a, b in itertools.combinations(
        sorted(sender for sender in receivers if len(receivers[sender]) >= 5), 2
    ):
        intersection_size = len(receivers[a] & receivers[b])
        union_size = len(receivers[a] | receivers[b])
        if intersection_size >= threshold * union_size:
            expected.append((a, b, intersection_size, intersection_size / union_size))
    assert (
        sorted(
            similarity.find_similar_senders(
                make_dataframe(spark, rows), threshold
            ).collect()
        )
        == expected
    )


def test_candidate_count_is_bounded_when_senders_share_hubs(spark, monkeypatch):
    rng = random.Random(1)
    candidate_counts = []
    original_overlaps = similarity._overlaps
    hubs_by_sender = {
        f"x.{i}": frozenset(rng.sample(range(16), 9)) for i in range(4000)
    }
    rows = [
        transfer(sender, f"y.{receiver}")
        for sender, hubs in hubs_by_sender.items()
        for receiver in (*hubs, sender)
    ]

    def spy_overlaps(candidates, entries):
        candidate_counts.append(candidates.count())
        return original_overlaps(candidates, entries)

    monkeypatch.setattr(similarity, "_overlaps", spy_overlaps)
    expected_pair_count = sum(
        math.comb(size, 2) for size in Counter(hubs_by_sender.values()).values()
    )
    assert (
        similarity.find_similar_senders(make_dataframe(spark, rows)).count()
        == expected_pair_count
    )
    assert candidate_counts[0] < 2 * (len(hubs_by_sender) + expected_pair_count)
