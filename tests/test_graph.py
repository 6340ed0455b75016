"""Tests for graph algorithms against reference implementations, covering a hub, cycles, a long path and edge cases."""

import itertools
import random

import numpy as np
import pytest

from tests.builders import MONDAY_MS, make_dataframe, transfer
from tests.comparison import count_snapshots
from tests.plain_graph import ReferenceGraph
from transferlens.graph import communities, components, paths, walks
from transferlens.graph.address_graph import AddressGraph
from transferlens.sources.tables import load_transfers

LEADERS = ["crowd.3", "path.00"]


def make_complex_graph_transfers() -> list[dict]:
    rng = random.Random(5)
    random_nodes = [f"crowd.{i}" for i in range(40)]
    rings = [[f"ring{ring}.{i}" for i in (0, 1, 2, 3, 0)] for ring in range(3)]
    pairs = [
        *((rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(70)),
        *(("hub", address) for address in random_nodes * 2),
        *itertools.pairwise(f"path.{i:02}" for i in range(16)),
        *(pair for ring in rings for pair in itertools.pairwise(ring)),
        *itertools.combinations([f"clique.{i}" for i in range(6)], 2),
        *[
            ("crowd.1", "hub"),
            ("crowd.2", "ring0.0"),
            ("ring0.2", "between"),
            ("between", "ring1.1"),
        ],
        *[
            ("alone", "alone"),
            (None, "paid by nobody"),
            ("crowd.0", None),
            ("", "한글"),
            ("한글", ""),
        ],
    ]
    return [transfer(*pair) for pair in pairs]


def make_path_transfers(addresses: list[str]) -> list[dict]:
    """Return transfers from each address to the next, one millisecond apart."""
    return [
        transfer(*pair, timestamp=MONDAY_MS + step)
        for step, pair in enumerate(itertools.pairwise(addresses))
    ]


@pytest.fixture(scope="module")
def plain():
    return ReferenceGraph(make_complex_graph_transfers())


@pytest.fixture(scope="module")
def graph(spark):
    return AddressGraph.from_transfers(
        make_dataframe(spark, make_complex_graph_transfers())
    )


@pytest.fixture
def leaders(spark):
    return spark.range(1).selectExpr(f"explode(array{tuple(LEADERS)}) AS address")


def collect_by_key(df) -> dict:
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_pagerank_matches_reference_within_tolerance(graph, plain):
    ranks = dict(walks.address_pagerank(graph).collect())
    assert ranks == pytest.approx(
        plain.walk_shares(plain.addresses, weighted=True), rel=0.01
    )
    assert sum(ranks.values()) == pytest.approx(1, abs=1e-9)


def test_components_and_funding_roots_converge_on_long_path(spark):
    addresses = [f"x.{i}" for i in random.Random(1).sample(range(10_000), 400)]
    transfers = make_dataframe(spark, make_path_transfers(addresses))
    components_df = components.address_components(
        AddressGraph.from_transfers(transfers)
    )
    assert collect_by_key(components_df) == dict.fromkeys(
        addresses, (min(addresses), len(addresses))
    )
    funding_chain = zip(addresses, [None, *addresses], itertools.count())
    assert collect_by_key(paths.funding_roots(transfers)) == {
        address: (funder, addresses[0], depth, 400)
        for address, funder, depth in funding_chain
    }


def test_communities_are_well_formed_and_stay_within_components(spark, graph, plain):
    initial_snapshot_count = count_snapshots(spark)
    assignments = collect_by_key(communities.address_communities(graph))
    assert count_snapshots(spark) == initial_snapshot_count + 1
    for address, (community, size) in assignments.items():
        members = [
            other for other in plain.addresses if assignments[other][0] == community
        ]
        assert (community, size) == (min(members), len(members)), address
    assert assignments["alone"] == ("alone", 1)
    assert assignments["clique.5"] == ("clique.0", 6)


def test_sample_dataset_communities_have_high_modularity(spark, small_data):
    transfers = load_transfers(spark, small_data)
    communities_df = communities.address_communities(
        AddressGraph.from_transfers(transfers)
    )
    reference = ReferenceGraph(transfers.toArrow().to_pylist())
    assert (
        reference.modularity(
            dict(communities_df.select("address", "community").collect())
        )
        > 0.5
    )


def test_detects_two_weakly_separated_communities(spark):
    rng, rows = random.Random(2), []
    for _ in range(3000):
        src_group = rng.randrange(2)
        dst_group = src_group if rng.random() < 0.91 else 1 - src_group
        rows.append(
            transfer(
                f"{rng.randrange(150)}.{src_group}", f"{rng.randrange(150)}.{dst_group}"
            )
        )
    communities_df = communities.address_communities(
        AddressGraph.from_transfers(make_dataframe(spark, rows))
    )
    assert (
        ReferenceGraph(rows).modularity(
            dict(communities_df.select("address", "community").collect())
        )
        > 0.38
    )
