"""Plain Python reference implementations for validating the distributed graph algorithms on small graphs."""

from collections import Counter, defaultdict

import numpy as np


class ReferenceGraph:
    def __init__(self, transfers: list[dict]):
        edges = [(row["fromAddress"], row["toAddress"]) for row in transfers]
        self.addresses = sorted(
            {address for edge in edges for address in edge} - {None}
        )
        self.weights = Counter(
            edge for edge in edges if None not in edge and edge[0] != edge[1]
        )
        self.receivers = defaultdict(set)
        self.links = defaultdict(set)
        for sender, receiver in self.weights:
            self.receivers[sender].add(receiver)
            self.links[sender].add(receiver)
            self.links[receiver].add(sender)

    def shortest_paths(self, source: str) -> dict[str, tuple[int, int]]:
        """Return the distance and number of shortest paths from ``source`` to each reachable address."""
        visited, frontier, distance = {}, Counter({source: 1}), 0
        while frontier:
            visited |= {
                address: (distance, path_count)
                for address, path_count in frontier.items()
            }
            next_frontier = Counter()
            for address, path_count in frontier.items():
                next_frontier.update(
                    dict.fromkeys(self.receivers[address] - visited.keys(), path_count)
                )
            frontier, distance = next_frontier, distance + 1
        return visited

    def circular_groups(self) -> dict[str, tuple[str, int]]:
        reachable = {
            address: self.shortest_paths(address) for address in self.addresses
        }
        components = {
            address: [
                other for other in reachable[address] if address in reachable[other]
            ]
            for address in reachable
        }
        return {
            address: (min(component), len(component))
            for address, component in components.items()
            if len(component) > 1
        }

    def betweenness(self) -> dict[str, float]:
        reachable = {
            address: self.shortest_paths(address) for address in self.addresses
        }
        centrality = dict.fromkeys(self.addresses, 0.0)
        for source, targets in reachable.items():
            for intermediate, (distance_in, paths_in) in targets.items():
                for target, (distance_out, paths_out) in reachable[
                    intermediate
                ].items():
                    if (
                        intermediate not in (source, target)
                        and distance_in + distance_out == targets[target][0]
                    ):
                        centrality[intermediate] += (
                            paths_in * paths_out / targets[target][1]
                        )
        return centrality

    def core_numbers(self) -> dict[str, int]:
        remaining, cores, k = set(self.addresses), {}, 0
        while remaining:
            degree, min_degree_address = min(
                (len(self.links[address] & remaining), address) for address in remaining
            )
            cores[min_degree_address] = k = max(k, degree)
            remaining.remove(min_degree_address)
        return cores

    def walk_shares(
        self, restart_addresses: list[str], weighted: bool
    ) -> dict[str, float]:
        address_index = {address: index for index, address in enumerate(self.addresses)}
        restart_probs = np.isin(self.addresses, restart_addresses) / len(
            restart_addresses
        )
        adjacency = np.zeros((len(address_index), len(address_index)))
        for (sender, receiver), weight in self.weights.items():
            adjacency[address_index[sender], address_index[receiver]] = (
                weight if weighted else 1
            )
        transition_matrix = np.array(
            [
                (
                    0.85 * row / row.sum() + 0.15 * restart_probs
                    if row.any()
                    else restart_probs
                )
                for row in adjacency
            ]
        )
        return dict(
            zip(
                self.addresses,
                restart_probs @ np.linalg.matrix_power(transition_matrix, 512),
            )
        )

    def modularity(self, community_by_address: dict[str, str]) -> float:
        total_degree = sum(map(len, self.links.values()))
        internal_degree = sum(
            community_by_address[a] == community_by_address[b]
            for a, neighbors in self.links.items()
            for b in neighbors
        )
        volumes = Counter(
            community_by_address[a]
            for a, neighbors in self.links.items()
            for _ in neighbors
        )
        return internal_degree / total_degree - sum(
            (volume / total_degree) ** 2 for volume in volumes.values()
        )
