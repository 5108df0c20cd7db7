"""Brute-force Python reference implementations used to verify the Spark graph algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from statistics import fmean

import numpy as np

from tests.compare import run_sql

Lists = Mapping[int, Iterable[int | None]]
Graph = dict[int, set[int]]


def read_stored_lists(data_dir: str) -> Lists:
    edges = run_sql(
        "SELECT user_id, list(friend_id) AS friends FROM friend_edges GROUP BY user_id",
        data_dir,
    )
    return dict(zip(edges["user_id"].to_pylist(), edges["friends"].to_pylist()))


def links(lists: Lists) -> Graph:
    """Return the out-neighbors of every known id, excluding self-loops."""
    graph: Graph = {
        friend: set()
        for friends in lists.values()
        for friend in friends
        if friend is not None
    }
    graph.update({user: set(friends) - {user, None} for user, friends in lists.items()})
    return graph


def friends(lists: Lists) -> Graph:
    """Return the graph of reciprocal edges, omitting users with no friends."""
    directed = links(lists)
    mutual = {
        user: {other for other in neighbors if user in directed[other]}
        for user, neighbors in directed.items()
    }
    return {user: neighbors for user, neighbors in mutual.items() if neighbors}


def distances(graph: Graph, source: int) -> dict[int, int]:
    """Return the BFS distance from ``source`` to each reachable user, in ascending order of distance."""
    distance, queue = {source: 0}, [source]
    for user in queue:
        for neighbor in graph.get(user, ()):
            if neighbor not in distance:
                distance[neighbor] = distance[user] + 1
                queue.append(neighbor)
    return distance


def components(graph: Graph, users: Iterable[int]) -> list[set[int]]:
    result, visited = [], set()
    for user in users:
        if user not in visited:
            result.append(set(distances(graph, user)))
            visited |= result[-1]
    return result


def strong_components(graph: Graph) -> list[set[int]]:
    backward: Graph = defaultdict(set)
    for user, neighbors in graph.items():
        for neighbor in neighbors:
            backward[neighbor].add(user)
    forward, sccs = dict(graph), []
    for user in sorted(graph, key=lambda user: -len(graph[user])):
        if user in forward:
            sccs.append(set(distances(forward, user)) & set(distances(backward, user)))
            for member in sccs[-1]:
                del forward[member]
                backward.pop(member, None)
    return sccs


def friend_circles(graph: Graph) -> list[tuple[int, int, int]]:
    return sorted(
        (user, min(component), len(component))
        for user, neighbors in graph.items()
        for component in components(
            {neighbor: graph[neighbor] & neighbors for neighbor in neighbors}, neighbors
        )
    )


def page_rank(graph: Graph, iterations: int = 20) -> dict[int, float]:
    users = {user for user, neighbors in graph.items() if neighbors}.union(
        *graph.values()
    )
    scores = dict.fromkeys(users, 1 / len(users))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            users, sum(scores[user] for user in users if not graph[user]) / len(users)
        )
        for user in users:
            for neighbor in graph[user]:
                contributions[neighbor] += scores[user] / len(graph[user])
        scores = {
            user: 0.15 / len(users) + 0.85 * total
            for user, total in contributions.items()
        }
    return scores


def core_numbers(graph: Graph) -> dict[int, int]:
    cores, remaining, k = {}, set(graph), 1
    while remaining:
        peeled = {user for user in remaining if len(graph[user] & remaining) <= k}
        cores.update(dict.fromkeys(peeled, k))
        remaining -= peeled
        k += not peeled
    return cores


def k_truss(graph: Graph, min_support: int = 3) -> list[tuple[int, int, int]]:
    while True:
        pruned = {
            a: {b for b in neighbors if len(neighbors & graph[b]) >= min_support}
            for a, neighbors in graph.items()
        }
        if pruned == graph:
            return sorted(
                (a, b, len(graph[a] & graph[b]))
                for a in graph
                for b in graph[a]
                if a < b
            )
        graph = pruned


def propagate_ages(
    graph: Graph, ages: Mapping[int, int], steps: int = 10
) -> dict[int, tuple[float | None, int | None]]:
    unlabeled, values, first_step = set(graph) - set(ages), dict(ages), {}
    for step in range(1, steps + 1):
        neighbor_ages = {
            user: [values[other] for other in graph[user] if other in values]
            for user in unlabeled
        }
        values.update(
            {
                user: fmean(known_ages)
                for user, known_ages in neighbor_ages.items()
                if known_ages
            }
        )
        first_step = dict.fromkeys(values, step) | first_step
    return {user: (values.get(user), first_step.get(user)) for user in unlabeled}


def modularity(graph: Graph, community: Mapping[int, int]) -> float:
    volumes: Counter[int] = Counter()
    for user, neighbors in graph.items():
        volumes[community[user]] += len(neighbors)
    internal = sum(
        community[user] == community[other]
        for user, neighbors in graph.items()
        for other in neighbors
    )
    total = volumes.total()
    return internal / total - sum((volume / total) ** 2 for volume in volumes.values())


def betweenness(graph: Graph) -> dict[int, float]:
    scores = dict.fromkeys(graph, 0.0)
    for source in graph:
        distance = distances(graph, source)
        predecessors = {
            user: [other for other in graph[user] if distance[other] < distance[user]]
            for user in distance
        }
        path_counts: dict[int, int] = {}
        for user in distance:
            path_counts[user] = (
                sum(path_counts[pred] for pred in predecessors[user]) or 1
            )
        dependency = dict.fromkeys(distance, 0.0)
        for user in reversed(list(distance)[1:]):
            scores[user] += dependency[user] / 2
            for pred in predecessors[user]:
                dependency[pred] += (
                    path_counts[pred] / path_counts[user] * (1 + dependency[user])
                )
    return scores


def far_half_credit(
    graph: Graph, sources: Iterable[int], weights: dict[int, int]
) -> dict[tuple[int, int], float]:
    """Return betweenness credit per (source, user) by enumerating every shortest path.

    Only the half of each path farther from the source is credited; a user at the midpoint gets half a share.
    """
    credit: dict[tuple[int, int], float] = {}
    for source in sources:
        distance, paths = distances(graph, source), {source: [[source]]}
        for target, length in list(distance.items())[1:]:
            predecessors = [
                other for other in graph[target] if distance[other] < length
            ]
            paths[target] = [
                [*path, target] for pred in predecessors for path in paths[pred]
            ]
            path_weight = weights.get(target, 1) / len(paths[target])
            for path in paths[target]:
                for index in range((length + 1) // 2, length):
                    key = source, path[index]
                    credit[key] = credit.get(key, 0) + (
                        path_weight / 2 if 2 * index == length else path_weight
                    )
    return credit


def area_under_curve(positives: Sequence[float], negatives: Sequence[float]) -> float:
    """Return the ROC AUC: the probability that a positive scores higher than a negative, counting ties as half."""
    sorted_negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(
        sorted_negatives, positives, "left"
    ) + np.searchsorted(sorted_negatives, positives, "right")
    return float(doubled_ranks.mean() / 2 / len(sorted_negatives))


def critical_users(graph: Graph) -> list[tuple[int, int, int, int]]:
    articulation_points = []
    for user, neighbors in sorted(graph.items()):
        sizes = [
            len(component) - 1
            for component in components(graph | {user: set()}, neighbors)
        ]
        if len(sizes) > 1:
            articulation_points.append(
                (user, len(neighbors), len(sizes), sum(sizes) - max(sizes))
            )
    return articulation_points


def maximal_cliques(graph: Graph) -> set[frozenset[int]]:
    cliques = set()

    def bron_kerbosch(
        clique: frozenset[int], candidates: set[int], excluded: set[int]
    ) -> None:
        if not candidates and not excluded and len(clique) >= 3:
            cliques.add(clique)
        pivot_neighbors = max(
            (candidates & graph[user] for user in candidates | excluded),
            key=len,
            default=set(),
        )
        for user in sorted(candidates - pivot_neighbors):
            bron_kerbosch(
                clique | {user}, candidates & graph[user], excluded & graph[user]
            )
            candidates, excluded = candidates - {user}, excluded | {user}

    bron_kerbosch(frozenset(), set(graph), set())
    return cliques


def seed_users(graph: Graph, k: int) -> list[tuple[int, int, int, int, int]]:
    in_neighbors = {
        user: {source for source in graph if user in graph[source]} for user in graph
    }
    seeds, covered = [], set()
    for position in range(1, k + 1):
        user = min(
            in_neighbors, key=lambda user: (-len(in_neighbors[user] - covered), user)
        )
        if newly_covered := in_neighbors[user] - covered:
            covered |= newly_covered
            seeds.append(
                (
                    position,
                    user,
                    len(in_neighbors[user]),
                    len(newly_covered),
                    len(covered),
                )
            )
    return seeds
