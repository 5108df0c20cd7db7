"""Compare the approximate algorithms with exact results."""

from __future__ import annotations

import random
from itertools import accumulate, combinations, count, islice, pairwise

import numpy as np
import pytest
from kithgraph.estimates.list_summaries import (
    estimate_jaccard_similarity,
    sketch_friend_lists,
)
from kithgraph.estimates.separation import estimate_neighbourhood_function
from kithgraph.estimates.triangles import estimate_triangle_count
from kithgraph.queries.inputs import Inputs
from tests import brute_force
from tests.builders import make_mutual_lists, make_network, rows, table


@pytest.fixture(params=["odd", "tables"])
def folder(request):
    if request.param == "tables":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("everything_is_hot")
    return request.getfixturevalue("odd_dir")


def read_friend_graph(data_dir):
    return brute_force.friends(brute_force.read_stored_lists(data_dir))


def k_hop_neighbourhoods(friends, max_hops):
    """Yield a mapping from each user to a bitset of the users within k hops, for k from 1 to ``max_hops``."""
    reachable = {user: 1 << bit for bit, user in enumerate(friends)}
    for _ in range(max_hops):
        expanded = dict(reachable)
        for user, neighbours in friends.items():
            for neighbour in neighbours:
                expanded[user] |= reachable[neighbour]
        reachable = expanded
        yield reachable


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_neighbourhood_function_is_accurate_for_small_random_graph_among_many_cliques(
    spark, seed
):
    rng = random.Random(seed)
    random_graph = make_mutual_lists(
        {tuple(sorted(rng.sample(range(-600, 0), 2))) for _ in range(2_100)}
    )
    cliques = make_mutual_lists(
        pair
        for start in range(0, 100_000, 4)
        for pair in combinations(range(start, start + 4), 2)
    )
    exact = [
        150_000 + sum(bits.bit_count() - 1 for bits in reachable.values()) // 2
        for reachable in k_hop_neighbourhoods(random_graph, 6)
    ]
    curve = rows(
        estimate_neighbourhood_function(
            make_network(spark, random_graph | cliques), seed=seed
        )
    )
    assert [estimate for _, estimate in curve] == pytest.approx(exact, rel=0.05)


def test_triangle_sample_grows_to_meet_tolerance_and_ignores_row_order(spark, data_dir):
    friends = read_friend_graph(data_dir)
    exact = sum(len(friends[a] & friends[b]) for a in friends for b in friends[a]) / 6
    original = Inputs(spark, data_dir).network
    repartitioned = Inputs(spark, data_dir).network
    repartitioned.edges = repartitioned.edges.repartition(5, "pos")
    (_, estimate), repartitioned_row = (
        rows(estimate_triangle_count(network, tolerance=0.15, sample_size=400))[0]
        for network in (original, repartitioned)
    )
    assert estimate == repartitioned_row[1] == pytest.approx(exact, rel=0.15)


def test_triangle_estimate_is_zero_for_bipartite_graph(spark):
    network = make_network(
        spark, make_mutual_lists((a, b) for a in range(6) for b in range(6, 12))
    )
    assert rows(estimate_triangle_count(network, sample_size=10)) == [(36, 0)]


def test_sketches_of_long_lists_are_bounded_and_approximate_jaccard_similarity(spark):
    lists = {
        1: range(10, 3_010),
        2: range(10, 3_010),
        3: range(1_010, 4_010),
        4: range(5_000, 8_000),
        5: [10, 5, None],
    }
    sketches = sketch_friend_lists(make_network(spark, lists))
    assert max(len(hashes) for (hashes,) in rows(sketches, "hashes")) == 256
    requests = table(
        spark,
        "user_a bigint, user_b bigint",
        [(2, 1), (1, 3), (1, 4), (1, 5), (1, 1), (1, None), (1, 9)],
    )
    estimates = dict(
        rows(
            estimate_jaccard_similarity(sketches, requests),
            "user_b",
            "similarity_estimate",
        )
    )
    assert estimates == {
        2: 1.0,
        3: pytest.approx(0.5, abs=0.1),
        4: 0.0,
        5: pytest.approx(0, abs=0.01),
    }


def subdivide_edges(edges, intermediate_counts):
    """Return friend lists with each edge replaced by a path through the given number of new users."""
    new_ids = count(1_000)
    return make_mutual_lists(
        edge
        for (a, b), n in zip(edges, intermediate_counts)
        for edge in pairwise([a, *islice(new_ids, n), b])
    )
