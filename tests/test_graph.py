"""Compare the iterative graph algorithms with brute force, on an edge-case graph and on the test dataset."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest
from kithgraph.graph.cliques import find_maximal_cliques
from kithgraph.graph.cohesion import compute_core_numbers
from kithgraph.graph.communities import detect_communities
from kithgraph.graph.components import (
    connected_components,
    strongly_connected_components,
)
from kithgraph.jobs.sharding import shard_friend_lists
from kithgraph.operators.seeding import select_seed_users
from kithgraph.queries import structure
from kithgraph.queries.inputs import Inputs
from kithgraph.queries.views import with_table_views
from tests import brute_force
from tests.builders import AS_OF, make_mutual_lists, make_network, rows, table
from tests.compare import run_sql
from tests.odd_tables import write_tables


def make_edge_case_lists() -> dict[int, list[int | None]]:
    """Build overlapping cliques around a hub, a chain, an isolated component, directed cycles with tails, and dirty entries."""
    cliques = [range(10, 17), range(15, 20), range(20, 24), [16, 17, 18, 30]]
    pairs = {pair for clique in cliques for pair in combinations(clique, 2)}
    pairs |= {(2**40, user) for user in [*range(12, 22), -3, 40, 41]}
    pairs |= {*pairwise([40, 56, 51, 55, 52, 54]), (70, 71), (71, 72)}
    lists: dict[int, list[int | None]] = make_mutual_lists(sorted(pairs))
    for path in (
        [85, 84, 83, 82, 81, 85],
        [83, 90, 91, 92, 90, 93],
        [10, 95, 96, 22],
        [97, 70],
        [98, 81],
    ):
        for user, friend in pairwise(path):
            lists.setdefault(user, []).append(friend)
    lists[10] += [10, None, 11]
    return lists | {100: [None], 101: [101]}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    edges = [
        (user, 0, friend, None)
        for user, friends in make_edge_case_lists().items()
        for friend in friends
    ]
    birth_years = {10: 1990, 11: 1950, 23: 2030, 12: None}
    profiles = [
        (user, user, *[None] * 8, year and AS_OF.replace(year=year))
        for user, year in birth_years.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("awkward"), friend_edges=edges, user_profiles=profiles
    )


@pytest.fixture(params=["awkward", "tables"])
def folder(request):
    if request.param == "tables":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("everything_is_hot")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def links(folder):
    return brute_force.links(brute_force.read_stored_lists(folder))


@pytest.fixture
def friends(folder):
    return brute_force.friends(brute_force.read_stored_lists(folder))


def label_components(components):
    return sorted(
        (user, label, len(component))
        for component in components
        for label in [min(component)]
        for user in component
    )


def test_friend_components(spark, folder, links, friends):
    assert rows(structure.friend_components(spark, folder)) == label_components(
        brute_force.components(friends, links)
    )


def test_strongly_connected_components(spark, folder, links):
    assert rows(structure.strong_components(spark, folder)) == label_components(
        brute_force.strong_components(links)
    )


def test_ego_components(spark, folder, friends):
    assert rows(structure.friend_circles(spark, folder)) == brute_force.friend_circles(
        friends
    )


def test_shortest_paths_from_highest_degree_user(spark, folder, friends):
    distances = brute_force.distances(
        friends, min(friends, key=lambda user: (-len(friends[user]), user))
    )
    expected = [
        (
            user,
            hops,
            min(
                (
                    neighbour
                    for neighbour in friends[user]
                    if distances[neighbour] < hops
                ),
                default=None,
            ),
        )
        for user, hops in sorted(distances.items())
    ]
    assert rows(structure.separation_from_top_user(spark, folder)) == expected


def test_pagerank(spark, folder, links):
    assert dict(rows(structure.influence_rank(spark, folder))) == pytest.approx(
        brute_force.page_rank(links), rel=1e-9
    )


def test_core_numbers(spark, folder, friends):
    expected = [
        (user, len(friends[user]), core)
        for user, core in sorted(brute_force.core_numbers(friends).items())
    ]
    assert rows(structure.core_numbers(spark, folder)) == expected


def test_k_truss(spark, folder, friends):
    assert rows(structure.tight_friendships(spark, folder)) == brute_force.k_truss(
        friends
    )


def test_impute_missing_ages(spark, folder, friends):
    known_ages = run_sql(
        with_table_views("SELECT user_id, age FROM aged WHERE age IS NOT NULL"), folder
    ).to_pydict()
    expected = brute_force.propagate_ages(
        friends, dict(zip(known_ages["user_id"], known_ages["age"]))
    )
    result = rows(structure.spread_missing_ages(spark, folder))
    assert {user: first_round for user, _, first_round in result} == {
        user: first_round for user, (_, first_round) in expected.items()
    }
    assert {user: age for user, age, _ in result} == pytest.approx(
        {user: age for user, (age, _) in expected.items()}
    )


def test_communities_have_high_modularity_and_stay_inside_components(spark, data_dir):
    friends = brute_force.friends(brute_force.read_stored_lists(data_dir))
    result = rows(structure.friend_communities(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (user, len(neighbours)) for user, neighbours in friends.items()
    )

    community = {user: community_id for user, _, community_id in result}
    component = {
        user: label
        for user, label, _ in label_components(brute_force.components(friends, friends))
    }
    assert all(community[label] == label <= user for user, label in community.items())
    assert all(component[user] == component[label] for user, label in community.items())
    assert brute_force.modularity(friends, community) >= 0.6


def test_communities_never_have_negative_modularity(spark):
    lists = make_mutual_lists(combinations(range(8), 2))
    community = dict(
        rows(
            detect_communities(make_network(spark, lists), tolerance=1.0),
            "user_id",
            "community_id",
        )
    )
    assert brute_force.modularity(brute_force.friends(lists), community) >= 0


def test_long_chain_is_one_component(spark):
    chain = table(spark, "user_a bigint, user_b bigint", pairwise(range(3_000)))
    assert rows(connected_components(chain).groupBy("leader").count(), "count") == [
        (3_000,)
    ]


def test_strongly_connected_components_of_long_cycle_and_random_directed_graph(spark):
    rng = random.Random(5)
    lists = {user: rng.sample(range(60), rng.choice([1, 1, 2])) for user in range(60)}
    lists |= {1_000 + user: [1_000 + (user - 1) % 200] for user in range(200)}
    expected = label_components(brute_force.strong_components(brute_force.links(lists)))
    assert rows(strongly_connected_components(make_network(spark, lists))) == expected


def test_core_decomposition_peels_long_chain_in_few_iterations(spark, scratch_paths):
    lists = make_mutual_lists(
        [*combinations(range(-3, 1), 2), *pairwise(range(2_000)), (700, 5_000)]
    )
    cores = dict(
        rows(compute_core_numbers(make_network(spark, lists)), "user_id", "core_number")
    )
    assert cores == {user: 3 if user <= 0 else 1 for user in lists}
    assert len(scratch_paths) < 100


@pytest.fixture(params=["awkward", "tables"])
def small_folder(request):
    if request.param == "tables":
        return request.getfixturevalue("small_data_dir")
    request.getfixturevalue("everything_is_hot")
    return request.getfixturevalue("awkward_dir")


def test_critical_users(spark, small_folder):
    friends = brute_force.friends(brute_force.read_stored_lists(small_folder))
    assert rows(
        structure.critical_users(spark, small_folder)
    ) == brute_force.critical_users(friends)


def make_sparse_lists(num_users, num_edges):
    rng = random.Random(3)
    return make_mutual_lists(
        {tuple(sorted(rng.sample(range(num_users), 2))) for _ in range(num_edges)}
    )


def test_clique_search_row_size_is_bounded_for_interconnected_hubs_with_many_fans(
    spark, scratch_paths
):
    rng, hubs = random.Random(0), range(-30, 0)
    fan_edges = [(fan, hub) for fan in range(3_000) for hub in rng.sample(hubs, 4)]
    lists = make_mutual_lists(
        [
            *combinations(hubs, 2),
            *fan_edges,
            *((fan, fan + 1) for fan in range(0, 3_000, 2)),
        ]
    )
    result = rows(find_maximal_cliques(make_network(spark, lists)))
    assert result == sorted(
        (sorted(members),)
        for members in brute_force.maximal_cliques(brute_force.friends(lists))
    )

    search_states = [
        state
        for state in map(pq.read_table, scratch_paths)
        if "rivals" in state.column_names
    ]
    assert (
        max(
            len(row["candidates"]) + len(row["rivals"])
            for state in search_states
            for row in state.to_pylist()
        )
        < 30
    )


def test_maximal_cliques(spark, small_folder):
    cliques = brute_force.maximal_cliques(
        brute_force.friends(brute_force.read_stored_lists(small_folder))
    )
    expected = sorted(
        (",".join(map(str, sorted(members))), len(members)) for members in cliques
    )
    assert rows(structure.friend_cliques(spark, small_folder)) == expected


def test_seed_users_are_exact_with_small_candidate_pool(spark, small_folder):
    expected = brute_force.seed_users(
        brute_force.links(brute_force.read_stored_lists(small_folder)), 30
    )
    assert (
        rows(
            select_seed_users(Inputs(spark, small_folder).network, k=30, contenders=12)
        )
        == expected
    )


def test_shards_are_balanced_colocate_friends_and_are_independently_readable(
    spark, data_dir, tmp_path
):
    links = brute_force.links(brute_force.read_stored_lists(data_dir))
    result = rows(
        shard_friend_lists(Inputs(spark, data_dir).network, f"{tmp_path}/out")
    )
    shard = dict(rows(spark.read.parquet(f"{tmp_path}/out/users")))
    assert set(shard) == {user for user in links if links[user]}.union(*links.values())
    local_edge_counts = {
        user: sum(shard[neighbour] == shard[user] for neighbour in links[user])
        for user in shard
    }
    assert result == [
        (user, shard[user], len(links[user]), local_edge_counts[user]) for user in shard
    ]
    assert max(Counter(shard.values()).values()) <= math.ceil(1.05 * len(shard) / 16)
    assert sum(local_edge_counts.values()) >= 0.6 * sum(map(len, links.values()))
    expected_shard_edges = sorted(
        (user, neighbour)
        for user in shard
        if shard[user] == 3
        for neighbour in links[user]
    )
    assert (
        rows(spark.read.parquet(f"{tmp_path}/out/listings/shard=3"))
        == expected_shard_edges
    )
