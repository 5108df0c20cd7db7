"""Property-based tests of invariants that hold for any friend lists, regardless of partitioning."""

from __future__ import annotations

from itertools import combinations, combinations_with_replacement

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from kithgraph.operators.friend_ages import average_friend_age
from kithgraph.operators.shared import common_friends, shared_friends
from kithgraph.operators.structure import triangles
from kithgraph.operators.suggestions import friend_suggestions
from kithgraph.operators.top_pairs import top_friend_pairs
from tests import brute_force
from tests.builders import (
    AS_OF,
    make_mutual_lists,
    make_network,
    make_profiles_with_ages,
    rows,
    table,
)

USERS = [-1, 0, 2**33, *range(1, 14)]

user_ids = st.sampled_from(USERS)
friend_lists_strategy = st.dictionaries(
    user_ids, st.lists(user_ids | st.none(), max_size=40), min_size=6
)
friendships_strategy = st.sets(
    st.sampled_from(list(combinations(USERS, 2))), min_size=30
)
property_test_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@property_test_settings
@given(lists=friend_lists_strategy)
@example(lists={1: [2, 3], 2: [3]})
@example(lists={1: [1, 2, 2, 3], 2: [1, 2, 3], 4: [5, 5, 3]})
def test_shared_friends_equal_list_intersection_excluding_the_pair(
    spark, everything_is_hot, lists
):
    adjacency = brute_force.links(lists)
    expected = [
        (a, b, sorted(adjacency[a] & adjacency[b]))
        for a, b in combinations(sorted(adjacency), 2)
        if a in adjacency[b] and b in adjacency[a] and adjacency[a] & adjacency[b]
    ]
    assert rows(shared_friends(make_network(spark, lists))) == expected


@property_test_settings
@given(lists=friend_lists_strategy)
@example(lists={1: [1, 2, 3], 2: [1, 2, 3], 3: USERS, 4: USERS[:7]})
def test_common_friends_equal_set_intersection_regardless_of_pair_order(
    spark, everything_is_hot, lists
):
    friend_sets = {user: set(lists.get(user, ())) - {None} for user in USERS}
    pairs = list(combinations_with_replacement(sorted(USERS), 2))
    requests_df = table(
        spark, "user_a bigint, user_b bigint", pairs + [pair[::-1] for pair in pairs]
    )
    expected = [
        (
            a,
            b,
            len(friend_sets[a]),
            len(friend_sets[b]),
            sorted(friend_sets[a] & friend_sets[b]) if a != b else [],
        )
        for a, b in pairs
        if friend_sets[a] or friend_sets[b]
    ]
    assert rows(common_friends(make_network(spark, lists), requests_df)) == expected


@property_test_settings
@given(lists=friend_lists_strategy, k=st.integers(1, 12))
@example(lists=make_mutual_lists(combinations(range(6), 2)), k=10)
@example(
    lists={
        1: [2, 7, 8],
        2: [1, 7, 8],
        3: [4, 7, 8, *range(20, 40)],
        4: [3, 7, 8, *range(40, 50)],
    },
    k=1,
)
def test_pruning_short_lists_preserves_top_pairs(spark, lists, k):
    adjacency = brute_force.links(lists)
    friends = brute_force.friends(lists)
    ranked_pairs = sorted(
        (-len(adjacency[a] & adjacency[b]), a, b)
        for a in friends
        for b in friends[a]
        if a < b
    )
    expected = [
        (rank, a, b, -neg_count)
        for rank, (neg_count, a, b) in enumerate(ranked_pairs[:k], 1)
        if neg_count
    ]
    assert (
        rows(top_friend_pairs(make_network(spark, lists), k).drop("shared")) == expected
    )


@property_test_settings
@given(friendships=friendships_strategy)
def test_shared_friend_total_is_three_times_triangle_count(
    spark, everything_is_hot, friendships
):
    network = make_network(spark, make_mutual_lists(friendships))
    shared_total = sum(len(shared) for *_, shared in rows(shared_friends(network)))
    assert shared_total == 3 * triangles(network.friendships, network.hubs).count()


@property_test_settings
@given(lists=friend_lists_strategy)
def test_forward_fill_matches_skip_when_no_ages_are_missing(
    spark, everything_is_hot, lists
):
    network = make_network(spark, lists)
    profiles_df = make_profiles_with_ages(spark, {user: user % 50 for user in USERS})
    skip_rows, carry_rows = (
        rows(average_friend_age(network, profiles_df, AS_OF, policy))
        for policy in ("skip", "carry")
    )
    assert skip_rows == carry_rows


def test_suggestions_are_exact_when_users_share_only_celebrities(
    spark, everything_is_hot
):
    fan_edges = [
        (celebrity, fan)
        for celebrity in range(500, 505)
        for fan in range(70)
        if (fan + 1) % (celebrity - 497)
    ]
    lists = make_mutual_lists(
        [*fan_edges, *combinations(range(8), 2), (500, 501), (60, 61), (61, 62)]
    )
    lists[69] += range(25)
    friends = brute_force.friends(lists)
    adjacency = brute_force.links(lists)
    expected = []
    for user in sorted(friends):
        candidates = [
            (-len(friends[user] & friends[other]), other)
            for other in friends.keys() - adjacency[user] - {user}
        ]
        expected += [
            (user, rank, other, -neg_count)
            for rank, (neg_count, other) in enumerate(sorted(candidates)[:10], 1)
            if neg_count <= -3
        ]
    assert rows(friend_suggestions(make_network(spark, lists))) == expected
