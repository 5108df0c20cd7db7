"""Shared friends are counted in tasks of bounded size."""

from __future__ import annotations

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kithgraph import settings
from kithgraph.operators.suggestions import friend_suggestions, suggestion_candidates
from tests import brute_force
from tests.builders import make_mutual_lists, make_network, rows, session_settings
from tests.scaling.graphs import HUB, make_circles_with_hub, get_shuffle_columns

SMALL_PAIR_TASKS_CONF = {
    settings.TASK_ROWS.key: "200",
    settings.CELEBRITY_FRIENDS.key: "20",
}


def count_rows_per_partition(df):
    return [
        size
        for _, size in rows(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]


def test_candidate_partitions_are_bounded_and_aggregate_without_shuffle(spark):
    lists = make_circles_with_hub()
    with session_settings(spark, {settings.TASK_ROWS.key: "300"}):
        pairs = suggestion_candidates(make_network(spark, lists), k=10, min_shared=1)
        assert not [
            columns
            for columns in get_shuffle_columns(
                pairs.groupBy("user_a", "user_b").count()
            )
            if "user_b" in columns
        ]
        partition_sizes = [
            size
            for _, size in rows(
                pairs.select(F.spark_partition_id().alias("task"))
                .groupBy("task")
                .count()
            )
        ]
    assert sum(partition_sizes) == sum(
        len(friend_ids) * (len(friend_ids) - 1) // 2 for friend_ids in lists.values()
    )
    assert max(partition_sizes) < 3 * 300 < sum(partition_sizes)


def test_celebrity_pairs_are_spread_across_partitions_and_aggregate_without_shuffle(
    spark,
):
    clique_edges = [
        pair
        for start in range(0, 800, 4)
        for pair in combinations(range(start, start + 4), 2)
    ]
    lists = make_mutual_lists([*clique_edges, *((HUB, user) for user in range(800))])
    with session_settings(spark, SMALL_PAIR_TASKS_CONF):
        pairs = suggestion_candidates(make_network(spark, lists), k=10, min_shared=3)
        partition_sizes = count_rows_per_partition(pairs)
        assert sum(partition_sizes) == 800 * 6
        assert max(partition_sizes) < 3 * 200
        assert len(
            get_shuffle_columns(pairs.groupBy("user_a", "user_b", "lane").count())
        ) == len(get_shuffle_columns(pairs))


def test_pairs_of_lowest_id_fans_of_same_celebrities_are_spread_across_partitions(
    spark,
):
    lists = make_mutual_lists(
        (celebrity, fan) for celebrity in (-3, -2, -1) for fan in range(800)
    )
    with session_settings(spark, SMALL_PAIR_TASKS_CONF):
        pairs = suggestion_candidates(make_network(spark, lists), k=1, min_shared=3)
        partition_sizes = count_rows_per_partition(pairs.filter(F.col("user_a") >= 0))
    assert sum(partition_sizes) == 799 * 5
    assert max(partition_sizes) < 3 * 200


def test_already_listed_candidates_are_filtered_in_small_partitions(spark):
    with session_settings(
        spark, {settings.TASK_ROWS.key: "50", "spark.sql.shuffle.partitions": "2"}
    ):
        network = make_network(spark, make_circles_with_hub())
        plan = (
            friend_suggestions(network)._jdf.queryExecution().executedPlan().toString()
        )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(user_a#\w+, user_b#\w+, (\d+)\)", plan
    )
    assert [
        int(num_partitions) > network.tie_count / 50
        for num_partitions in partition_counts
    ] == [True, True]


@pytest.mark.parametrize("broadcast_rows", ["1", "1000"])
def test_suggestions_are_exact_when_skewed_users_are_split_across_partitions(
    spark, broadcast_rows
):
    lists = make_circles_with_hub()
    for user, extra_friends in make_mutual_lists(
        (celebrity, fan) for celebrity in (-2, 99) for fan in range(100, 20, -2)
    ).items():
        lists.setdefault(user, []).extend(extra_friends)
    lists[HUB] += [1, 3, HUB, None, 0]
    lists[5] += [HUB]
    friends, expected = brute_force.friends(lists), []
    for user in sorted(friends):
        ranked = sorted(
            (-len(friends[user] & friends[candidate]), candidate)
            for candidate in set(friends) - {user, *lists[user]}
        )
        expected += [
            (user, rank, candidate, -neg_count)
            for rank, (neg_count, candidate) in enumerate(ranked[:10], start=1)
            if neg_count <= -3
        ]
    overrides = {
        settings.TASK_ROWS.key: "90",
        settings.BROADCAST_ROWS.key: broadcast_rows,
    }
    with session_settings(spark, SMALL_PAIR_TASKS_CONF | overrides):
        assert rows(friend_suggestions(make_network(spark, lists))) == expected
