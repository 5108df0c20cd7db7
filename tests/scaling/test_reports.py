"""Shuffle behaviour of the report jobs."""

from __future__ import annotations

from kithgraph.operators.friend_ages import average_friend_age
from kithgraph.operators.shared import shared_friends
from kithgraph.sources.reports import SHARED_FRIENDS
from tests.builders import (
    AS_OF,
    make_network,
    make_profiles_with_ages,
    rows,
    session_settings,
)
from tests.scaling.graphs import (
    SMALL_TASKS_CONF,
    make_circles_with_hub,
    get_shuffle_columns,
)


def test_shared_friends_are_sorted_lexicographically_without_shuffling_sort_key(spark):
    report = shared_friends(
        make_network(spark, make_circles_with_hub()), *SHARED_FRIENDS.order()
    )
    assert get_shuffle_columns(report) == [["user_a", "user_b", "shared"]]
    keys = [f"{a}, {b}" for a, b, _ in report.collect()]
    assert keys and keys == sorted(set(keys))


def test_salted_age_join_is_not_recomputed_after_slicing_hub_lists(spark):
    with session_settings(
        spark, SMALL_TASKS_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        network = make_network(spark, {0: range(1, 101), 1: [51, 2]})
        averages = average_friend_age(
            network,
            make_profiles_with_ages(spark, {1: 20, 51: 40}),
            AS_OF,
            missing="carry",
        )
        assert not [
            columns for columns in get_shuffle_columns(averages) if "_salt" in columns
        ]
        assert network.hubs and rows(averages) == [(0, 30), (1, 40)]
