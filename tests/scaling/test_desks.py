"""Test that candidate pairs are generated in the partition that ranks them."""

from __future__ import annotations

import pytest

from kithgraph import settings
from kithgraph.models import recommender
from tests.builders import rows, session_settings
from tests.scaling.graphs import get_shuffle_columns
from tests.test_recommender import LOW_CELEBRITY_THRESHOLD_CONF, CelebrityFanGraph


def test_pairs_are_not_shuffled_and_candidates_are_unique_across_partitions(spark):
    graph = CelebrityFanGraph()
    with session_settings(
        spark, LOW_CELEBRITY_THRESHOLD_CONF | {settings.TASK_ROWS.key: "400"}
    ):
        candidates = recommender.candidate_features(*graph.tables(spark))
        assert not [
            columns
            for columns in get_shuffle_columns(candidates)
            if {"user_a", "user_b"} <= set(columns)
        ]
        candidate_rows = rows(candidates)

    eligible_users = [
        user for user, friend_list in graph.lists.items() if len(friend_list) >= 3
    ]
    expected = {
        (user, other): features
        for user in eligible_users
        for other, features in graph.candidates(user)
    }
    actual = {
        (user, other): tuple(features) for _, user, other, *features in candidate_rows
    }
    non_celebrities = {
        user for user, friends in graph.friends.items() if len(friends) <= 9
    }
    assert (
        len(actual) == len(candidate_rows)
        and len({partition for partition, user, *_ in candidate_rows if user == 1_029})
        > 1
    )
    assert all(
        features == pytest.approx(expected[pair]) for pair, features in actual.items()
    )
    assert actual.keys() >= {
        (a, b)
        for a, b in expected
        if graph.friends[a] & graph.friends[b] & non_celebrities
    }
