"""Test community detection sweeps with multiple partitions and a hot key."""

from __future__ import annotations

from collections import Counter

import pytest

from kithgraph.graph import communities
from kithgraph.plans.scratch import stage
from tests.builders import make_network, rows, session_settings
from tests.scaling.graphs import SMALL_TASKS_CONF, make_circles_with_hub


def test_aggregates_inter_community_edges_within_partitions(spark):
    friend_lists = make_circles_with_hub()
    with session_settings(spark, SMALL_TASKS_CONF):
        network = make_network(spark, friend_lists)
        graph = communities.build_weighted_graph(
            stage(network.friendships.selectExpr("*", "1L AS weight")), network.hubs
        )
        assignments = graph.step(
            lambda partition: communities._send_volumes_to_leaders(
                partition, partition["user_id"] % 5
            )
        )
        community_edges = rows(
            communities._aggregate_community_edges(graph, assignments)
        )
    edge_counts = Counter(
        (user % 5, friend % 5)
        for user, friends in friend_lists.items()
        for friend in friends
    )
    assert community_edges == sorted(
        (a, b, weight) for (a, b), weight in edge_counts.items() if a < b
    )
