"""Test k-core decomposition with multiple partitions and a hot key."""

from __future__ import annotations

from kithgraph.graph.cohesion import compute_core_numbers
from tests import brute_force
from tests.builders import make_mutual_lists, make_network, rows, session_settings
from tests.scaling.graphs import SMALL_TASKS_CONF, make_circles_with_hub


def test_ladder_graph_converges_without_materializing_a_table_per_rung(
    spark, scratch_paths
):
    ladder_edges = [
        *((n, n + 1) for n in range(100, 140, 2)),
        *((n, n + 2) for n in range(100, 138)),
    ]
    friend_lists = make_circles_with_hub() | make_mutual_lists(ladder_edges)
    with session_settings(spark, SMALL_TASKS_CONF):
        core_numbers = dict(
            rows(
                compute_core_numbers(make_network(spark, friend_lists)),
                "user_id",
                "core_number",
            )
        )
    assert core_numbers == brute_force.core_numbers(brute_force.friends(friend_lists))
    assert len(scratch_paths) < 10
