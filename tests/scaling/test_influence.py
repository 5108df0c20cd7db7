"""PageRank on a multi-partition graph with a hot key."""

from __future__ import annotations

import pytest

from kithgraph.graph.influence import compute_pagerank
from tests import brute_force
from tests.builders import make_network, rows, session_settings
from tests.scaling.graphs import HUB, SMALL_TASKS_CONF, make_circles_with_hub


def test_twenty_iterations_are_exact_and_materialize_fewer_than_ten_tables(
    spark, scratch_paths
):
    lists = make_circles_with_hub() | {100: [HUB, 101]}
    with session_settings(spark, SMALL_TASKS_CONF):
        scores = dict(rows(compute_pagerank(make_network(spark, lists))))
    assert scores == pytest.approx(
        brute_force.page_rank(brute_force.links(lists)), rel=1e-9
    )
    assert len(scratch_paths) < 10
