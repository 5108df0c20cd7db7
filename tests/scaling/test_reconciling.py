"""Friend list reconciliation runs in tasks of bounded size."""

from __future__ import annotations

from kithgraph.operators.quality import reconcile_lists
from tests.builders import make_edges, rows, session_settings
from tests.scaling.graphs import SMALL_TASKS_CONF, get_shuffle_columns


def test_edges_are_repartitioned_before_aggregation(spark):
    text_edges = make_edges(spark, {1: [*range(500), 0], 2: [3]})
    typed_edges = make_edges(spark, {1: range(200, 600), 2: [3, None]})
    with session_settings(spark, SMALL_TASKS_CONF):
        differences = reconcile_lists(text_edges, typed_edges)
        assert get_shuffle_columns(differences)[-1] == [
            "user_id",
            "friend_id",
            "from_text",
        ]
        assert rows(differences) == [(1, 300, 200, 100)]
