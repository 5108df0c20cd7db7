"""The final graph contraction iterations give the same components in one task as when distributed."""

from __future__ import annotations

from itertools import pairwise

from kithgraph.graph import components
from tests.builders import rows, table


def test_small_residual_graph_gets_same_labels_without_materializing_each_iteration(
    spark, scratch_paths, monkeypatch
):
    chains = table(
        spark,
        "user_a long, user_b long",
        [*pairwise(range(40)), *pairwise(range(-30, -5))],
    )
    labels = rows(components.connected_components(chains))
    assert len(scratch_paths) == 4 and len({label for _, label in labels}) == 2
    monkeypatch.setattr(components, "is_remainder", lambda _: False)
    assert rows(components.connected_components(chains)) == labels
