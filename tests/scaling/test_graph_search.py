"""Test how much data each graph search step reads and scores."""

from __future__ import annotations

import numpy as np
import pytest

from kithgraph.llm import graph_search
from kithgraph.llm.nn_descent import NeighbourGraph, Sharding
from tests.builders import rows, table

PAGES_SCHEMA = (
    "shard int, node long, members array<long>, vector_bytes int, parcel binary"
)


@pytest.mark.parametrize("scale", [1, 1e-60, 1e60])
def test_prefilter_drops_most_candidates_without_false_negatives(scale):
    rng = np.random.default_rng(0)
    vectors = scale * rng.normal(size=(2_000, 64))
    queries = scale * rng.normal(size=(50, 64))
    dot_products = queries @ vectors.T
    thresholds = np.sort(dot_products)[:, -20]
    candidates = [np.arange(len(vectors))] * len(queries)
    for passing, scores, threshold in zip(
        graph_search._ScorePrefilter(vectors).passing(candidates, queries, thresholds),
        dot_products,
        thresholds,
    ):
        assert (
            set(np.flatnonzero(scores >= threshold)) <= set(passing)
            and len(passing) < 25
        )


def test_neighbour_lists_are_packed_into_few_binary_rows(spark):
    members = [list(range(node % 7)) for node in range(100)]
    pages = table(
        spark,
        PAGES_SCHEMA,
        [
            (node // 50, node, neighbours, None, None)
            for node, neighbours in enumerate(members)
        ],
    )
    graph = graph_search._with_packed_members(
        NeighbourGraph(None, None, None, pages, None, Sharding(2, 50), 1)
    )
    _, sizes, packed = zip(*rows(graph.pages, "node", "sizes", "members"))
    assert len(packed) == 8 and list(b"".join(sizes)) == [
        len(neighbours) for neighbours in members
    ]
    assert list(b"".join(packed)) == [
        member for neighbours in members for member in neighbours
    ]


def test_beam_grows_faster_when_recall_is_far_below_target():
    assert [
        graph_search._beam_growth_factor(recall, 0.93) for recall in (0.5, 0.9)
    ] == [4, 2]
