"""Shared-friend counts use triangle counting when the network spans many partitions."""

from __future__ import annotations

import random

import pytest

from kithgraph import Network
from kithgraph.graph import shared_counts
from kithgraph.operators.shared import shared_friend_counts
from tests.builders import make_network, rows, session_settings
from tests.scaling.graphs import HUB, SMALL_TASKS_CONF, make_circles_with_hub


@pytest.mark.parametrize("fetched_per_row", [8, 1], ids=["one wave", "several waves"])
def test_counts_are_exact_without_shuffling_a_friend_list_per_pair(
    spark, monkeypatch, fetched_per_row
):
    rng = random.Random(1)
    lists = make_circles_with_hub() | {2**62: [0, 2, HUB]}
    for user, friend_ids in lists.items():
        friend_ids += [
            *rng.sample(sorted(lists), 4),
            *rng.sample([user, None, 500, 2**62], 2),
        ]
    monkeypatch.setattr(shared_counts, "_FETCHED_PER_ROW", fetched_per_row)
    monkeypatch.delattr(Network, "listing_index")
    with session_settings(spark, SMALL_TASKS_CONF):
        result = rows(shared_friend_counts(make_network(spark, lists)))
    pairs = [
        (a, b)
        for a in lists
        for b in lists
        if a < b and b in lists[a] and a in lists[b]
    ]
    counts = [
        (a, b, len(set(lists[a]) & set(lists[b]) - {a, b, None}))
        for a, b in sorted(pairs)
    ]
    assert result == [row for row in counts if row[2]]
