"""HyperLogLog sketches are sized to meet the error bound."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kithgraph.estimates import separation
from tests import brute_force
from tests.builders import make_mutual_lists, make_network, rows

WHEEL_EDGES = [
    pair for user in range(300) for pair in ((-1, user), (user, (user + 1) % 300))
]


@pytest.mark.parametrize(
    ("others", "expected"),
    [
        ([(user, 300 + user) for user in range(30)], [5]),
        ([(-2, user) for user in range(300, 550)], [5, 11]),
    ],
    ids=["one_hub_joins_most_pairs", "many_pairs_are_out_of_its_reach"],
)
def test_sketches_stay_small_only_when_most_pairs_are_counted_exactly(
    spark, monkeypatch, others, expected
):
    precisions = []
    original_sketch_agg = F.hll_sketch_agg
    lists = make_mutual_lists(WHEEL_EDGES + others)
    monkeypatch.setattr(separation, "_FEWEST_LINKS_TO_TRY", 1)
    monkeypatch.setattr(
        F,
        "hll_sketch_agg",
        lambda col, precision: precisions.append(precision)
        or original_sketch_agg(col, precision),
    )
    friends = brute_force.friends(lists)
    path_lengths = [
        length
        for user in friends
        for length in brute_force.distances(friends, user).values()
        if length
    ]
    exact = [
        sum(length <= distance for length in path_lengths) // 2
        for distance in (1, 2, 3)
    ]
    curve = rows(
        separation.estimate_neighbourhood_function(
            make_network(spark, lists), max_distance=3
        )
    )
    assert precisions == expected
    assert [estimate for _, estimate in curve] == pytest.approx(exact, rel=0.023)
