"""Published top pairs after a batch that changes a large fraction of all edges."""

from __future__ import annotations

from kithgraph.maintenance import listings
from kithgraph.streaming.lists import TopPairs
from tests import brute_force
from tests.builders import make_edges, friend_changes, rows
from tests.scaling.graphs import make_circles_with_hub


def test_large_batch_promotes_next_ranked_pairs_without_enumerating_affected_triples(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listings, "_FEWEST_EDITS_TO_RECOUNT", 20)
    monkeypatch.delattr(listings, "_touched_triples")
    lists, top_pairs = make_circles_with_hub(), TopPairs(spark, str(tmp_path))
    removed = [(user, friend) for user in range(0, 64, 3) for friend in lists[user]]
    top_pairs.initialize(make_edges(spark, lists))
    top_pairs.apply(
        friend_changes(
            spark, [(n, *edge, "remove", n) for n, edge in enumerate(removed)]
        ),
        0,
    )

    lists |= {user: [] for user, _ in removed}
    pairs = [
        (a, b)
        for a, neighbours in brute_force.friends(lists).items()
        for b in neighbours
        if a < b
    ]
    ranked = sorted((-len(set(lists[a]) & set(lists[b])), a, b) for a, b in pairs)[:10]
    assert rows(top_pairs.result()) == [
        (rank, a, b, -neg_count) for rank, (neg_count, a, b) in enumerate(ranked, 1)
    ]
