"""Stored shared-friend counts stay correct when full recomputes and incremental updates alternate."""

from __future__ import annotations

from itertools import combinations, permutations

from kithgraph.maintenance import listings
from tests.builders import make_edges, friend_changes, make_mutual_lists, rows


def test_small_batch_is_applied_incrementally_after_full_recompute(
    spark, tmp_path, monkeypatch
):
    incremental_batches = []
    original_touched_triples = listings._touched_triples
    monkeypatch.setattr(listings, "_FEWEST_EDITS_TO_RECOUNT", 10)
    monkeypatch.setattr(
        listings,
        "_touched_triples",
        lambda *args: incremental_batches.append(args[0])
        or original_touched_triples(*args),
    )
    counts = listings.StoredSharedCounts(spark, str(tmp_path))
    counts.initialize(
        make_edges(spark, make_mutual_lists([(0, 1), *combinations((7, 8, 9), 2)]))
    )
    adds = [(n, *edge, "add", n) for n, edge in enumerate(permutations(range(4), 2))]
    counts.apply(friend_changes(spark, [*adds, (20, 7, 8, "remove", 20)]), 0)
    assert rows(counts.result()) == [
        *((*pair, 2) for pair in combinations(range(4), 2)),
        (8, 9, 1),
    ]

    counts.apply(friend_changes(spark, [(21, 2, 3, "remove", 21)]), 1)
    assert rows(counts.result()) == [
        (0, 1, 2),
        (0, 2, 1),
        (0, 3, 2),
        (1, 2, 1),
        (1, 3, 2),
        (8, 9, 1),
    ]
    assert [batch.batch_id for batch in incremental_batches] == [1]


def test_initial_edges_are_written_to_buckets_without_staging(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr("kithgraph.sources.store.stage")
    counts = listings.StoredSharedCounts(spark, str(tmp_path))
    counts.initialize(make_edges(spark, {1: [1, 2, 2, 3, None], 2: [1, 3]}))
    assert rows(counts.read(listings.LISTINGS), "user_id", "friend_id") == [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 3),
    ]
    assert rows(counts.result()) == [(1, 2, 1)]
