"""Tests for embedding near-duplicate detection against a full cosine similarity matrix."""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pytest

from kithgraph.llm import embedding_dedup
from kithgraph.llm.cosine_tiles import find_similar_pairs, split_into_blocks
from kithgraph.llm.embedding_dedup import PrincipalAxes, find_near_duplicate_vectors
from kithgraph.llm.tile_pairs import pair_tiles
from kithgraph.llm.vectors import normalize_rows
from tests import brute_force
from tests.builders import rows, table
from tests.llm.corpus import in_order, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, kind string"


def expected_links(ids, vectors, labels, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array(labels)
    is_linked = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    links = {
        vec_id: {ids[index] for index in np.flatnonzero(row)}
        for vec_id, row in zip(ids, is_linked)
    }
    groups = brute_force.components(links, links)
    return sorted(
        (n, len(links[n]), min_id, n == min_id)
        for group in groups
        for min_id in [min(group)]
        for n in group
    )


def make_clustered_vectors(size, dimensions):
    """Generate clustered vectors, including points along an arc and duplicates.

    Cosine similarity within a cluster is around 0.93, and one cluster holds a third of all rows.
    """
    rng = np.random.default_rng(0)
    centres = normalize_rows(
        rng.normal(size=(30, dimensions)) * np.linspace(2, 0.3, dimensions)
    )
    vectors = centres[np.maximum(rng.integers(-15, 30, size), 0)]
    vectors += rng.normal(size=vectors.shape) * 0.28 / dimensions**0.5
    angles = np.linspace(0, 3, 40)
    vectors[:40] = np.outer(np.cos(angles), np.eye(dimensions)[0]) + np.outer(
        np.sin(angles), np.eye(dimensions)[-1]
    )
    vectors[50:90] = vectors[49]
    return vectors * rng.choice([1, 1, 1e-3, 50], (size, 1))


@pytest.mark.parametrize("threshold", [0.93, 0.5, -0.2])
def test_early_termination_finds_all_similar_pairs(threshold):
    vectors = make_clustered_vectors(1_300, 24)
    blocks = split_into_blocks(
        vectors, np.linalg.svd(normalize_rows(vectors), full_matrices=False)[2].T
    )
    pair_counts = np.zeros((len(vectors), len(vectors)), int)
    for pairs in find_similar_pairs(blocks, blocks, threshold):
        np.add.at(pair_counts, pairs, 1)
    np.testing.assert_array_equal(
        pair_counts,
        np.triu(normalize_rows(vectors) @ normalize_rows(vectors).T >= threshold, 1),
    )


def test_principal_axes_fit_all_partitions_and_sort_by_descending_variance(spark):
    vectors = make_clustered_vectors(500, 6)
    basis = PrincipalAxes.of(
        table(spark, "vector array<double>", zip(vectors.tolist())).repartition(3), 6
    )
    projected = normalize_rows(vectors) @ basis.axes
    np.testing.assert_allclose(
        np.cov(projected.T, bias=True), np.diag(basis.spreads**2), atol=1e-12
    )
    assert list(basis.spreads) == sorted(basis.spreads, reverse=True)


@pytest.mark.parametrize("tile_size", [None, 23])
def test_links_and_groups_match_brute_force_for_any_tile_size(
    spark, everything_is_hot, tile_size
):
    vectors = make_clustered_vectors(700, 16)
    ids = np.random.default_rng(1).permutation(700).tolist()
    labels = ["large" if n % 4 else f"small {n % 3}" for n in range(700)]
    embeddings = table(spark, EMBEDDINGS_SCHEMA, zip(ids, vectors.tolist(), labels))
    result = find_near_duplicate_vectors(embeddings, 0.93, "kind", tile_size)
    assert rows(result) == expected_links(ids, vectors, labels, 0.93)


@pytest.fixture
def compared(monkeypatch):
    """Record the tile pairs that bounding-box checks could not resolve."""
    undecided = []

    def spy_pair_tiles(*args):
        pairs = pair_tiles(*args)
        undecided.extend(rows(pairs.undecided))
        return pairs

    monkeypatch.setattr(embedding_dedup, "pair_tiles", spy_pair_tiles)
    return undecided


def test_prunes_distant_tile_pairs(spark, compared):
    vectors = np.random.default_rng(0).normal(size=(2_000, 3))
    ids = range(2_000)
    result = find_near_duplicate_vectors(
        table(spark, EMBEDDINGS_SCHEMA, zip(ids, vectors.tolist(), "a" * 2_000)),
        0.99,
        None,
        10,
    )
    assert rows(result) == expected_links(ids, vectors, [0] * 2_000, 0.99)
    assert len(compared) < 0.1 * math.comb(200, 2)


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, compared
):
    rng = np.random.default_rng(0)
    duplicates = 1 + 1e-3 * rng.normal(size=(1_000, 32))
    vectors = np.r_[duplicates, duplicates[:70], rng.normal(size=(2_000, 32))]
    labels = ["a"] * 1_100 + [*"bcdefghijk" * 197]
    result = find_near_duplicate_vectors(
        table(spark, EMBEDDINGS_SCHEMA, zip(count(), vectors.tolist(), labels)),
        0.93,
        "kind",
        10,
    )
    assert rows(result) == expected_links(range(len(vectors)), vectors, labels, 0.93)
    assert sum(label == "a" for label, *_ in compared) < 3 * 103


def test_cosine_threshold_is_inclusive(spark):
    embeddings = table(
        spark,
        EMBEDDINGS_SCHEMA,
        [(1, [3, 4, 0], "a"), (2, [5, 0, 0], "a"), (3, [1, 7, 30], "a")],
    )
    for threshold, expected in [(0.6, [1, 1, 0]), (math.nextafter(0.6, 1), [0, 0, 0])]:
        assert [
            row[1] for row in rows(find_near_duplicate_vectors(embeddings, threshold))
        ] == expected


def test_handles_edge_case_rows(spark, everything_is_hot):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    vectors = [
        (10 + n, vector, "a") for n, vector in enumerate(invalid_vectors * 2)
    ] + [(30, [1], None), (31, [1], None)]
    vectors += [
        (2, [1], "a"),
        (2, [1], "a"),
        (None, [1e300, 1e298], "a"),
        (4, [1e-320, 0, 0], "a"),
    ]
    vectors += [(1, [1], "b"), (None, [0, 1], "b"), (None, None, None)]
    embeddings = with_conflicting_columns(table(spark, EMBEDDINGS_SCHEMA, vectors))
    expected = [(n, 0, n, True) for n in [None, None, 1, *range(10, 22), 30, 31]]
    expected += [
        (2, 3, 2, True),
        (2, 3, 2, True),
        (None, 3, 2, False),
        (4, 3, 2, False),
    ]
    assert rows(find_near_duplicate_vectors(embeddings, 0.93, "kind")) == in_order(
        expected
    )
    assert (
        rows(
            find_near_duplicate_vectors(
                table(spark, EMBEDDINGS_SCHEMA, []), 0.93, "kind"
            )
        )
        == []
    )
