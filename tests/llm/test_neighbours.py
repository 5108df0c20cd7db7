"""Tests for nearest-neighbour graph construction and search against brute force."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithgraph.llm import graph_search, nn_descent
from kithgraph.llm.graph_search import search
from kithgraph.llm.nn_descent import build_graph
from tests.builders import rows, table
from tests.llm.corpus import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
VECTORS = (
    np.random.default_rng(0).normal(size=(1_500, 12)).astype(np.float32).astype(float)
)


@pytest.fixture(scope="module")
def graph(spark):
    return build_graph(
        table(spark, EMBEDDINGS_SCHEMA, enumerate(VECTORS.tolist())), degree=12
    )


def test_nn_descent_covers_all_nodes_with_high_recall(graph):
    dot_products = VECTORS @ VECTORS.T - np.diag(np.full(len(VECTORS), np.inf))
    ids = np.array([vec_id for _, vec_id in rows(graph.ids, "node", "vec_id")])
    adjacency = sorted(
        (ids[node], list(ids[neighbours]))
        for node, neighbours in rows(graph.lists.rows, "node", "neighbours")
    )
    assert [node for node, _ in adjacency] == list(range(len(VECTORS)))
    assert (
        np.mean(
            [
                np.isin(np.argsort(-dot_products[node])[:5], neighbours).mean()
                for node, neighbours in adjacency
            ]
        )
        >= 0.8
    )


def test_search_widens_beam_until_unseen_queries_reach_min_recall(spark, graph):
    queries = np.random.default_rng(1).normal(size=(60, 12))
    queries_df = table(
        spark, "vec_id bigint, embedding array<double>", enumerate(queries.tolist())
    )
    result = search(graph, queries_df, k=5, beam=5, min_recall=0.98)
    dot_products = queries @ VECTORS.T
    neighbours = rows(result.neighbours)
    assert [row[:2] for row in neighbours] == [
        (query, rank) for query in range(60) for rank in range(1, 6)
    ]
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], -row[3]))
    assert [row[3] for row in neighbours] == pytest.approx(
        [dot_products[query, hit] for query, _, hit, _ in neighbours], rel=1e-12
    )
    recall = np.mean(
        [hit in np.argsort(-dot_products[query])[:5] for query, _, hit, _ in neighbours]
    )
    assert result.recall == pytest.approx(recall) and recall >= 0.98 and result.beam > 5


def test_search_restarts_when_neighbours_are_unreachable(spark, graph):
    disconnected = replace(
        graph, pages=graph.pages.withColumn("members", F.slice("members", 1, 0))
    )
    result = search(
        disconnected,
        table(spark, EMBEDDINGS_SCHEMA, enumerate(VECTORS[:20].tolist())),
        k=5,
        beam=5,
        min_recall=1.0,
    )
    nearest = np.argsort(-VECTORS[:20] @ VECTORS.T)[:, :5]
    assert result.recall == 1 and result.restarted
    assert [hit for _, _, hit, _ in rows(result.neighbours)] == nearest.ravel().tolist()


def test_search_does_not_shuffle_pages_or_leak_catalog_tables(spark, graph):
    visits = graph.nodes.select(graph.shards.of(F.col("node")), "node", "vector")
    plan = (
        graph_search._score_visits(graph, visits, 5, 1)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    lines = plan.splitlines()
    scan_index = next(
        index for index, line in enumerate(lines) if "Bucketed: true" in line
    )
    sort_index = max(
        index for index, line in enumerate(lines[:scan_index]) if "Sort" in line
    )
    assert "parcel" in lines[scan_index] and not any(
        "Exchange" in line for line in lines[sort_index:scan_index]
    )
    assert not [
        catalog_table
        for catalog_table in spark.catalog.listTables()
        if not catalog_table.isTemporary
    ]


def test_pages_store_each_vector_once_in_its_assigned_shard(graph):
    messages = graph.pages.dropna(subset="parcel").toArrow()
    node_shards = [
        (node, shard)
        for row_index, shard in enumerate(messages["shard"].to_pylist())
        for node in nn_descent.unpack_vector_messages(messages.slice(row_index, 1))[
            "node"
        ].tolist()
    ]
    assert sorted(node_shards) == [
        (node, node // graph.shards.size) for node in range(len(VECTORS))
    ]


def test_replicating_hot_pages_does_not_change_results(spark, graph, monkeypatch):
    queries_df = table(spark, EMBEDDINGS_SCHEMA, enumerate(VECTORS[:40].tolist()))
    expected = rows(search(graph, queries_df, k=5, beam=8, min_recall=0).neighbours)
    monkeypatch.setattr(graph_search, "_VISITS_PER_COPY", 6)
    assert (
        rows(search(graph, queries_df, k=5, beam=8, min_recall=0).neighbours)
        == expected
    )


def test_clustered_vectors_have_low_replication_across_shards(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 32))[rng.integers(0, 60, 3_000)] + 0.4 * rng.normal(
        size=(3_000, 32)
    )
    monkeypatch.setattr(nn_descent, "_PAGE_BYTES", 100 * 24 * 128)
    graph = build_graph(
        table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())), degree=12
    )
    replication_factor = graph.pages.select(
        "shard", F.explode("members")
    ).distinct().count() / len(vectors)
    assert graph.shards.count == 30 and replication_factor < 2.5


def test_handles_edge_case_rows(spark, everything_is_hot):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    vectors = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [3]),
        (2, [4, 4]),
        (3, [1, 5]),
        (4, [-1, -1]),
        (None, [9, 9]),
    ]
    vectors += [
        *((100 + n, [1, 0]) for n in range(40)),
        *enumerate(invalid_vectors, start=5),
    ]
    embeddings = with_conflicting_columns(table(spark, EMBEDDINGS_SCHEMA, vectors))
    result = search(
        build_graph(embeddings),
        embeddings.filter("vec_id <= 100"),
        k=3,
        exclude_own_id=True,
    )
    nearest = {
        1: [2, 3, 100],
        2: [1, 3, 100],
        3: [2, 1, 100],
        4: [1, 100, 101],
        100: [2, 1, 3],
    }
    expected = [
        (query, rank, hit)
        for query, hits in nearest.items()
        for rank, hit in enumerate(hits, start=1)
    ]
    assert rows(result.neighbours, "query_id", "rank", "vec_id") == expected


@pytest.mark.parametrize(
    ("stored", "expected"), [([], []), ([(7, [2, 1])], [(0, 1, 7, 3.0)])]
)
def test_search_handles_fewer_than_k_candidates(spark, stored, expected):
    result = search(
        build_graph(table(spark, EMBEDDINGS_SCHEMA, stored)),
        table(spark, EMBEDDINGS_SCHEMA, [(0, [1, 1])]),
        k=20,
    )
    assert rows(result.neighbours) == expected
