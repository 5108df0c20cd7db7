"""Batched greedy beam search over a `NeighbourGraph`.

Each query maintains a *beam* of the best nodes found so far. Each step fetches the adjacency lists of the
nodes newly added to the beam, then shuffles the query to the pages containing those neighbours for scoring.
Each such query-page pair is a *visit*. A query converges when a step no longer improves its beam. Pages keep
their stored partitioning, and each vector is stored only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.neighbour_lists import (
    CANDIDATES_SCHEMA,
    merge_candidates,
    score_threshold,
    vectors_to_matrix,
    pack_candidates,
    pack_vectors,
    choose_shard_count,
    store_by_shard,
    unpack_vectors,
    with_empty_lists,
)
from kithgraph.llm.nn_descent import (
    NeighbourGraph,
    assign_cells,
    deduplicate_vectors,
    unpack_vector_messages,
)
from kithgraph.llm.tasks import (
    arrow_schema,
    offsets_within_runs,
    record_batch,
    run_start_indices,
)
from kithgraph.llm.vectors import flat
from kithgraph.plans.hot_keys import HotKeys, join_counted
from kithgraph.plans.ordered import OrderedGroups
from kithgraph.plans.ranking import top_per_group
from kithgraph.plans.scratch import Staged, materialize, read_staged_tables, stage
from kithgraph.plans.union import union_all

# Visits per page replica. Hot pages are replicated to spread their load across tasks.
_VISITS_PER_COPY = 50_000
# Maximum beam entries per query shard, capped because a beam receives several times its size in candidates per step.
_SHARD_ENTRIES = 25_000
# Number of visits scored per batch before scores below their thresholds are dropped.
_VISITS_AT_ONCE = 256
# A widened beam gets its score threshold by expanding its best nodes first: one node per this many beam entries.
_ENTRIES_PER_SCOUT = 16
# Number of adjacency lists packed into each stored row.
_NODES_PER_ROW = 16
# Factor by which each restart increases the number of fully scanned pages.
_RESTART_GROWTH = 4


@dataclass(frozen=True)
class SearchResult:
    """Search output. ``neighbours`` has the columns ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``recall`` is measured on a sample of queries. ``restarted`` is true if graph traversal missed the recall
    target and the search fell back to full page scans.
    """

    neighbours: DataFrame
    recall: float
    beam: int
    restarted: bool


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = 96,
    min_recall: float = 0.93,
    recall_sample_size: int = 200,
    exclude_own_id: bool = False,
) -> SearchResult:
    """Find each query's approximate top ``k`` neighbours by double-precision inner product.

    ``queries`` must have ``vec_id`` and ``embedding``; irregular rows are handled as in `build_graph`. Ties are
    broken by smallest id. A query returns fewer than ``k`` rows if there are not enough candidates.

    Recall is measured against brute force on at most ``recall_sample_size`` queries. While it is below
    ``min_recall`` and still improving, all queries continue with a beam two or four times as wide. If it plateaus,
    parts of the graph are unreachable, so the queries restart from an increasing number of pages. Restarts stop
    once the recall target is met or, at worst, every page has been scanned and the result is exact.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    distinct, query_ids = deduplicate_vectors(queries)
    asked = stage(pack_vectors(distinct.rows, graph.dimensions))
    fetch_k = k + exclude_own_id
    ground_truth = _find_exact_neighbours(
        graph, asked.rows.orderBy(F.xxhash64("node")).limit(recall_sample_size), fetch_k
    )

    graph = _with_packed_members(graph)
    beam = max(beam, fetch_k)
    beams = _run_beam_search(
        graph,
        asked,
        with_empty_lists(asked.rows, "double"),
        _build_entry_visits(graph, asked),
        beam,
    )
    recall = _compute_recall(beams, ground_truth)
    previous_recall = -1.0
    while previous_recall < recall < min_recall:
        beam *= _beam_growth_factor(recall, min_recall)
        beams = _run_beam_search(
            graph,
            asked,
            beams,
            _build_widened_beam_visits(graph, asked, beams, beam),
            beam,
        )
        recall, previous_recall = _compute_recall(beams, ground_truth), recall
    pages = range(0)
    while recall < min_recall and pages.stop < graph.shards.count:
        pages = range(
            pages.stop, min(_RESTART_GROWTH * max(pages.stop, 1), graph.shards.count)
        )
        beams = _run_beam_search(
            graph, asked, beams, _build_restart_visits(beams, pages, beam), beam
        )
        recall = _compute_recall(beams, ground_truth)
    return SearchResult(
        _expand_to_top_k_ids(graph, beams, query_ids, asked.count, k, exclude_own_id),
        recall,
        beam,
        bool(pages),
    )


def _beam_growth_factor(recall: float, min_recall: float) -> int:
    """Return 2 if doubling the beam could reach ``min_recall``, otherwise 4.

    At best, a doubled beam has roughly the miss rate of two independent searches combined.
    """
    return 2 if (1 - recall) ** 2 <= 1 - min_recall else 4


def _node_dtype(graph: NeighbourGraph) -> np.dtype:
    return np.min_scalar_type(graph.shards.count * graph.shards.size)


def _with_packed_members(graph: NeighbourGraph) -> NeighbourGraph:
    """Pack the ``members`` lists of consecutive nodes into one binary row, with their lengths in ``sizes``.

    This reduces scan cost, since every search step reads all pages.
    """
    node_dtype = _node_dtype(graph)
    ddl = "shard int, node long, sizes binary, members binary"
    schema = arrow_schema(ddl)

    def pack_page(page: pa.Table) -> pa.Table:
        rows = []
        for batch in page.sort_by("node").to_batches(_NODES_PER_ROW):
            members, offsets = flat(batch["members"])
            packed = (
                values.astype(node_dtype).tobytes()
                for values in (np.diff(offsets), members)
            )
            rows.append(
                dict(
                    zip(
                        schema.names,
                        (batch["shard"][0].as_py(), batch["node"][0].as_py(), *packed),
                    )
                )
            )
        return pa.Table.from_pylist(rows, schema)

    adjacency = graph.pages.select("shard", "node", "members").dropna(subset="node")
    vector_blocks = graph.pages.select("shard", "vector_bytes", "parcel").dropna(
        subset="vector_bytes"
    )
    pages = union_all(
        adjacency.groupBy("shard").applyInArrow(pack_page, ddl), vector_blocks
    )
    return replace(graph, pages=store_by_shard(pages, graph.shards.count).rows)


def _expand_to_top_k_ids(
    graph: NeighbourGraph,
    beams: DataFrame,
    query_ids: DataFrame,
    beam_count: int,
    k: int,
    exclude_own_id: bool,
) -> DataFrame:
    """Map deduplicated query and result nodes back to their original ids and keep the top ``k`` per query."""
    fetch_k = k + exclude_own_id
    ids = top_per_group(graph.ids, ["node"], ["vec_id"], fetch_k).select(
        F.col("node").alias("neighbours"), "vec_id"
    )
    entries = beams.select(
        "node", score_threshold(fetch_k), F.inline(F.arrays_zip("neighbours", "scores"))
    )
    hits = entries.filter(F.col("scores") >= F.col("floor"))
    hits = HotKeys.find(hits, "neighbours", at_most=beam_count).join(
        hits, ids, "neighbours"
    )
    sorted_hits = F.sort_array(
        F.collect_list(F.struct(-F.col("scores"), "vec_id", "scores"))
    )
    top_hits = hits.groupBy("node").agg(F.slice(sorted_hits, 1, fetch_k).alias("hits"))
    query_hits = HotKeys.find(query_ids, "node").join(
        query_ids.toDF("query_id", "node"), top_hits, "node"
    )
    eligible_hits = F.filter(
        "hits",
        lambda hit: (hit["vec_id"] != F.col("query_id")) | F.lit(not exclude_own_id),
    )
    ranked = query_hits.select(
        "query_id", F.posexplode(F.slice(eligible_hits, 1, k)).alias("place", "hit")
    )
    rank = (F.col("place") + 1).alias("rank")
    score = F.col("hit.scores").alias("score")
    return ranked.select("query_id", rank, "hit.vec_id", score)


def _build_entry_visits(graph: NeighbourGraph, asked: Staged) -> DataFrame:
    """Build the initial visits, using the last node in or before each query's cell as its entry point.

    If the query vector is in the graph, this is usually its own node.
    """
    nodes = graph.nodes.select("cell", F.col("node").alias("stop"))
    merged = union_all(
        nodes, materialize(assign_cells(asked.rows, graph.tree, graph.dimensions))
    )
    with_start = (
        OrderedGroups.whole(merged, ["cell", "node", "stop"])
        .previous("start", F.col("stop"))
        .rows
    )
    entry_points = with_start.dropna(subset=["node"]).select(
        "node", F.array(F.zeroifnull("start")).alias("fresh")
    )
    initial_beams = materialize(
        with_empty_lists(asked.rows, "double").drop("fresh").join(entry_points, "node")
    )
    return _build_page_visits(
        graph, initial_beams.withColumn("shard", _assign_beam_shards(asked, 1)[0]), 1
    )


def _build_widened_beam_visits(
    graph: NeighbourGraph, asked: Staged, beams: DataFrame, size: int
) -> DataFrame:
    """Build visits that re-expand every node in beams widened to ``size``.

    A partially filled beam has no score threshold, so every candidate would be shuffled to it. To avoid this,
    a few nodes are expanded first to set a threshold: candidates below it cannot be in the fully expanded beam.
    """
    beam_shard, num_shards = _assign_beam_shards(asked, size)
    seeds = beams.withColumns(
        {
            "shard": beam_shard,
            "fresh": F.slice("neighbours", 1, 1 + size // _ENTRIES_PER_SCOUT),
        }
    )
    candidates = _score_visits(
        graph,
        _build_page_visits(graph, seeds, size).withColumn("home", beam_shard),
        size,
        asked.count,
    )
    seeded_beams = merge_candidates(seeds, candidates, size, num_shards).rows.drop(
        "fresh"
    )
    frontier = beams.select("node", F.col("neighbours").alias("fresh"))
    return _build_page_visits(
        graph, materialize(seeded_beams.join(frontier, "node")), size
    )


def _build_restart_visits(beams: DataFrame, pages: range, size: int) -> DataFrame:
    """Pair every query with each of the ``pages``, leaving ``stops`` empty to request a full page scan."""
    shard = F.explode(F.sequence(F.lit(pages[0]), F.lit(pages[-1]))).alias("shard")
    return beams.select(
        "node", "vector", score_threshold(size), shard, F.lit(b"").alias("stops")
    )


def _assign_beam_shards(
    asked: Staged, size: int, active_count: int | None = None
) -> tuple[Column, int]:
    """Return the shard expression and shard count for beams of ``size``, scaled to ``active_count`` if given."""
    per_shard = max(1, _SHARD_ENTRIES // size)
    num_shards = choose_shard_count(
        asked, per_shard * asked.count // active_count if active_count else per_shard
    )
    return F.pmod(F.xxhash64("node"), F.lit(num_shards)).cast("int"), num_shards


def _build_page_visits(graph: NeighbourGraph, beams: DataFrame, size: int) -> DataFrame:
    """Build one row per query and page to visit.

    ``stops`` holds the packed in-page offsets of the query's frontier (``fresh``) nodes and their neighbours.
    """
    page_size = graph.shards.size
    node_dtype = _node_dtype(graph)
    offset_dtype = np.min_scalar_type(page_size)
    request_ddl = "shard int, home int, centres binary"
    response_ddl = "shard int, centres binary, sizes binary, members binary"
    visit_ddl = "node long, vector binary, floor double, shard int, stops binary"
    request_schema, response_schema, visit_schema = map(
        arrow_schema, (request_ddl, response_ddl, visit_ddl)
    )

    def group_by_page(nodes: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        nodes = np.sort(nodes)
        pages, offsets = np.divmod(nodes[run_start_indices(nodes)], page_size)
        starts = run_start_indices(pages)
        packed = offsets.astype(offset_dtype).tobytes()
        bounds = [*(starts * offset_dtype.itemsize).tolist(), len(packed)]
        return pages[starts], [packed[start:end] for start, end in pairwise(bounds)]

    def build_requests(shard_beams: pa.Table) -> pa.Table:
        pages, packed_offsets = group_by_page(flat(shard_beams["fresh"])[0])
        return pa.table(
            [pages, [shard_beams["shard"][0].as_py()] * len(pages), packed_offsets],
            schema=request_schema,
        )

    def fetch_neighbours(requests: pa.Table, page: pa.Table) -> pa.Table:
        if not len(page):
            return response_schema.empty_table()
        page, responses = page.sort_by("node"), []
        sizes, members = (
            np.frombuffer(b"".join(page[name].to_pylist()), node_dtype)
            for name in ("sizes", "members")
        )
        sizes, first_node = sizes.astype(np.int64), page["node"][0].as_py()
        starts = sizes.cumsum() - sizes
        for beam_shard, packed_offsets in zip(
            requests["home"].to_pylist(), requests["centres"].to_pylist()
        ):
            offsets = np.frombuffer(packed_offsets, offset_dtype).astype(np.int64)
            neighbours = members[
                np.repeat(starts[offsets], sizes[offsets])
                + offsets_within_runs(sizes[offsets])
            ]
            packed = (
                ids.astype(node_dtype).tobytes()
                for ids in (first_node + offsets, sizes[offsets], neighbours)
            )
            responses.append(dict(zip(response_schema.names, (beam_shard, *packed))))
        return pa.Table.from_pylist(responses, response_schema)

    def build_visits(shard_beams: pa.Table, responses: pa.Table) -> pa.Table:
        packed = (
            b"".join(responses[name].to_pylist())
            for name in ("centres", "sizes", "members")
        )
        nodes, sizes, members = (np.frombuffer(buffer, node_dtype) for buffer in packed)
        ends, (frontier_nodes, bounds), visits = (
            sizes.cumsum().tolist(),
            flat(shard_beams["fresh"]),
            [],
        )
        members_by_node = {
            node: members[start:end]
            for node, start, end in zip(nodes.tolist(), [0, *ends], ends)
        }
        queries = zip(
            *[shard_beams[name].to_pylist() for name in ("node", "vector", "floor")]
        )
        for query, frontier in zip(
            queries, np.split(frontier_nodes.astype(node_dtype), bounds[1:-1])
        ):
            neighbours = [
                members_by_node[node]
                for node in frontier.tolist()
                if node in members_by_node
            ]
            pages, packed_offsets = group_by_page(
                np.concatenate([frontier, *neighbours])
            )
            visits.append(
                record_batch(
                    [*([value] * len(pages) for value in query), pages, packed_offsets],
                    visit_schema,
                )
            )
        return pa.Table.from_batches(visits, visit_schema).combine_chunks()

    requests = (
        beams.select("shard", "fresh")
        .groupBy("shard")
        .applyInArrow(build_requests, request_ddl)
    )
    adjacency = graph.pages.select("shard", "node", "sizes", "members").dropna(
        subset="node"
    )
    responses = (
        requests.groupBy("shard")
        .cogroup(adjacency.groupBy("shard"))
        .applyInArrow(fetch_neighbours, response_ddl)
    )
    queries = beams.select("shard", "node", "vector", score_threshold(size), "fresh")
    return (
        queries.groupBy("shard")
        .cogroup(responses.groupBy("shard"))
        .applyInArrow(build_visits, visit_ddl)
    )


def _run_beam_search(
    graph: NeighbourGraph, asked: Staged, beams: DataFrame, visits: DataFrame, size: int
) -> DataFrame:
    """Iterate until every beam converges, excluding converged queries from later steps."""
    (beam_shard, num_shards), steps = _assign_beam_shards(asked, size), []
    beams = beams.withColumn("shard", beam_shard)
    while not steps or steps[-1].metrics["fresh"]:
        candidates = _score_visits(
            graph, visits.withColumn("home", beam_shard), size, asked.count
        )
        steps.append(merge_candidates(beams, candidates, size, num_shards))
        beams = steps[-1].rows.filter(F.size("fresh") > 0)
        # Straggler queries take many steps, so move them to fewer shards to avoid running tasks for finished shards.
        compacted_shard, required_shards = _assign_beam_shards(
            asked, size, steps[-1].count
        )
        if 2 * required_shards <= num_shards:
            beam_shard = compacted_shard
            num_shards = required_shards
            beams = beams.withColumn("shard", compacted_shard)
        visits = _build_page_visits(graph, beams, size)
    return read_staged_tables(steps).filter(F.size("fresh") == 0)


class _ScorePrefilter:
    """Prunes candidates whose float32 score is below the threshold by more than the rounding error bound."""

    def __init__(self, vectors: np.ndarray):
        self._exponent = np.frexp(np.abs(vectors).max())[1]
        self._vectors = np.ldexp(vectors, -self._exponent).astype(np.float32)
        self._error = (
            (vectors.shape[1] + 4)
            * np.finfo(np.float32).eps
            * np.linalg.norm(self._vectors, axis=1).max()
        )

    def passing(
        self, offsets: list[np.ndarray], queries: np.ndarray, thresholds: np.ndarray
    ) -> list[np.ndarray]:
        """Return, for each query, the ``offsets`` of the vectors that could reach its score threshold."""
        exponents = np.frexp(np.abs(queries).max(axis=1))[1]
        scaled = np.ldexp(queries, -exponents[:, None])
        shifts = exponents + self._exponent
        # Skip pruning near the limits of the float64 range, where float64 rounding itself exceeds the error bound.
        thresholds = np.where(
            np.abs(shifts) < np.finfo(float).maxexp // 2, thresholds, -np.inf
        )
        with np.errstate(over="ignore"):
            cutoffs = (
                np.ldexp(thresholds, -shifts)
                - self._error * np.linalg.norm(scaled, axis=1)
            ).astype(np.float32)
        visits = zip(offsets, scaled.astype(np.float32), cutoffs)
        return [
            indices[self._vectors.take(indices, 0).dot(query) >= cutoff]
            for indices, query, cutoff in visits
        ]


def _score_visits(
    graph: NeighbourGraph, visits: DataFrame, size: int, query_count: int
) -> DataFrame:
    dimensions = graph.dimensions
    offset_dtype = np.min_scalar_type(graph.shards.size)

    def score_page(page_visits: pa.Table, page: pa.Table) -> pa.Table:
        if not len(page) or not len(page_visits):
            return pack_candidates(*np.empty((4, 0), np.int64))
        records = unpack_vector_messages(page)
        nodes = records["node"].copy()
        vectors = unpack_vectors(records["vector"], dimensions).astype(np.float64)
        all_offsets = np.arange(len(nodes))
        prefilter = _ScorePrefilter(vectors)
        candidates = []
        for batch in page_visits.to_batches(_VISITS_AT_ONCE):
            offsets = [
                np.frombuffer(packed, offset_dtype) if packed else all_offsets
                for packed in batch["stops"].to_pylist()
            ]
            queries = vectors_to_matrix(batch["vector"], dimensions)
            offsets = prefilter.passing(offsets, queries, batch["floor"].to_numpy())
            products = [
                np.einsum("ij,j->i", vectors.take(indices, 0), query)
                for indices, query in zip(offsets, queries)
            ]
            thresholds = batch["floor"].to_numpy().copy()
            counts = np.array(list(map(len, offsets)))
            for row in np.flatnonzero(counts > size):
                thresholds[row] = np.fmax(
                    thresholds[row], -np.partition(-products[row], size - 1)[size - 1]
                )
            rows, scores = np.repeat(np.arange(len(batch)), counts), np.concatenate(
                products
            )
            selected = np.flatnonzero(scores >= thresholds[rows])
            beam_shards, query_nodes = (
                batch[name].to_numpy()[rows[selected]] for name in ("home", "node")
            )
            candidates.append(
                (
                    beam_shards,
                    query_nodes,
                    nodes[np.concatenate(offsets)[selected]],
                    scores[selected],
                )
            )
        return pack_candidates(*map(np.concatenate, zip(*candidates)))

    def cogroup_and_score(
        page_visits: DataFrame, pages: DataFrame, *keys: str
    ) -> DataFrame:
        return (
            page_visits.groupBy(*keys)
            .cogroup(pages.groupBy(*keys))
            .applyInArrow(score_page, CANDIDATES_SCHEMA)
        )

    pages = graph.pages.select("shard", "vector_bytes", "parcel").dropna(
        subset="vector_bytes"
    )
    if query_count <= _VISITS_PER_COPY:
        return cogroup_and_score(visits, pages, "shard")
    num_replicas = F.col("copies")
    salt = F.col("copy")
    visits = materialize(visits)
    replica_counts = visits.groupBy("shard").agg(
        F.ceil(F.count("*") / _VISITS_PER_COPY).alias("copies")
    )
    pages = join_counted(pages, replica_counts, graph.shards.count, "shard")
    visits = join_counted(visits, replica_counts, graph.shards.count, "shard")
    visits = visits.withColumn(
        "copy", F.pmod(F.xxhash64("node", "shard"), num_replicas)
    ).drop("copies")
    replicas = pages.filter(num_replicas > 1).withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), num_replicas - 1))
    )
    return cogroup_and_score(visits.filter(salt == 0), pages, "shard").union(
        cogroup_and_score(visits.filter(salt > 0), replicas, "shard", "copy")
    )


def _find_exact_neighbours(graph: NeighbourGraph, sample: DataFrame, k: int) -> Staged:
    """Find the exact ``k`` nearest nodes for a bounded ``sample`` of queries in one pass over all nodes."""
    collected = sample.toArrow()
    dimensions = graph.dimensions
    query_nodes = collected["node"].to_numpy()
    queries = vectors_to_matrix(collected["vector"], dimensions)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by("node")
            products = queries @ vectors_to_matrix(sorted_batch["vector"], dimensions).T
            top_k = np.argsort(-products, axis=1, kind="stable")[:, :k]
            hits = [
                sorted_batch["node"].to_numpy()[top_k].ravel(),
                np.take_along_axis(products, top_k, axis=1).ravel(),
            ]
            yield pa.record_batch(
                [np.repeat(query_nodes, top_k.shape[1]), *hits],
                ["node", "nearest", "score"],
            )

    scored = graph.nodes.select("node", "vector").mapInArrow(
        score_batches, "node long, nearest long, score double"
    )
    return stage(
        top_per_group(scored, ["node"], [F.desc("score"), "nearest"], k).select(
            "node", "nearest"
        )
    )


def _compute_recall(beams: DataFrame, ground_truth: Staged) -> float:
    is_hit = F.array_contains("neighbours", F.col("nearest")).cast("int")
    return (
        join_counted(beams, ground_truth.rows, ground_truth.count, "node")
        .agg(F.coalesce(F.avg(is_hit), F.lit(1.0)))
        .first()[0]
    )
