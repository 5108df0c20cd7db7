"""Build a nearest-neighbour graph with NN-descent (Dong et al., WWW 2011), using inner product similarity.

A neighbour of a neighbour is likely a neighbour. Each iteration therefore joins every node's *neighbourhood*
(its forward and reverse neighbours) to their vectors and compares the members pairwise.

The join produces one *page* per shard: the shard's neighbourhoods and the distinct vectors they reference.
Page size is bounded, and the vectors are never broadcast or collected. Three things keep pages small:
nodes are numbered in `CellTree` order, so a shard holds similar vectors and most references are local;
vectors are quantized to int8 during the descent; and neighbourhoods with no fresh member fetch no vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.cell_tree import CellTree
from kithgraph.llm.neighbour_lists import (
    CANDIDATES_SCHEMA,
    merge_candidates,
    score_threshold,
    vectors_to_matrix,
    pack_candidates,
    pack_vectors,
    choose_shard_count,
    store_by_shard,
    with_empty_lists,
)
from kithgraph.llm.tasks import (
    arrow_schema,
    group_indices_by_value,
    offsets_within_runs,
    record_batch,
    run_start_indices,
    stage_with_shuffle_cleanup,
)
from kithgraph.llm.vectors import flat, is_valid_vector
from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.ordered import OrderedGroups
from kithgraph.plans.scratch import Staged, materialize, stage
from kithgraph.plans.union import union_all

# Maximum number of candidates that a neighbourhood generates for each member per iteration.
_INTRODUCTIONS = 4
# Size of the initial groups of consecutive nodes, as a multiple of the degree.
_LOCAL_START = 8
# The vectors of a page stay below this size even if all of its neighbourhoods are disjoint.
_PAGE_BYTES = 256 << 20
# Batched vectors shuffle much faster than one row each. Keep messages small, as Spark buffers thousands of rows.
_PARCEL_BYTES = 4 << 10
_PARCELS = "shard int, vector_bytes int, parcel binary"
_EDGE = np.dtype(
    [
        ("node", np.int64),
        ("lister", np.int64),
        ("score", np.float32),
        ("is_fresh", np.bool_),
    ]
)


@dataclass(frozen=True)
class Sharding:
    """Range partitioning of zero-based node ids into ``count`` shards of ``size`` consecutive nodes."""

    count: int
    size: int

    def of(self, node: Column) -> Column:
        return F.floor(node / self.size).cast("int").alias("shard")


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour graph and the data needed to search it.

    ``ids`` maps every ``vec_id`` to its ``node``, and ``nodes`` has each node's ``vector`` and ``cell``.
    ``lists`` holds the adjacency lists, and ``pages`` is the search index, stored by shard. Pages hold each
    node's neighbourhood and unquantized vector once, in the node's own shard.
    """

    ids: DataFrame
    nodes: DataFrame
    lists: Staged
    pages: DataFrame
    tree: Broadcast[CellTree]
    shards: Sharding
    dimensions: int


def deduplicate_vectors(embeddings: DataFrame) -> tuple[Staged, DataFrame]:
    """Return one ``node`` per distinct ``vector``, keyed by its smallest id, and the ``vec_id`` to ``node`` mapping."""
    vector = F.col("embedding")
    valid = embeddings.filter(F.col("vec_id").isNotNull() & is_valid_vector(vector))
    vectors = stage(
        valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
            F.min(vector).alias("vector")
        )
    )
    nodes = stage(
        vectors.rows.groupBy("vector").agg(F.min("vec_id").alias("node")),
        dimensions=F.max(F.size("vector")),
    )
    hot_keys = HotKeys.find(
        vectors.rows, "vector", at_most=vectors.count - nodes.count + 1
    )
    return nodes, hot_keys.join(vectors.rows, nodes.rows, "vector").select(
        "vec_id", "node"
    )


def assign_cells(
    nodes: DataFrame, tree: Broadcast[CellTree], dimensions: int
) -> DataFrame:
    """Assign each ``node`` to a ``cell`` based on its packed ``vector``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = tree.value.cells(vectors_to_matrix(batch["vector"], dimensions))
            yield pa.record_batch([batch["node"], cells], ["node", "cell"])

    return nodes.select("node", "vector").mapInArrow(compute, "node long, cell long")


def build_graph(
    embeddings: DataFrame,
    degree: int = 48,
    tolerance: float = 0.3,
    tree_sample_size: int = 4_096,
) -> NeighbourGraph:
    """Find ``degree`` neighbours per vector, iterating until the fraction that changes is at most ``tolerance``.

    ``embeddings`` has ``vec_id`` and ``embedding``. The node ordering is fitted on at most ``tree_sample_size``
    vectors, but all vectors become nodes. Identical vectors are deduplicated into one node. Rows are dropped if
    their id is null, or their vector is null, empty or zero or has a null or non-finite component. For duplicate
    ids, the vector that sorts first is kept. Shorter vectors are treated as zero-padded.
    """
    if degree < 2:
        raise ValueError(f"degree must be at least 2, not {degree}")
    distinct, ids = deduplicate_vectors(embeddings)
    dimensions = distinct.metrics["dimensions"] or 1
    packed = stage(
        pack_vectors(distinct.rows, dimensions), width=F.max(F.length("vector"))
    )
    shard_count = choose_shard_count(
        packed, _PAGE_BYTES // (2 * degree * (packed.metrics["width"] or 1))
    )
    shards = Sharding(shard_count, max(1, math.ceil(packed.count / shard_count)))

    tree = embeddings.sparkSession.sparkContext.broadcast(
        _fit_tree(packed, dimensions, tree_sample_size)
    )
    ordered = OrderedGroups.whole(
        materialize(assign_cells(packed.rows, tree, dimensions)), ["cell", "node"]
    )
    positions = materialize(ordered.numbered("place").rows)
    new_node_id = (F.col("place") - 1).alias("node")
    nodes = stage_with_shuffle_cleanup(
        packed.rows.join(positions, "node").select(new_node_id, "vector", "cell")
    ).rows
    ids = materialize(ids)
    ids = (
        HotKeys.find(ids, "node")
        .join(ids, positions, "node")
        .select("vec_id", new_node_id)
    )

    def repartition_by_shard(rows: DataFrame) -> DataFrame:
        return rows.select(shards.of(F.col("node")), "*").repartition("shard")

    def run_iteration(lists: Staged, neighbourhoods: DataFrame, top_k: int) -> Staged:
        active = store_by_shard(
            neighbourhoods.filter(F.col("fresh_count") > 0), shards.count
        )
        messages = _build_vector_messages(
            active.rows,
            lists.rows.select("shard", "node", score_threshold(degree), "vector"),
            shards.size,
        )
        candidates = _local_join(active.rows, messages, shards.size, top_k)
        updated = merge_candidates(lists.rows, candidates, degree, shards.count)
        active.release()
        lists.release()
        return updated

    empty_lists = store_by_shard(
        repartition_by_shard(with_empty_lists(_quantize(nodes, dimensions), "float")),
        shards.count,
    )
    graph = run_iteration(
        empty_lists,
        repartition_by_shard(_init_neighbourhoods(nodes, packed.count, degree)),
        degree // 2,
    )
    while (graph.metrics["fresh"] or 0) > tolerance * (graph.metrics["entries"] or 0):
        graph = run_iteration(
            graph,
            _build_neighbourhoods(graph.rows, degree, shards.size),
            _INTRODUCTIONS,
        )

    final = _build_neighbourhoods(graph.rows, degree, shards.size).drop("fresh_count")
    pages = store_by_shard(
        union_all(
            final,
            _build_local_vector_messages(repartition_by_shard(nodes.drop("cell"))),
        ),
        shards.count,
    )
    return NeighbourGraph(ids, nodes, graph, pages.rows, tree, shards, dimensions)


def _fit_tree(packed: Staged, dimensions: int, size: int) -> CellTree:
    sample_ids = packed.rows.select("node").orderBy(F.xxhash64("node")).limit(size)
    sample = packed.rows.join(F.broadcast(sample_ids), "node").toArrow().sort_by("node")
    return CellTree.fit(vectors_to_matrix(sample["vector"], dimensions))


def _quantize(nodes: DataFrame, dimensions: int) -> DataFrame:
    """Quantize each ``vector`` to int8 components followed by a float32 scale factor."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = vectors_to_matrix(batch["vector"], dimensions)
            max_abs = np.abs(vectors).max(axis=1, keepdims=True)
            codes = np.rint(vectors / max_abs * 127).astype(np.int8)
            scales = (max_abs / 127).astype(np.float32)
            rows = np.hstack([codes, scales.view(np.int8)])
            yield pa.record_batch(
                [batch["node"], pa.array(map(bytes, rows), pa.binary())],
                ["node", "vector"],
            )

    return nodes.select("node", "vector").mapInArrow(
        compute, "node long, vector binary"
    )


def _dequantized(rows: np.ndarray) -> np.ndarray:
    return rows[:, :-4].view(np.int8) * rows[:, -4:].view(np.float32)


def _init_neighbourhoods(nodes: DataFrame, node_count: int, degree: int) -> DataFrame:
    """Assign every node to a group of consecutive nodes, and to a random group that provides long-range edges."""
    node, size = F.col("node"), 2 * degree
    local_group = node - node % (_LOCAL_START * degree)
    random_group = size * F.pmod(F.xxhash64(node), F.lit(max(1, node_count // size)))
    members = nodes.select(
        F.posexplode(F.array(local_group, random_group)).alias("kind", "node"),
        node.alias("member"),
    )
    groups = members.groupBy("kind", "node").agg(
        F.sort_array(F.collect_list("member")).alias("members")
    )
    return groups.select("node", "members", F.size("members").alias("fresh_count"))


def _build_neighbourhoods(lists: DataFrame, degree: int, shard_size: int) -> DataFrame:
    """Return each node's ``members``: its neighbours and top ``degree`` reverse neighbours, fresh ones first."""
    edges_ddl = "shard int, edges binary"
    output_ddl = "shard int, node long, members array<long>, fresh_count int"
    edges_schema = arrow_schema(edges_ddl)
    schema = arrow_schema(output_ddl)

    def reverse_edges(table: pa.Table) -> pa.Table:
        (neighbours, offsets), (fresh, fresh_offsets) = flat(table["neighbours"]), flat(
            table["fresh"]
        )
        rows, fresh_rows = (
            np.repeat(np.arange(len(table)), np.diff(bounds))
            for bounds in (offsets, fresh_offsets)
        )
        is_fresh = np.isin(
            neighbours * len(table) + rows,
            fresh * len(table) + fresh_rows,
            assume_unique=True,
        )
        edges = np.rec.fromarrays(
            [
                neighbours,
                table["node"].to_numpy()[rows],
                flat(table["scores"])[0],
                is_fresh,
            ],
            _EDGE,
        )
        edges = _top_reverse_neighbours(edges, degree)
        by_shard = group_indices_by_value(edges["node"] // shard_size)
        return pa.table(
            [
                [shard for shard, _ in by_shard],
                [edges[idx].tobytes() for _, idx in by_shard],
            ],
            schema=edges_schema,
        )

    def merge_neighbours(table: pa.Table, incoming: pa.Table) -> pa.Table:
        edges = _top_reverse_neighbours(
            np.frombuffer(b"".join(incoming["edges"].to_pylist()), _EDGE), degree
        )
        (neighbours, offsets), (fresh, fresh_offsets) = flat(table["neighbours"]), flat(
            table["fresh"]
        )
        starts, ends = (
            np.searchsorted(edges["node"], table["node"].to_numpy(), side)
            for side in ("left", "right")
        )
        all_sources = edges["lister"]
        is_fresh = edges["is_fresh"]
        members = []
        fresh_counts = []
        for row, (start, end) in enumerate(zip(starts, ends)):
            sources = all_sources[start:end].tolist()
            fresh_neighbours = fresh[fresh_offsets[row] : fresh_offsets[row + 1]]
            fresh_members = dict.fromkeys(
                [
                    *fresh_neighbours.tolist(),
                    *compress(sources, is_fresh[start:end].tolist()),
                ]
            )
            members.append(
                list(
                    fresh_members
                    | dict.fromkeys(
                        neighbours[offsets[row] : offsets[row + 1]].tolist() + sources
                    )
                )
            )
            fresh_counts.append(len(fresh_members))
        return pa.table(
            [table["shard"], table["node"], members, fresh_counts], schema=schema
        )

    reverse = (
        lists.drop("vector").groupBy("shard").applyInArrow(reverse_edges, edges_ddl)
    )
    forward = lists.select("shard", "node", "neighbours", "fresh")
    return (
        forward.groupBy("shard")
        .cogroup(reverse.groupBy("shard"))
        .applyInArrow(merge_neighbours, output_ddl)
    )


def _top_reverse_neighbours(edges: np.ndarray, degree: int) -> np.ndarray:
    """Return the top ``degree`` incoming edges per node, sorted by node and then by descending score."""
    ranked = edges.take(np.lexsort((edges["lister"], -edges["score"], edges["node"])))
    return ranked[
        offsets_within_runs(
            np.diff(run_start_indices(ranked["node"]), append=len(ranked))
        )
        < degree
    ]


def _build_vector_messages(
    neighbourhoods: DataFrame, nodes: DataFrame, shard_size: int
) -> DataFrame:
    """Send each node's ``vector`` and ``floor`` once to every shard that references it, batched in ``parcel`` rows."""
    request_ddl = "shard int, asker int, wanted binary"
    request_schema = arrow_schema(request_ddl)
    schema = arrow_schema(_PARCELS)

    def build_requests(page: pa.Table) -> pa.Table:
        node_ids = np.sort(
            np.concatenate([flat(page["members"])[0], page["node"].to_numpy()])
        )
        node_ids = node_ids[run_start_indices(node_ids)]
        owners, indices = zip(*group_indices_by_value(node_ids // shard_size))
        requesters = [page["shard"][0].as_py()] * len(owners)
        return pa.table(
            [owners, requesters, [node_ids[idx].tobytes() for idx in indices]],
            schema=request_schema,
        )

    def build_responses(shard_nodes: pa.Table, requests: pa.Table) -> pa.Table:
        entries = _to_entry_array(shard_nodes)
        messages = []
        for requester, requested_ids in zip(
            requests["asker"].to_pylist(), requests["wanted"].to_pylist()
        ):
            messages.append(
                _pack_vector_messages(
                    entries.take(np.frombuffer(requested_ids, np.int64) % shard_size),
                    requester,
                    schema,
                )
            )
        return pa.Table.from_batches(messages, schema)

    requests = (
        neighbourhoods.drop("fresh_count")
        .groupBy("shard")
        .applyInArrow(build_requests, request_ddl)
    )
    return (
        nodes.groupBy("shard")
        .cogroup(requests.groupBy("shard"))
        .applyInArrow(build_responses, _PARCELS)
    )


def _build_local_vector_messages(nodes: DataFrame) -> DataFrame:
    """Pack each ``vector`` into a ``parcel`` row for the node's own shard."""
    schema = arrow_schema(_PARCELS)

    def compute(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _pack_vector_messages(
                    _to_entry_array(table), table["shard"][0].as_py(), schema
                )
            ]
        )

    return (
        nodes.withColumn("floor", F.lit(0.0))
        .groupBy("shard")
        .applyInArrow(compute, _PARCELS)
    )


def _to_entry_array(nodes: pa.Table) -> np.ndarray:
    nodes = nodes.sort_by("node")
    vectors = np.frombuffer(b"".join(nodes["vector"].to_pylist()), np.uint8).reshape(
        len(nodes), -1
    )
    entries = np.empty(len(nodes), _entry_dtype(vectors.shape[1]))
    entries["node"], entries["floor"], entries["vector"] = (
        nodes["node"],
        nodes["floor"],
        vectors,
    )
    return entries


def _pack_vector_messages(
    entries: np.ndarray, shard: int, schema: pa.Schema
) -> pa.RecordBatch:
    chunk_size = 1 + _PARCEL_BYTES // entries.itemsize
    payloads = [
        entries[start : start + chunk_size].tobytes()
        for start in range(0, len(entries), chunk_size)
    ]
    return record_batch(
        [
            [shard] * len(payloads),
            [entries["vector"].shape[1]] * len(payloads),
            payloads,
        ],
        schema,
    )


def _entry_dtype(vector_bytes: int) -> np.dtype:
    return np.dtype(
        [("node", np.int64), ("floor", np.float32), ("vector", np.uint8, vector_bytes)]
    )


def unpack_vector_messages(messages: pa.Table) -> np.ndarray:
    """Deserialize a page's messages into records of ``node``, ``floor`` and ``vector`` bytes, sorted by node."""
    entries = np.frombuffer(
        bytearray().join(messages["parcel"]),
        _entry_dtype(messages["vector_bytes"][0].as_py()),
    )
    return entries.take(np.argsort(entries["node"]))


def _local_join(
    neighbourhoods: DataFrame, messages: DataFrame, shard_size: int, top_k: int
) -> DataFrame:
    """Generate up to ``top_k`` nearest candidates per neighbourhood member, skipping previously compared pairs."""

    def compute(page: pa.Table, incoming: pa.Table) -> pa.Table:
        entries = unpack_vector_messages(incoming)
        nodes, thresholds, codes = (
            entries[field].copy() for field in entries.dtype.names
        )
        all_members, offsets = flat(page["members"])
        all_members = np.searchsorted(nodes, all_members)
        pairs, scores = [], []
        for (start, end), fresh_count in zip(
            pairwise(offsets), page["fresh_count"].to_pylist()
        ):
            members = all_members[start:end]
            k = min(top_k, end - start)
            vectors = _dequantized(codes[members])
            similarities = vectors @ vectors.T
            similarities[fresh_count:, fresh_count:] = -np.inf
            np.fill_diagonal(similarities, -np.inf)
            nearest = np.argpartition(similarities, -k, axis=1)[:, -k:]
            top_scores = np.take_along_axis(similarities, nearest, axis=1)
            above_threshold = top_scores > thresholds[members, None]
            pairs.append(
                (members[:, None] * len(nodes) + members[nearest])[above_threshold]
            )
            scores.append(top_scores[above_threshold])
        unique_pairs, first_indices = np.unique(
            np.concatenate(pairs), return_index=True
        )
        targets, candidates = (
            nodes[indices] for indices in np.divmod(unique_pairs, len(nodes))
        )
        return pack_candidates(
            targets // shard_size,
            targets,
            candidates,
            np.concatenate(scores)[first_indices],
        )

    return (
        neighbourhoods.groupBy("shard")
        .cogroup(messages.groupBy("shard"))
        .applyInArrow(compute, CANDIDATES_SCHEMA)
    )
