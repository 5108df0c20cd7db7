"""Top-k neighbour lists, refined iteratively during both graph construction and search.

Each row holds a ``node``, its ``vector``, its current best ``neighbours`` with their ``scores``, and the
``fresh`` neighbours added in the last iteration. A separate table holds *candidate* neighbours for the nodes.
Each node belongs to a ``shard`` of bounded size, and NumPy processes one shard at a time. Neighbour lists are
bucketed by shard, so only the candidates are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.tasks import freeing_shuffles, group_indices_by_value
from kithgraph.llm.vectors import flat, to_padded_matrix
from kithgraph.plans.scratch import Staged, stage_in_buckets

CANDIDATES_SCHEMA = "shard int, offers binary"
_MIN_SHARD_NODES = 64
# Use more buckets than shards so that few shards end up in the same task.
_BUCKETS_PER_SHARD = 4


def choose_shard_count(nodes: Staged, max_shard_nodes: int) -> int:
    """Choose enough shards to stay within ``max_shard_nodes`` and use all cores, while avoiding empty shards."""
    num_cores = nodes.rows.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(num_cores, nodes.count // _MIN_SHARD_NODES),
        math.ceil(nodes.count / max(max_shard_nodes, 1)),
    )


def store_by_shard(df: DataFrame, num_shards: int, **metrics: Column) -> Staged:
    """Stage a DataFrame already partitioned by ``shard`` in buckets, so grouping by shard needs no further shuffle."""
    with freeing_shuffles(df.sparkSession):
        return stage_in_buckets(df, "shard", _BUCKETS_PER_SHARD * num_shards, **metrics)


def with_empty_lists(nodes: DataFrame, score_type: str) -> DataFrame:
    empty_ids = F.array().cast("array<long>")
    return nodes.withColumns(
        {
            "neighbours": empty_ids,
            "scores": F.array().cast(f"array<{score_type}>"),
            "fresh": empty_ids,
        }
    )


def score_threshold(k: int) -> Column:
    """Return the minimum score a candidate needs to enter the top ``k``, or -inf if the list is not full."""
    return F.coalesce(F.get("scores", k - 1), F.lit(-math.inf)).alias("floor")


def _to_list_array(rows: list[np.ndarray], dtype: type) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *rows])
    )


def pack_vectors(nodes: DataFrame, dimensions: int) -> DataFrame:
    """Serialize each ``vector`` to binary, which Spark transfers much faster than an array.

    Vectors keep their precision and are zero-padded or truncated to ``dimensions``.
    """
    dtype = np.float32 if dict(nodes.dtypes)["vector"] == "array<float>" else np.float64

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_padded_matrix(batch["vector"], dimensions, dtype)
            yield pa.record_batch(
                [batch["node"], pa.array(map(bytes, matrix), pa.binary())],
                ["node", "vector"],
            )

    return nodes.mapInArrow(pack_batches, "node long, vector binary")


def unpack_vectors(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a floating-point view of a byte matrix that holds one packed vector per row."""
    return vectors.view(
        np.float32 if vectors.shape[1] == 4 * dimensions else np.float64
    )


def vectors_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert a column of packed vectors to a float64 matrix with one row per vector."""
    if not len(vectors):
        return np.empty((0, dimensions))
    data = np.frombuffer(b"".join(vectors.to_pylist()), np.uint8)
    return unpack_vectors(data.reshape(len(vectors), -1), dimensions).astype(np.float64)


def _candidate_dtype(score_type: type) -> np.dtype:
    return np.dtype(
        [("node", np.int64), ("neighbour", np.int64), ("score", score_type)]
    )


def pack_candidates(
    shard_ids: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Serialize (node, neighbour, score) candidates into one `CANDIDATES_SCHEMA` row per destination shard.

    ``shard_ids`` gives each node's shard. ``scores`` must have the same precision as the target neighbour lists.
    """
    candidates = np.rec.fromarrays(
        [nodes, neighbours, scores], _candidate_dtype(scores.dtype)
    )
    shard_groups = group_indices_by_value(shard_ids)
    payloads = pa.array(
        [candidates[indices].tobytes() for _, indices in shard_groups], pa.binary()
    )
    return pa.table(
        {
            "shard": pa.array([shard for shard, _ in shard_groups], pa.int32()),
            "offers": payloads,
        }
    )


def merge_candidates(
    neighbour_lists: DataFrame, candidates: DataFrame, k: int, num_shards: int
) -> Staged:
    """Merge candidates into each node's neighbour list and keep the top ``k``, breaking ties by smaller node ID.

    The result's metrics count all neighbours (``entries``) and newly added ones (``fresh``).
    """
    passthrough_cols = ["shard", "node", "vector"]
    list_cols = ["neighbours", "scores", "fresh"]

    def merge_shard(current: pa.Table, incoming: pa.Table) -> pa.Table:
        (old_ids, offsets), (old_scores, _) = flat(current["neighbours"]), flat(
            current["scores"]
        )
        records = np.frombuffer(
            b"".join(incoming["offers"].to_pylist()), _candidate_dtype(old_scores.dtype)
        )
        node_order = np.argsort(records["node"], kind="stable")
        target_nodes, new_ids, new_scores = (
            records[field][node_order] for field in records.dtype.names
        )
        starts, ends = (
            np.searchsorted(target_nodes, current["node"].to_numpy(), side)
            for side in ("left", "right")
        )
        neighbours, scores, added = [], [], []
        for old_slice, new_slice in zip(
            map(slice, offsets, offsets[1:]), map(slice, starts, ends)
        ):
            ids, first_indices = np.unique(
                np.concatenate([old_ids[old_slice], new_ids[new_slice]]),
                return_index=True,
            )
            merged_scores = np.concatenate(
                [old_scores[old_slice], new_scores[new_slice]]
            )[first_indices]
            top_k = np.argsort(-merged_scores, kind="stable")[:k]
            neighbours.append(ids[top_k])
            scores.append(merged_scores[top_k])
            added.append(
                ids[top_k[first_indices[top_k] >= old_slice.stop - old_slice.start]]
            )
        list_arrays = [
            _to_list_array(neighbours, np.int64),
            _to_list_array(scores, old_scores.dtype),
            _to_list_array(added, np.int64),
        ]
        return pa.table(
            current.select(passthrough_cols).columns + list_arrays,
            passthrough_cols + list_cols,
        )

    by_shard = (
        neighbour_lists.drop("fresh")
        .groupBy("shard")
        .cogroup(candidates.groupBy("shard"))
    )
    updated = by_shard.applyInArrow(
        merge_shard,
        neighbour_lists.select(passthrough_cols + list_cols).schema.toNullable(),
    )
    return store_by_shard(
        updated,
        num_shards,
        entries=F.sum(F.size("neighbours")),
        fresh=F.sum(F.size("fresh")),
    )
