"""Count shared friends in a large network with a single pass over its triangles.

Pairwise intersection shuffles an adjacency list for every friendship and visits each triangle three times. Instead,
each edge is stored only at its *lower* endpoint, the one with the lower degree (Schank and Wagner, 2005). This bounds
each list at sqrt(2 * edge count), leaves hubs with almost no edges, and lets a partition fetch each list only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.hashing import hash_ids
from kithgraph.graph.parts import (
    MAIL,
    Part,
    PartedGraph,
    part_keys,
    reported,
    stretches,
)
from kithgraph.operators.edges import PAIR
from kithgraph.plans.scratch import materialize, stage_in_buckets
from kithgraph.settings import TASK_ROWS

# ``way`` is an edge's direction bitmask: the first user lists the second, the second lists the first, or both.
_FORTH, _BACK, _BOTH = 1, 2, 3
# A partition fetches about this multiple of a task's rows per wave. Denser networks need several waves.
_FETCHED_PER_ROW = 8


def count_shared_friends_by_triangles(ties: DataFrame, tie_count: int) -> DataFrame:
    """Return the non-zero ``shared_count`` of each pair who list each other, given `Network.ties` with 64-bit ids."""
    partition_keys = part_keys(ties.sparkSession, tie_count)
    task_rows = TASK_ROWS.get(ties.sparkSession)

    def scatter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches, task_rows):
            part, (first, second, way) = Part(0, partition_keys), (
                column.to_numpy() for column in chunk.columns
            )
            part.deal(
                hash_ids(first) ^ second, ties=np.column_stack([first, second, way])
            )
            yield from part.mail().to_batches()

    def receive_edges(key: tuple, received: pa.Table) -> pa.Table:
        arrays = map(
            np.frombuffer, received["data"].to_pylist(), received["kind"].to_pylist()
        )
        part = Part(key[0].as_py(), partition_keys)
        _count_partial_degrees(
            part, *np.concatenate(list(arrays), dtype=np.int64).reshape(-1, 3).T
        )
        return part.mail()

    def run_superstep(
        step_fn: Callable[[Part], None], messages: DataFrame
    ) -> DataFrame:
        def compute(key: tuple, received: pa.Table) -> pa.Table:
            part = Part(key[0].as_py(), partition_keys, received)
            step_fn(part)
            return part.mail()

        return (
            repartition_messages(messages).groupBy("part").applyInArrow(compute, MAIL)
        )

    def repartition_messages(messages: DataFrame) -> DataFrame:
        return messages.repartition(len(partition_keys), "part")

    way = _FORTH * F.col("a_lists_b").cast("int") + _BACK * F.col("b_lists_a").cast(
        "int"
    )
    scattered = (
        ties.filter(F.col("user_a") != F.col("user_b"))
        .select(*PAIR, way.alias("way"))
        .mapInArrow(scatter_edges, MAIL)
    )
    degrees = run_superstep(
        _sum_degrees,
        repartition_messages(scattered)
        .groupBy("part")
        .applyInArrow(receive_edges, MAIL),
    )
    graph = PartedGraph(
        stage_in_buckets(
            repartition_messages(
                run_superstep(
                    _build_adjacency, run_superstep(_orient_edges_by_degree, degrees)
                )
            ),
            "part",
            len(partition_keys),
        ),
        partition_keys,
    )

    fetch_size = int(graph.step(_report_fetch_size).agg(reported("fetched")).first()[0])
    waves = max(
        1, math.ceil(fetch_size / (len(partition_keys) * task_rows * _FETCHED_PER_ROW))
    )
    counts = None
    for wave in range(waves):
        adjacency_lists = graph.step(
            partial(_send_adjacency_lists, wave, waves),
            materialize(counts) if counts else None,
        )
        counts = graph.step(partial(_close_triangles, task_rows), adjacency_lists)
    return graph.rows(
        _build_pair_rows, counts, "user_a long, user_b long, shared_count long"
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _count_partial_degrees(
    part: Part, first: np.ndarray, second: np.ndarray, way: np.ndarray
) -> None:
    """Count each user's edges in this partition and send the count to the partition that owns the user."""
    users, endpoints = part.in_order_of_answers(np.concatenate([first, second]))
    part.deal(users, asked=users, held=np.bincount(endpoints))
    part.keep(users=users, ends=endpoints, way=way.astype(np.uint8))


def _sum_degrees(part: Part) -> None:
    requests, (_, user_indices) = part.by_sender("asked"), np.unique(
        part["asked"], return_inverse=True
    )
    totals = np.bincount(user_indices, part["held"]).astype(np.int64)[user_indices]
    for requester, degrees in zip(
        requests,
        np.split(totals, np.cumsum([len(ids) for ids in requests.values()])[:-1]),
    ):
        part.post(requester, degree=degrees)
    part.keep(users=part["users"], ends=part["ends"], way=part["way"].astype(np.uint8))


def _orient_edges_by_degree(part: Part) -> None:
    """Send each edge to its lower-degree endpoint. On equal degrees, use the first, which has the smaller id."""
    (first, second), users, degrees, way = (
        part["ends"].reshape(2, -1),
        part["users"],
        part["degree"],
        part["way"],
    )
    is_reversed = degrees[first] > degrees[second]
    lower = users[np.where(is_reversed, second, first)]
    upper = users[np.where(is_reversed, first, second)]
    part.deal(
        lower,
        lower=lower,
        upper=upper,
        way=np.where(is_reversed & (way != _BOTH), _BOTH - way, way),
    )


def _build_adjacency(part: Part) -> None:
    """Sort the edges by lower endpoint and request the adjacency lists of their upper endpoints."""
    users, lower_indices = np.unique(part["lower"], return_inverse=True)
    upper_ids, upper_indices = part.in_order_of_answers(part["upper"])
    order = np.argsort(lower_indices * len(upper_ids) + upper_indices)
    part.keep(
        user_id=users,
        kept=np.bincount(lower_indices),
        upper=upper_ids,
        slot=upper_indices[order],
        way=part["way"][order],
    )
    part.deal(upper_ids, asked=upper_ids)


def _iter_adjacency_requests(
    part: Part,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each requesting partition with the start offsets and lengths of the adjacency lists it requested."""
    users = part["user_id"]
    offsets = np.r_[0, np.cumsum(part["kept"])]
    for requester, requested_ids in part.by_sender("asked").items():
        starts, ends = (
            offsets[np.searchsorted(users, requested_ids, side)]
            for side in ("left", "right")
        )
        yield requester, starts, ends - starts


def _report_fetch_size(part: Part) -> None:
    part.report(
        fetched=sum(lengths.sum() for _, _, lengths in _iter_adjacency_requests(part))
    )


def _send_adjacency_lists(wave: int, waves: int, part: Part) -> None:
    neighbour_ids = part["upper"][part["slot"]]
    way = part["way"].astype(np.uint8)
    for requester, starts, lengths in _iter_adjacency_requests(part):
        lengths = np.where(hash_ids(starts) % waves == wave, lengths, 0)
        edge_indices = stretches(starts, lengths)
        part.post(
            requester,
            start=starts,
            length=lengths,
            third=neighbour_ids[edge_indices],
            third_way=way[edge_indices],
        )
    part.keep(counts=_get_shared_counts(part))


def _close_triangles(task_rows: int, part: Part) -> None:
    """Extend each local edge (u, v) with a fetched edge (v, w), and update the counts if (u, w) closes the triangle."""
    upper_ids = part["upper"]
    upper_indices = part["slot"]
    way = part["way"]
    lengths = part["length"]
    if not len(upper_indices):
        return
    w_indices = pc.index_in(part["third"], pa.array(upper_ids)).fill_null(-1).to_numpy()
    matched = np.flatnonzero(w_indices >= 0)
    offsets = np.r_[0, np.cumsum(lengths)]
    w_indices = w_indices[matched]
    remote_way = part["third_way"][matched]
    matched_offsets = np.searchsorted(matched, offsets)
    row_offsets = np.repeat(np.arange(part.size) * len(upper_ids), part["kept"])
    edge_keys = row_offsets + upper_indices
    wedge_counts = np.diff(matched_offsets)[upper_indices]

    local_counts = part["counts"]
    remote_counts = np.zeros(len(matched), np.int64)
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(wedge_counts) // task_rows, prepend=-1)
    )
    for start, stop in pairwise([*chunk_starts, len(upper_indices)]):
        uv = np.repeat(np.arange(start, stop), wedge_counts[start:stop])
        vw = stretches(
            matched_offsets[upper_indices[start:stop]], wedge_counts[start:stop]
        )
        lookup_keys = row_offsets[uv] + w_indices[vw]
        uw = np.minimum(np.searchsorted(edge_keys, lookup_keys), len(edge_keys) - 1)
        is_closed = edge_keys[uw] == lookup_keys
        uv = uv[is_closed]
        vw = vw[is_closed]
        uw = uw[is_closed]
        np.add.at(local_counts, uv[way[uw] & remote_way[vw] & _FORTH > 0], 1)
        np.add.at(
            local_counts, uw[(way[uv] & _FORTH > 0) & (remote_way[vw] & _BACK > 0)], 1
        )
        np.add.at(remote_counts, vw[way[uv] & way[uw] & _BACK > 0], 1)

    part.keep(counts=local_counts)
    update_indices = np.flatnonzero((remote_counts > 0) & (remote_way == _BOTH))
    owners = np.searchsorted(matched_offsets, update_indices, "right") - 1
    edge_indices = part["start"][owners] + matched[update_indices] - offsets[owners]
    part.deal(
        upper_ids[owners], far_tie=edge_indices, far_count=remote_counts[update_indices]
    )


def _get_shared_counts(part: Part) -> np.ndarray:
    """Return, for each edge, the running count of users listed by both endpoints."""
    local_counts = (
        part["counts"]
        if part.by_sender("counts")
        else np.zeros(len(part["way"]), np.int64)
    )
    return local_counts + np.bincount(
        part["far_tie"], part["far_count"], len(local_counts)
    ).astype(np.int64)


def _build_pair_rows(part: Part) -> dict[str, np.ndarray]:
    counts = _get_shared_counts(part)
    selected = np.flatnonzero((counts > 0) & (part["way"] == _BOTH))
    lower = np.repeat(part["user_id"], part["kept"])[selected]
    upper = part["upper"][part["slot"][selected]]
    return {
        "user_a": np.minimum(lower, upper),
        "user_b": np.maximum(lower, upper),
        "shared_count": counts[selected],
    }
