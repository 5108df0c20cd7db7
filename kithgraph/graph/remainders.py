"""Finish a graph contraction in a single task once its row count falls below the hot key threshold.

Each distributed iteration would cost several jobs for very few rows. One task runs the same steps with the same result.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kithgraph.functions.hashing import hash_ids, hash_ids_with_seed
from kithgraph.plans.scratch import Staged
from kithgraph.settings import HOT_KEY_ROWS


def is_remainder(table: Staged) -> bool:
    """Return whether a table is small enough for a single task and has only ``bigint`` columns."""
    all_bigint = all(dtype == "bigint" for _, dtype in table.rows.dtypes)
    return all_bigint and table.count < HOT_KEY_ROWS.get(table.rows.sparkSession)


def finish_components_locally(edges: DataFrame, start_iteration: int) -> DataFrame:
    """Resume `connected_components` at ``start_iteration`` and return the final ``leader`` of each ``user_id``."""

    def compute(src: np.ndarray, dst: np.ndarray) -> dict[str, np.ndarray]:
        users, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
        leaders = np.arange(len(users))
        endpoints = endpoints.reshape(2, -1)
        for iteration in count(start_iteration):
            parents, merged, _ = _hook_components(users, leaders[endpoints], iteration)
            if not len(merged):
                return {"user_id": users, "leader": users[leaders]}
            leaders = parents[leaders]

    return _apply_in_single_task(edges, compute, "user_id long, leader long")


def finish_spanning_forest_locally(edges: DataFrame, start_iteration: int) -> DataFrame:
    """Finish `spanning_forest` like `finish_components_locally`, adding each merge's edge as ``end_a``, ``end_b``."""

    def compute(*columns: np.ndarray) -> dict[str, np.ndarray]:
        edge_order = np.argsort(hash_ids(columns[3], hash_ids(columns[2])))
        src, dst, end_a, end_b = (column[edge_order] for column in columns)
        users, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
        leaders = np.arange(len(users))
        tree_edges = np.zeros(len(users), np.int64)
        endpoints = endpoints.reshape(2, -1)
        for iteration in count(start_iteration):
            parents, merged, merge_edges = _hook_components(
                users, leaders[endpoints], iteration
            )
            if not len(merged):
                return {
                    "user_id": users,
                    "leader": users[leaders],
                    "end_a": end_a[tree_edges],
                    "end_b": end_b[tree_edges],
                }
            while (parents[parents] != parents).any():
                parents = parents[parents]
            leaders, tree_edges[merged] = parents[leaders], merge_edges

    return _apply_in_single_task(
        edges, compute, "user_id long, leader long, end_a long, end_b long"
    )


def finish_list_ranking_locally(tour: DataFrame) -> DataFrame:
    """Sum ``ahead`` from each arc to the end of its tour, which is marked by a null ``next_friend``."""

    def compute(*columns: np.ndarray) -> dict[str, np.ndarray]:
        user, friend, next_user, next_friend, ranks, has_next = columns
        arc_indices = {
            arc: index for index, arc in enumerate(zip(user.tolist(), friend.tolist()))
        }
        successors = np.full(len(user) + 1, len(user))
        ranks = np.r_[ranks, 0]
        next_arcs = zip(next_user[has_next].tolist(), next_friend[has_next].tolist())
        successors[np.flatnonzero(has_next)] = [arc_indices[arc] for arc in next_arcs]
        for _ in range(len(user).bit_length()):
            successors, ranks = successors[successors], ranks + ranks[successors]
        return {"user_id": user, "friend_id": friend, "ahead": ranks[:-1]}

    flagged = tour.withColumn("goes_on", tour["next_friend"].isNotNull()).fillna(0)
    return _apply_in_single_task(
        flagged, compute, "user_id long, friend_id long, ahead long"
    )


def _hook_components(
    users: np.ndarray, endpoints: np.ndarray, iteration: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each component's parent, the components that merge into another, and their first edge to that parent."""
    priorities = hash_ids_with_seed(users, iteration).view(np.uint64) >> 1
    cross_edges = np.flatnonzero(endpoints[0] != endpoints[1])
    src, dst = endpoints[:, cross_edges]
    candidate_parents, children = np.where(
        priorities[src] < priorities[dst], [src, dst], [dst, src]
    )
    order = np.argsort(priorities[candidate_parents], kind="stable")
    merged, best_indices = np.unique(children[order], return_index=True)
    parents = np.arange(len(users))
    parents[merged] = candidate_parents[order[best_indices]]
    return parents, merged, cross_edges[order[best_indices]]


def _apply_in_single_task(
    df: DataFrame, compute: Callable[..., dict[str, np.ndarray]], schema: str
) -> DataFrame:
    def apply(table: pa.Table) -> pa.Table:
        return pa.table(compute(*(column.to_numpy() for column in table.columns)))

    return df.groupBy().applyInArrow(apply, schema)
