"""Community detection by modularity optimization."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.hashing import hash_ids_to_fractions
from kithgraph.graph.contraction import resolve_final_leaders, assign_group_ids
from kithgraph.graph.parts import Part, PartedGraph, last_best, reported, tally
from kithgraph.operators.edges import (
    PAIR,
    to_bidirectional_edges,
    find_hot_users,
    ordered_pair,
)
from kithgraph.operators.network import Network
from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.scratch import Staged, materialize, stage

# Move only a fraction of the nodes per sweep, or neighbours would oscillate between communities.
_MOVE_FRACTION = 0.7


def detect_communities(network: Network, tolerance: float = 0.005) -> DataFrame:
    """Assign a ``community_id`` (the smallest member id) to every user with a friend. See `compute_louvain_levels`."""
    edges = network.friendships.withColumn("weight", F.lit(1).cast("bigint"))
    leaders = resolve_final_leaders(compute_louvain_levels(edges, tolerance))
    return assign_group_ids(
        network.friend_counts.join(leaders, "user_id"), "community"
    ).drop("community_size")


def build_weighted_graph(edges: Staged, hot_keys: HotKeys) -> PartedGraph:
    """Build a bidirectional graph from distinct pairs with a ``weight``. A node's ``volume`` is its weighted degree."""
    return PartedGraph.build(
        _compute_volumes(edges.rows),
        to_bidirectional_edges(edges.rows),
        2 * edges.count,
        hot_keys,
    )


def _compute_volumes(edges: DataFrame) -> DataFrame:
    return (
        to_bidirectional_edges(edges)
        .groupBy("user_id")
        .agg(F.sum("weight").alias("volume"))
    )


def compute_louvain_levels(
    weighted_pairs: DataFrame,
    tolerance: float,
    prebuilt_graph: PartedGraph | None = None,
) -> list[Staged]:
    """Return one merge table per Louvain level, given distinct user pairs with a ``weight``.

    This is a parallel variant of the Louvain method (Blondel et al., 2008). Each sweep moves nodes to the
    neighbouring community with the highest modularity gain, and each level's communities become the nodes
    of the next. Unlike plain label propagation, this does not collapse around a hub.

    Sweeps and levels continue until modularity improves by less than ``tolerance`` and is non-negative. This
    always terminates: while modularity is negative, merging some pair of adjacent communities improves it.

    Pass the result of `build_weighted_graph` for the same pairs as ``prebuilt_graph`` to avoid rebuilding it.
    The caller retains ownership, so it is not released here.
    """
    edges = stage(weighted_pairs, weight=F.sum("weight"))
    total_volume = 2 * (edges.metrics["weight"] or 1)
    seed = 0
    volumes = _compute_volumes(edges.rows)
    merges: list[Staged] = []
    while True:
        hot_keys = find_hot_users(edges.rows, PAIR, edges.count)
        use_prebuilt = prebuilt_graph is not None and not merges
        graph = (
            prebuilt_graph
            if use_prebuilt
            else PartedGraph.build(
                volumes, to_bidirectional_edges(edges.rows), 2 * edges.count, hot_keys
            )
        )
        assignment = graph.step(
            lambda part: _send_volumes_to_leaders(part, part["user_id"])
        )
        initial_modularity, next_candidate = _run_local_moves(
            graph, assignment, total_volume, seed
        )
        best_modularity = initial_modularity
        gain = tolerance
        while gain >= tolerance:
            candidate, seed = next_candidate, seed + 1
            modularity, next_candidate = _run_local_moves(
                graph, candidate, total_volume, seed
            )
            if modularity <= best_modularity == initial_modularity:
                pairs = _merge_best_pairs(
                    materialize(volumes), edges.rows, hot_keys, total_volume
                )
                candidate = materialize(
                    graph.load(
                        lambda part, local_rows: _send_volumes_to_leaders(
                            part, local_rows["leader"].to_numpy()
                        ),
                        pairs,
                    )
                )
                modularity, next_candidate = _run_local_moves(
                    graph, candidate, total_volume, seed
                )
            gain = modularity - best_modularity
            if gain > 0:
                assignment = candidate
                best_modularity = best_modularity + gain
        members = stage(
            graph.rows(
                _get_memberships, assignment, "user_id long, volume long, leader long"
            )
        )
        merges.append(members)
        converged = best_modularity == initial_modularity or (
            best_modularity - initial_modularity < tolerance and best_modularity >= 0
        )
        if not converged:
            edges = edges.replaced_by(_aggregate_community_edges(graph, assignment))
        if graph is not prebuilt_graph:
            graph.stored.release()
        if converged:
            return merges
        volumes = members.rows.groupBy(F.col("leader").alias("user_id")).agg(
            F.sum("volume").alias("volume")
        )


def _aggregate_community_edges(graph: PartedGraph, assignment: DataFrame) -> DataFrame:
    """Sum the ``weight`` between each pair of communities, pre-aggregating per partition to avoid shuffling edges."""

    def send_labels(part: Part) -> None:
        part.tell_labels(part["leader"])
        part.keep(leader=part["leader"])

    def sum_partial_weights(part: Part) -> dict[str, np.ndarray]:
        leaders, leader_indices = np.unique(part["leader"], return_inverse=True)
        received = part.heard_labels()
        nodes, weights, neighbour_leaders = (
            values[part["leader"][received[0]] < received[2]] for values in received
        )
        edge_indices, totals = tally(leader_indices[nodes], neighbour_leaders, weights)
        return {
            "user_a": leaders[leader_indices[nodes[edge_indices]]],
            "user_b": neighbour_leaders[edge_indices],
            "weight": totals,
        }

    partial_weights = graph.rows(
        sum_partial_weights,
        graph.step(send_labels, assignment),
        "user_a long, user_b long, weight long",
    )
    return partial_weights.groupBy(PAIR).agg(F.sum("weight").alias("weight"))


def _run_local_moves(
    graph: PartedGraph, assignment: DataFrame, total_volume: int, seed: int
) -> tuple[float, DataFrame]:
    """Return the modularity of ``assignment`` and the new assignment after one sweep of local moves.

    ``assignment`` holds the messages from `_send_volumes_to_leaders`. Modularity is accumulated in integers
    so that identical assignments compare equal.
    """
    updates = graph.step(
        _send_community_updates, graph.step(_sum_community_volumes, assignment)
    )
    next_assignment = stage(
        graph.step(partial(_move_nodes, total_volume, seed), updates),
        loss=reported("loss"),
    )
    return (
        1 - int(next_assignment.metrics["loss"]) / total_volume**2,
        next_assignment.rows,
    )


def _merge_best_pairs(
    members: DataFrame, edges: DataFrame, hot_keys: HotKeys, total_volume: int
) -> DataFrame:
    """Merge nodes that are each other's best match. This improves modularity even when a sweep's moves cancel out."""
    gain = F.col("weight") - F.col("volume") * (
        F.col("volume_of_friend") / total_volume
    )
    edges_with_volume = hot_keys.join(to_bidirectional_edges(edges), members, "user_id")
    candidates = hot_keys.attach(
        edges_with_volume, members, "friend_id", "_of_friend"
    ).filter(gain > 0)
    best_neighbour = F.max(
        F.struct(gain, F.xxhash64(*ordered_pair("user_id", "friend_id")), "friend_id")
    )["friend_id"]
    choices = materialize(
        candidates.groupBy("user_id").agg(best_neighbour.alias("choice"))
    )
    mutual = choices.join(
        choices.toDF("choice", "user_id"), choices.columns, "left_semi"
    )
    return (
        members.join(mutual, "user_id", "left")
        .withColumn("leader", F.least("user_id", "choice"))
        .drop("choice")
    )


def _get_memberships(part: Part) -> dict[str, np.ndarray]:
    return {name: part[name] for name in ("user_id", "volume", "leader")}


def _send_volumes_to_leaders(part: Part, leaders: np.ndarray) -> None:
    """Send each node's ``volume``, the total friend count of the users it represents, to its leader's partition."""
    nodes, volumes = tally(np.zeros(part.size, np.int64), leaders, part["volume"])
    part.deal(leaders[nodes], joined=leaders[nodes], brought=volumes)
    part.keep(leader=leaders)


def _sum_community_volumes(part: Part) -> None:
    """Sum the volumes per community and send each total back to the partitions that hold its members."""
    community_ids = part["joined"]
    indices, totals = tally(
        np.zeros(len(community_ids), np.int64), community_ids, part["brought"]
    )
    unique_ids = community_ids[indices]
    for sender, requested_ids in part.by_sender("joined").items():
        part.post(sender, answer=totals[np.searchsorted(unique_ids, requested_ids)])
    part.keep(leader=part["leader"], led=totals)


def _send_community_updates(part: Part) -> None:
    """Send each node's community label and community volume to its neighbours."""
    requested_ids, inverse = np.unique(part["leader"], return_inverse=True)
    totals = np.empty(len(requested_ids), np.int64)
    totals[np.argsort(part.homes(requested_ids), kind="stable")] = part["answer"]
    part.tell_labels(part["leader"], total=totals[inverse])
    part.keep(leader=part["leader"], led=part["led"], own_total=totals[inverse])


def _move_nodes(total_volume: int, seed: int, part: Part) -> None:
    """Report this partition's share of the loss (1 - modularity, scaled) and move nodes to maximize their gain."""
    leaders, volumes = part["leader"], part["volume"]
    nodes, weights, candidates, totals = part.heard_labels("total")
    sum_of_squares = sum(
        int(total) ** 2 * int(n)
        for total, n in zip(*np.unique(part["led"], return_counts=True))
    )
    part.report(
        loss=int(weights[candidates != leaders[nodes]].sum()) * total_volume
        + sum_of_squares
    )

    can_move = (hash_ids_to_fractions(part["user_id"], seed) < _MOVE_FRACTION)[nodes]
    current_state = (
        np.arange(part.size),
        np.zeros(part.size, np.int64),
        leaders,
        part["own_total"],
    )
    nodes, weights, candidates, totals = (
        np.concatenate([received[can_move], current])
        for received, current in zip(
            (nodes, weights, candidates, totals), current_state
        )
    )
    indices, weights = tally(nodes, candidates, weights)
    nodes, candidates, totals = nodes[indices], candidates[indices], totals[indices]
    other_volumes = totals - np.where(candidates == leaders[nodes], volumes[nodes], 0)
    _send_volumes_to_leaders(
        part,
        candidates[
            last_best(nodes, weights - volumes[nodes] * (other_volumes / total_volume))
        ],
    )
