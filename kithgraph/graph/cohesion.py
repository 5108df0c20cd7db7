"""Cohesive subgraphs: k-core decomposition and k-truss."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.graph.components import connected_components
from kithgraph.graph.contraction import with_leaders
from kithgraph.graph.parts import Part, PartedGraph, reported
from kithgraph.operators.edges import PAIR, to_bidirectional_edges
from kithgraph.operators.network import Network
from kithgraph.operators.structure import TRIANGLE_SIDES, triangles
from kithgraph.plans.hot_keys import HotKeys, broadcast_if_small, join_counted
from kithgraph.plans.ledger import ChangeLogTable
from kithgraph.plans.scratch import Staged, stage

# Number of iterations run as a single query before the core numbers are checkpointed.
_ITERATIONS_PER_BATCH = 5


def compute_core_numbers(network: Network) -> DataFrame:
    """Compute each user's ``core_number``: the largest k such that the user is in a subgraph of minimum degree k.

    Trees and dangling chains, whose users all have core number 1, are pruned first. Each remaining estimate starts
    from the user's degree and is lowered to the h-index of their friends' estimates (Montresor et al., 2013), which
    converges to the exact core numbers. For this, the edges are shuffled only once, into a `PartedGraph`.
    """
    friendships, degrees = _extract_two_core(network)
    core_number = F.coalesce("core", F.lit(1)).cast("int").alias("core_number")
    cores = _refine_cores_until_converged(friendships, degrees, network.hubs)
    return network.friend_counts.join(cores, "user_id", "left").select(
        "user_id", "friend_count", core_number
    )


def _extract_two_core(network: Network) -> tuple[DataFrame, Staged]:
    """Return the edges of the 2-core and each user's ``degree`` within it.

    Each iteration removes entire dangling chains of any length, so a tree takes O(log n) iterations.
    """
    friendships = network.friendships
    degree = F.col("degree")
    while True:
        degrees_df = (
            to_bidirectional_edges(friendships)
            .groupBy("user_id")
            .agg(F.count("*").alias("degree"))
        )
        degrees = stage(
            degrees_df, ends=F.count_if(degree == 1), thin=F.count_if(degree <= 2)
        )
        if not degrees.metrics["ends"]:
            return friendships, degrees
        low_degree_users = degrees.rows.filter(degree <= 2)
        chain_edges = _filter_pairs(
            friendships, low_degree_users, degrees.metrics["thin"], "left_semi"
        )
        chains = stage(
            with_leaders(low_degree_users, connected_components(chain_edges))
        )
        dangling_chains = chains.rows.filter(degree == 1).select("leader").distinct()
        dangling_users = join_counted(
            chains.rows, dangling_chains, degrees.metrics["ends"], "leader", "left_semi"
        )
        friendships = stage(
            _filter_pairs(
                friendships, dangling_users, degrees.metrics["thin"], "left_anti"
            )
        ).rows


def _filter_pairs(
    pairs: DataFrame, users: DataFrame, user_count: int, how: str
) -> DataFrame:
    for join_key in PAIR:
        pairs = join_counted(
            pairs, users.select("user_id").toDF(join_key), user_count, join_key, how
        )
    return pairs.select(PAIR)


def _refine_cores_until_converged(
    friendships: DataFrame, degrees: Staged, hubs: HotKeys
) -> DataFrame:
    edge_count = 2 * friendships.count()
    graph = PartedGraph.build(
        degrees.rows.select("user_id", "degree"),
        to_bidirectional_edges(friendships),
        edge_count,
        hubs,
    )

    def init_core_estimates(part: Part) -> None:
        # A k-core has more than k * k directed edges, which gives an upper bound on k.
        part.keep(core=np.minimum(part["degree"], math.isqrt(edge_count)))

    cores = stage(graph.step(init_core_estimates))
    converged = False
    while not converged:
        messages = graph.step(
            lambda part: _send_core_estimates(part, part["core"]), cores.rows
        )
        for remaining_iterations in reversed(range(_ITERATIONS_PER_BATCH)):
            messages = graph.step(
                partial(_update_core_estimates, goes_on=remaining_iterations > 0),
                messages,
            )
        cores = cores.replaced_by(messages, drops=reported("drops"))
        converged = not cores.metrics["drops"]
    return graph.rows(
        lambda part: {name: part[name] for name in ("user_id", "core")},
        cores.rows,
        "user_id long, core long",
    )


def _send_core_estimates(part: Part, cores: np.ndarray) -> None:
    part.keep(core=cores)
    part.tell_labels(cores)


def _update_core_estimates(part: Part, goes_on: bool) -> None:
    """Lower each ``core`` to the h-index of the friends' estimates, using a histogram capped at its current value."""
    cores, (users, counts, friend_cores) = part["core"], part.heard_labels()
    end_offsets = np.cumsum(cores)
    start_offsets = end_offsets - cores
    bin_users = np.repeat(np.arange(part.size), cores)
    histogram = np.bincount(
        start_offsets[users] + np.minimum(friend_cores, cores[users]) - 1,
        counts,
        len(bin_users),
    )
    cumulative_counts = np.cumsum(histogram)
    suffix_counts = (
        cumulative_counts[end_offsets[bin_users] - 1] - cumulative_counts + histogram
    )
    new_cores = np.bincount(
        bin_users[suffix_counts > np.arange(len(bin_users)) - start_offsets[bin_users]],
        minlength=part.size,
    )
    if goes_on:
        _send_core_estimates(part, new_cores)
    else:
        part.keep(core=new_cores)
        part.report(drops=np.count_nonzero(new_cores < cores))


def compute_k_truss(network: Network, min_support: int = 3) -> DataFrame:
    """Return the largest subgraph whose edges each lie in at least ``min_support`` of its triangles, with ``support``.

    This is the k-truss for k = ``min_support`` + 2. Triangles are materialized once. Each iteration removes the
    triangles on edges that just fell below ``min_support``, and writes only those triangles and the support deltas.
    """
    vertex_cols = [*PAIR, "user_c"]
    support = F.col("support")
    all_triangles = stage(
        triangles(network.friendships, network.hubs).select(vertex_cols)
    )
    initial_supports = (
        _explode_triangle_edges(all_triangles.rows)
        .groupBy("side")
        .agg(F.count("*").alias("support"))
    )
    changed_edges = stage(
        initial_supports.withColumn("is_weak", support < min_support),
        weak=F.count_if("is_weak"),
    )
    supports = ChangeLogTable(changed_edges, ["side"], F.sum(support).alias("support"))
    removed_triangles = ChangeLogTable(stage(all_triangles.rows.limit(0)), vertex_cols)
    while pruned_count := changed_edges.metrics["weak"]:
        pruned_edges = changed_edges.rows.filter("is_weak").select("side")
        incident_triangles = join_counted(
            _explode_triangle_edges(all_triangles.rows),
            pruned_edges,
            pruned_count,
            "side",
            "left_semi",
        )
        affected = stage(incident_triangles.drop("side").distinct())
        newly_removed = affected.replaced_by(
            affected.rows.join(
                removed_triangles.lookup(affected.rows, affected.count),
                vertex_cols,
                "left_anti",
            )
        )
        removed_triangles.append(newly_removed)

        # Each pruned edge was in fewer than min_support remaining triangles, which bounds the row count.
        decrements = _explode_triangle_edges(newly_removed.rows).groupBy("side").count()
        max_rows = 3 * min_support * pruned_count
        falls_below_min = (support >= min_support) & (
            support - F.col("count") < min_support
        )
        with_decrements = supports.lookup(decrements, max_rows).join(
            broadcast_if_small(decrements, max_rows), "side"
        )
        deltas = with_decrements.select(
            "side", (-F.col("count")).alias("support"), falls_below_min.alias("is_weak")
        )
        changed_edges = stage(deltas, weak=F.count_if("is_weak"))
        supports.append(changed_edges)
    return supports.current().filter(support >= min_support).select("side.*", support)


def _explode_triangle_edges(triangles_df: DataFrame) -> DataFrame:
    edges = [
        F.struct(
            *[F.col(user_col).alias(name) for user_col, name in zip(edge_cols, PAIR)]
        )
        for edge_cols in TRIANGLE_SIDES
    ]
    return triangles_df.withColumn("side", F.explode(F.array(*edges)))
