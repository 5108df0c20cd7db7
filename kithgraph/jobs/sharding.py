"""Partition friend lists into balanced shards so that most edges stay within a shard."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.filesystem import HadoopPath
from kithgraph.functions.hashing import hash_ids_to_fractions
from kithgraph.graph.communities import compute_louvain_levels, build_weighted_graph
from kithgraph.graph.contraction import resolve_final_leaders
from kithgraph.graph.parts import Part, PartedGraph, last_best, tally
from kithgraph.operators.edges import LISTING, PAIR
from kithgraph.operators.network import Network
from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.ordered import OrderedGroups
from kithgraph.plans.scratch import materialize, stage
from kithgraph.sources.tables import write_table

# Maximum shard size, as a percentage of the average shard size.
_CAPACITY_PERCENT = 105
# Convergence tolerance for communities and shards: iterate while a step makes this fraction of all edges local.
_TOLERANCE = 0.003


def assign_shards(network: Network, shards: int) -> DataFrame:
    """Assign a ``shard`` to every user that appears in an edge.

    Users are sorted by community and subcommunity and split into equal ranges. Balanced label propagation (Ugander and
    Backstrom, 2013) then moves them to the shard with most of their edges, highest gain first, up to its capacity.
    """
    weight = (
        F.col("a_lists_b").cast("bigint") + F.col("b_lists_a").cast("bigint")
    ).alias("weight")
    edges = stage(
        network.ties.filter(F.col("user_a") != F.col("user_b")).select(*PAIR, weight),
        all=F.sum("weight"),
    )
    graph = build_weighted_graph(edges, network.hubs)
    levels = compute_louvain_levels(edges.rows, 3 * _TOLERANCE, graph)
    communities = (
        levels[0]
        .rows.withColumnRenamed("leader", "group")
        .join(resolve_final_leaders(levels), "user_id")
    )
    numbered_users = (
        OrderedGroups.whole(communities, ["leader", "group", "user_id"])
        .numbered("place")
        .rows
    )
    user_count = max(levels[0].count, 1)
    initial_shard = F.floor((F.col("place") - 1) * shards / user_count).cast("int")
    users = stage(numbered_users.select("user_id", initial_shard.alias("shard")))

    capacity = -(-_CAPACITY_PERCENT * user_count // (100 * shards))
    for step in count():
        moves = _select_best_moves(graph, users.rows, capacity, step)
        reassigned = users.rows.drop("gain").join(moves, "user_id", "left")
        reassigned = reassigned.withColumn("shard", F.coalesce("target", "shard"))
        users = users.replaced_by(
            reassigned.drop("target"), gain=F.zeroifnull(F.sum("gain"))
        )
        if users.metrics["gain"] <= _TOLERANCE * (edges.metrics["all"] or 0):
            graph.stored.release()
            return users.rows.drop("gain")


def _select_best_moves(
    graph: PartedGraph, users: DataFrame, capacity: int, step: int
) -> DataFrame:
    """Return each move's ``target`` and ``gain``. Fewer users are eligible at each step, which damps oscillation."""

    def send_shard_labels(part: Part, assignments: pa.Table) -> None:
        part.keep(shard=assignments["shard"].to_numpy())
        part.tell_labels(assignments["shard"].to_numpy())

    def propose_moves(part: Part) -> dict[str, np.ndarray]:
        messages = part.heard_labels()
        is_eligible = (
            hash_ids_to_fractions(part["user_id"], step) < 0.8 ** (step + 1)
        )[messages[0]]
        nodes, weights, targets = (values[is_eligible] for values in messages)
        candidates, weight_sums = tally(nodes, targets, weights)
        nodes = nodes[candidates]
        targets = targets[candidates]
        local_weights = np.zeros(part.size, np.int64)
        is_local = targets == part["shard"][nodes]
        local_weights[nodes[is_local]] = weight_sums[is_local]
        best = last_best(nodes, weight_sums)
        losses = local_weights[nodes] - weight_sums
        best = best[losses[best] < 0]
        return {
            "user_id": part["user_id"][nodes[best]],
            "target": targets[best].astype("int32"),
            "loss": losses[best],
        }

    user_shards = users.select("user_id", "shard")
    proposals = materialize(
        graph.rows(
            propose_moves,
            graph.load(send_shard_labels, user_shards),
            "user_id long, target int, loss long",
        )
    )
    ranked = OrderedGroups.of(
        proposals, ["target"], ["loss", "user_id"], HotKeys.find(proposals, "target")
    ).numbered("place")
    shard_sizes = user_shards.groupBy(F.col("shard").alias("target")).count()
    accepted = ranked.rows.join(shard_sizes, "target").filter(
        F.col("count") + F.col("place") <= capacity
    )
    return accepted.select("user_id", "target", (-F.col("loss")).alias("gain"))


def shard_friend_lists(network: Network, output: str, shards: int = 16) -> DataFrame:
    """Write all edges to shards with roughly equal user counts, co-locating friends.

    The new directory ``output`` contains ``users``, with each user's ``shard``, and ``listings``, partitioned by
    shard. Returns the users with their ``lists_count`` and the ``local_count`` of friends in the same shard.
    """
    if shards < 1:
        raise ValueError(f"shards must be positive, not {shards}")
    HadoopPath(network.spark, output).require_absent()
    users = write_table(assign_shards(network, shards), f"{output}/users")
    sharded_edges = network.hubs.join(network.links.select(LISTING), users, "user_id")
    sharded_edges.write.partitionBy("shard").parquet(f"{output}/listings")

    stored_edges = network.spark.read.schema(sharded_edges.schema).parquet(
        f"{output}/listings"
    )
    by_user = network.hubs.attach(
        stored_edges, users, "friend_id", "_of_friend"
    ).groupBy("user_id")
    is_local = F.col("shard") == F.col("shard_of_friend")
    counts = by_user.agg(
        F.count("*").alias("lists_count"), F.count_if(is_local).alias("local_count")
    )
    return users.join(counts, "user_id", "left").fillna(
        0, ["lists_count", "local_count"]
    )
