"""Connected components of the friendship graph and strongly connected components of the listing graph."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.graph.contraction import (
    contract_edges,
    resolve_final_leaders,
    assign_group_ids,
    with_leaders,
    with_priorities,
)
from kithgraph.graph.remainders import is_remainder, finish_components_locally
from kithgraph.operators.edges import (
    LISTING,
    PAIR,
    to_bidirectional_edges,
    find_hot_users,
    ordered_pair,
)
from kithgraph.operators.network import Network
from kithgraph.operators.structure import triangles
from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.scratch import Staged, materialize, stage
from kithgraph.plans.union import union_all


def connected_components(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Map each ``user_id`` in undirected ``user_a``, ``user_b`` edges to a ``leader`` representing its component.

    Uses randomized contraction (Bögeholz et al., ICDE 2020): each node merges into its best-priority
    neighbour, and the contracted graph feeds the next iteration. The graph shrinks by a constant factor per
    iteration regardless of topology, so long chains need only O(log n) iterations. The leader is an
    arbitrary member of the component.
    """
    node_keys = [*scope, "user_id"]
    graph = stage(links.select(*scope, *PAIR))
    merges = []
    while graph.count or not merges:
        if merges and not scope and is_remainder(graph):
            merges.append(
                graph.replaced_by(finish_components_locally(graph.rows, len(merges)))
            )
            break
        neighbours = to_bidirectional_edges(graph.rows)
        hubs = HotKeys.find(neighbours, *node_keys, at_most=graph.count)
        neighbours = with_priorities(neighbours, hubs, len(merges), scope)
        user_priority, friend_priority = (f"{id_col}_priority" for id_col in LISTING)
        leader = F.when(
            F.min(friend_priority) < F.min(user_priority),
            F.min_by("friend_id", friend_priority),
        ).otherwise(F.col("user_id"))
        merges.append(stage(neighbours.groupBy(node_keys).agg(leader.alias("leader"))))
        contracted = contract_edges(graph.rows, merges[-1].rows, hubs, scope).select(
            *scope, *ordered_pair(*PAIR)
        )
        graph = graph.replaced_by(contracted.distinct())
    return resolve_final_leaders(merges, scope)


def friend_components(network: Network) -> DataFrame:
    """Return each user's friendship ``component_id`` and ``component_size``. One-way listings are ignored."""
    return assign_group_ids(
        with_leaders(network.users, connected_components(network.friendships)),
        "component",
    )


def find_ego_components(network: Network) -> DataFrame:
    """Split each user's friends into circles: the connected components of the friendships among them.

    All circles are computed in a single run over the triangles, so a hub's ego network is distributed
    across the cluster like any other graph. ``circle_id`` is the smallest id in the circle.
    """
    vertex_orders = [
        ("user_a", "user_b", "user_c"),
        ("user_b", "user_a", "user_c"),
        ("user_c", "user_a", "user_b"),
    ]
    ego_edge_expr = F.stack(F.lit(3), *chain.from_iterable(vertex_orders)).alias(
        "host_id", *PAIR
    )
    ego_edges = triangles(network.friendships, network.hubs).select(ego_edge_expr)
    return (
        with_leaders(
            network.friends.toDF("host_id", "user_id"),
            connected_components(ego_edges, ["host_id"]),
        )
        .groupBy("host_id", "leader")
        .agg(F.min("user_id").alias("circle_id"), F.count("*").alias("circle_size"))
        .select(F.col("host_id").alias("user_id"), "circle_id", "circle_size")
    )


def strongly_connected_components(network: Network) -> DataFrame:
    """Return the ``component_id`` and ``component_size`` of each user's strongly connected component of listings.

    Friends are mutually reachable, so their components are contracted first, leaving only a few one-way edges.
    Each node is then labelled with its best-priority ancestor and descendant. If both are the same node, it
    belongs to that node's component. An edge whose endpoints differ in either label cannot be on a
    cycle and is dropped. The process repeats on the remaining edges.
    """
    merges = [
        stage(with_leaders(network.users, connected_components(network.friendships)))
    ]
    one_way = network.links.filter(~F.col("returned")).drop("returned").toDF(*PAIR)
    edges = _trim_sources_and_sinks(
        stage(contract_edges(one_way, merges[0].rows, network.hubs).distinct())
    )
    components = []
    while edges.count:
        hot_keys = find_hot_users(edges.rows, PAIR, edges.count)
        labels = _propagate_priority_labels(edges, seed=len(components))
        resolved_nodes = labels.filter(F.col("ancestor") == F.col("descendant"))
        components.append(
            resolved_nodes.select("user_id", F.col("ancestor").alias("leader"))
        )
        unresolved_edges = hot_keys.attach_to_pair(edges.rows, labels).filter(
            (F.col("ancestor_a") == F.col("ancestor_b"))
            & (F.col("descendant_a") == F.col("descendant_b"))
            & (F.col("ancestor_a") != F.col("descendant_a"))
        )
        edges = _trim_sources_and_sinks(
            edges.replaced_by(unresolved_edges.select(PAIR))
        )
    if components:
        merges.append(stage(union_all(*components)))
    return assign_group_ids(resolve_final_leaders(merges), "component")


def _trim_sources_and_sinks(edges: Staged) -> Staged:
    """Repeatedly drop edges that leave a source or enter a sink, until a pass removes less than 25% of the edges."""
    while edges.count:
        previous_count, df = edges.count, edges.rows
        hot_keys = find_hot_users(df, PAIR, previous_count)
        without_sources = hot_keys.join(
            df,
            df.select(F.col("user_b").alias("user_a")).distinct(),
            "user_a",
            "left_semi",
        )
        trimmed = hot_keys.join(
            without_sources,
            df.select(F.col("user_a").alias("user_b")).distinct(),
            "user_b",
            "left_semi",
        )
        edges = edges.replaced_by(trimmed.select(PAIR))
        if edges.count > 0.75 * previous_count:
            break
    return edges


def _propagate_priority_labels(edges: Staged, seed: int) -> DataFrame:
    """Label each node with its ``ancestor`` and ``descendant`` of best pseudo-random priority, including itself.

    A node receives labels from its neighbours and, since reachability is transitive, from the node its current
    label points to. This pointer jumping propagates a label around a cycle in O(log n) iterations.
    """
    forward, best = F.col("forward"), F.col("best")
    both_directions = F.stack(
        F.lit(2), "user_a", F.lit(True), "user_b", "user_b", F.lit(False), "user_a"
    )
    edge_routes = edges.rows.select(
        both_directions.alias("sender", "forward", "user_id")
    )
    nodes = to_bidirectional_edges(edges.rows).select("user_id").distinct()
    labels = stage(
        nodes.withColumns(
            {"forward": F.explode(F.lit([True, False])), "best": F.col("user_id")}
        )
    )

    changed = True
    while changed:
        routes = edge_routes.union(labels.rows.select(best, forward, "user_id"))
        sender_labels = labels.rows.select("user_id", forward, best).toDF(
            "sender", "forward", "best"
        )
        hot_senders = HotKeys.find(
            routes, "sender", at_most=labels.count + 2 * edges.count
        )
        updated_labels = (
            union_all(
                labels.rows.withColumn("before", best),
                hot_senders.join(routes, sender_labels, ["sender", "forward"]),
            )
            .groupBy("user_id", "forward")
            .agg(
                F.min_by(best, F.xxhash64(best, F.lit(seed))).alias("best"),
                F.max("before").alias("before"),
            )
        )
        labels = labels.replaced_by(
            updated_labels, changed=F.count_if(best != F.col("before"))
        )
        changed = labels.metrics["changed"] > 0
    return materialize(
        labels.rows.groupBy("user_id").agg(
            F.max(F.when(forward, best)).alias("ancestor"),
            F.max(F.when(~forward, best)).alias("descendant"),
        )
    )
