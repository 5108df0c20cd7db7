"""Shortest paths in the friendship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.network import Network
from kithgraph.plans.ranking import sort_descending
from kithgraph.plans.scratch import read_staged_tables, stage

# Below this many users, scanning the index is cheaper than rewriting it.
_PRUNING_THRESHOLD = 1_000


def find_max_degree_user(network: Network) -> DataFrame:
    """Return the ``user_id`` with the most friends, breaking ties by smallest id. Empty if there are no friendships."""
    return (
        sort_descending(network.friend_counts, "friend_count", ["user_id"])
        .limit(1)
        .select("user_id")
    )


def compute_shortest_paths(
    network: Network, origins: DataFrame, max_distance: int | None = None
) -> DataFrame:
    """Return each reachable user's ``distance`` in hops from the nearest of the ``origins``.

    ``via_id`` is the user's predecessor on a shortest path: the smallest friend id one hop closer to
    an origin. Uses breadth-first search, with depth limited only by ``max_distance``.
    """
    start = origins.select(
        "user_id",
        F.lit(0).alias("distance"),
        F.lit(None).cast("bigint").alias("via_id"),
    )
    levels = [stage(start.distinct())]
    index = network.friend_index
    indexed_count = network.friend_counts.count()
    first_indexed_level = 0
    while levels[-1].count and (max_distance is None or len(levels) <= max_distance):
        # Prune visited users once they make up most of the index, so the long tail of small levels scans less data.
        visited_levels = levels[first_indexed_level:-1]
        visited_count = sum(level.count for level in visited_levels)
        if 2 * visited_count > indexed_count > _PRUNING_THRESHOLD:
            index = index.restricted(
                read_staged_tables(visited_levels), visited_count, "left_anti"
            )
            indexed_count -= visited_count
            first_indexed_level += len(visited_levels)

        frontier = levels[-1]
        friends = index.lists_of(
            frontier.rows.select("user_id", "distance"), frontier.count
        )
        candidates = friends.select("friend_id", F.col("distance") + 1, "user_id").toDF(
            *start.columns
        )
        # The graph is undirected, so an already visited neighbour can only be in the last two levels.
        paths_by_user = candidates.union(read_staged_tables(levels[-2:])).groupBy(
            "user_id"
        )
        next_level = paths_by_user.agg(
            F.min("distance").alias("distance"), F.min("via_id").alias("via_id")
        )
        levels.append(stage(next_level.filter(F.col("distance") == len(levels))))
    return read_staged_tables(levels)
