"""Neighborhood similarity and degrees of separation between users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.edges import (
    PAIR,
    to_bidirectional_edges,
    find_hot_users,
    ordered_pair,
    requested_pairs,
)
from kithgraph.operators.network import Network
from kithgraph.operators.structure import friendship_support
from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.ranking import top_per_group
from kithgraph.plans.scratch import materialize, stage


def closest_friends(network: Network, k: int = 5) -> DataFrame:
    """Return each user's top ``k`` friends by ``overlap``, the Jaccard similarity of the two users' other friends."""
    union_size = F.col("size_a") + F.col("size_b") - 2 - F.col("shared_count")
    overlap = F.coalesce(F.try_divide("shared_count", union_size), F.lit(0.0))
    scored = to_bidirectional_edges(
        friendship_support(network).select(
            *PAIR, "shared_count", overlap.alias("overlap")
        )
    )
    closest = top_per_group(
        scored, ["user_id"], [F.desc("overlap"), F.desc("shared_count"), "friend_id"], k
    )
    return closest.select("user_id", "position", "friend_id", "shared_count", "overlap")


def _with_are_friends(pairs: DataFrame, network: Network) -> DataFrame:
    friendships = network.friendships.withColumn("are_friends", F.lit(True))
    return pairs.join(friendships, PAIR, "left").fillna(False, ["are_friends"])


def pair_scores(network: Network, requests: DataFrame) -> DataFrame:
    """Compute similarity scores for each requested pair, including pairs with unknown users.

    ``jaccard`` normalizes the common friend count by the size of the union of both friend sets.
    ``rarity_score`` (the Adamic-Adar index) down-weights high-degree common friends.
    """
    overlap_chunks = network.friend_index.overlap(
        requested_pairs(requests), find_hot_users(requests, PAIR)
    ).pieces
    common_friends = stage(
        overlap_chunks.withColumn("friend_id", F.explode_outer("shared")).drop("shared")
    )
    hot_keys = HotKeys.find(
        common_friends.rows, "friend_id", at_most=common_friends.count
    )
    scores = (
        hot_keys.attach(
            common_friends.rows, network.friend_counts, "friend_id", how="left"
        )
        .groupBy(PAIR)
        .agg(
            F.max("size_a").alias("friends_a"),
            F.max("size_b").alias("friends_b"),
            F.count("friend_id").alias("shared_count"),
            F.coalesce(F.sum(1 / F.log("friend_count")), F.lit(0.0)).alias(
                "rarity_score"
            ),
        )
    )
    jaccard = F.try_divide(
        "shared_count", F.col("friends_a") + F.col("friends_b") - F.col("shared_count")
    )
    return _with_are_friends(scores, network).select(
        *PAIR,
        "are_friends",
        "friends_a",
        "friends_b",
        "shared_count",
        jaccard.alias("jaccard"),
        "rarity_score",
    )


def connection_degree(network: Network, requests: DataFrame) -> DataFrame:
    """Return the ``degree`` of separation of each requested pair, or null if there is no path within three hops.

    For degrees 2 and 3, ``via_id`` is the smallest id among the friends of ``user_a`` on a shortest path.
    """
    hot_keys = find_hot_users(requests, PAIR)
    overlap = network.friend_index.overlap(requested_pairs(requests), hot_keys)
    pairs = materialize(
        _with_are_friends(
            overlap.per_pair(F.min(F.array_min("shared")).alias("second_via")), network
        )
    )
    are_friends = F.col("are_friends")
    second_via = F.col("second_via")
    third_via = F.col("third_via")
    unresolved = pairs.filter(
        ~are_friends & second_via.isNull() & (F.least("size_a", "size_b") > 0)
    )
    degree = (
        F.when(are_friends, 1)
        .when(second_via.isNotNull(), 2)
        .when(third_via.isNotNull(), 3)
    )
    via = F.when(~are_friends, F.coalesce(second_via, third_via))
    joined = pairs.join(
        _find_third_degree_pairs(network, unresolved, hot_keys), PAIR, "left"
    )
    return joined.select(*PAIR, degree.alias("degree"), via.alias("via_id"))


def _find_third_degree_pairs(
    network: Network, pairs: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Expand one hop from the lower-degree user, then intersect friend sets to avoid a full two-hop expansion."""
    start_from_a = F.col("size_a") <= F.col("size_b")
    endpoints = pairs.select(
        F.when(start_from_a, F.col("user_a")).otherwise(F.col("user_b")).alias("start"),
        F.when(start_from_a, F.col("user_b"))
        .otherwise(F.col("user_a"))
        .alias("user_b"),
    )
    hops = stage(
        network.friend_index.expand(endpoints, on="start", name="user_a", hot=hot_keys)
    )
    paths = network.friend_index.overlap(
        hops.rows, find_hot_users(hops.rows, PAIR, hops.count)
    ).ids("second_step")
    paths = paths.withColumnsRenamed({"user_a": "first_step", "user_b": "goal"})
    neighbor_of_a = F.when(
        F.col("start") < F.col("goal"), F.col("first_step")
    ).otherwise(F.col("second_step"))
    return paths.groupBy(ordered_pair("start", "goal")).agg(
        F.min(neighbor_of_a).alias("third_via")
    )
