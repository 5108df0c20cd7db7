"""Approximate distinct counts of reachable users, computed without enumerating them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.edges import LISTING, drop_self_loops
from kithgraph.operators.network import Network
from kithgraph.operators.profiles import project_profiles


def estimate_two_hop_reach(network: Network, precision: int = 11) -> DataFrame:
    """Estimate the number of other users within two hops of each user who has at least one friend.

    Each user's friends are aggregated into a HyperLogLog sketch of at most 2 ** ``precision`` registers,
    and the sketches of a user's friends are merged. Small counts are nearly exact; for large ones
    the standard error is 2.3% at the default precision.
    """
    with_self_loops = network.friends.union(
        network.friend_counts.select("user_id", "user_id")
    )
    sketches = with_self_loops.groupBy("user_id").agg(
        F.hll_sketch_agg("friend_id", precision).alias("sketch")
    )
    reach = F.hll_sketch_estimate(F.hll_union_agg("sketch")) - 1
    return (
        network.hubs.attach(network.friends, sketches, "friend_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("friend_count"),
            F.greatest(reach, F.count("*")).alias("reach_estimate"),
        )
    )


def estimate_audience_by_location(
    network: Network, profiles: DataFrame, precision: int = 14
) -> DataFrame:
    """For each city and state, count residents with a friend list and estimate how many distinct users they list.

    Sketches are built once per city. A state's sketch is the union of its city sketches.
    """
    locations = project_profiles(profiles, ["state", "city"]).dropna()
    edges = drop_self_loops(network.edges).select(LISTING)
    # Sketches ignore duplicates, so no deduplication is needed; salting by input partition spreads duplicate rows.
    edges_with_location = network.hubs.join(
        edges, locations, "user_id", spread_by=F.spark_partition_id()
    )
    sketches = edges_with_location.groupBy("state", "city").agg(
        F.hll_sketch_agg("friend_id", precision).alias("sketch")
    )
    resident_counts = (
        locations.join(edges.select("user_id").distinct(), "user_id")
        .groupBy("state", "city")
        .count()
    )
    rollup_levels = F.stack(
        F.lit(2), F.lit("city"), "state", "city", F.lit("state"), "state", F.lit("")
    )
    return (
        sketches.join(resident_counts, ["state", "city"])
        .select(rollup_levels.alias("area", "state", "city"), "count", "sketch")
        .groupBy("area", "state", "city")
        .agg(
            F.sum("count").alias("resident_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("audience_estimate"),
        )
    )
