"""Structural graph metrics: degrees, triangles and growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.dates import utc_month
from kithgraph.operators.edges import (
    LISTING,
    PAIR,
    to_bidirectional_edges,
    drop_empty,
    friendship_pairs,
)
from kithgraph.operators.list_index import ListIndex, Overlap
from kithgraph.operators.network import Network
from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.scratch import materialize
from kithgraph.plans.union import union_all

TRIANGLE_SIDES = (("user_a", "user_b"), ("user_a", "user_c"), ("user_b", "user_c"))


def build_forward_index(friendships: DataFrame) -> ListIndex:
    """Index each user's friends with a larger id, so intersections find each triangle once instead of three times."""
    return ListIndex.build(friendships.select(PAIR).toDF(*LISTING))


def _triangle_overlap(friendships: DataFrame, hot_keys: HotKeys) -> Overlap:
    """Intersect forward lists with salting, as a hub with a large id has many pairs but few blocks to spread them."""
    return build_forward_index(friendships).overlap(friendships, hot_keys)


def triangles(friendships: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Enumerate triangles as ``user_a < user_b < user_c``, preserving any extra columns of the first pair."""
    return _triangle_overlap(friendships, hot_keys).ids("user_c")


def friendship_support(network: Network) -> DataFrame:
    """Return each friendship with both friend counts and ``shared_count``, the number of shared friends."""
    return network.friend_index.overlap(network.friendships).counts()


def _pair_count(count: Column) -> Column:
    return F.shiftright(count * (count - 1), 1)


def user_degrees(network: Network) -> DataFrame:
    """Return each user's out-degree, in-degree and friend count, and how their friends' friend counts compare."""
    pair_degrees = network.hubs.attach_to_pair(
        network.friendships, network.friend_counts
    )
    count_a = F.col("friend_count_a")
    count_b = F.col("friend_count_b")
    both_directions = F.stack(
        F.lit(2), "user_a", count_a, count_b, "user_b", count_b, count_a
    )
    friend_stats = (
        pair_degrees.select(both_directions.alias("user_id", "own", "other"))
        .groupBy("user_id")
        .agg(
            F.avg("other").alias("avg_friend_degree"),
            F.count_if(F.col("other") > F.col("own")).alias("more_popular_friends"),
        )
    )
    return network.degrees.join(friend_stats, "user_id", "left").fillna(
        0, ["more_popular_friends"]
    )


def clustering_per_user(network: Network) -> DataFrame:
    """Compute each user's triangle count, local clustering coefficient and number of friendships in no triangle."""
    friend_count = F.count("*")
    triangle_count = F.shiftright(F.sum("shared_count"), 1)
    return (
        to_bidirectional_edges(friendship_support(network))
        .groupBy("user_id")
        .agg(
            friend_count.alias("friend_count"),
            triangle_count.alias("triangles"),
            F.try_divide(triangle_count, _pair_count(friend_count)).alias("clustering"),
            F.count_if(F.col("shared_count") == 0).alias("lone_friends"),
        )
    )


def network_summary(network: Network) -> DataFrame:
    """Return one row of size, reciprocity and transitivity metrics, even for an empty network."""

    def sum_or_zero(column: Column | str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    triangles_df = _triangle_overlap(network.friendships, network.hubs).pieces.select(
        F.size("shared").alias("closed")
    )
    friend_count = F.col("friend_count")
    edge_count = sum_or_zero("lists_count")
    reciprocal_count = sum_or_zero(friend_count)
    triangle_count = sum_or_zero("closed")
    wedge_count = sum_or_zero(_pair_count(friend_count))
    return union_all(network.degrees, triangles_df).agg(
        F.count("user_id").alias("user_count"),
        edge_count.alias("listings"),
        F.shiftright(reciprocal_count, 1).alias("friendships"),
        F.try_divide(reciprocal_count, edge_count).alias("reciprocity"),
        F.coalesce(F.max(friend_count), F.lit(0)).alias("max_friends"),
        triangle_count.alias("triangles"),
        wedge_count.alias("wedges"),
        F.try_divide(3 * triangle_count, wedge_count).alias("transitivity"),
    )


def size_distributions(network: Network) -> DataFrame:
    """Compute the full distributions of friends per user and shared friends per friendship."""
    per_user = network.friend_counts.select(
        F.lit("friends_per_user").alias("metric"), "friend_count"
    )
    per_friendship = friendship_support(network).select(
        F.lit("shared_per_friendship"), "shared_count"
    )
    metric_values = per_user.union(per_friendship).toDF("metric", "amount")
    histogram = metric_values.groupBy("metric", "amount").agg(
        F.count("*").alias("cases")
    )
    # At most sqrt(2n) distinct values can sum to n, so these window partitions stay small.
    metric_window = Window.partitionBy("metric")
    cumulative_count = F.sum("cases").over(metric_window.orderBy(F.desc("amount")))
    return histogram.withColumn(
        "share_at_least", cumulative_count / F.sum("cases").over(metric_window)
    )


def friendship_growth(network: Network) -> DataFrame:
    """Count new friendships per UTC month, and those between users who already shared a friend (triadic closure)."""
    dated_edges = materialize(
        drop_empty(friendship_pairs(network.edges), "friends_since").drop("direction")
    )

    # A triangle's closing edge is the friendship created strictly after the other two.
    triangles_df = triangles(dated_edges.toDF(*PAIR, "since_0"), network.hubs)
    for i, join_keys in enumerate(TRIANGLE_SIDES[1:], start=1):
        triangles_df = network.hubs.join_on_pair(
            triangles_df, dated_edges.toDF(*join_keys, f"since_{i}"), join_keys
        )
    start_times = [F.col(f"since_{i}") for i in range(3)]
    closing_edge_exprs = [
        F.when(
            start_times[i] > F.greatest(start_times[i - 1], start_times[i - 2]),
            F.struct(
                F.col(left).alias("user_a"),
                F.col(right).alias("user_b"),
                start_times[i].alias("friends_since"),
            ),
        )
        for i, (left, right) in enumerate(TRIANGLE_SIDES)
    ]
    closing_edges = (
        triangles_df.select(F.inline(F.array(F.coalesce(*closing_edge_exprs))))
        .dropna()
        .distinct()
    )

    monthly_counts = (
        dated_edges.withColumn("closing", F.lit(False))
        .unionByName(closing_edges.withColumn("closing", F.lit(True)))
        .groupBy(utc_month("friends_since").alias("month_start"))
        .agg(
            F.count_if(~F.col("closing")).alias("new_friendships"),
            F.count_if("closing").alias("with_shared_friend"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    return monthly_counts.withColumn(
        "total_friendships",
        F.sum("new_friendships").over(Window.orderBy("month_start")),
    )
