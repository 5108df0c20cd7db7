"""Compact, persistable friend-list sketches for estimating the similarity of any two lists.

Each sketch holds a list's size and the ``k`` smallest hashes of its ids (a bottom-k sketch). It is
effectively lossless for lists with at most ``k`` ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.edges import (
    PAIR,
    find_hot_users,
    listed_others,
    requested_pairs,
)
from kithgraph.operators.network import Network
from kithgraph.plans.ranking import top_per_group


def sketch_friend_lists(network: Network, k: int = 256) -> DataFrame:
    """Return one row per user who lists another user, with the exact list ``size`` and at most ``k`` ``hashes``."""
    hashed = listed_others(network.edges).select(
        "user_id", F.xxhash64("friend_id").alias("hash")
    )
    sizes = hashed.groupBy("user_id").agg(F.count("*").alias("size"))
    bottom_k = top_per_group(hashed, ["user_id"], ["hash"], k)
    return sizes.join(
        bottom_k.groupBy("user_id").agg(F.collect_list("hash").alias("hashes")),
        "user_id",
    )


def estimate_jaccard_similarity(sketches: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the Jaccard ``similarity_estimate`` from sketches alone, for requested pairs where both users have one.

    Both sketches are complete up to the largest hash that both are guaranteed to cover, so that range is a
    uniform sample of the two lists. The standard error is at most 0.5 / sqrt(k).
    """
    pairs = find_hot_users(requests, PAIR).attach_to_pair(
        requested_pairs(requests), sketches
    )

    def hash_threshold(side: str) -> Column:
        return F.when(
            F.col(f"size_{side}") > F.size(f"hashes_{side}"),
            F.array_max(f"hashes_{side}"),
        )

    def sample_hashes(side: str) -> Column:
        hashes = F.col(f"hashes_{side}")
        limit = F.col("limit")
        return F.when(limit.isNull(), hashes).otherwise(
            F.filter(hashes, lambda value: value <= limit)
        )

    with_limit = pairs.withColumn(
        "limit", F.least(hash_threshold("a"), hash_threshold("b"))
    )
    with_samples = with_limit.withColumns(
        {"sample_a": sample_hashes("a"), "sample_b": sample_hashes("b")}
    )
    with_overlap = with_samples.withColumn(
        "in_both", F.size(F.array_intersect("sample_a", "sample_b"))
    )
    similarity = F.col("in_both") / (
        F.size("sample_a") + F.size("sample_b") - F.col("in_both")
    )
    return with_overlap.select(
        *PAIR, "size_a", "size_b", similarity.alias("similarity_estimate")
    )
