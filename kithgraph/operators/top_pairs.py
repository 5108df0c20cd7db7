"""Top friend pairs by shared friend count, pruned to avoid intersecting most friend lists.

Two friends' shared count is less than the length of their shorter list. Once ``k`` pairs with at least
``n`` shared friends are known, no user with a list of ``n`` ids or fewer can be in the top ``k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.edges import LISTING
from kithgraph.operators.network import Network
from kithgraph.operators.shared import (
    shared_friend_counts,
    top_shared_pairs,
    with_shared_friends,
)
from kithgraph.plans.hot_keys import join_counted
from kithgraph.plans.scratch import stage

# The search starts with the users whose list size is above this percentile.
_FIRST_PERCENTILE = 0.98


def top_friend_pairs(network: Network, k: int = 10) -> DataFrame:
    """Return the exact top ``k`` pairs of `shared_friends` by ``shared_count``, with ``position`` and ``shared``.

    Starts with the longest lists and lowers the size threshold until the excluded lists cannot affect the result.
    Pairs are ranked by count, and shared friends are collected only for the top pairs.
    """
    edges = network.edges.select(LISTING)
    list_sizes = stage(
        edges.groupBy("user_id").agg(F.count("*").alias("list_size")),
        long=F.percentile_approx("list_size", _FIRST_PERCENTILE, 500),
    )
    size_threshold = list_sizes.metrics["long"] or 0
    while True:
        candidates = list_sizes.rows.filter(F.col("list_size") > size_threshold).select(
            "user_id"
        )
        candidate_edges = join_counted(
            edges,
            candidates,
            candidates.count(),
            "user_id",
            "left_semi",
            spread_by=F.spark_partition_id(),
        )
        subgraph = Network(candidate_edges)
        top_pairs = stage(
            top_shared_pairs(shared_friend_counts(subgraph), k),
            last=F.min("shared_count"),
        )
        cutoff_count = top_pairs.metrics["last"] if top_pairs.count == k else 1
        if cutoff_count >= size_threshold:
            return (
                with_shared_friends(subgraph, top_pairs.rows, k)
                .orderBy("position")
                .limit(k)
            )
        size_threshold = max(cutoff_count, size_threshold // 4)
