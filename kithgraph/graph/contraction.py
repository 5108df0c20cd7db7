"""Graph contraction helpers shared by connected components and community detection.

A *merge* table maps ``user_id`` to ``leader``, the id that represents its group in the next iteration.
The ``scope`` columns distinguish independent graphs stored in the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.edges import LISTING, PAIR
from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.scratch import Staged, stage


def with_priorities(
    neighbours: DataFrame, hubs: HotKeys, iteration: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Add pseudo-random ``user_id_priority`` and ``friend_id_priority`` for an iteration. Lower values rank first.

    Hubs take precedence, since merging into them removes the most edges.
    """
    for id_col in LISTING:
        id_hash = F.shiftrightunsigned(F.xxhash64(id_col, F.lit(iteration)), 1)
        priority = F.when(F.col("_ways") > 1, F.bitwise_not(id_hash)).otherwise(id_hash)
        neighbours = (
            hubs.with_ways(neighbours, [*scope, id_col])
            .withColumn(f"{id_col}_priority", priority)
            .drop("_ways")
        )
    return neighbours


def contract_edges(
    edges: DataFrame, merge: DataFrame, hot_keys: HotKeys, scope: Sequence[str] = ()
) -> DataFrame:
    """Replace ``user_a`` and ``user_b`` with their leaders and drop the resulting self-loops."""
    for endpoint in PAIR:
        leaders = merge.select(*scope, F.col("user_id").alias(endpoint), "leader")
        edges = (
            hot_keys.join(edges, leaders, [*scope, endpoint])
            .withColumn(endpoint, F.col("leader"))
            .drop("leader")
        )
    return edges.filter(F.col("user_a") != F.col("user_b"))


def resolve_final_leaders(
    merges: Sequence[Staged], scope: Sequence[str] = ()
) -> DataFrame:
    """Map each user in the first merge table to their final leader, joining from the smallest table up."""
    columns = [*scope, "user_id", "leader"]
    resolved = merges[-1].rows.select(columns)
    for merge in reversed(merges[:-1]):
        hot_leaders = HotKeys.find(merge.rows, *scope, "leader", at_most=merge.count)
        final_leaders = resolved.toDF(*scope, "leader", "final")
        joined = hot_leaders.join(
            merge.rows.select(columns), final_leaders, [*scope, "leader"], "left"
        )
        resolved = joined.withColumn("leader", F.coalesce("final", "leader")).select(
            columns
        )
    return resolved


def with_leaders(users: DataFrame, merge: DataFrame) -> DataFrame:
    """Add ``leader`` to distinct ``users``. Users missing from the merge table are their own leader."""
    join_keys = [name for name in merge.columns if name != "leader"]
    return users.join(merge, join_keys, "left").withColumn(
        "leader", F.coalesce("leader", "user_id")
    )


def assign_group_ids(merge: DataFrame, prefix: str) -> DataFrame:
    """Replace ``leader`` with ``<prefix>_id`` (the smallest id in the group) and ``<prefix>_size``."""
    members = stage(merge)
    groups = members.rows.groupBy("leader").agg(
        F.min("user_id").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    hot_leaders = HotKeys.find(members.rows, "leader", at_most=members.count)
    return hot_leaders.join(members.rows, groups, "leader").drop("leader")
