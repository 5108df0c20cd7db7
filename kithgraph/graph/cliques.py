"""Maximal clique enumeration.

Implements Bron-Kerbosch with Tomita pivoting, using one row per branch so that all branches at the same depth
are expanded together. Each row holds the current clique ``members``, the ``candidates`` that could extend it
(each with ``links``, its neighbours among the candidates), and ``rivals``, the adjacency lists of the excluded
vertices that another branch handles.

Users are ordered by degree, and each search considers only the higher-ranked neighbours of its first member,
so row size does not grow with a hub's degree. A final anti join removes cliques that a lower-ranked user could
extend: the highest-ranked such user will have found a clique consisting of exactly that user plus this clique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.edges import PAIR
from kithgraph.operators.network import Network
from kithgraph.operators.structure import triangles
from kithgraph.plans.projection import compute_once
from kithgraph.plans.scratch import materialize, read_staged_tables, stage


def find_maximal_cliques(network: Network) -> DataFrame:
    """Return the sorted ``members`` of every maximal clique with at least three users."""
    has_candidates = F.size("candidates") > 0
    levels = [stage(_seed_cliques(network), open=F.count_if(has_candidates))]
    while levels[-1].metrics["open"]:
        levels.append(
            stage(
                _expand_cliques(
                    levels[-1].rows.filter(has_candidates).repartition("members")
                ),
                open=F.count_if(has_candidates),
            )
        )
    locally_maximal = read_staged_tables(levels).filter(
        ~has_candidates & (F.size("rivals") == 0)
    )
    extendable = locally_maximal.select(
        F.sort_array(F.slice("members", 2, F.size("members"))).alias("members")
    ).distinct()
    return locally_maximal.select(F.sort_array("members").alias("members")).join(
        extendable, "members", "left_anti"
    )


def _seed_cliques(network: Network) -> DataFrame:
    """Seed each clique from its lowest-degree member, so that even a hub has few candidates."""
    with_degrees = network.hubs.attach_to_pair(
        network.friendships, network.friend_counts
    )
    sort_keys = [
        F.struct(
            F.col(f"friend_count_{side}").alias("count"),
            F.col(f"user_{side}").alias("id"),
        )
        for side in "ab"
    ]
    endpoints = F.sort_array(F.array(*sort_keys))
    oriented_edges = materialize(
        with_degrees.select(endpoints[0]["id"], endpoints[1]["id"]).toDF(*PAIR)
    )
    triangles_df = triangles(oriented_edges, network.hubs)

    candidate_edges = triangles_df.select(
        "user_a",
        F.stack(F.lit(2), "user_b", "user_c", "user_c", "user_b").alias("id", "link"),
    )
    adjacency_lists = candidate_edges.groupBy("user_a", "id").agg(
        F.collect_list("link").alias("links")
    )
    seeds = adjacency_lists.groupBy("user_a").agg(
        F.collect_list(F.struct("id", "links")).alias("candidates")
    )
    empty_excluded = F.array().cast("array<array<bigint>>")
    return seeds.select(
        F.array("user_a").alias("members"), "candidates", empty_excluded.alias("rivals")
    )


def _expand_cliques(cliques: DataFrame) -> DataFrame:
    """Branch on each candidate not adjacent to the pivot, since every maximal clique must contain one of them."""

    def pick_longer(longest: Column, neighbours: Column) -> Column:
        return F.when(F.size(neighbours) > F.size(longest), neighbours).otherwise(
            longest
        )

    def intersect_remaining(neighbours: Column) -> Column:
        return F.array_intersect("remaining", neighbours)

    def filter_candidates(ids_col: str) -> Column:
        return F.filter(
            "candidates", lambda candidate: F.array_contains(ids_col, candidate["id"])
        )

    pivot_neighbours = F.aggregate(
        F.concat("candidates.links", "rivals"),
        F.array().cast("array<bigint>"),
        pick_longer,
    )
    with_branch_ids = cliques.withColumn(
        "joiners", F.array_except("candidates.id", pivot_neighbours)
    )
    branches = with_branch_ids.select(
        "*", F.posexplode("joiners").alias("turn", "joiner")
    )
    new_member = F.col("joiner")
    prior_branch_ids = F.slice("joiners", 1, F.col("turn"))
    member_neighbours = F.filter(
        "candidates", lambda candidate: candidate["id"] == new_member
    )[0]["links"]
    excluded = F.concat("rivals", filter_candidates("passed_over")["links"])
    adjacent_excluded = F.filter(
        excluded, lambda neighbours: F.array_contains(neighbours, new_member)
    )
    candidates = F.transform(
        filter_candidates("remaining"),
        lambda user: user.withField("links", intersect_remaining(user["links"])),
    )
    return compute_once(
        branches,
        passed_over=prior_branch_ids,
        remaining=F.array_except(member_neighbours, prior_branch_ids),
    ).select(
        F.array_append("members", new_member).alias("members"),
        candidates.alias("candidates"),
        F.array_distinct(F.transform(adjacent_excluded, intersect_remaining)).alias(
            "rivals"
        ),
    )
