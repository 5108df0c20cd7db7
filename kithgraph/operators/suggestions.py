"""People you may know: the exact top friend suggestions for each user, ranked by mutual friend count.

Generating all pairs of a user's friends is infeasible for a *celebrity* with millions of friends.
Pairs are therefore generated only through non-celebrities. Each user has an array of their celebrity
friends, and the intersection of those arrays is added to the mutual friend count afterwards.

This misses pairs whose mutual friends are all celebrities. Since ties are broken by the smaller id,
only the first few members of each *club* (all users who are friends with a given set of celebrities)
can reach anyone's top k. They are added as candidates, which keeps the result exact.
Users with identical celebrity sets form a *circle* and are processed as one group until the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.ids import empty_id_array
from kithgraph.operators.edges import LISTING, PAIR, ordered_pair, to_directed_ties
from kithgraph.operators.network import Network
from kithgraph.plans.hot_keys import HotKeys, join_counted, tiled_join
from kithgraph.plans.ordered import OrderedGroups, join_first_n_per_group
from kithgraph.plans.ranking import top_per_group
from kithgraph.plans.scratch import Staged, materialize, stage
from kithgraph.plans.sizing import repartition_by_load
from kithgraph.plans.union import union_all
from kithgraph.settings import CELEBRITY_FRIENDS, TASK_ROWS


def is_celebrity(network: Network) -> Column:
    """Return whether ``friend_count`` is too high to generate all pairs of the user's friends."""
    return F.col("friend_count") > CELEBRITY_FRIENDS.get(network.spark)


def with_celebrities(network: Network) -> DataFrame:
    """Return `friend_counts` with each user's sorted celebrity friend ids (``celebrities``) and ``fan_counts``."""
    celebrities = stage(
        network.friend_counts.filter(is_celebrity(network)).toDF("friend_id", "fans")
    )
    celebrity_friends = F.sort_array(
        F.collect_list(F.when(F.col("fans").isNotNull(), F.struct("friend_id", "fans")))
    )
    return (
        join_counted(
            network.friends, celebrities.rows, celebrities.count, "friend_id", "left"
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("friend_count"),
            celebrity_friends["friend_id"].alias("celebrities"),
            celebrity_friends["fans"].alias("fan_counts"),
        )
    )


def common_celebrities() -> Column:
    both_non_empty = (F.size("celebrities_a") > 0) & (F.size("celebrities_b") > 0)
    return F.when(
        both_non_empty, F.array_intersect("celebrities_a", "celebrities_b")
    ).otherwise(empty_id_array())


def join_intermediaries(
    network: Network, users: DataFrame, intermediaries: DataFrame
) -> DataFrame:
    """Join each row of ``users`` to the user's friends in ``intermediaries``, a subset of `friend_counts`."""
    friends = network.hubs.attach(network.friends, intermediaries, "friend_id")
    return materialize(network.hubs.join(friends, users, "user_id"))


def pair_by_intermediary(left_edges: DataFrame, right_edges: DataFrame) -> DataFrame:
    """Return one row per ``user_a``, ``user_b`` and shared intermediary, with user columns suffixed to match."""

    def add_suffix(edges: DataFrame, suffix: str) -> DataFrame:
        renames = {
            name: name + suffix
            for name in edges.drop("friend_id", "friend_count").columns
        }
        return edges.withColumnsRenamed(renames | {"user_id": "user" + suffix})

    return tiled_join(
        add_suffix(left_edges, "_a"),
        add_suffix(right_edges, "_b"),
        ["friend_id"],
        "friend_count",
    )


def friend_suggestions(network: Network, k: int = 10, min_shared: int = 3) -> DataFrame:
    """Return each user's top ``k`` unlisted users by mutual friend count, which must be at least ``min_shared``."""
    pair_counts = stage(
        suggestion_candidates(network, k, min_shared)
        .groupBy(*PAIR, "lane")
        .agg((F.max("celebrities") + F.sum("ordinary")).alias("shared_count"))
        .filter(F.col("shared_count") >= min_shared)
        .drop("lane")
    )
    pairs, ties = (
        repartition_by_load(df, pair_counts.count + network.tie_count, *PAIR)
        for df in (pair_counts.rows, network.ties)
    )
    unlisted = to_directed_ties(pairs.join(ties, PAIR, "left").fillna(False)).filter(
        ~F.col("lists")
    )
    top_candidates = top_per_group(
        unlisted, ["user_id"], [F.desc("shared_count"), "friend_id"], k
    )
    return top_candidates.select(
        "user_id", "position", F.col("friend_id").alias("candidate_id"), "shared_count"
    )


def suggestion_candidates(network: Network, k: int, min_shared: int) -> DataFrame:
    """Return candidate pairs with their shared ``celebrities`` count.

    There is one row per non-celebrity (``ordinary``) mutual friend, plus rows for the club matches. For each user and
    intermediary, the intermediary's friends with larger ids are shuffled as one array and exploded only afterwards,
    which bounds the task size. All rows of a pair have the same salt (``lane``), so grouping by pair and ``lane``
    needs no further shuffle.
    """
    eligible_users = with_celebrities(network).filter(
        F.col("friend_count") >= min_shared
    )
    is_fan = F.size("celebrities") >= min_shared
    users = stage(
        eligible_users.select("user_id", "celebrities"), fans=F.count_if(is_fan)
    )

    edges = join_intermediaries(
        network, users.rows, network.friend_counts.filter(~is_celebrity(network))
    )
    estimated_pairs = edges.agg(F.zeroifnull(F.sum("friend_count"))).first()[0] // 2
    neighbors = F.sort_array(F.collect_list(F.struct("user_id", "celebrities"))).alias(
        "guests"
    )
    adjacency = (
        repartition_by_load(edges, estimated_pairs, "friend_id")
        .groupBy("friend_id")
        .agg(neighbors)
    )
    neighbor_lists = adjacency.select(
        F.col("guests.user_id").alias("ids"), F.col("guests.celebrities").alias("known")
    )
    pos = F.col("seat")
    candidates = neighbor_lists.select(
        "ids", "known", F.posexplode("ids").alias("seat", "user_a")
    ).select(
        "user_a",
        F.get("known", pos).alias("celebrities_a"),
        *[
            F.slice(name, pos + 2, F.size("ids")).alias(name)
            for name in ("ids", "known")
        ],
        F.lit(None).cast("int").alias("celebrities"),
    )
    pair_bounds = edges.select(
        F.col("user_id").alias("user_a"), (F.col("friend_count") - 1).alias("reach")
    )
    if users.metrics["fans"]:
        # Fetch enough top matches to leave k after excluding the user and everyone they already list.
        match_limits = network.degrees.select(
            "user_id", (F.col("lists_count") + k + 1).alias("need")
        )
        fans = stage(users.rows.filter(is_fan).join(match_limits, "user_id"))
        celebrity_matches = stage(_top_matches_by_celebrities(fans, min_shared))
        candidates = union_all(
            candidates,
            celebrity_matches.rows.withColumn("ids", F.array("user_b")).drop("user_b"),
        )
        pair_bounds = union_all(
            pair_bounds,
            celebrity_matches.rows.select("user_a", F.lit(1).alias("reach")),
        )
        estimated_pairs += celebrity_matches.count
    pairs = _repartition_candidates(candidates, pair_bounds, estimated_pairs).select(
        "*", F.posexplode("ids").alias("seat", "user_b")
    )
    celebrity_count = F.coalesce("celebrities", F.size(common_celebrities())).alias(
        "celebrities"
    )
    ordinary_count = F.col("celebrities").isNull().cast("int").alias("ordinary")
    return pairs.withColumn("celebrities_b", F.get("known", pos)).select(
        *PAIR, "lane", celebrity_count, ordinary_count
    )


def _repartition_candidates(
    candidates: DataFrame, pair_bounds: DataFrame, estimated_pairs: int
) -> DataFrame:
    """Repartition ``candidates`` by ``user_a`` and a salt (``lane``), which is 0 except for skewed users.

    A user is skewed if their total ``reach``, an upper bound on their pair count, exceeds the per-task row limit,
    as when a celebrity pairs with much of the network. Their candidate arrays are exploded into single pairs, each
    salted with the other user's id.
    """
    totals = pair_bounds.groupBy("user_a").agg(F.sum("reach").alias("reach"))
    skewed_users = stage(
        totals.filter(F.col("reach") > TASK_ROWS.get(candidates.sparkSession))
    )
    if not skewed_users.count:
        return repartition_by_load(candidates, estimated_pairs, "user_a").withColumn(
            "lane", F.lit(0).cast("bigint")
        )
    pos = F.col("at")
    ids_to_explode = F.when(F.col("reach").isNotNull(), F.col("ids"))
    sliced_arrays = {
        name: F.coalesce(F.slice(name, pos + 1, 1), name) for name in ("ids", "known")
    }
    salted = (
        join_counted(
            candidates, skewed_users.rows, skewed_users.count, "user_a", "left"
        )
        .select("*", F.posexplode_outer(ids_to_explode).alias("at", "other"))
        .withColumns(sliced_arrays)
        .select(*candidates.columns, F.zeroifnull("other").alias("lane"))
    )
    return repartition_by_load(salted, estimated_pairs, "user_a", "lane")


def _rank_within_group(staged: Staged, group_key: str, *order_by: str) -> DataFrame:
    hot_keys = HotKeys.find(staged.rows, group_key, at_most=staged.count)
    return (
        OrderedGroups.of(staged.rows, [group_key], order_by, hot_keys)
        .numbered("seat")
        .rows
    )


def _top_matches_by_celebrities(fans: Staged, min_shared: int) -> DataFrame:
    """Pair each fan with their top ``need`` users by shared celebrity count, breaking ties by the smaller id."""
    circles = stage(
        fans.rows.groupBy("celebrities").agg(
            F.min("user_id").alias("circle"),
            F.count("*").alias("members"),
            F.max("need").alias("need"),
        )
    )
    hot_keys = HotKeys.find(fans.rows, "celebrities", at_most=fans.count)
    members = stage(
        hot_keys.join(
            fans.rows, circles.rows.select("celebrities", "circle"), "celebrities"
        )
    )

    ranked_members = _rank_within_group(members, "circle", "user_id")
    partners = ranked_members.select("circle", "seat", "user_id").toDF(
        "partner", "seat", "friend_id"
    )
    matches = join_first_n_per_group(
        _candidate_celebrity_sets(circles, min_shared),
        partners,
        ["partner"],
        F.least("need", "members"),
    )
    matches = stage(
        matches.select("circle", "friend_id", (-F.col("common")).alias("fewer"))
    )
    match_counts = matches.rows.groupBy("circle").count()

    requests = HotKeys.find(members.rows, "circle", at_most=members.count).join(
        members.rows, match_counts, "circle"
    )
    ranked_matches = _rank_within_group(matches, "circle", "fewer", "friend_id")
    top_matches = join_first_n_per_group(
        requests.drop("celebrities"),
        ranked_matches,
        ["circle"],
        F.least("need", "count"),
    )
    non_self_matches = top_matches.filter(F.col("user_id") != F.col("friend_id"))
    return non_self_matches.select(
        *ordered_pair(*LISTING), (-F.col("fewer")).alias("celebrities")
    )


def _candidate_celebrity_sets(circles: Staged, min_shared: int) -> DataFrame:
    """Return each ``partner`` circle that may hold a top match for a ``circle``, with their ``common`` celebrity count.

    Each iteration extends the celebrity subsets (``club``) by one celebrity. In a large club, a circle is joined only
    to the first few circles and continues to the larger subsets. Once generating all pairs in a club is cheaper than
    extending it, the club is fully paired and not extended further.
    """
    remaining = F.col("rest")
    match_limit = F.col("need")
    circle_count = F.col("circle_count")
    frontier = circles.rows.withColumns(
        {"club": empty_id_array(), "rest": F.col("celebrities")}
    )
    results = []
    while True:
        subsets = stage(
            frontier.select("*", F.posexplode(remaining).alias("at", "next"))
            .withColumn("club", F.array_append("club", F.col("next")))
            .withColumn("rest", F.slice(remaining, F.col("at") + 2, F.size(remaining)))
            .filter(F.size("club") + F.size(remaining) >= min_shared)
            .select(*circles.rows.columns, "club", remaining)
        )
        if not subsets.count:
            return union_all(*results).filter(F.col("common") >= min_shared).distinct()

        expansion_cost = F.avg(match_limit * F.pow(2, F.size(remaining)))
        stats = subsets.rows.groupBy("club").agg(
            F.count("*").alias("circle_count"), expansion_cost.alias("work_ahead")
        )
        with_stats = materialize(
            HotKeys.find(subsets.rows, "club", at_most=subsets.count).join(
                subsets.rows, stats, "club"
            )
        )
        is_small = circle_count <= F.col("work_ahead")
        max_rank = F.when(is_small, circle_count).when(
            F.size("club") >= min_shared, F.least(match_limit, circle_count)
        )

        requests = with_stats.select(
            "club",
            "circle",
            match_limit,
            F.col("celebrities").alias("celebrities_a"),
            max_rank.alias("seats"),
        )
        ranked = _rank_within_group(subsets, "club", "circle").select(
            "club", "seat", "members", "circle", "celebrities"
        )
        ranked = ranked.withColumnsRenamed(
            {"circle": "partner", "celebrities": "celebrities_b"}
        )
        pairs = join_first_n_per_group(requests, ranked, ["club"], F.col("seats"))
        results.append(
            pairs.select(
                "circle",
                match_limit,
                "partner",
                "members",
                F.size(common_celebrities()).alias("common"),
            )
        )
        frontier = with_stats.filter(~is_small)
