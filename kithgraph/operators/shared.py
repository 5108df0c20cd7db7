"""Compute shared friends for all friendships or for requested user pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.graph.shared_counts import count_shared_friends_by_triangles
from kithgraph.operators.edges import LISTING, PAIR, canonical_pairs, requested_users
from kithgraph.operators.list_index import ListIndex, Overlap, intersect_friends
from kithgraph.operators.network import Network
from kithgraph.operators.profiles import attach_profiles, project_profiles
from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.ranking import top_k, top_per_group
from kithgraph.plans.scratch import stage
from kithgraph.settings import BROADCAST_ROWS
from kithgraph.settings import TASK_ROWS


def reciprocal_pairs(network: Network) -> DataFrame:
    """Return pairs of users who list each other, with aligned chunks of their adjacency lists."""
    return network.listing_index.lookup_pair_lists(network.friendships)


def _reciprocal_overlap(network: Network) -> Overlap:
    return Overlap(
        intersect_friends(reciprocal_pairs(network).drop("size_a", "size_b"))
    ).third_parties()


def shared_friends(network: Network, sort_key: Column | None = None) -> DataFrame:
    """Return each reciprocal pair with ``shared``, the other users in both lists, sorted ascending.

    Edges to a shared friend need not be reciprocated. Pairs with no shared friends are dropped.
    ``sort_key`` is an optional expression over the pair used to sort the result.
    """
    overlap = _reciprocal_overlap(network)
    return overlap.lists() if sort_key is None else overlap.sorted_lists(sort_key)


def with_shared_friends(
    network: Network, pairs: DataFrame, max_pairs: int
) -> DataFrame:
    """Add ``shared`` to an input of at most ``max_pairs`` friend pairs, using only those users' lists."""
    users = pairs.select(F.explode(F.array(*PAIR)).alias("user_id")).distinct()
    overlap = network.listing_index.restricted(users, 2 * max_pairs).overlap(pairs)
    return overlap.third_parties().lists().drop("size_a", "size_b")


def shared_friend_counts(network: Network) -> DataFrame:
    """Like `shared_friends`, but return only ``shared_count``, which shuffles much less data.

    Networks too large for one task use triangle counting, which takes more stages but far less work.
    """
    if (
        network.tie_count > TASK_ROWS.get(network.spark)
        and dict(network.ties.dtypes)["user_a"] == "bigint"
    ):
        return count_shared_friends_by_triangles(network.ties, network.tie_count)
    return _reciprocal_overlap(network).counts()


def with_shared_count(pairs: DataFrame) -> DataFrame:
    """Add the size of ``shared`` as ``shared_count``, or 0 if the array is null."""
    return pairs.withColumn(
        "shared_count", F.coalesce(F.array_size("shared"), F.lit(0)).cast("bigint")
    )


def top_shared_pairs(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` pairs by ``shared_count``, ranked in ``position``. Ties are broken by smaller ids."""
    return top_k(pairs, "shared_count", k, ties=PAIR)


def top_pairs_per_city(network: Network, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Return each city's top ``k`` resident friend pairs by shared friend count. Shared friends may live anywhere."""
    locations = project_profiles(profiles, ["state", "city"]).dropna()
    same_city_pairs = (
        network.hubs.attach_to_pair(network.friendships, locations)
        .filter(
            (F.col("state_a") == F.col("state_b"))
            & (F.col("city_a") == F.col("city_b"))
        )
        .select(F.col("state_a").alias("state"), F.col("city_a").alias("city"), *PAIR)
    )
    counts = network.listing_index.overlap(same_city_pairs).third_parties().counts()
    top_pairs = top_per_group(
        counts, ["state", "city"], [F.desc("shared_count"), *PAIR], k
    )
    return top_pairs.select("state", "city", "position", *PAIR, "shared_count")


def _requested_overlap(network: Network, requests: DataFrame) -> Overlap:
    """Intersect the requested pairs' lists, prefiltering edges with a broadcast semi join if the user set is small."""
    users, hot_keys = requested_users(requests)
    edges = network.edges.select(LISTING).dropna()
    if users.count <= BROADCAST_ROWS.get(network.spark):
        edges = edges.join(F.broadcast(users.rows), "user_id", "left_semi")
    return ListIndex.build(edges, has_repeats=True).overlap(
        canonical_pairs(requests), hot_keys
    )


def common_friends(
    network: Network, requests: DataFrame, sort_key: Column | None = None
) -> DataFrame:
    """Return both list sizes and the list intersection, ``shared``, for each distinct requested pair.

    The users need not be friends, and either can appear in ``shared`` through a self-loop. A pair is
    included, even with an empty intersection, if at least one of its lists is non-empty. ``sort_key`` is an
    optional expression over the pair used to sort the result.
    """
    overlap = _requested_overlap(network, requests)
    intersections = (
        overlap.lists() if sort_key is None else overlap.sorted_lists(sort_key)
    )
    return intersections.filter(F.col("size_a") + F.col("size_b") > 0)


def common_friend_ids(network: Network, requests: DataFrame) -> DataFrame:
    """Like `common_friends`, but return one row per pair and shared ``friend_id`` to avoid collecting lists."""
    return _requested_overlap(network, requests).ids()


def distinct_pair_friends(pairs: DataFrame) -> DataFrame:
    """Explode ``shared`` into one row per pair and distinct ``friend_id``."""
    return pairs.withColumn("friend_id", F.explode(F.array_distinct("shared"))).drop(
        "shared"
    )


def with_friend_profiles(
    pair_friends: DataFrame, profiles: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Join profile fields to shared friends. Skew depends on the pairs, so hot keys are detected from the input."""
    staged = stage(pair_friends)
    return attach_profiles(
        staged.rows,
        profiles,
        fields,
        HotKeys.find(staged.rows, "friend_id", at_most=staged.count),
    )


def collect_details(friend_profiles: DataFrame, per: Sequence[str] = PAIR) -> DataFrame:
    """Aggregate by the ``per`` columns into ``detail_count`` and ``details``, e.g. ``[ Ona: Velby, Tor: Irwick]``.

    Labels are sorted by friend id, and a null name or city is formatted as an empty string.
    """
    label = F.concat_ws("", F.lit(" "), "first_name", F.lit(": "), "city")
    labels = F.sort_array(F.collect_list(F.struct("friend_id", label.alias("label"))))[
        "label"
    ]
    details = F.concat(F.lit("["), F.array_join(labels, ","), F.lit("]"))
    return friend_profiles.groupBy(*per).agg(
        F.count("*").alias("detail_count"), details.alias("details")
    )


def common_friend_details(pair_friends: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the names and cities of each pair's shared friends, given one row per pair and ``friend_id``.

    Friends without a profile are dropped, as are pairs with no remaining shared friends.
    """
    return collect_details(
        with_friend_profiles(pair_friends, profiles, ["first_name", "city"])
    )


def shared_friend_cities(pair_friends: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the most common city among each pair's shared friends. Ties are broken by ascending state and city."""
    locations = with_friend_profiles(
        pair_friends, profiles.dropna(subset=["state", "city"]), ["state", "city"]
    )
    top_city = F.min(F.struct((-F.col("residents")).alias("fewer"), "state", "city"))
    return (
        locations.groupBy(*PAIR, "state", "city")
        .agg(F.count("*").alias("residents"))
        .groupBy(PAIR)
        .agg(
            F.sum("residents").alias("located_count"),
            top_city["state"].alias("state"),
            top_city["city"].alias("city"),
            F.max("residents").alias("city_count"),
        )
    )
