"""Point-in-time views of the network, reconstructed from the initial snapshots and the change logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.maintenance.changes import (
    CHANGE_ORDER,
    as_initial_state,
    valid_friend_changes,
    valid_profile_changes,
)
from kithgraph.operators.edges import (
    LISTING,
    PAIR,
    canonical_pairs,
    find_hot_users,
    ordered_pair,
)
from kithgraph.operators.list_index import ListIndex
from kithgraph.operators.network import Network
from kithgraph.operators.shared import collect_details
from kithgraph.operators.structure import friendship_support
from kithgraph.plans.ranking import latest_per_key
from kithgraph.plans.scratch import materialize
from kithgraph.plans.temporal import as_of_join, build_validity_periods


def _build_change_history(
    snapshot: DataFrame, valid_changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union the initial snapshot with its changes, keeping only the last change per key and timestamp."""
    initial_state = as_initial_state(snapshot)
    changes = latest_per_key(
        valid_changes.select(initial_state.columns),
        [*keys, "changed_at"],
        ["change_id"],
    )
    return initial_state.union(changes).drop("change_id")


def _listing_changes(edges: DataFrame, friend_changes: DataFrame) -> DataFrame:
    return _build_change_history(
        edges.select(LISTING).dropna().distinct(),
        valid_friend_changes(friend_changes),
        LISTING,
    )


def _profile_changes(profiles: DataFrame, profile_changes: DataFrame) -> DataFrame:
    return _build_change_history(
        profiles, valid_profile_changes(profile_changes), ["user_id"]
    )


def residence_history(profiles: DataFrame, profile_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per user and stay in a city, numbered by ``stay_no``.

    A stay runs from ``valid_from`` to ``valid_to`` and ends when the user moves or closes their account.
    ``valid_from`` is null for the initial profile, and ``valid_to`` is null for an ongoing stay.
    """
    return build_validity_periods(
        _profile_changes(profiles, profile_changes),
        ["user_id"],
        ["city", "state"],
        "stay_no",
    )


def listing_history(edges: DataFrame, friend_changes: DataFrame) -> DataFrame:
    """Return one row per listing and validity period, numbered by ``period_no``."""
    return build_validity_periods(
        _listing_changes(edges, friend_changes), LISTING, [], "period_no"
    )


def details_at_first_request(
    edges: DataFrame,
    friend_changes: DataFrame,
    profiles: DataFrame,
    profile_changes: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Return the names and cities of each requested pair's shared friends as of the pair's first request.

    Pairs with no results are omitted. The as-of joins only cover ids that both users have listed at some point.
    """
    listings = materialize(_listing_changes(edges, friend_changes))
    first_requests = (
        requests.dropna(subset=PAIR)
        .groupBy(ordered_pair(*PAIR))
        .agg(F.min("requested_at").alias("requested_at"))
    )
    all_time_index = ListIndex.build(
        materialize(listings.filter("present").select(LISTING).distinct())
    )
    candidates = all_time_index.overlap(
        first_requests, find_hot_users(requests, PAIR)
    ).ids()

    candidates_per_user = candidates.withColumn("user_id", F.explode(F.array(*PAIR)))
    shared_at_request = (
        as_of_join(candidates_per_user, "requested_at", listings, LISTING, ["present"])
        .groupBy(candidates.columns)
        .agg(F.count_if("present").alias("listers"))
        .filter(F.col("listers") == 2)
    )
    profile_history = _profile_changes(profiles, profile_changes).withColumnRenamed(
        "user_id", "friend_id"
    )
    enriched_df = as_of_join(
        shared_at_request,
        "requested_at",
        profile_history,
        ["friend_id"],
        ["present", "first_name", "city"],
    )
    return collect_details(enriched_df.filter("present"), per=[*PAIR, "requested_at"])


def friendship_churn(network: Network, friend_changes: DataFrame) -> DataFrame:
    """Compute friendship churn, bucketed by the number of shared friends before the changes.

    ``min_shared`` is each bucket's lower bound: 0 or a power of two. The bucket ends before the next power of two.
    """
    latest_changes = latest_per_key(
        valid_friend_changes(friend_changes), LISTING, CHANGE_ORDER
    )
    ended_pairs = canonical_pairs(
        latest_changes.filter(~F.col("present")), *LISTING
    ).withColumn("ended", F.lit(True))
    power_of_two = F.pow(2, F.length(F.bin("shared_count")) - 1).cast("bigint")
    return (
        friendship_support(network)
        .join(ended_pairs, PAIR, "left")
        .groupBy(F.least("shared_count", power_of_two).alias("min_shared"))
        .agg(F.count("*").alias("friendships"), F.count("ended").alias("ended"))
        .withColumn("ended_share", F.col("ended") / F.col("friendships"))
    )
