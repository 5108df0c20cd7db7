"""Compute the average age of each user's listed friends and rank users by it."""

from __future__ import annotations

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.edges import drop_empty
from kithgraph.operators.network import Network
from kithgraph.operators.profiles import known_ages, project_profiles, with_age
from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.ordered import OrderedGroups
from kithgraph.plans.scratch import materialize

SUMMARY_FIELDS = ("first_name", "age", "address", "city", "state")

MissingAgeStrategy = Literal["skip", "carry"]


def attach_friend_ages(
    entries: DataFrame, profiles: DataFrame, as_of: date | None, hubs: HotKeys
) -> DataFrame:
    """Add ``friend_age`` to every entry, null if the friend has no profile or no birth date."""
    ages = known_ages(profiles, as_of).withColumnRenamed("age", "friend_age")
    return hubs.attach(entries, ages, "friend_id", how="left").select(
        *entries.columns, "friend_age"
    )


def carry_forward_age(entries_with_age: DataFrame, hubs: HotKeys) -> DataFrame:
    """Add ``carried_age`` by forward-filling ``friend_age`` within each list. Leading nulls become 0."""
    friend_lists = OrderedGroups.of(
        entries_with_age, ["user_id"], ["pos", "friend_id"], hubs
    )
    with_previous = friend_lists.previous("carried_age", F.col("friend_age")).rows
    return with_previous.withColumn(
        "carried_age", F.coalesce("friend_age", "carried_age", F.lit(0))
    )


def average_friend_age(
    network: Network,
    profiles: DataFrame,
    as_of: date | None = None,
    missing: MissingAgeStrategy = "skip",
) -> DataFrame:
    """Compute ``avg_friend_age`` for every user with a list entry, including duplicate entries and self-loops.

    With ``missing="skip"``, unknown ages are ignored, and the average is null if all are
    unknown. With ``"carry"``, they are forward-filled by `carry_forward_age`.
    """
    if missing not in ("skip", "carry"):
        raise ValueError(f"missing must be 'skip' or 'carry', not {missing!r}")
    entries = attach_friend_ages(network.entries, profiles, as_of, network.hubs)
    if missing == "carry":
        # Hub lists are scanned separately from the rest, so materialize to avoid running the age join twice.
        entries = materialize(entries) if network.hubs else entries
        entries = carry_forward_age(entries, network.hubs).withColumn(
            "friend_age", F.col("carried_age")
        )
    return entries.groupBy("user_id").agg(F.avg("friend_age").alias("avg_friend_age"))


def join_users(profiles: DataFrame, list_stats: DataFrame) -> DataFrame:
    """Full outer join two per-user tables. For unmatched users, every column except ``user_id`` is null."""
    joined = profiles.withColumn("_has_profile", F.lit(True)).join(
        list_stats.withColumn("_has_list", F.lit(True)), "user_id", "full_outer"
    )
    is_matched = F.col("_has_profile") & F.col("_has_list")
    value_cols = [
        name for name in profiles.columns + list_stats.columns if name != "user_id"
    ]
    return joined.select(
        "user_id", *[F.when(is_matched, F.col(name)).alias(name) for name in value_cols]
    )


def friend_age_summary(
    network: Network,
    profiles: DataFrame,
    as_of: date | None = None,
    missing: MissingAgeStrategy = "skip",
) -> DataFrame:
    """Return each user's name, age and address with their `average_friend_age`.

    Every user with a profile or a friend list gets a row. If either is missing, only ``user_id`` is populated.
    """
    as_of = as_of or date.today()
    user_attrs = project_profiles(with_age(profiles, as_of), SUMMARY_FIELDS)
    return join_users(user_attrs, average_friend_age(network, profiles, as_of, missing))


def order_by_friend_age(summary: DataFrame) -> OrderedGroups:
    """Range-partition and sort users by descending ``avg_friend_age``, dropping null averages."""
    with_sort_key = drop_empty(summary, "avg_friend_age").withColumn(
        "_younger", -F.col("avg_friend_age")
    )
    return OrderedGroups.whole(with_sort_key, ["_younger", "user_id"])


def rank_by_friend_age(summary: DataFrame, also_within: str | None = None) -> DataFrame:
    """Rank users with a non-null average, highest first, as a one-based ``position``. Break ties by ascending id.

    ``also_within="state"`` also adds ``state_position``, which is null when the state is null.
    Neither the global ranking nor any one state's ranking is forced into a single task.
    """
    ranking = order_by_friend_age(summary).numbered("position")
    if also_within is None:
        return ranking.rows.select("position", *summary.columns)
    group_rank = F.when(F.col(also_within).isNotNull(), F.col("_place")).alias(
        f"{also_within}_position"
    )
    return (
        ranking.within(also_within)
        .numbered("_place")
        .rows.select("position", *summary.columns, group_rank)
    )
