"""Friendship statistics by age and location."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.dates import next_birthday
from kithgraph.operators.edges import LISTING, drop_empty, listed_others, select_users
from kithgraph.operators.friend_ages import average_friend_age
from kithgraph.operators.network import Network
from kithgraph.operators.profiles import (
    attach_profiles,
    known_ages,
    project_profiles,
    with_age,
)
from kithgraph.plans.ranking import top_per_group


def age_histograms(friend_ages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per user and friend ``age``, with cumulative counts.

    Pre-aggregating reduces each list to its distinct ages, which keeps the per-user window partitions small.
    """
    user_window = Window.partitionBy("user_id")
    return (
        friend_ages.groupBy("user_id", "age")
        .agg(F.count("*").alias("friends"), *extra_aggs)
        .withColumns(
            {
                "up_to_here": F.sum("friends").over(user_window.orderBy("age")),
                "known_count": F.sum("friends").over(user_window),
                "age_sum": F.sum(F.col("friends") * F.col("age")).over(user_window),
            }
        )
    )


def median_age() -> Column:
    """Aggregate `age_histograms` to the exact median, averaging the two middle values for an even count."""
    doubled = F.col("up_to_here") * 2
    count = F.col("known_count")
    return (
        F.min(F.when(doubled >= count, F.col("age")))
        + F.min(F.when(doubled > count, F.col("age")))
    ) / 2


def friend_age_spread(
    network: Network, profiles: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the min, median, max and standard deviation of the ages in each user's list, and the oldest friend."""
    profiles_with_age = with_age(drop_empty(profiles, "birth_date"), as_of)
    friends = attach_profiles(
        listed_others(network.edges),
        profiles_with_age,
        ["age", "birth_date"],
        network.hubs,
    )
    histograms = age_histograms(
        friends, F.min(F.struct("birth_date", "friend_id")).alias("oldest")
    )
    squared_deviation = (F.col("age") - F.col("age_sum") / F.col("known_count")) ** 2
    return histograms.groupBy("user_id").agg(
        F.sum("friends").alias("known_count"),
        F.min("age").alias("min_age"),
        median_age().alias("median_age"),
        F.max("age").alias("max_age"),
        F.sqrt(F.sum(squared_deviation * F.col("friends")) / F.sum("friends")).alias(
            "age_deviation"
        ),
        F.min("oldest")["friend_id"].alias("oldest_friend_id"),
    )


def median_friend_ages(network: Network, ages: DataFrame) -> DataFrame:
    """Compute ``known_count`` and ``median_friend_age`` over each user's friends present in ``ages``."""
    histograms = age_histograms(network.hubs.attach(network.friends, ages, "friend_id"))
    return histograms.groupBy("user_id").agg(
        F.sum("friends").alias("known_count"), median_age().alias("median_friend_age")
    )


def friend_age_outliers(
    network: Network,
    profiles: DataFrame,
    as_of: date | None = None,
    min_friends: int = 5,
    min_gap: int = 20,
) -> DataFrame:
    """Find users at least ``min_gap`` years from their friends' median age, which may indicate a false birth date."""
    ages = known_ages(profiles, as_of)
    medians = median_friend_ages(network, ages).filter(
        F.col("known_count") >= min_friends
    )
    gaps = ages.join(medians, "user_id").withColumn(
        "age_gap", F.col("age") - F.col("median_friend_age")
    )
    return gaps.filter(F.abs("age_gap") >= min_gap)


def friend_age_by_place(
    network: Network, profiles: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Roll up average user age and average friend age to each ``area`` level: city, state and all.

    Users are weighted equally regardless of list size. Null locations become empty strings.
    """
    residents = project_profiles(
        with_age(profiles, as_of), ["age", "state", "city"]
    ).fillna("")
    users = residents.join(
        average_friend_age(network, profiles, as_of), "user_id"
    ).dropna()
    area = (
        F.when(F.grouping("state") == 1, "all")
        .when(F.grouping("city") == 1, "state")
        .otherwise("city")
    )
    area_stats = users.rollup("state", "city").agg(
        area.alias("area"),
        F.count("*").alias("user_count"),
        F.avg("age").alias("avg_own_age"),
        F.avg("avg_friend_age").alias("avg_friend_age"),
    )
    return area_stats.fillna("").select(
        "area", "state", "city", "user_count", "avg_own_age", "avg_friend_age"
    )


def age_mixing(
    network: Network,
    profiles: DataFrame,
    as_of: date | None = None,
    band_years: int = 10,
) -> DataFrame:
    """Compute the mixing matrix of age bands. A ``lift`` above 1 means more friendships than expected by chance."""
    band = F.col("age") - F.pmod("age", F.lit(band_years))
    bands = known_ages(profiles, as_of).select("user_id", band.alias("band"))
    counts = (
        network.hubs.attach_to_pair(network.friendships, bands)
        .groupBy("band_a", "band_b")
        .count()
    )
    directions = F.stack(F.lit(2), "band_a", "band_b", "band_b", "band_a").alias(
        "user_band", "friend_band"
    )
    directed_counts = counts.select(directions, "count")
    mixing = directed_counts.groupBy("user_band", "friend_band").agg(
        F.sum("count").alias("pair_count")
    )

    # These windows process one row per pair of bands, regardless of network size.
    def total_by(*keys: str) -> Column:
        return F.sum("pair_count").over(Window.partitionBy(*keys))

    band_share = F.col("pair_count") / total_by("user_band")
    return mixing.withColumns(
        {
            "band_share": band_share,
            "lift": band_share / (total_by("friend_band") / total_by()),
        }
    )


def state_connectedness(network: Network, profiles: DataFrame) -> DataFrame:
    """Compute the friendships between each pair of states as a fraction of all possible resident pairs."""
    user_states = project_profiles(profiles, ["state"]).dropna()
    resident_counts = user_states.groupBy("state").count()
    state_pairs = (
        network.hubs.attach_to_pair(network.friendships, user_states)
        .groupBy(
            F.least("state_a", "state_b").alias("state_a"),
            F.greatest("state_a", "state_b").alias("state_b"),
        )
        .agg(F.count("*").alias("friendships"))
        .join(resident_counts.toDF("state_a", "residents_a"), "state_a")
        .join(resident_counts.toDF("state_b", "residents_b"), "state_b")
    )
    a = F.col("residents_a").cast("double")
    b = F.col("residents_b")
    possible_pairs = F.when(
        F.col("state_a") == F.col("state_b"), a * (a - 1) / 2
    ).otherwise(a * b)
    connectedness = (F.col("friendships") / possible_pairs).alias("connectedness")
    return state_pairs.select(
        "state_a", "state_b", "friendships", "residents_a", "residents_b", connectedness
    )


def next_friend_birthdays(
    network: Network, profiles: DataFrame, as_of: date | None = None, k: int = 3
) -> DataFrame:
    """Return the next ``k`` birthdays on or after ``as_of`` in each user's list, with name and upcoming age."""
    as_of = as_of or date.today()
    birthdays = (
        profiles.filter(F.col("birth_date") < F.lit(as_of))
        .withColumn("birthday", next_birthday(F.col("birth_date"), as_of))
        .withColumn("turning_age", F.year("birthday") - F.year("birth_date"))
    )
    fields = ["first_name", "birthday", "turning_age"]
    friends = attach_profiles(
        listed_others(network.edges), birthdays, fields, network.hubs
    )
    upcoming = top_per_group(friends, ["user_id"], ["birthday", "friend_id"], k)
    return upcoming.select("user_id", "position", "friend_id", *fields)


def friend_directory(
    network: Network, profiles: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the friends listed by ``users`` who have a profile, with ``lists_back`` flagging reciprocal listings."""
    links = select_users(network.links, users, network.hubs)
    enriched = attach_profiles(links, profiles, ["first_name", "city"], network.hubs)
    return enriched.select(
        *LISTING, "first_name", "city", F.col("returned").alias("lists_back")
    )
