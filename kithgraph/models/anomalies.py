"""Unsupervised anomaly scoring for fake account detection."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.dates import period_number
from kithgraph.maintenance.changes import friend_adds
from kithgraph.operators.demographics import median_friend_ages
from kithgraph.operators.edges import to_directed_ties
from kithgraph.operators.network import Network
from kithgraph.operators.profiles import known_ages
from kithgraph.plans.hot_keys import broadcast_if_small
from kithgraph.plans.scratch import materialize, stage
from kithgraph.plans.union import union_all

ANOMALY_SIGNALS = ("unreturned_share", "isolated_share", "add_burst", "age_oddness")

# Smooth ratios by adding this many normal listings to each denominator, so that 1 out of 1 scores low.
_SMOOTHING_COUNT = 5
_PLAUSIBLE_AGE_RANGE = (13, 100)
_LEVELS_PER_DOUBLING = 8


def compute_anomaly_signals(
    network: Network, profiles: DataFrame, friend_changes: DataFrame, as_of: date
) -> DataFrame:
    """Compute the `ANOMALY_SIGNALS` of every account with a profile, a link or an add. 0 means no anomaly.

    The signals use ratios rather than raw counts, since a genuine popular account has high counts throughout.

    * ``unreturned_share``: fraction of listed users who don't list the account back.
    * ``isolated_share``: fraction of listed users who have no friend in common with the account.
    * ``add_burst``: users added beyond the first in the account's peak hour, times that hour's share of its adds.
    * ``age_oddness``: years outside the plausible age range or from the friends' median age, whichever is greater.
    """

    def smoothed_ratio(condition: Column) -> Column:
        return F.count_if(condition) / (F.count("*") + _SMOOTHING_COUNT)

    ties = network.friend_index.overlap(
        network.ties.filter(F.col("user_a") != F.col("user_b")), network.hubs
    )
    listings = to_directed_ties(ties.counts()).filter("lists")
    listing_signals = listings.groupBy("user_id").agg(
        smoothed_ratio(~F.col("returned")).alias("unreturned_share"),
        smoothed_ratio(F.col("shared_count") == 0).alias("isolated_share"),
    )
    peak_adds = F.max("added")
    burst_signals = (
        friend_adds(friend_changes)
        .groupBy("user_id", period_number("changed_at", timedelta(hours=1)))
        .agg(F.count_distinct("friend_id").alias("added"))
        .groupBy("user_id")
        .agg(((peak_adds - 1) * (peak_adds / F.sum("added"))).alias("add_burst"))
    )

    ages = materialize(known_ages(profiles, as_of))
    age = F.col("age")
    friend_age_gap = F.when(
        F.col("known_count") >= 3, F.abs(age - F.col("median_friend_age"))
    )
    age_deviation = F.greatest(
        friend_age_gap, _PLAUSIBLE_AGE_RANGE[0] - age, age - _PLAUSIBLE_AGE_RANGE[1]
    ).alias("age_oddness")
    age_signals = ages.join(
        median_friend_ages(network, ages), "user_id", "left"
    ).select("user_id", age_deviation)

    signals = union_all(
        profiles.select("user_id"),
        network.degrees.select("user_id"),
        listing_signals,
        burst_signals,
        age_signals,
    )
    return signals.groupBy("user_id").agg(
        *[
            F.greatest(F.max(signal), F.lit(0.0)).alias(signal)
            for signal in ANOMALY_SIGNALS
        ]
    )


def suspicious_accounts(
    network: Network, profiles: DataFrame, friend_changes: DataFrame, as_of: date
) -> DataFrame:
    """Return each account's signals, anomaly score (``suspicion``) and top contributing signal (``main_sign``).

    The baseline is each signal's empirical distribution over all accounts (based on ECOD; Li et al., 2022).
    A signal contributes 1 if one account in ten shows it at least as strongly, 2 for one in a hundred,
    and so on. No thresholds are needed, and a few extreme outliers cannot mask the others.
    """
    signals = materialize(
        compute_anomaly_signals(network, profiles, friend_changes, as_of)
    )
    level = F.ceil(_LEVELS_PER_DOUBLING * F.log2(1 + 100 * F.col("strength")))
    levels = signals.unpivot(
        "user_id", list(ANOMALY_SIGNALS), "sign", "strength"
    ).select("user_id", "sign", level.alias("level"))

    # Levels are log-scale bins, so each window partition has at most a few hundred rows.
    signal_window = Window.partitionBy("sign")
    tail_score = F.log10(
        F.sum("count").over(signal_window)
        / F.sum("count").over(signal_window.orderBy(F.desc("level")))
    )
    level_scores = stage(
        levels.groupBy("sign", "level")
        .count()
        .select("sign", "level", tail_score.alias("surprise"))
    )

    top_signal = F.max(F.when(F.col("surprise") > 0, F.struct("surprise", "sign")))[
        "sign"
    ]
    signal_scores = levels.join(
        broadcast_if_small(level_scores.rows, level_scores.count), ["sign", "level"]
    )
    scores = signal_scores.groupBy("user_id").agg(
        F.sum("surprise").alias("suspicion"), top_signal.alias("main_sign")
    )
    return signals.join(scores, "user_id")
