"""Approximate percentiles of average friend age."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.friend_ages import average_friend_age
from kithgraph.operators.network import Network
from kithgraph.operators.profiles import project_profiles


def estimate_friend_age_quantiles(
    network: Network,
    profiles: DataFrame,
    as_of: date | None = None,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Return an ``age_estimate`` of users' average friend age per state and percentile, without a full sort.

    Uses mergeable sketches with a relative rank error of at most 1 / ``accuracy``.
    """
    users = (
        project_profiles(profiles, ["state"])
        .join(average_friend_age(network, profiles, as_of), "user_id")
        .dropna()
    )
    state_stats = users.groupBy("state").agg(
        F.count("*").alias("user_count"),
        F.percentile_approx(
            "avg_friend_age", [percent / 100 for percent in percentiles], accuracy
        ).alias("age_estimate"),
    )
    quantiles = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "age_estimate")
    )
    return state_stats.select("state", "user_count", quantiles).select(
        "state", "percent", "user_count", "age_estimate"
    )
