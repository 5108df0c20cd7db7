"""Impute missing ages by propagating known ages across the friendship graph."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.network import Network
from kithgraph.operators.profiles import known_ages
from kithgraph.plans.scratch import materialize


def impute_missing_ages(
    network: Network, profiles: DataFrame, as_of: date | None = None, steps: int = 10
) -> DataFrame:
    """Return an ``estimated_age`` for every user with a missing age and at least one friend.

    Each of the ``steps`` iterations synchronously sets every estimate to the mean of the friends' current values.
    ``first_round`` is the iteration that first produced an estimate. Both columns are null if none did. Known ages
    are constant, so they are aggregated once and only edges between users with missing ages are reprocessed.
    """
    ages = materialize(known_ages(profiles, as_of))
    edges_from_unknown = network.hubs.join(
        network.friends, ages, "user_id", "left_anti"
    )
    friend_ages = materialize(
        network.hubs.attach(edges_from_unknown, ages, "friend_id", how="left")
    )
    edges_between_unknown = friend_ages.filter(F.col("age").isNull()).drop("age")
    known_totals = materialize(
        friend_ages.groupBy("user_id").agg(
            F.sum("age").cast("double").alias("total"),
            F.count("age").alias("voices"),
            F.when(F.count("age") > 0, 1).alias("first_round"),
        )
    )

    def compute_estimates(totals: DataFrame) -> DataFrame:
        mean = F.try_divide(F.sum("total"), F.sum("voices"))
        return totals.groupBy("user_id").agg(
            mean.alias("estimated_age"), F.min("first_round").alias("first_round")
        )

    estimates = compute_estimates(known_totals)
    for _ in range(steps - 1):
        friend_estimates = network.hubs.attach(
            edges_between_unknown, estimates.dropna(), "friend_id"
        )
        contributions = friend_estimates.select(
            "user_id", "estimated_age", F.lit(1), F.col("first_round") + 1
        )
        estimates = materialize(compute_estimates(known_totals.union(contributions)))
    return estimates
