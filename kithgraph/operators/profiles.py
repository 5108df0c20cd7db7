"""Select the latest user profiles, compute ages, and enrich rows with profile fields."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.dates import age_on
from kithgraph.operators.edges import drop_empty
from kithgraph.plans.hot_keys import HotKeys


def current_profiles(user_profiles: DataFrame) -> DataFrame:
    """Return the latest profile for each user, by highest ``row_no``.

    Aggregating each field separately lets Spark prune unused columns from the scan.
    """
    fields = [
        name for name in user_profiles.columns if name not in ("row_no", "user_id")
    ]
    return user_profiles.groupBy("user_id").agg(
        *[F.max_by(name, "row_no").alias(name) for name in fields]
    )


def project_profiles(profiles: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select ``user_id`` and the given fields."""
    return profiles.select("user_id", *fields)


def with_age(profiles: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``age`` in completed years on ``as_of`` (default: today), or null if the birth date is missing."""
    return profiles.withColumn(
        "age", age_on(F.col("birth_date"), as_of or date.today())
    )


def known_ages(profiles: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return ``user_id`` and ``age`` for users with a birth date."""
    return project_profiles(
        with_age(drop_empty(profiles, "birth_date"), as_of), ["age"]
    )


def attach_profiles(
    df: DataFrame,
    profiles: DataFrame,
    fields: Sequence[str],
    hot_keys: HotKeys,
    join_key: str = "friend_id",
) -> DataFrame:
    """Join profile ``fields`` on the user id in ``join_key``. Rows without a matching profile are dropped.

    The profile table grows with the network, so it never gets a broadcast hint. Spark broadcasts
    whichever side its size statistics show to be small enough.
    """
    return hot_keys.attach(df, project_profiles(profiles, fields), join_key)
