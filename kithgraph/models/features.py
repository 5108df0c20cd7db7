"""Profile similarity features for user pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def encode_profile_attributes(profiles: DataFrame) -> DataFrame:
    """Encode each user's ``state``, ``city`` and birth year (``born``) as integers to reduce shuffle size."""
    state, city = F.col("state"), F.col("city")
    return profiles.select(
        "user_id",
        F.when(state.isNotNull(), F.xxhash64(state)).alias("state"),
        F.when(state.isNotNull() & city.isNotNull(), F.xxhash64(state, city)).alias(
            "city"
        ),
        F.year("birth_date").alias("born"),
    )


def attribute_match(attribute: str) -> Column:
    """Return 1 if the attribute is non-null and equal for both users of a pair, otherwise 0."""
    return F.when(F.col(f"{attribute}_a") == F.col(f"{attribute}_b"), 1.0).otherwise(
        0.0
    )


def age_similarity() -> Column:
    """Return 1 for equal birth years, decaying towards 0 as the gap grows, or 0 if either year is null."""
    return F.zeroifnull(1 / F.sqrt(1 + F.abs(F.col("born_a") - F.col("born_b"))))
