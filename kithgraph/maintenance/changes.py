"""Validation and filtering of the friend and profile change logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.edges import LISTING, drop_self_loops
from kithgraph.plans.ranking import latest_per_key

# Sort order for last-write-wins resolution of changes to the same key.
CHANGE_ORDER = ["changed_at", "change_id"]


def is_valid_friend_change() -> Column:
    is_known_type = F.col("change_type").isin("add", "remove").eqNullSafe(True)
    return is_known_type & F.col("user_id").isNotNull() & F.col("friend_id").isNotNull()


def valid_friend_changes(friend_changes: DataFrame) -> DataFrame:
    """Return adds and removals with both ids non-null. ``present`` is true if the listing exists afterwards."""
    return friend_changes.filter(is_valid_friend_change()).withColumn(
        "present", F.col("change_type") == "add"
    )


def friend_adds(friend_changes: DataFrame) -> DataFrame:
    """Return friend add events, excluding self-loops."""
    return (
        drop_self_loops(friend_changes)
        .filter(F.col("change_type") == "add")
        .select(*LISTING, *CHANGE_ORDER)
    )


def valid_profile_changes(profile_changes: DataFrame) -> DataFrame:
    """Return upserts and deletes with a non-null ``user_id``. ``present`` is true if the profile exists afterwards."""
    valid_df = profile_changes.filter(
        F.col("user_id").isNotNull() & F.col("change_type").isin("upsert", "delete")
    )
    return valid_df.withColumn("present", F.col("change_type") == "upsert")


def latest_profile_changes(profile_changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each user."""
    return latest_per_key(
        valid_profile_changes(profile_changes), ["user_id"], CHANGE_ORDER
    )


def as_initial_state(df: DataFrame) -> DataFrame:
    """Mark rows as ``present``, with null change metadata so that they precede all changes."""
    null_change_cols = {
        "changed_at": F.lit(None).cast("timestamp"),
        "change_id": F.lit(None).cast("bigint"),
    }
    return df.withColumns({"present": F.lit(True), **null_change_cols})
