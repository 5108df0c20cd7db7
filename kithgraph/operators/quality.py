"""Data quality checks for anomalies that would distort reports, and reconciliation between sources."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.edges import LISTING, drop_empty
from kithgraph.plans.scratch import stage
from kithgraph.plans.sizing import repartition_by_load


def reconcile_lists(text_edges: DataFrame, table_edges: DataFrame) -> DataFrame:
    """Return match and mismatch counts for users whose friend id sets differ between text export and typed table."""
    in_text = F.col("in_text")
    in_table = F.col("in_table")
    tagged_text = text_edges.select(*LISTING, F.lit(True).alias("from_text"))
    entries = stage(
        drop_empty(
            tagged_text.union(table_edges.select(*LISTING, F.lit(False))), "friend_id"
        )
    )
    # Duplicate edges are rare within one input file, so map-side aggregation would only waste memory.
    return (
        repartition_by_load(entries.rows, entries.count, *LISTING)
        .groupBy(LISTING)
        .agg(
            F.bool_or("from_text").alias("in_text"),
            F.bool_or(~F.col("from_text")).alias("in_table"),
        )
        .groupBy("user_id")
        .agg(
            F.count_if(in_text & in_table).alias("in_both"),
            F.count_if(~in_table).alias("only_text"),
            F.count_if(~in_text).alias("only_table"),
        )
        .filter(F.col("only_text") + F.col("only_table") > 0)
    )


def audit_users(
    edges: DataFrame, user_profiles: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Report missing, duplicate or invalid profiles and list entries, with one row per user id and ``finding``.

    Expects raw profiles rather than deduplicated ones, since it reports users with multiple profiles.
    """
    has_friend_id = F.col("friend_id").isNotNull()
    listings = edges.groupBy(LISTING).agg(
        (F.min("pos") < F.max("pos")).alias("repeated")
    )
    # List checks apply to an edge's source user. The target is included only to record that its id exists.
    endpoints = listings.select(
        F.posexplode(F.array(*LISTING)).alias("side", "id"), "*"
    ).dropna(subset=["id"])
    is_source = F.col("side") == 0
    list_flags = endpoints.groupBy(F.col("id").alias("user_id")).agg(
        F.bool_or(is_source & has_friend_id).alias("has_list"),
        F.bool_or(is_source & ~has_friend_id).alias("null_entry"),
        F.bool_or(F.col("user_id") == F.col("friend_id")).alias("lists_self"),
        F.bool_or(is_source & has_friend_id & F.col("repeated")).alias(
            "repeated_friend"
        ),
    )
    profiles = user_profiles.groupBy("user_id").agg(
        F.count("*").alias("profile_count"),
        F.max_by("birth_date", "row_no").alias("birth_date"),
    )
    checks = {
        "no_profile": F.col("profile_count").isNull(),
        "several_profiles": F.col("profile_count") > 1,
        "no_birth_date": F.col("profile_count").isNotNull()
        & F.col("birth_date").isNull(),
        "future_birth_date": F.col("birth_date") > F.lit(as_of or date.today()),
        "no_list": ~F.col("has_list").eqNullSafe(True),
        "null_entry": F.col("null_entry"),
        "lists_self": F.col("lists_self"),
        "repeated_friend": F.col("repeated_friend"),
    }
    findings = F.explode(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return (
        list_flags.join(profiles, "user_id", "full_outer")
        .select("user_id", findings.alias("finding"))
        .dropna()
    )
