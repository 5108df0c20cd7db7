"""Conversion funnel from shared-friend lookups to friend adds and reciprocal adds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.dates import utc_day
from kithgraph.maintenance.changes import friend_adds
from kithgraph.operators.edges import PAIR
from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.scratch import materialize, stage
from kithgraph.plans.temporal import as_of_join


def attribute_adds_to_requests(
    requests: DataFrame, friend_changes: DataFrame
) -> DataFrame:
    """Return each distinct request about another user, with ``converted_at`` and a ``reciprocated`` flag.

    Uses last-touch attribution with unlimited lookback: each add is attributed to the user's latest request
    (by time, then id) about the added user, made at or before the add. ``converted_at`` is the time of a request's
    first attributed add, or null. A request is reciprocated if the other user adds the requester at or after that
    time. An as-of join avoids pairing each add with every earlier request.
    """
    non_self_requests = requests.filter(F.col("user_a") != F.col("user_b"))
    unique_requests = materialize(
        non_self_requests.select(
            "request_id", *PAIR, "requested_at", "invited"
        ).distinct()
    )
    adds = materialize(
        friend_adds(friend_changes).drop("change_id").toDF(*PAIR, "added_at").distinct()
    )

    latest_requests = (
        unique_requests.groupBy(*PAIR, "requested_at")
        .agg(F.max("request_id"))
        .toDF(*PAIR, "changed_at", "request_id")
    )
    attributed_adds = as_of_join(
        adds, "added_at", latest_requests, PAIR, ["request_id"]
    ).dropna()
    conversions = stage(
        attributed_adds.groupBy("request_id", *PAIR).agg(
            F.min("added_at").alias("converted_at")
        )
    )

    reverse_adds = (
        adds.groupBy(PAIR).agg(F.max("added_at")).toDF("user_b", "user_a", "replied_at")
    )
    outcomes = HotKeys.find(conversions.rows, *PAIR, at_most=conversions.count).join(
        conversions.rows, reverse_adds, PAIR, "left"
    )
    reciprocated = (
        (F.col("replied_at") >= F.col("converted_at"))
        .eqNullSafe(True)
        .alias("reciprocated")
    )
    return unique_requests.join(outcomes.drop(*PAIR), "request_id", "left").select(
        *unique_requests.columns, "converted_at", reciprocated
    )


def daily_funnel(attributed_requests: DataFrame) -> DataFrame:
    """Aggregate the output of `attribute_adds_to_requests` by UTC request day and ``invitation`` status.

    ``avg_wait_seconds`` is the mean time to conversion, or null if no request converted.
    """
    invitation = (
        F.when(F.col("invited"), "yes")
        .when(~F.col("invited"), "no")
        .otherwise("unknown")
    )
    wait_micros = F.unix_micros("converted_at") - F.unix_micros("requested_at")
    return attributed_requests.groupBy(
        utc_day("requested_at").alias("request_day"), invitation.alias("invitation")
    ).agg(
        F.count("*").alias("request_count"),
        F.count("converted_at").alias("converted_count"),
        F.count_if("reciprocated").alias("reciprocated_count"),
        (F.avg(wait_micros) / 1e6).alias("avg_wait_seconds"),
    )
