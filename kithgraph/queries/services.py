"""Queries for user activity feeds, external data releases and the lookup conversion funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithgraph.jobs import feeds, release
from kithgraph.maintenance import funnel
from kithgraph.queries.inputs import Inputs
from kithgraph.queries.views import with_table_views


def build_friend_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's feed of the ten latest friend adds and profile updates made by their listed friends."""
    inputs = Inputs(spark, data_dir)
    return feeds.write_friend_feeds(
        inputs.friend_edges,
        inputs.friend_changes,
        inputs.profile_changes,
        inputs.output,
    )


BUILD_FRIEND_FEEDS_SQL = with_table_views(
    """
    WITH events AS (
        (SELECT user_id AS actor_id, change_type, change_id, friend_id AS added_id, changed_at
         FROM valid_friend_changes WHERE user_id <> friend_id
         QUALIFY change_type = 'add'
             AND row_number() OVER (PARTITION BY user_id, friend_id ORDER BY changed_at DESC, change_id DESC) = 1)
        UNION ALL
        SELECT user_id, change_type, change_id, NULL, changed_at
        FROM deciding_profile_changes WHERE change_type = 'upsert')
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY e.changed_at DESC, change_type, change_id DESC))::INT
               AS position,
           e.*
    FROM listings_after JOIN events e ON actor_id = friend_id WHERE user_id <> friend_id QUALIFY position <= 10"""
)


def lookup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily conversion funnel from shared-friend lookups to friend adds to reciprocated adds."""
    inputs = Inputs(spark, data_dir)
    return funnel.daily_funnel(
        funnel.attribute_adds_to_requests(inputs.pair_requests, inputs.friend_changes)
    )


LOOKUP_FUNNEL_SQL = with_table_views("""
    WITH asked AS (SELECT DISTINCT * FROM pair_requests WHERE user_a <> user_b),
    credited AS (
        SELECT request_id, changed_at
        FROM adds JOIN asked ON user_a = user_id AND user_b = friend_id AND requested_at <= changed_at
        QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY requested_at DESC, request_id DESC) = 1),
    outcomes AS (
        SELECT *, EXISTS (
            SELECT * FROM adds WHERE user_id = user_b AND friend_id = user_a AND changed_at >= converted_at) AS returned
        FROM asked LEFT JOIN (SELECT request_id, min(changed_at) AS converted_at FROM credited GROUP BY ALL)
        USING (request_id))
    SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day,
           CASE invited WHEN true THEN 'yes' WHEN false THEN 'no' ELSE 'unknown' END AS invitation,
           count(*) AS request_count, count(converted_at) AS converted_count,
           count(*) FILTER (returned) AS reciprocated_count,
           avg(epoch_us(converted_at) - epoch_us(requested_at)) / 1e6 AS avg_wait_seconds
    FROM outcomes GROUP BY 1, 2""")


def release_pseudonymous_network(
    spark: SparkSession, data_dir: str, secret: str = "trial run"
) -> DataFrame:
    """Return the per-user data that a pseudonymized release of the network would expose.

    The default secret is insecure. A real release needs its own secret, which the ``release`` command requires.
    """
    inputs = Inputs(spark, data_dir)
    return release.publish_anonymized_network(
        inputs.network,
        inputs.profiles,
        f"{inputs.output}/release",
        f"{inputs.output}/key",
        secret,
    )
