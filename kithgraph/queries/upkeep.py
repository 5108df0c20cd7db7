"""Incremental table maintenance and history queries based on the friend and profile change logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kithgraph.maintenance import erasure, history, merging, profiles
from kithgraph.maintenance.friend_ages import StoredFriendAges
from kithgraph.maintenance.listings import StoredListings, StoredSharedCounts
from kithgraph.operators.profiles import known_ages, project_profiles
from kithgraph.queries import REPORT_DATE, SNAPSHOT_DATE
from kithgraph.queries.inputs import Inputs
from kithgraph.queries.views import age_sql, with_table_views
from kithgraph.sources.store import INITIAL_BATCH
from kithgraph.sources.tables import write_table

_BATCH_PERIOD = timedelta(weeks=1)


def merge_friend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the friend change log into the stored listings in weekly batches and return the result."""
    data = Inputs(spark, data_dir)
    listings = StoredListings(spark, data.output)
    listings.initialize(data.friend_edges)
    listings.apply_log(data.friend_changes, _BATCH_PERIOD)
    return listings.result()


MERGE_FRIEND_CHANGES_SQL = with_table_views(
    "SELECT user_id, friend_id, changed_at AS last_changed_at FROM listings_after"
)


def upsert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply upserts and deletes to the stored profiles in weekly batches and return the result."""
    data = Inputs(spark, data_dir)
    stored_profiles = profiles.StoredProfiles(spark, data.output)
    stored_profiles.initialize(data.profiles)
    stored_profiles.apply_log(data.profile_changes, _BATCH_PERIOD)
    return stored_profiles.result()


UPSERT_PROFILES_SQL = with_table_views(
    "SELECT * EXCLUDE (changed_at), changed_at AS last_changed_at FROM profiles_after"
)


def residence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 history of each user's residence."""
    data = Inputs(spark, data_dir)
    return write_table(
        history.residence_history(data.profiles, data.profile_changes), data.output
    )


RESIDENCE_HISTORY_SQL = with_table_views(
    """
    WITH timeline AS (
        SELECT user_id, NULL::TIMESTAMPTZ AS changed_at, [city, state] AS home FROM profiles
        UNION ALL
        (SELECT user_id, changed_at, CASE WHEN change_type = 'upsert' THEN [city, state] END FROM valid_profile_changes
         QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1)),
    moves AS (
        SELECT * FROM timeline
        QUALIFY home IS DISTINCT FROM lag(home) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST))
    SELECT user_id, (count(home) OVER by_time)::INT AS stay_no, home[1] AS city, home[2] AS state,
           changed_at AS valid_from, lead(changed_at) OVER by_time AS valid_to
    FROM moves WINDOW by_time AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST) QUALIFY home IS NOT NULL"""
)


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's validity intervals for point-in-time reconstruction of friend lists."""
    data = Inputs(spark, data_dir)
    return history.listing_history(data.friend_edges, data.friend_changes)


LISTING_HISTORY_SQL = with_table_views(
    """
    WITH timeline AS (
        SELECT *, NULL::TIMESTAMPTZ AS changed_at, true AS present FROM listings
        UNION ALL
        SELECT user_id, friend_id, changed_at, arg_max(change_type, change_id) = 'add'
        FROM valid_friend_changes GROUP BY 1, 2, 3),
    turns AS (
        SELECT * FROM timeline
        QUALIFY present <> lag(present, 1, false) OVER (
            PARTITION BY user_id, friend_id ORDER BY changed_at NULLS FIRST))
    SELECT user_id, friend_id, (count(*) FILTER (present) OVER by_time)::INT AS period_no,
           changed_at AS valid_from, lead(changed_at) OVER by_time AS valid_to
    FROM turns WINDOW by_time AS (PARTITION BY user_id, friend_id ORDER BY changed_at NULLS FIRST) QUALIFY present"""
)


def details_at_first_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and cities of each requested pair's shared friends as of the pair's first request."""
    data = Inputs(spark, data_dir)
    return history.details_at_first_request(
        data.friend_edges,
        data.friend_changes,
        data.profiles,
        data.profile_changes,
        data.pair_requests,
    )


DETAILS_AT_FIRST_REQUEST_SQL = with_table_views("""
    WITH asked AS (
        SELECT least(r.user_a, r.user_b) AS user_a, greatest(r.user_a, r.user_b) AS user_b,
               min(requested_at) AS requested_at
        FROM pair_requests r WHERE r.user_a <> r.user_b GROUP BY 1, 2),
    sides AS (SELECT *, unnest([user_a, user_b]) AS user_id FROM asked),
    listing_log AS (
        SELECT *, 'add' AS change_type FROM listings UNION ALL BY NAME SELECT * FROM valid_friend_changes),
    profile_log AS (
        SELECT *, 'upsert' AS change_type FROM profiles UNION ALL BY NAME SELECT * FROM valid_profile_changes),
    listed_then AS (
        SELECT user_a, user_b, requested_at, user_id, friend_id FROM sides JOIN listing_log USING (user_id)
        WHERE changed_at IS NULL OR changed_at <= requested_at
        QUALIFY change_type = 'add' AND row_number() OVER (
            PARTITION BY user_a, user_b, user_id, friend_id ORDER BY changed_at DESC, change_id DESC) = 1),
    shared_then AS (
        SELECT user_a, user_b, requested_at, friend_id FROM listed_then GROUP BY ALL HAVING count(*) = 2)
    SELECT user_a, user_b, requested_at, count(*) AS detail_count,
           '[' || string_agg(concat(' ', first_name, ': ', city), ',' ORDER BY friend_id) || ']' AS details
    FROM (SELECT * FROM shared_then JOIN profile_log ON user_id = friend_id
          WHERE changed_at IS NULL OR changed_at <= requested_at
          QUALIFY change_type = 'upsert' AND row_number() OVER (
              PARTITION BY user_a, user_b, friend_id ORDER BY changed_at DESC, change_id DESC) = 1)
    GROUP BY ALL""")


def friendship_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute friendship churn, bucketed by shared-friend count."""
    data = Inputs(spark, data_dir)
    return history.friendship_churn(data.network, data.friend_changes)


FRIENDSHIP_CHURN_SQL = with_table_views(
    """
    WITH friends_after AS (
        SELECT user_id, friend_id, true AS lasted FROM listings_after
        INTERSECT SELECT friend_id, user_id, true FROM listings_after)
    SELECT CASE WHEN shared_count = 0 THEN 0 ELSE 2 ** floor(log2(shared_count)) END::BIGINT AS min_shared,
           count(*) AS friendships, count(*) - count(lasted) AS ended, 1 - count(lasted) / count(*) AS ended_share
    FROM support LEFT JOIN friends_after USING (user_id, friend_id) WHERE user_id < friend_id GROUP BY 1"""
)


def refresh_shared_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply friend changes and return the pairs whose stored shared-friend count changed."""
    data = Inputs(spark, data_dir)
    counts = StoredSharedCounts(spark, data.output)
    counts.initialize(data.friend_edges)
    counts.apply(data.friend_changes, batch_id=0)
    return counts.changes_since(INITIAL_BATCH)


REFRESH_SHARED_FRIENDS_SQL = with_table_views(
    """
    SELECT user_a, user_b, coalesce(n, 0) AS count_before, coalesce(shared_count, 0) AS count_after
    FROM (SELECT user_a, user_b, count(*) AS n FROM shared GROUP BY ALL)
    FULL JOIN shared_counts_after USING (user_a, user_b) WHERE count_before <> count_after"""
)


def refresh_friend_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose stored average friend age changed after two weeks of birthdays and profile changes."""
    data = Inputs(spark, data_dir)
    snapshot = project_profiles(data.profiles, ["birth_date"])
    averages = StoredFriendAges(spark, data.output, data.network)
    averages.apply(known_ages(snapshot, SNAPSHOT_DATE), batch_id=0)
    averages.apply(
        known_ages(
            profiles.apply_profile_changes(snapshot, data.profile_changes), REPORT_DATE
        ),
        batch_id=1,
    )
    return averages.changes_since(0)


REFRESH_FRIEND_AGES_SQL = with_table_views(f"""
    SELECT user_id, avg(age_before) AS avg_before, avg(age_after) AS avg_after
    FROM entries
    LEFT JOIN (SELECT user_id AS friend_id, {age_sql(SNAPSHOT_DATE)} AS age_before FROM profiles) USING (friend_id)
    LEFT JOIN (SELECT user_id AS friend_id, {age_sql(REPORT_DATE)} AS age_after FROM profiles_after) USING (friend_id)
    GROUP BY ALL HAVING avg_before IS DISTINCT FROM avg_after""")


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from profiles, friend lists and requests, and return deleted row counts per account."""
    data = Inputs(spark, data_dir)
    closed_accounts = erasure.closed_accounts(data.profile_changes)
    return erasure.erase_accounts(
        closed_accounts,
        data.user_profiles,
        data.friend_edges,
        data.pair_requests,
        data.output,
    )


ERASE_CLOSED_ACCOUNTS_SQL = with_table_views("""
    SELECT user_id,
           (SELECT count(*) FROM user_profiles p WHERE p.user_id = c.user_id) AS profile_rows,
           (SELECT count(*) FROM friend_edges e WHERE e.user_id = c.user_id) AS own_entries,
           (SELECT count(*) FROM friend_edges e WHERE e.friend_id = c.user_id AND e.user_id <> e.friend_id)
               AS foreign_entries,
           (SELECT count(*) FROM pair_requests WHERE user_a = c.user_id OR user_b = c.user_id) AS request_rows
    FROM deciding_profile_changes c WHERE change_type = 'delete'""")


def merge_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each person's duplicate accounts and return the resulting stored listings."""
    data = Inputs(spark, data_dir)
    return merging.merge_accounts(data.network, data.profiles, data.output)
