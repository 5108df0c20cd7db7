"""Streaming jobs backfilled from the tables. Each query returns its result once all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithgraph.plans.scratch import scratch_path
from kithgraph.queries import REPORT_DATE
from kithgraph.queries.inputs import Inputs
from kithgraph.queries.views import with_table_views, with_text_views
from kithgraph.streaming import activity, lists
from kithgraph.streaming.replay import replay_files
from kithgraph.streaming.runner import run_available_now


def _friend_change_stream(data: Inputs) -> DataFrame:
    return data.stream(data.friend_changes, arrival="received_at")


def stream_friend_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest friend-list files incrementally and return each distinct edge with its occurrence count."""
    data = Inputs(spark, data_dir)
    file_stream = replay_files(data.friend_lines, scratch_path(spark, "landing"))
    return run_available_now(lists.FriendFileIngestion(spark, data.output), file_stream)


STREAM_FRIEND_FILES_SQL = with_text_views(
    "SELECT user_id, friend_id, count(*) AS times_listed FROM line_entries GROUP BY ALL"
)


def stream_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the list size and friend count of each user who appears in the change stream."""
    data = Inputs(spark, data_dir)
    counts = lists.FriendCounts(spark, data.output)
    counts.initialize(data.friend_edges)
    return run_available_now(counts, _friend_change_stream(data))


STREAM_FRIEND_COUNTS_SQL = with_table_views("""
    SELECT id AS user_id, count(own.user_id) AS lists_count, count(back.user_id) AS friend_count
    FROM (SELECT DISTINCT unnest([user_id, friend_id]) AS id FROM valid_friend_changes WHERE user_id <> friend_id)
    LEFT JOIN listings_after own ON own.user_id = id AND own.friend_id <> own.user_id
    LEFT JOIN listings_after back ON back.user_id = own.friend_id AND back.friend_id = id
    GROUP BY id""")


def stream_pair_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared-friend lookup result for each incoming pair request."""
    data = Inputs(spark, data_dir)
    requests = data.stream(data.pair_requests, arrival="requested_at")
    return run_available_now(
        lists.PairLookups(spark, data.output, data.network), requests
    )


STREAM_PAIR_LOOKUPS_SQL = with_table_views(
    """
    SELECT DISTINCT request_id,
           CASE WHEN r.user_a IS NULL OR r.user_b IS NULL THEN 'invalid'
                WHEN size_a + size_b = 0 THEN 'unknown' ELSE 'answered' END AS outcome,
           CASE WHEN outcome = 'answered' THEN n END AS shared_count
    FROM pair_requests r
    LEFT JOIN (SELECT user_a, user_b, size_a, size_b, count(friend_id) AS n
               FROM requested_sizes LEFT JOIN common USING (user_a, user_b) GROUP BY ALL) p
        ON p.user_a = least(r.user_a, r.user_b) AND p.user_b = greatest(r.user_a, r.user_b)"""
)


def stream_top_ten_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten pairs by shared-friend count as friends are added and removed."""
    data = Inputs(spark, data_dir)
    top_pairs = lists.TopPairs(spark, data.output)
    top_pairs.initialize(data.friend_edges)
    return run_available_now(top_pairs, _friend_change_stream(data))


STREAM_TOP_TEN_PAIRS_SQL = with_table_views("""
    SELECT row_number() OVER (ORDER BY shared_count DESC, user_a, user_b)::INT AS position, *
    FROM shared_counts_after QUALIFY position <= 10""")


def stream_friend_age_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's average friend age as list entries arrive."""
    data = Inputs(spark, data_dir)
    entries = data.stream(data.friend_edges, arrival="added_at")
    return run_available_now(
        lists.FriendAgeAverages(spark, data.output, data.profiles, REPORT_DATE), entries
    )


STREAM_FRIEND_AGE_AVERAGE_SQL = with_table_views("""
    SELECT user_id, count(*) AS entry_count, count(friend_age) AS known_count, avg(friend_age) AS avg_friend_age
    FROM aged_entries GROUP BY ALL""")


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate friend changes into hourly counts of adds, removals, active users, and late or invalid rows."""
    data = Inputs(spark, data_dir)
    return run_available_now(
        activity.HourlyChanges(spark, data.output), _friend_change_stream(data)
    )


STREAM_HOURLY_CHANGES_SQL = with_table_views("""
    SELECT to_timestamp(floor(epoch(c.changed_at) / 3600) * 3600) AS hour_start,
           count(*) FILTER (v.change_type = 'add') AS adds, count(*) FILTER (v.change_type = 'remove') AS removes,
           count(DISTINCT v.user_id) AS active_users, count(*) FILTER (v.change_id IS NULL) AS invalid_changes,
           count(*) FILTER (v.received_at > v.changed_at + INTERVAL 1 HOUR) AS late_changes
    FROM (SELECT DISTINCT * FROM friend_changes) c LEFT JOIN valid_friend_changes v ON v.change_id = c.change_id
    GROUP BY 1""")


def stream_returned_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new friendships from add events that are reciprocated within 24 hours."""
    data = Inputs(spark, data_dir)
    return run_available_now(
        activity.ReciprocatedAdds(spark, data.output), _friend_change_stream(data)
    )


STREAM_RETURNED_ADDS_SQL = with_table_views(
    """
    SELECT a.change_id, a.user_id, a.friend_id, r.change_id AS reply_id, r.changed_at AS replied_at
    FROM adds a JOIN adds r ON r.user_id = a.friend_id AND r.friend_id = a.user_id
    WHERE (r.changed_at, r.change_id) > (a.changed_at, a.change_id) AND r.changed_at <= a.changed_at + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY a.change_id ORDER BY r.changed_at, r.change_id) = 1"""
)


def stream_add_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions in which an account adds many users in quick succession."""
    data = Inputs(spark, data_dir)
    return run_available_now(
        activity.AddBursts(spark, data.output), _friend_change_stream(data)
    )


STREAM_ADD_BURSTS_SQL = with_table_views("""
    WITH paused AS (
        SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at) + INTERVAL 5 MINUTE
            AS opens
        FROM adds),
    sessions AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY changed_at) AS n FROM paused)
    SELECT user_id, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS add_count,
           count(DISTINCT friend_id) AS friend_count
    FROM sessions GROUP BY user_id, n HAVING friend_count >= 20""")


def stream_trending_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users added by the most distinct users in each 24-hour sliding window."""
    data = Inputs(spark, data_dir)
    return run_available_now(
        activity.TrendingUsers(spark, data.output), _friend_change_stream(data)
    )


STREAM_TRENDING_USERS_SQL = with_table_views("""
    WITH counted AS (
        SELECT to_timestamp((floor(epoch(changed_at) / 21600) - back) * 21600) AS window_start, friend_id,
               count(DISTINCT user_id) AS adder_count
        FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM adds) GROUP BY ALL)
    SELECT window_start,
           row_number() OVER (PARTITION BY window_start ORDER BY adder_count DESC, friend_id)::INT AS position,
           friend_id, adder_count
    FROM counted QUALIFY position <= 10""")
