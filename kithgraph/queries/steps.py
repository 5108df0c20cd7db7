"""Intermediate report steps, each run over a full table, for tracing the lineage of a report line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.dates import parse_birth_date
from kithgraph.functions.ids import format_id_list, sanitize_id_list
from kithgraph.operators import edges, friend_ages, list_index, profiles, shared
from kithgraph.operators.edges import LISTING, PAIR
from kithgraph.plans import ranking
from kithgraph.queries import REPORT_DATE
from kithgraph.queries.inputs import Inputs
from kithgraph.queries.views import with_table_views, with_text_views
from kithgraph.sources import friend_text, profile_text, reports


def parsed_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid friend line and format its IDs as a comma-separated string."""
    friend_lists = friend_text.extract_friend_lists(
        Inputs(spark, data_dir).friend_lines
    )
    return friend_lists.select(
        "line_no", "user_id", format_id_list("friends").alias("friend_ids")
    )


PARSED_ID_LISTS_SQL = with_text_views(
    "SELECT line_no, user_id, coalesce(array_to_string(ids, ','), '') AS friend_ids FROM lists"
)


def sanitized_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sanitized ID list for each friend line, or null if the line has no tab."""
    raw_ids = F.get(F.split("line_text", "\t"), 1)
    return Inputs(spark, data_dir).friend_lines.select(
        "line_no", sanitize_id_list(raw_ids).alias("friend_ids")
    )


SANITIZED_ID_LISTS_SQL = """
    SELECT line_no, rtrim(regexp_replace(string_split(line_text, chr(9))[2], '[^0-9,]', '', 'g'), ',') AS friend_ids
    FROM friend_lines"""


def sanitized_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the friend-list files into one sanitized adjacency list per user, as used by the pair reports."""
    friend_lists = friend_text.read_adjacency(
        spark, Inputs(spark, data_dir).friend_files, sanitize=True
    )
    return friend_lists.select("user_id", format_id_list("friends").alias("friend_ids"))


SANITIZED_ADJACENCY_SQL = with_text_views(
    """
    SELECT user_id, coalesce(array_to_string(flatten(list(ids ORDER BY line_no)), ','), '') AS friend_ids
    FROM lists GROUP BY ALL""",
    sanitize=True,
)


def lines_with_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry count of each valid friend line with a non-empty list."""
    friend_lists = edges.drop_friendless(
        friend_text.extract_friend_lists(Inputs(spark, data_dir).friend_lines)
    )
    return friend_lists.select(
        "line_no", "user_id", F.size("friends").alias("entry_count")
    )


LINES_WITH_FRIENDS_SQL = with_text_views(
    "SELECT line_no, user_id, len(ids)::INT AS entry_count FROM lists WHERE ids <> []"
)


def text_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid friend lines into one edge per list entry."""
    return edges.to_edges(
        friend_text.extract_friend_lists(Inputs(spark, data_dir).friend_lines)
    )


TEXT_EDGES_SQL = with_text_views(
    "SELECT line_no, user_id, pos, friend_id FROM line_entries"
)


def ten_field_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile lines that have the expected field count."""
    return profile_text.filter_field_count(Inputs(spark, data_dir).profile_lines).drop(
        "fields"
    )


TEN_FIELD_LINES_SQL = with_text_views(
    "SELECT * EXCLUDE (f) FROM profile_fields WHERE len(f) = 10"
)


def parsed_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed birth date from the last field of each ten-field profile line."""
    lines = profile_text.filter_field_count(Inputs(spark, data_dir).profile_lines)
    date_text = F.element_at("fields", -1)
    return lines.select(
        "line_no",
        date_text.alias("date_text"),
        parse_birth_date(date_text).alias("birth_date"),
    )


PARSED_BIRTH_DATES_SQL = with_text_views(
    "SELECT line_no, f[10] AS date_text, birth_date FROM profile_fields JOIN parsed_profiles USING (line_no)"
)


def names_and_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first name and city of each current profile, as used by the details report."""
    return profiles.project_profiles(
        Inputs(spark, data_dir).profiles, ["first_name", "city"]
    )


NAMES_AND_CITIES_SQL = with_table_views(
    "SELECT user_id, first_name, city FROM profiles"
)


def user_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's birth date and age."""
    return profiles.with_age(Inputs(spark, data_dir).profiles, REPORT_DATE).select(
        "user_id", "birth_date", "age"
    )


USER_AGES_SQL = with_table_views("SELECT user_id, birth_date, age FROM aged")


def entries_without_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored list entries, excluding self-loops."""
    return edges.drop_self_loops(Inputs(spark, data_dir).friend_edges).drop("added_at")


ENTRIES_WITHOUT_SELF_SQL = (
    "SELECT user_id, pos, friend_id FROM friend_edges WHERE user_id <> friend_id"
)


def entries_of_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list entries of users who appear as ``user_b`` in a pair request."""
    data = Inputs(spark, data_dir)
    requested_users = data.pair_requests.select(F.col("user_b").alias("user_id"))
    return edges.select_users(data.network.entries, requested_users, data.network.hubs)


ENTRIES_OF_REQUESTED_USERS_SQL = with_table_views(
    "SELECT * FROM entries WHERE user_id IN (SELECT user_b FROM pair_requests)"
)


def distinct_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests into canonical pairs, with the smaller ID first."""
    return edges.canonical_pairs(Inputs(spark, data_dir).pair_requests)


DISTINCT_REQUESTED_PAIRS_SQL = with_table_views("SELECT * FROM requested")


def requested_list_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both friend-list sizes for each requested pair, using 0 for a missing list."""
    data = Inputs(spark, data_dir)
    hot_users = edges.find_hot_users(data.pair_requests, PAIR)
    pair_lists = data.network.listing_index.lookup_pair_lists(
        edges.canonical_pairs(data.pair_requests), hot_users
    )
    return pair_lists.select(*PAIR, "size_a", "size_b").distinct()


REQUESTED_LIST_SIZES_SQL = with_table_views("SELECT * FROM requested_sizes")


def reciprocal_list_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both friend-list sizes for each reciprocal pair."""
    return (
        shared.reciprocal_pairs(Inputs(spark, data_dir).network)
        .select(*PAIR, "size_a", "size_b")
        .distinct()
    )


RECIPROCAL_LIST_SIZES_SQL = with_table_views(
    """
    SELECT user_a, user_b, a.size AS size_a, b.size AS size_b
    FROM friendships JOIN list_sizes a ON a.user_id = user_a JOIN list_sizes b ON b.user_id = user_b"""
)


def intersected_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect the friend lists of each reciprocal pair, keeping empty results and the pair's own IDs."""
    intersections = list_index.intersect_friends(
        shared.reciprocal_pairs(Inputs(spark, data_dir).network)
    )
    return (
        list_index.Overlap(intersections)
        .lists()
        .select(*PAIR, format_id_list("shared").alias("shared_ids"))
    )


INTERSECTED_LISTS_SQL = with_table_views("""
    WITH in_both AS (
        SELECT user_a, user_b, a.friend_id FROM friendships JOIN listings a ON a.user_id = user_a
        JOIN listings b ON b.user_id = user_b AND b.friend_id = a.friend_id)
    SELECT user_a, user_b, coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS shared_ids
    FROM friendships LEFT JOIN in_both USING (user_a, user_b) GROUP BY ALL""")


def requested_third_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared friends of each requested pair, excluding the pair's own IDs."""
    data = Inputs(spark, data_dir)
    shared_friends = list_index.remove_endpoints(
        shared.common_friends(data.network, data.pair_requests)
    )
    return shared_friends.select(*PAIR, format_id_list("shared").alias("shared_ids"))


REQUESTED_THIRD_PARTIES_SQL = with_table_views("""
    SELECT user_a, user_b, coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS shared_ids
    FROM requested_sizes
    LEFT JOIN (SELECT * FROM common WHERE friend_id NOT IN (user_a, user_b)) USING (user_a, user_b)
    WHERE size_a + size_b > 0 GROUP BY ALL""")


def requested_pair_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per requested pair and shared friend."""
    data = Inputs(spark, data_dir)
    return shared.common_friend_ids(data.network, data.pair_requests)


REQUESTED_PAIR_FRIENDS_SQL = with_table_views("SELECT * FROM common")


def shared_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared-friend counts used to rank the top pairs, omitting friendships with none."""
    return shared.shared_friend_counts(Inputs(spark, data_dir).network)


SHARED_COUNTS_SQL = with_table_views(
    "SELECT user_a, user_b, count(*) AS shared_count FROM shared GROUP BY ALL"
)


def shared_friend_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and cities of the shared friends for each friendship."""
    data = Inputs(spark, data_dir)
    network = data.network
    pair_friends = (
        network.listing_index.overlap(network.friendships).third_parties().ids()
    )
    return shared.common_friend_details(pair_friends, data.profiles)


SHARED_FRIEND_DETAILS_SQL = with_table_views("""
    SELECT user_a, user_b, count(*) AS detail_count,
           '[' || string_agg(concat(' ', first_name, ': ', city), ',' ORDER BY friend_id) || ']' AS details
    FROM shared JOIN profiles ON user_id = friend_id GROUP BY ALL""")


def named_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich list entries with the friend's name and city, dropping friends without a profile."""
    data = Inputs(spark, data_dir)
    enriched = profiles.attach_profiles(
        data.network.entries, data.profiles, ["first_name", "city"], data.network.hubs
    )
    return enriched.select("user_id", "pos", "friend_id", "first_name", "city")


NAMED_ENTRIES_SQL = with_table_views(
    "SELECT e.*, first_name, city FROM entries e JOIN profiles p ON p.user_id = friend_id"
)


def aged_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich list entries with the friend's age, or null if it is unknown."""
    data = Inputs(spark, data_dir)
    return friend_ages.attach_friend_ages(
        data.network.entries, data.profiles, REPORT_DATE, data.network.hubs
    )


AGED_ENTRIES_SQL = with_table_views("SELECT * EXCLUDE (carried_age) FROM aged_entries")


def friend_age_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average friend age for each user with a friend list, including users without a profile."""
    data = Inputs(spark, data_dir)
    return friend_ages.average_friend_age(data.network, data.profiles, REPORT_DATE)


FRIEND_AGE_AVERAGES_SQL = with_table_views(
    "SELECT user_id, avg_friend_age FROM averages"
)


def known_friend_age_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the averages eligible for ranking, dropping users with no friend of known age."""
    return edges.drop_empty(friend_age_averages(spark, data_dir), "avg_friend_age")


KNOWN_FRIEND_AGE_AVERAGES_SQL = (
    f"SELECT * FROM ({FRIEND_AGE_AVERAGES_SQL}) WHERE avg_friend_age IS NOT NULL"
)


def profiles_with_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with a profile or a friend list; name and entry count are null unless both exist."""
    data = Inputs(spark, data_dir)
    entry_counts = data.network.entries.groupBy("user_id").agg(
        F.count("*").alias("entry_count")
    )
    return friend_ages.join_users(
        profiles.project_profiles(data.profiles, ["first_name"]), entry_counts
    )


PROFILES_WITH_LISTS_SQL = with_table_views(
    """
    SELECT * FROM (SELECT user_id FROM profiles UNION SELECT user_id FROM entries)
    LEFT JOIN (SELECT user_id, first_name, count(*) AS entry_count
               FROM profiles JOIN entries USING (user_id) GROUP BY ALL) USING (user_id)"""
)


def _listed_by_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    distinct_edges = (
        edges.drop_self_loops(Inputs(spark, data_dir).friend_edges)
        .select(LISTING)
        .distinct()
    )
    return distinct_edges.groupBy(F.col("friend_id").alias("user_id")).agg(
        F.count("*").alias("listed_by_count")
    )


def users_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listed users, sorted by descending in-degree."""
    return ranking.sort_descending(
        _listed_by_counts(spark, data_dir), "listed_by_count", ["user_id"]
    )


USERS_BY_POPULARITY_SQL = with_table_views(
    "SELECT friend_id AS user_id, count(*) AS listed_by_count FROM links GROUP BY 1 ORDER BY 2 DESC, 1"
)


def most_listed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by in-degree."""
    return ranking.top_k(
        _listed_by_counts(spark, data_dir), "listed_by_count", 10, ["user_id"]
    )


MOST_LISTED_USERS_SQL = f"""
    SELECT row_number() OVER (ORDER BY listed_by_count DESC, user_id)::INT AS position, *
    FROM ({USERS_BY_POPULARITY_SQL}) QUALIFY position <= 10"""


def friendships_in_report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of friends in the textual order of the shared-friends report."""
    return reports.sort_report(
        Inputs(spark, data_dir).network.friendships, reports.SHARED_FRIENDS
    )


FRIENDSHIPS_IN_REPORT_ORDER_SQL = with_table_views(
    "SELECT * FROM friendships ORDER BY concat(user_a, ', ', user_b)"
)


def friend_age_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the friend-age summary from the typed tables and format it as report lines."""
    data = Inputs(spark, data_dir)
    summary = friend_ages.friend_age_summary(data.network, data.profiles, REPORT_DATE)
    return reports.format_report(summary, reports.FRIEND_AGE_SUMMARY).select(
        "user_id", "report_line"
    )


FRIEND_AGE_SUMMARY_LINES_SQL = with_table_views("""
    SELECT user_id, concat(user_id, chr(9),
        CASE WHEN coalesce(first_name, address, city, state, age::VARCHAR, avg_friend_age::VARCHAR) IS NOT NULL
             THEN concat(first_name, ',', age, ',', address, ',', city, ',', state, ',', avg_friend_age::FLOAT) END)
        AS report_line
    FROM (SELECT user_id FROM profiles UNION SELECT user_id FROM entries)
    LEFT JOIN (SELECT * FROM aged JOIN averages USING (user_id)) USING (user_id)""")
