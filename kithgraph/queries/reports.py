"""Queries that run the report jobs, text loaders and exporters on the archived text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.ids import format_id_list
from kithgraph.jobs import reports, transfer
from kithgraph.operators import quality
from kithgraph.operators.edges import PAIR, to_edges
from kithgraph.queries import REPORT_DATE
from kithgraph.queries.inputs import Inputs
from kithgraph.queries.views import with_table_views, with_text_views
from kithgraph.sources import reports as saved
from kithgraph.sources.friend_text import extract_friend_lists

# User IDs for the pair details report.
FEATURED_PAIR = (64, 117)


def shared_friends_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shared-friends report for all friend pairs from friend-list text and read it back."""
    inputs = Inputs(spark, data_dir)
    reports.write_shared_friends(spark, inputs.friend_files, inputs.output)
    return saved.read_shared_friend_lines(spark, inputs.output).drop("entry_count")


SHARED_FRIENDS_REPORT_SQL = with_text_views("""
    SELECT user_a, user_b,
           concat(user_a, ', ', user_b, chr(9), chr(9), string_agg(friend_id, ', ' ORDER BY friend_id)) AS report_line
    FROM shared GROUP BY user_a, user_b""")


def top_ten_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two programs in a row: save the shared-friends report, then report its ten pairs who share the most."""
    inputs = Inputs(spark, data_dir)
    reports.write_shared_friends(spark, inputs.friend_files, f"{inputs.output}/pairs")
    top_pairs = reports.write_top_pairs(
        spark, f"{inputs.output}/pairs", f"{inputs.output}/top"
    )
    return saved.format_report(top_pairs, saved.TOP_PAIRS).drop("shared")


TOP_TEN_PAIRS_REPORT_SQL = with_text_views("""
    SELECT row_number() OVER (ORDER BY count(*) DESC, user_a, user_b)::INT AS position, user_a, user_b,
           count(*) AS shared_count,
           concat(user_a, ', ', user_b, chr(9), chr(9), count(*), chr(9),
                  '[', string_agg(friend_id, ', ' ORDER BY friend_id), ']') AS report_line
    FROM shared GROUP BY user_a, user_b QUALIFY position <= 10""")


def pair_details_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the names and cities of the featured pair's shared friends, using both text inputs."""
    inputs = Inputs(spark, data_dir)
    reports.write_pair_details(
        spark, *FEATURED_PAIR, inputs.friend_files, inputs.profile_files, inputs.output
    )
    return saved.read_pair_details(spark, inputs.output)


PAIR_DETAILS_REPORT_SQL = with_text_views(
    f"""
    SELECT a.user_id AS user_a, b.user_id AS user_b,
           '[' || string_agg(' ' || first_name || ': ' || city, ',' ORDER BY friend_id) || ']' AS details
    FROM listings a JOIN listings b USING (friend_id) JOIN profiles p ON p.user_id = friend_id
    WHERE a.user_id = {min(FEATURED_PAIR)} AND b.user_id = {max(FEATURED_PAIR)}
    GROUP BY ALL""",
    sanitize=True,
)


def common_friends_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each requested pair's shared friend IDs from sanitized friend-list text and read them back."""
    inputs = Inputs(spark, data_dir)
    reports.write_common_friends(
        spark, inputs.friend_files, inputs.pair_requests, inputs.output
    )
    return saved.read_common_friends(spark, inputs.output).select(
        *PAIR, format_id_list("shared").alias("shared_ids")
    )


COMMON_FRIENDS_REPORT_SQL = with_text_views(
    """
    SELECT user_a, user_b, coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS shared_ids
    FROM requested_sizes LEFT JOIN common USING (user_a, user_b) WHERE size_a + size_b > 0 GROUP BY ALL""",
    sanitize=True,
)


def friend_age_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-user friend age summary from both text inputs and read it back."""
    inputs = Inputs(spark, data_dir)
    reports.write_friend_age_summary(
        spark, inputs.profile_files, inputs.friend_files, inputs.output, REPORT_DATE
    )
    return saved.read_friend_age_summary(spark, inputs.output)


FRIEND_AGE_SUMMARY_REPORT_SQL = with_text_views("""
    SELECT user_id, first_name, age, address, city, state, avg_carried_age::FLOAT::VARCHAR::DOUBLE AS avg_friend_age
    FROM (SELECT user_id FROM profiles UNION SELECT user_id FROM entries)
    LEFT JOIN (SELECT * FROM aged JOIN averages USING (user_id)) USING (user_id)""")


def friend_age_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by average friend age from both text inputs, forward-filling unknown friend ages."""
    inputs = Inputs(spark, data_dir)
    return reports.write_friend_age_ranking(
        spark, inputs.profile_files, inputs.friend_files, inputs.output, REPORT_DATE
    )


FRIEND_AGE_RANKING_REPORT_SQL = with_text_views("""
    SELECT row_number() OVER (ORDER BY avg_carried_age DESC, user_id) AS position,
           user_id, first_name, age, address, city, state, avg_carried_age AS avg_friend_age
    FROM aged JOIN averages USING (user_id)""")


def load_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load friend-list text into a table with one list per user."""
    inputs = Inputs(spark, data_dir)
    return transfer.load_friend_lists(spark, inputs.friend_files, inputs.output).select(
        "user_id",
        F.size("friends").cast("bigint").alias("entry_count"),
        format_id_list("friends").alias("friend_ids"),
    )


LOAD_FRIEND_LISTS_SQL = with_text_views(
    """
    SELECT user_id, count(friend_id) AS entry_count,
           coalesce(string_agg(friend_id, ',' ORDER BY line_no, pos), '') AS friend_ids
    FROM (SELECT DISTINCT user_id FROM lists) LEFT JOIN line_entries USING (user_id) GROUP BY ALL"""
)


def load_sanitized_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip brackets, quotes and other invalid characters from friend lists and load one row per entry."""
    inputs = Inputs(spark, data_dir)
    return transfer.load_sanitized_edges(inputs.friend_lines, inputs.output)


LOAD_SANITIZED_EDGES_SQL = with_text_views("SELECT * FROM line_entries", sanitize=True)


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load profile text into a table with one current profile per user."""
    inputs = Inputs(spark, data_dir)
    return transfer.load_profiles(spark, inputs.profile_files, inputs.output)


LOAD_PROFILES_SQL = with_text_views("SELECT * FROM profiles")


def validate_input_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid line in the two text inputs with the reason it failed validation."""
    inputs = Inputs(spark, data_dir)
    return transfer.validate_lines(
        inputs.friend_lines, inputs.profile_lines, inputs.output
    ).drop("line_text")


VALIDATE_INPUT_LINES_SQL = with_text_views("""
    SELECT * FROM (
        SELECT 'friend_lines' AS source_table, line_no, file_name,
               CASE WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
                    WHEN len(f) > 2 THEN 'field_count'
                    WHEN user_id IS NULL THEN 'bad_id' END AS reason
        FROM friend_fields LEFT JOIN lists USING (line_no)
        UNION ALL
        SELECT 'profile_lines', line_no, file_name,
               CASE WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
                    WHEN len(f) <> 10 THEN 'field_count'
                    WHEN user_id IS NULL THEN 'bad_id'
                    WHEN birth_date IS NULL THEN 'bad_date' END
        FROM profile_fields LEFT JOIN parsed_profiles USING (line_no))
    WHERE reason IS NOT NULL""")


def export_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed edge table as friend-list text that the report jobs can read."""
    inputs = Inputs(spark, data_dir)
    return transfer.export_friend_lists(
        inputs.network, inputs.user_profiles, inputs.output
    )


EXPORT_FRIEND_LISTS_SQL = with_table_views("""
    SELECT user_id, count(friend_id) AS entry_count,
           concat(user_id, chr(9), string_agg(friend_id, ',' ORDER BY pos, friend_id)) AS line_text
    FROM (SELECT user_id FROM friend_edges UNION SELECT user_id FROM profiles) LEFT JOIN entries USING (user_id)
    GROUP BY user_id""")


def export_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export current profiles as ten-field delimited text, skipping those the format cannot represent."""
    inputs = Inputs(spark, data_dir)
    return transfer.export_profiles(inputs.profiles, inputs.output)


EXPORT_PROFILES_SQL = with_table_views(r"""
    SELECT user_id,
           CASE WHEN birth_date IS NULL THEN 'no_birth_date'
                WHEN regexp_matches(concat(first_name, last_name, address, city, state, zip, country, username),
                                    '[,\t\r\n]') THEN 'separator'
                ELSE 'written' END AS outcome,
           CASE WHEN outcome = 'written' THEN
               concat(user_id, ',', first_name, ',', last_name, ',', address, ',', city, ',', state, ',', zip, ',',
                      country, ',', username, ',', strftime(birth_date, '%-m/%-d/%Y')) END AS line_text
    FROM profiles""")


def reconcile_export_with_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose friend list differs between the text export and the typed edge table."""
    inputs = Inputs(spark, data_dir)
    return quality.reconcile_lists(
        to_edges(extract_friend_lists(inputs.friend_lines)), inputs.friend_edges
    )


RECONCILE_EXPORT_WITH_EDGES_SQL = with_text_views("""
    SELECT user_id, count(*) FILTER (in_text AND in_table) AS in_both,
           count(*) FILTER (in_table IS NULL) AS only_text, count(*) FILTER (in_text IS NULL) AS only_table
    FROM (SELECT *, true AS in_text FROM listings)
    FULL JOIN (SELECT DISTINCT user_id, friend_id, true AS in_table FROM friend_edges WHERE friend_id IS NOT NULL)
        USING (user_id, friend_id)
    GROUP BY ALL HAVING only_text + only_table > 0""")


def audit_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with missing or duplicate data that would distort the reports."""
    inputs = Inputs(spark, data_dir)
    return quality.audit_users(inputs.friend_edges, inputs.user_profiles, REPORT_DATE)


AUDIT_USERS_SQL = with_table_views(
    f"""
    WITH ids AS (
        SELECT user_id FROM friend_edges UNION SELECT friend_id FROM entries UNION SELECT user_id FROM profiles)
    SELECT user_id, 'no_profile' AS finding FROM ids ANTI JOIN profiles USING (user_id)
    UNION SELECT user_id, 'several_profiles' FROM user_profiles GROUP BY user_id HAVING count(*) > 1
    UNION SELECT user_id, 'no_birth_date' FROM profiles WHERE birth_date IS NULL
    UNION SELECT user_id, 'future_birth_date' FROM profiles WHERE birth_date > DATE '{REPORT_DATE}'
    UNION SELECT user_id, 'no_list' FROM ids ANTI JOIN entries USING (user_id)
    UNION SELECT user_id, 'null_entry' FROM friend_edges WHERE friend_id IS NULL
    UNION SELECT user_id, 'lists_self' FROM entries WHERE friend_id = user_id
    UNION SELECT user_id, 'repeated_friend' FROM entries GROUP BY user_id, friend_id HAVING count(*) > 1"""
)
