"""DuckDB views shared by the SQL versions of the queries."""

from __future__ import annotations

from datetime import date

from kithgraph.queries import REPORT_DATE


def age_sql(as_of: date) -> str:
    """Return a SQL expression that computes age on ``as_of`` from the ``birth_date`` column."""
    return f"({as_of.year} - year(birth_date) - (strftime(birth_date, '%m%d') > '{as_of:%m%d}')::INT)::INT"


def _id_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS BIGINT) END"


def _graph_views_sql(edges_relation: str) -> str:
    return f"""
entries AS (SELECT DISTINCT user_id, pos, friend_id FROM {edges_relation} WHERE friend_id IS NOT NULL),
listings AS (SELECT DISTINCT user_id, friend_id FROM entries),
links AS (SELECT * FROM listings WHERE user_id <> friend_id),
friends AS (SELECT * FROM links INTERSECT SELECT friend_id, user_id FROM links),
friendships AS (SELECT user_id AS user_a, friend_id AS user_b FROM friends WHERE user_id < friend_id),
friend_counts AS (SELECT user_id, count(*) AS friend_count FROM friends GROUP BY ALL),
list_sizes AS (SELECT user_id, count(*) AS size FROM listings GROUP BY ALL),
shared AS (
    SELECT user_a, user_b, a.friend_id
    FROM friendships
    JOIN listings a ON a.user_id = user_a
    JOIN listings b ON b.user_id = user_b AND b.friend_id = a.friend_id
    WHERE a.friend_id NOT IN (user_a, user_b)),
corners AS (
    SELECT f.user_id, f.friend_id, a.friend_id AS third_id
    FROM friends f
    JOIN friends a ON a.user_id = f.user_id
    JOIN friends b ON b.user_id = f.friend_id AND b.friend_id = a.friend_id),
support AS (
    SELECT user_id, friend_id, count(third_id) AS shared_count
    FROM friends LEFT JOIN corners USING (user_id, friend_id) GROUP BY ALL),
requested AS (
    SELECT DISTINCT least(r.user_a, r.user_b) AS user_a, greatest(r.user_a, r.user_b) AS user_b
    FROM pair_requests r WHERE r.user_a IS NOT NULL AND r.user_b IS NOT NULL),
requested_sizes AS (
    SELECT user_a, user_b, coalesce(a.size, 0) AS size_a, coalesce(b.size, 0) AS size_b
    FROM requested LEFT JOIN list_sizes a ON a.user_id = user_a LEFT JOIN list_sizes b ON b.user_id = user_b),
common AS (
    SELECT user_a, user_b, a.friend_id
    FROM requested
    JOIN listings a ON a.user_id = user_a
    JOIN listings b ON b.user_id = user_b AND b.friend_id = a.friend_id
    WHERE user_a <> user_b),
aged AS (SELECT *, {age_sql(REPORT_DATE)} AS age FROM profiles),
aged_entries AS (
    SELECT e.user_id, pos, friend_id, age AS friend_age,
           coalesce(last_value(age IGNORE NULLS) OVER (PARTITION BY e.user_id ORDER BY pos, friend_id), 0)
               AS carried_age
    FROM entries e LEFT JOIN aged ON aged.user_id = friend_id),
averages AS (
    SELECT user_id, avg(friend_age) AS avg_friend_age, avg(carried_age) AS avg_carried_age
    FROM aged_entries GROUP BY ALL)"""


_TYPED_VIEWS = f"""
profiles AS (
    SELECT * EXCLUDE (row_no) FROM user_profiles
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY row_no DESC) = 1),
valid_friend_changes AS (
    SELECT DISTINCT * FROM friend_changes
    WHERE user_id IS NOT NULL AND friend_id IS NOT NULL AND change_type IN ('add', 'remove')),
adds AS (SELECT * FROM valid_friend_changes WHERE change_type = 'add' AND user_id <> friend_id),
listings_after AS (
    SELECT user_id, friend_id, changed_at
    FROM (SELECT user_id, friend_id, 'add' AS change_type FROM friend_edges WHERE friend_id IS NOT NULL
          UNION ALL BY NAME SELECT * FROM valid_friend_changes)
    QUALIFY change_type = 'add'
        AND row_number() OVER (PARTITION BY user_id, friend_id ORDER BY changed_at DESC, change_id DESC) = 1),
shared_counts_after AS (
    SELECT p.user_id AS user_a, p.friend_id AS user_b, count(*) AS shared_count
    FROM listings_after p
    JOIN listings_after r ON r.user_id = p.friend_id AND r.friend_id = p.user_id
    JOIN listings_after a ON a.user_id = p.user_id
    JOIN listings_after b ON b.user_id = p.friend_id AND b.friend_id = a.friend_id
    WHERE p.user_id < p.friend_id AND a.friend_id NOT IN (p.user_id, p.friend_id)
    GROUP BY ALL),
valid_profile_changes AS (
    SELECT DISTINCT * FROM profile_changes WHERE user_id IS NOT NULL AND change_type IN ('upsert', 'delete')),
deciding_profile_changes AS (
    SELECT * FROM valid_profile_changes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1),
profiles_after AS (
    SELECT * FROM profiles ANTI JOIN deciding_profile_changes USING (user_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, change_type, received_at) FROM deciding_profile_changes WHERE change_type = 'upsert'),
{_graph_views_sql("friend_edges")}"""

_PROFILE_TEXT_VIEWS = f"""
profile_fields AS (SELECT *, string_split(rtrim(line_text, ','), ',') AS f FROM profile_lines),
parsed_profiles AS (
    SELECT line_no, {_id_sql("f[1]")} AS user_id, f[2] AS first_name, f[3] AS last_name, f[4] AS address,
           f[5] AS city, f[6] AS state, f[7] AS zip, f[8] AS country, f[9] AS username,
           CASE WHEN regexp_full_match(f[10], '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND f[10] NOT LIKE '%/0000'
                THEN try_strptime(f[10], '%m/%d/%Y')::DATE END AS birth_date
    FROM profile_fields WHERE len(f) = 10),
profiles AS (
    SELECT * EXCLUDE (line_no) FROM parsed_profiles WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1)"""


def _friend_text_views_sql(sanitize: bool) -> str:
    trim_chars = "chr(9)" if sanitize else "chr(9) || ','"
    id_list_expr = (
        "rtrim(regexp_replace(f[2], '[^0-9,]', '', 'g'), ',')" if sanitize else "f[2]"
    )
    return f"""
friend_fields AS (SELECT *, string_split(rtrim(line_text, {trim_chars}), chr(9)) AS f FROM friend_lines),
parsed_lists AS (
    SELECT line_no, {_id_sql("f[1]")} AS user_id,
           coalesce([{_id_sql("x")} FOR x IN string_split(nullif({id_list_expr}, ''), ',')], []) AS ids
    FROM friend_fields WHERE len(f) <= 2),
lists AS (SELECT * FROM parsed_lists WHERE user_id IS NOT NULL AND list_count(ids) = len(ids)),
line_entries AS (
    SELECT line_no, (generate_subscripts(ids, 1) - 1)::INT AS pos, user_id, unnest(ids) AS friend_id FROM lists),
{_graph_views_sql("(SELECT user_id, [line_no, line_entries.pos] AS pos, friend_id FROM line_entries)")}"""


def with_table_views(statement: str) -> str:
    """Wrap ``statement`` with the CTEs derived from the typed tables."""
    return f"WITH {_TYPED_VIEWS}\nSELECT * FROM ({statement})"


def with_text_views(statement: str, sanitize: bool = False) -> str:
    """Wrap ``statement`` with the CTEs derived from the friend and profile text inputs."""
    return f"WITH {_PROFILE_TEXT_VIEWS},{_friend_text_views_sql(sanitize)}\nSELECT * FROM ({statement})"
