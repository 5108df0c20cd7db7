"""Queries on shared friends, closeness, friend suggestions and account similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.ids import format_id_list
from kithgraph.operators import (
    closeness,
    demographics,
    edges,
    shared,
    similarity,
    suggestions,
    top_pairs,
)
from kithgraph.queries.inputs import Inputs
from kithgraph.queries.views import with_table_views


def _with_ids_as_text(pairs: DataFrame) -> DataFrame:
    return (
        shared.with_shared_count(pairs)
        .withColumn("shared_ids", format_id_list("shared"))
        .drop("shared")
    )


def shared_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of friends, the friends they share."""
    return _with_ids_as_text(shared.shared_friends(Inputs(spark, data_dir).network))


SHARED_FRIENDS_SQL = with_table_views("""
    SELECT user_a, user_b, count(*) AS shared_count, string_agg(friend_id, ',' ORDER BY friend_id) AS shared_ids
    FROM shared GROUP BY ALL""")


def top_shared_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten friend pairs by shared friend count, with the shared friend IDs."""
    return _with_ids_as_text(
        top_pairs.top_friend_pairs(Inputs(spark, data_dir).network)
    )


TOP_SHARED_PAIRS_SQL = f"""
    SELECT row_number() OVER (ORDER BY shared_count DESC, user_a, user_b)::INT AS position, *
    FROM ({SHARED_FRIENDS_SQL}) QUALIFY position <= 10"""


def top_pairs_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top ten friend pairs by shared friend count, where both users live in the city."""
    inputs = Inputs(spark, data_dir)
    return shared.top_pairs_per_city(inputs.network, inputs.profiles)


TOP_PAIRS_PER_CITY_SQL = with_table_views("""
    SELECT a.state, a.city,
           row_number() OVER (PARTITION BY a.state, a.city ORDER BY count(*) DESC, user_a, user_b)::INT AS position,
           user_a, user_b, count(*) AS shared_count
    FROM shared JOIN profiles a ON a.user_id = user_a JOIN profiles b ON b.user_id = user_b
    WHERE a.state = b.state AND a.city = b.city
    GROUP BY a.state, a.city, user_a, user_b QUALIFY position <= 10""")


def common_friends_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both friend-list sizes and the shared IDs for each requested pair, whether or not they are friends."""
    inputs = Inputs(spark, data_dir)
    return _with_ids_as_text(
        shared.common_friends(inputs.network, inputs.pair_requests)
    )


COMMON_FRIENDS_LOOKUP_SQL = with_table_views(
    """
    SELECT user_a, user_b, size_a, size_b, count(friend_id) AS shared_count,
           coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS shared_ids
    FROM requested_sizes LEFT JOIN common USING (user_a, user_b) WHERE size_a + size_b > 0 GROUP BY ALL"""
)


def common_friend_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every requested pair, the names and cities of the friends they share."""
    inputs = Inputs(spark, data_dir)
    return shared.common_friend_details(
        shared.common_friend_ids(inputs.network, inputs.pair_requests), inputs.profiles
    )


COMMON_FRIEND_DETAILS_SQL = with_table_views("""
    SELECT user_a, user_b, count(*) AS detail_count,
           '[' || string_agg(concat(' ', first_name, ': ', city), ',' ORDER BY friend_id) || ']' AS details
    FROM common JOIN profiles ON user_id = friend_id GROUP BY ALL""")


def shared_friend_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common city among each requested pair's shared friends."""
    inputs = Inputs(spark, data_dir)
    return shared.shared_friend_cities(
        shared.common_friend_ids(inputs.network, inputs.pair_requests), inputs.profiles
    )


SHARED_FRIEND_CITIES_SQL = with_table_views(
    """
    SELECT user_a, user_b, (sum(count(*)) OVER (PARTITION BY user_a, user_b))::BIGINT AS located_count,
           state, city, count(*) AS city_count
    FROM common JOIN profiles ON user_id = friend_id WHERE state IS NOT NULL AND city IS NOT NULL
    GROUP BY user_a, user_b, state, city
    QUALIFY row_number() OVER (PARTITION BY user_a, user_b ORDER BY count(*) DESC, state, city) = 1"""
)


def friend_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friend list of each user who made a request, enriched with names and cities."""
    inputs = Inputs(spark, data_dir)
    requesters = inputs.pair_requests.select(F.col("user_a").alias("user_id"))
    return demographics.friend_directory(inputs.network, inputs.profiles, requesters)


FRIEND_DIRECTORY_SQL = with_table_views("""
    SELECT l.user_id, l.friend_id, first_name, city, f.user_id IS NOT NULL AS lists_back
    FROM links l JOIN profiles p ON p.user_id = l.friend_id
    LEFT JOIN friends f ON f.user_id = l.user_id AND f.friend_id = l.friend_id
    WHERE l.user_id IN (SELECT user_a FROM pair_requests)""")


def friendship_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per connected user pair, classified as reciprocal or one-way."""
    return edges.friendship_pairs(Inputs(spark, data_dir).friend_edges)


FRIENDSHIP_PAIRS_SQL = """
    SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
           CASE WHEN count(*) = 2 THEN 'both' WHEN min(user_id) < min(friend_id) THEN 'a_to_b' ELSE 'b_to_a' END
               AS direction,
           CASE WHEN count(since) = 2 THEN max(since) END AS friends_since
    FROM (SELECT user_id, friend_id, min(added_at) AS since FROM friend_edges WHERE user_id <> friend_id GROUP BY ALL)
    GROUP BY 1, 2"""


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten candidates by shared friend count (minimum three), excluding listed friends."""
    return suggestions.friend_suggestions(Inputs(spark, data_dir).network)


FRIEND_SUGGESTIONS_SQL = with_table_views("""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY shared_count DESC, friend_id)::INT AS position,
           friend_id AS candidate_id, shared_count
    FROM (SELECT a.user_id, b.friend_id, count(*) AS shared_count
          FROM friends a JOIN friends b ON b.user_id = a.friend_id AND b.friend_id <> a.user_id
          GROUP BY ALL HAVING count(*) >= 3)
    ANTI JOIN links USING (user_id, friend_id) QUALIFY position <= 10""")


def requested_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested pair, adjusting for list size (Jaccard) and high-degree friends (Adamic-Adar)."""
    inputs = Inputs(spark, data_dir)
    return closeness.pair_scores(inputs.network, inputs.pair_requests)


REQUESTED_PAIR_SCORES_SQL = with_table_views("""
    WITH both_know AS (
        SELECT user_a, user_b, count(*) AS n, sum(1 / ln(friend_count)) AS rarity
        FROM requested JOIN friends a ON a.user_id = user_a
        JOIN friends b ON b.user_id = user_b AND b.friend_id = a.friend_id
        JOIN friend_counts c ON c.user_id = a.friend_id WHERE user_a <> user_b GROUP BY ALL)
    SELECT user_a, user_b, f.user_id IS NOT NULL AS are_friends,
           coalesce(a.friend_count, 0) AS friends_a, coalesce(b.friend_count, 0) AS friends_b,
           coalesce(n, 0) AS shared_count, shared_count / nullif(friends_a + friends_b - shared_count, 0) AS jaccard,
           coalesce(rarity, 0) AS rarity_score
    FROM requested LEFT JOIN both_know USING (user_a, user_b)
    LEFT JOIN friends f ON f.user_id = user_a AND f.friend_id = user_b
    LEFT JOIN friend_counts a ON a.user_id = user_a LEFT JOIN friend_counts b ON b.user_id = user_b
    WHERE user_a <> user_b""")


def connection_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested pair's degree of separation (up to three) and the first intermediate user, if any."""
    inputs = Inputs(spark, data_dir)
    return closeness.connection_degree(inputs.network, inputs.pair_requests)


CONNECTION_DEGREE_SQL = with_table_views(
    """
    WITH first_steps AS (SELECT user_a, user_b, friend_id AS step FROM requested JOIN friends ON user_id = user_a),
    last_steps AS (SELECT user_a, user_b, friend_id AS step FROM requested JOIN friends ON user_id = user_b),
    both_steps AS MATERIALIZED (
        SELECT user_a, user_b, x.step AS user_id, y.step AS friend_id
        FROM first_steps x JOIN last_steps y USING (user_a, user_b) WHERE user_a <> user_b),
    paths AS (
        SELECT user_a, user_b, 1 AS degree, NULL::BIGINT AS via_id FROM friendships
        UNION ALL SELECT user_a, user_b, 2, user_id FROM both_steps WHERE user_id = friend_id
        UNION ALL SELECT user_a, user_b, 3, user_id FROM both_steps JOIN friends USING (user_id, friend_id))
    SELECT * FROM requested LEFT JOIN paths USING (user_a, user_b) WHERE user_a <> user_b
    QUALIFY row_number() OVER (PARTITION BY user_a, user_b ORDER BY degree, via_id) = 1"""
)


def closest_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five friends by neighborhood overlap."""
    return closeness.closest_friends(Inputs(spark, data_dir).network)


CLOSEST_FRIENDS_SQL = with_table_views("""
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY overlap DESC, shared_count DESC, friend_id)::INT
               AS position,
           friend_id, shared_count, overlap
    FROM (SELECT s.*,
                 coalesce(shared_count / nullif(a.friend_count + b.friend_count - 2 - shared_count, 0), 0) AS overlap
          FROM support s JOIN friend_counts a ON a.user_id = s.user_id JOIN friend_counts b ON b.user_id = s.friend_id)
    QUALIFY position <= 5""")


def similar_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of accounts with near-duplicate friend lists, such as cloned accounts."""
    return similarity.similar_lists(Inputs(spark, data_dir).network, min_similarity=0.8)


def _similar_lists_sql(min_similarity: float) -> str:
    return with_table_views(
        f"""
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM links QUALIFY size >= 5)
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_count,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.friend_id = b.friend_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.size, b.size HAVING similarity >= {min_similarity}"""
    )


SIMILAR_FRIEND_LISTS_SQL = _similar_lists_sql(0.8)


def half_alike_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with friend-list Jaccard similarity of at least 0.5. Prefix filtering has no false negatives."""
    return similarity.similar_lists(Inputs(spark, data_dir).network, min_similarity=0.5)


HALF_ALIKE_LISTS_SQL = _similar_lists_sql(0.5)


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts: those with the same name and birth date that also share friends."""
    inputs = Inputs(spark, data_dir)
    return similarity.duplicate_accounts(inputs.network, inputs.profiles)


DUPLICATE_ACCOUNTS_SQL = with_table_views("""
    WITH named AS (
        SELECT user_id, friend_id, birth_date,
               nullif(lower(trim(first_name, ' ')), '') AS given, nullif(lower(trim(last_name, ' ')), '') AS family
        FROM profiles JOIN links USING (user_id))
    SELECT a.user_id AS user_a, b.user_id AS user_b, birth_date, count(*) AS shared_count
    FROM named a JOIN named b USING (given, family, birth_date, friend_id)
    WHERE a.user_id < b.user_id GROUP BY ALL HAVING count(*) >= 2""")
