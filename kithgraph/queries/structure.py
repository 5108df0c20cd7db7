"""Graph structure queries, including degrees, triangles, components and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.ids import format_id_list
from kithgraph.graph import (
    blocks,
    cliques,
    cohesion,
    communities,
    components,
    diffusion,
    influence,
    paths,
)
from kithgraph.jobs import sharding
from kithgraph.operators import seeding, structure
from kithgraph.queries import REPORT_DATE
from kithgraph.queries.inputs import Inputs
from kithgraph.queries.views import with_table_views


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's out-degree, in-degree and reciprocal degree, compared with their friends' degrees."""
    return structure.user_degrees(Inputs(spark, data_dir).network)


USER_DEGREES_SQL = with_table_views(
    """
    SELECT user_id, coalesce(outgoing, 0) AS lists_count, coalesce(incoming, 0) AS listed_by_count,
           coalesce(returned, 0) AS friend_count, avg_friend_degree, coalesce(above, 0) AS more_popular_friends
    FROM (SELECT user_id, count(*) AS outgoing FROM links GROUP BY ALL)
    FULL JOIN (SELECT friend_id AS user_id, count(*) AS incoming FROM links GROUP BY friend_id) USING (user_id)
    LEFT JOIN (SELECT f.user_id, count(*) AS returned, avg(b.friend_count) AS avg_friend_degree,
                      count(*) FILTER (b.friend_count > a.friend_count) AS above
               FROM friends f JOIN friend_counts a ON a.user_id = f.user_id
               JOIN friend_counts b ON b.user_id = f.friend_id GROUP BY ALL) USING (user_id)"""
)


def clustering_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return structure.clustering_per_user(Inputs(spark, data_dir).network)


CLUSTERING_PER_USER_SQL = with_table_views("""
    SELECT user_id, count(*) AS friend_count, (sum(shared_count) // 2)::BIGINT AS triangles,
           sum(shared_count) / nullif(count(*) * (count(*) - 1), 0) AS clustering,
           count(*) FILTER (shared_count = 0) AS lone_friends
    FROM support GROUP BY user_id""")


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of network size, reciprocity and transitivity."""
    return structure.network_summary(Inputs(spark, data_dir).network)


NETWORK_SUMMARY_SQL = with_table_views("""
    SELECT user_count, listings, friendships, 2 * friendships / nullif(listings, 0) AS reciprocity, max_friends,
           triangles, wedges, 3 * triangles / nullif(wedges, 0) AS transitivity
    FROM (SELECT (SELECT count(*) FROM (SELECT user_id FROM links UNION SELECT friend_id FROM links)) AS user_count,
                 (SELECT count(*) FROM links) AS listings,
                 (SELECT count(*) FROM friendships) AS friendships,
                 (SELECT count(*) // 6 FROM corners) AS triangles,
                 coalesce(max(friend_count), 0) AS max_friends,
                 coalesce(sum(friend_count * (friend_count - 1) // 2), 0)::BIGINT AS wedges
          FROM friend_counts)""")


def size_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full distributions of friends per user and shared friends per friendship."""
    return structure.size_distributions(Inputs(spark, data_dir).network)


SIZE_DISTRIBUTIONS_SQL = with_table_views("""
    SELECT metric, amount, count(*) AS cases, max(at_least) AS share_at_least
    FROM (SELECT *, cume_dist() OVER (PARTITION BY metric ORDER BY amount DESC) AS at_least
          FROM (SELECT 'friends_per_user' AS metric, friend_count AS amount FROM friend_counts
                UNION ALL SELECT 'shared_per_friendship', shared_count FROM support WHERE user_id < friend_id))
    GROUP BY ALL""")


def friendship_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new friendships per month and how many already had a shared friend (triadic closure)."""
    return structure.friendship_growth(Inputs(spark, data_dir).network)


FRIENDSHIP_GROWTH_SQL = """
    WITH first_listed AS (
        SELECT user_id, friend_id, min(epoch_us(added_at)) AS since FROM friend_edges
        WHERE user_id <> friend_id AND added_at IS NOT NULL GROUP BY ALL),
    dated AS (
        SELECT a.user_id, a.friend_id, greatest(a.since, b.since) AS since
        FROM first_listed a JOIN first_listed b ON b.user_id = a.friend_id AND b.friend_id = a.user_id),
    closing AS (
        SELECT DISTINCT f.user_id, f.friend_id, true AS closes FROM dated f
        JOIN dated a ON a.user_id = f.user_id AND a.since < f.since
        JOIN dated b ON b.user_id = f.friend_id AND b.friend_id = a.friend_id AND b.since < f.since)
    SELECT *, (sum(new_friendships) OVER (ORDER BY month_start))::BIGINT AS total_friendships
    FROM (SELECT date_trunc('month', make_timestamp(since))::DATE AS month_start,
                 count(*) AS new_friendships, count(closes) AS with_shared_friend
          FROM dated LEFT JOIN closing USING (user_id, friend_id) WHERE user_id < friend_id GROUP BY ALL)"""


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friendship graph."""
    return components.friend_components(Inputs(spark, data_dir).network)


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the directed friend-list graph."""
    return components.strongly_connected_components(Inputs(spark, data_dir).network)


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's friends into ego-network components, such as family and colleagues."""
    return components.find_ego_components(Inputs(spark, data_dir).network)


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition users into communities with dense internal and sparse external connections."""
    return communities.detect_communities(Inputs(spark, data_dir).network)


def separation_from_top_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's distance and a shortest path to the highest-degree user."""
    network = Inputs(spark, data_dir).network
    return paths.compute_shortest_paths(network, paths.find_max_degree_user(network))


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the directed friend-list graph."""
    return influence.compute_pagerank(Inputs(spark, data_dir).network)


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's core number in the k-core decomposition."""
    return cohesion.compute_core_numbers(Inputs(spark, data_dir).network)


def tight_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-truss in which every friendship has at least three shared friends within the subgraph."""
    return cohesion.compute_k_truss(Inputs(spark, data_dir).network)


def spread_missing_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages by propagating known ages across friendships."""
    data = Inputs(spark, data_dir)
    return diffusion.impute_missing_ages(data.network, data.profiles, REPORT_DATE)


def critical_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articulation points and count the users that removing each one would disconnect."""
    return blocks.critical_users(Inputs(spark, data_dir).network)


def friend_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all maximal cliques of three or more users."""
    maximal_cliques = cliques.find_maximal_cliques(Inputs(spark, data_dir).network)
    return maximal_cliques.select(
        format_id_list("members").alias("member_ids"),
        F.size("members").alias("member_count"),
    )


FRIEND_CLIQUES_SQL = with_table_views("""
    WITH RECURSIVE circles AS (SELECT user_id, list(friend_id) AS others FROM friends GROUP BY ALL),
    cliques(members, joiners) AS (
        SELECT [user_id, friend_id], list(third_id) FROM corners WHERE user_id < friend_id GROUP BY 1
        UNION ALL
        SELECT members || [user_id], list_intersect(joiners, others)
        FROM (SELECT *, unnest(joiners) AS user_id FROM cliques) JOIN circles USING (user_id)
        WHERE user_id > members[-1])
    SELECT array_to_string(members, ',') AS member_ids, len(members)::INT AS member_count
    FROM cliques WHERE len(joiners) = 0""")


def campaign_seed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 50 seed users to maximize a campaign's combined reach."""
    return seeding.select_seed_users(Inputs(spark, data_dir).network)


def shard_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write friend lists to 16 shards and return each user's shard and count of co-located listed friends."""
    data = Inputs(spark, data_dir)
    return sharding.shard_friend_lists(data.network, data.output)
