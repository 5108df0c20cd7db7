"""Queries on friend ages and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import demographics, friend_ages
from kithgraph.queries import REPORT_DATE
from kithgraph.queries.inputs import Inputs
from kithgraph.queries.views import with_table_views


def friend_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's profile fields and the average age of their listed friends, excluding unknown ages."""
    inputs = Inputs(spark, data_dir)
    return friend_ages.friend_age_summary(inputs.network, inputs.profiles, REPORT_DATE)


FRIEND_AGE_SUMMARY_SQL = with_table_views("""
    SELECT user_id, first_name, age, address, city, state, avg_friend_age
    FROM (SELECT user_id FROM profiles UNION SELECT user_id FROM entries)
    LEFT JOIN (SELECT * FROM aged JOIN averages USING (user_id)) USING (user_id)""")


def friend_age_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by average friend age, overall and within their state, excluding unknown ages."""
    summary = friend_age_summary(spark, data_dir).select(
        "user_id", "first_name", "state", "avg_friend_age"
    )
    return friend_ages.rank_by_friend_age(summary, also_within="state")


FRIEND_AGE_RANKING_SQL = with_table_views("""
    SELECT row_number() OVER (ORDER BY avg_friend_age DESC, user_id) AS position,
           user_id, first_name, state, avg_friend_age,
           CASE WHEN state IS NOT NULL THEN row_number() OVER (PARTITION BY state ORDER BY avg_friend_age DESC, user_id)
               END AS state_position
    FROM profiles JOIN averages USING (user_id) WHERE avg_friend_age IS NOT NULL""")


def carried_age_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the text report's ranking from the typed tables, forward-filling unknown friend ages."""
    inputs = Inputs(spark, data_dir)
    summary = friend_ages.friend_age_summary(
        inputs.network, inputs.profiles, REPORT_DATE, missing="carry"
    )
    return friend_ages.rank_by_friend_age(summary)


CARRIED_AGE_RANKING_SQL = with_table_views("""
    SELECT row_number() OVER (ORDER BY avg_carried_age DESC, user_id) AS position,
           user_id, first_name, age, address, city, state, avg_carried_age AS avg_friend_age
    FROM aged JOIN averages USING (user_id)""")


def carried_friend_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friend's age and the forward-filled age for each friend-list entry."""
    inputs = Inputs(spark, data_dir)
    network = inputs.network
    entries = friend_ages.attach_friend_ages(
        network.entries, inputs.profiles, REPORT_DATE, network.hubs
    )
    return friend_ages.carry_forward_age(entries, network.hubs)


CARRIED_FRIEND_AGES_SQL = with_table_views("SELECT * FROM aged_entries")


def friend_age_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's oldest friend and the min, median, max and standard deviation of their friends' ages."""
    inputs = Inputs(spark, data_dir)
    return demographics.friend_age_spread(inputs.network, inputs.profiles, REPORT_DATE)


FRIEND_AGE_SPREAD_SQL = with_table_views(
    """
    SELECT l.user_id, count(*) AS known_count, min(age) AS min_age, median(age) AS median_age, max(age) AS max_age,
           stddev_pop(age) AS age_deviation, first(friend_id ORDER BY birth_date, friend_id) AS oldest_friend_id
    FROM links l JOIN aged ON aged.user_id = friend_id WHERE age IS NOT NULL GROUP BY ALL"""
)


def friend_age_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up per-user average friend ages to city, state and network level."""
    inputs = Inputs(spark, data_dir)
    return demographics.friend_age_by_place(
        inputs.network, inputs.profiles, REPORT_DATE
    )


FRIEND_AGE_BY_PLACE_SQL = with_table_views("""
    SELECT area, coalesce(CASE WHEN area <> 'all' THEN u.state END, '') AS state,
           coalesce(CASE WHEN area = 'city' THEN u.city END, '') AS city,
           count(*) AS user_count, avg(age) AS avg_own_age, avg(u.avg_friend_age) AS avg_friend_age
    FROM (SELECT *, unnest(['city', 'state', 'all']) AS area FROM aged JOIN averages USING (user_id)) u
    WHERE age IS NOT NULL AND u.avg_friend_age IS NOT NULL GROUP BY 1, 2, 3""")


def friend_age_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose stated age is far from the median age of their friends."""
    inputs = Inputs(spark, data_dir)
    return demographics.friend_age_outliers(
        inputs.network, inputs.profiles, REPORT_DATE
    )


FRIEND_AGE_OUTLIERS_SQL = with_table_views("""
    SELECT *, age - median_friend_age AS age_gap
    FROM (SELECT own.user_id, own.age, count(other.age) AS known_count, median(other.age) AS median_friend_age
          FROM friends f JOIN aged own ON own.user_id = f.user_id JOIN aged other ON other.user_id = f.friend_id
          GROUP BY ALL)
    WHERE known_count >= 5 AND abs(age - median_friend_age) >= 20""")


def age_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute friendship counts between age bands and their lift over random mixing."""
    inputs = Inputs(spark, data_dir)
    return demographics.age_mixing(inputs.network, inputs.profiles, REPORT_DATE)


AGE_MIXING_SQL = with_table_views(
    """
    WITH bands AS (SELECT user_id, (floor(age / 10) * 10)::INT AS band FROM aged WHERE age IS NOT NULL)
    SELECT *, pair_count / sum(pair_count) OVER (PARTITION BY user_band) AS band_share,
           band_share * sum(pair_count) OVER () / sum(pair_count) OVER (PARTITION BY friend_band) AS lift
    FROM (SELECT a.band AS user_band, b.band AS friend_band, count(*) AS pair_count
          FROM friends f JOIN bands a ON a.user_id = f.user_id JOIN bands b ON b.user_id = f.friend_id GROUP BY ALL)"""
)


def state_connectedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute friendship counts for each pair of states, normalized by the number of possible user pairs."""
    inputs = Inputs(spark, data_dir)
    return demographics.state_connectedness(inputs.network, inputs.profiles)


STATE_CONNECTEDNESS_SQL = with_table_views(
    """
    WITH homes AS (SELECT user_id, state, count(*) OVER (PARTITION BY state) AS residents FROM profiles)
    SELECT *, friendships / CASE WHEN state_a = state_b THEN residents_a * (residents_a - 1) / 2
                                 ELSE residents_a * residents_b END AS connectedness
    FROM (SELECT a.state AS state_a, b.state AS state_b, count(*) AS friendships,
                 a.residents AS residents_a, b.residents AS residents_b
          FROM friends f JOIN homes a ON a.user_id = f.user_id JOIN homes b ON b.user_id = f.friend_id
          WHERE a.state < b.state OR (a.state = b.state AND a.user_id < b.user_id) GROUP BY ALL)"""
)


def next_friend_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next three birthdays among each user's listed friends."""
    inputs = Inputs(spark, data_dir)
    return demographics.next_friend_birthdays(
        inputs.network, inputs.profiles, REPORT_DATE
    )


NEXT_FRIEND_BIRTHDAYS_SQL = with_table_views(f"""
    WITH anniversaries AS (
        SELECT *, coalesce(try_cast(y || strftime(birth_date, '-%m-%d') AS DATE), make_date(y, 3, 1)) AS anniversary
        FROM (SELECT *, unnest([{REPORT_DATE.year}, {REPORT_DATE.year + 1}]) AS y FROM profiles)),
    birthdays AS (
        SELECT user_id AS friend_id, first_name, birth_date, min(anniversary) AS birthday FROM anniversaries
        WHERE birth_date < DATE '{REPORT_DATE}' AND anniversary >= DATE '{REPORT_DATE}' GROUP BY ALL)
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY birthday, friend_id)::INT AS position,
           friend_id, first_name, birthday, (year(birthday) - year(birth_date))::INT AS turning_age
    FROM links JOIN birthdays USING (friend_id) QUALIFY position <= 3""")
