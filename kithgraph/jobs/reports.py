"""Report jobs that read and write text files.

With ``strict``, a malformed id in an input fails the job. Otherwise the line is skipped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.filesystem import HadoopPath
from kithgraph.operators.edges import PAIR, select_users, to_edges
from kithgraph.operators.friend_ages import (
    MissingAgeStrategy,
    order_by_friend_age,
    friend_age_summary,
)
from kithgraph.operators.network import Network
from kithgraph.operators.profiles import project_profiles
from kithgraph.operators.shared import (
    collect_details,
    common_friends,
    shared_friends,
    top_shared_pairs,
    with_shared_count,
)
from kithgraph.plans.hot_keys import join_counted
from kithgraph.plans.ranking import sort_descending
from kithgraph.plans.scratch import Staged, materialize, scratch_scope, stage
from kithgraph.sources import reports
from kithgraph.sources.friend_text import (
    extract_friend_lists,
    filter_lines_by_users,
    read_friend_lists,
)
from kithgraph.sources.lines import number_lines, read_lines
from kithgraph.sources.profile_text import (
    get_latest_profiles,
    extract_profile_versions,
    read_profiles,
)

# Downstream consumers expect the top pairs in a subdirectory of the output and the per-user summary in a sibling.
TOP_PAIRS_SUBFOLDER = "final"
SUMMARY_SUFFIX = "_int1"


def write_shared_friends(
    spark: SparkSession, friends: str, output: str, strict: bool = False
) -> None:
    """Write the shared friends of each pair of friends."""
    HadoopPath(spark, output).require_absent()
    with scratch_scope(spark):
        network = Network(to_edges(read_friend_lists(spark, friends, strict=strict)))
        [sort_key] = reports.SHARED_FRIENDS.order()
        reports.write_sorted_report(
            shared_friends(network, sort_key), output, reports.SHARED_FRIENDS
        )


def write_top_pairs(
    spark: SparkSession, report: str, output: str, k: int = 10
) -> DataFrame:
    """Report the pairs who share the most friends, given a saved shared-friends report.

    The lines go to the subfolder ``final``. Returns the ``k`` pairs.
    """
    HadoopPath(spark, output).require_absent()
    lines = reports.read_shared_friend_lines(spark, report)
    entry_count = F.col("entry_count")

    def stage_top_pairs(candidate_lines: DataFrame) -> Staged:
        ranked = top_shared_pairs(
            with_shared_count(reports.parse_shared_lists(candidate_lines)), k
        )
        return stage(
            ranked,
            last=F.min("shared_count"),
            repeats=F.sum(entry_count - F.col("shared_count")),
        )

    # Parse only the k longest lists. If they contain duplicate ids, parse every line that could still make the top k.
    top_pairs = stage_top_pairs(sort_descending(lines, "entry_count", PAIR).limit(k))
    if top_pairs.metrics["repeats"]:
        top_pairs = stage_top_pairs(
            lines.filter(entry_count >= top_pairs.metrics["last"])
        )
    sorted_pairs = top_pairs.rows.coalesce(1).sortWithinPartitions("position")
    reports.write_sorted_report(
        sorted_pairs, f"{output}/{TOP_PAIRS_SUBFOLDER}", reports.TOP_PAIRS
    )
    return top_pairs.rows.drop("entry_count")


def write_pair_details(
    spark: SparkSession,
    user_a: int,
    user_b: int,
    friends: str,
    profiles: str,
    output: str,
    strict: bool = False,
) -> None:
    """Write the names and cities of the friends that two given users share.

    The users may be given in either order and need not be friends. Their lists are sanitized. The scans
    are filtered to these users' lines and the profiles of their shared friends.
    """
    HadoopPath(spark, output).require_absent()
    lines = read_lines(spark, friends)
    # Strict mode has to parse every line to validate it.
    lists = extract_friend_lists(
        lines if strict else filter_lines_by_users(lines, (user_a, user_b)),
        sanitize=True,
        strict=strict,
    )
    by_friend = to_edges(select_users(lists, (user_a, user_b))).groupBy("friend_id")
    shared_ids = (
        by_friend.agg(F.min("user_id"), F.max("user_id"))
        .toDF("user_id", *PAIR)
        .filter("user_a < user_b")
    )
    with scratch_scope(spark):
        shared = stage(shared_ids)
        versions = extract_profile_versions(read_lines(spark, profiles), strict)
        friend_profiles = get_latest_profiles(
            join_counted(versions, shared.rows, shared.count, "user_id")
        )
        details = collect_details(
            friend_profiles.withColumnRenamed("user_id", "friend_id")
        )
        # One pair produces at most one line, so no sort is needed.
        reports.write_sorted_report(details, output, reports.PAIR_DETAILS)


def write_common_friends(
    spark: SparkSession,
    friends: str,
    requests: DataFrame,
    output: str,
    strict: bool = False,
) -> None:
    """Write the common friend ids of each requested ``user_a``, ``user_b`` pair. Friend lists are sanitized."""
    HadoopPath(spark, output).require_absent()
    with scratch_scope(spark):
        network = Network(
            to_edges(read_friend_lists(spark, friends, sanitize=True, strict=strict))
        )
        sort_key = F.struct(*reports.COMMON_FRIENDS.order())
        reports.write_sorted_report(
            common_friends(network, requests, sort_key), output, reports.COMMON_FRIENDS
        )


def write_friend_age_summary(
    spark: SparkSession,
    profiles: str,
    friends: str,
    output: str,
    as_of: date | None = None,
    missing: MissingAgeStrategy = "carry",
    strict: bool = False,
) -> DataFrame:
    """Write each user's name, age and address with the average age of their friends.

    A user's lines are concatenated into one list in file order. Returns the summary at full precision.
    """
    HadoopPath(spark, output).require_absent()
    lists = number_lines(read_friend_lists(spark, friends, strict=strict))
    network = Network(
        to_edges(lists).withColumn("pos", F.struct("line_no", "pos")), clean=True
    )
    fields = ["first_name", "address", "city", "state", "birth_date"]
    user_profiles = materialize(
        project_profiles(read_profiles(spark, profiles, strict), fields)
    )
    summary = materialize(friend_age_summary(network, user_profiles, as_of, missing))
    reports.write_report(summary, output, reports.FRIEND_AGE_SUMMARY)
    return summary


def write_friend_age_ranking(
    spark: SparkSession,
    profiles: str,
    friends: str,
    output: str,
    as_of: date | None = None,
    missing: MissingAgeStrategy = "carry",
    strict: bool = False,
) -> DataFrame:
    """Write all users ranked by the average age of their friends, highest first.

    The per-user summary is written next to the output, with the suffix ``_int1``. Returns the ranked users.
    """
    output_path = HadoopPath(spark, output)
    output_path.require_absent()
    summary = write_friend_age_summary(
        spark,
        profiles,
        friends,
        output_path.path + SUMMARY_SUFFIX,
        as_of,
        missing,
        strict,
    )
    ranked = order_by_friend_age(summary)
    reports.write_sorted_report(ranked.in_order(), output, reports.FRIEND_AGE_RANKING)
    return ranked.numbered("position").rows.select("position", *summary.columns)
