"""Import and export jobs between the text formats and typed Parquet tables. Each job returns the data it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.filesystem import HadoopPath
from kithgraph.functions.ids import format_id_list, empty_id_array
from kithgraph.operators.edges import LISTING, PAIR, to_edges
from kithgraph.operators.network import Network
from kithgraph.operators.shared import distinct_pair_friends, with_shared_count
from kithgraph.plans.ordered import OrderedGroups
from kithgraph.plans.scratch import materialize
from kithgraph.sources.friend_text import (
    extract_friend_lists,
    parse_friend_lines,
    read_adjacency,
)
from kithgraph.sources.profile_text import (
    parse_profile_lines,
    format_profile_line,
    read_profiles,
)
from kithgraph.sources.reports import read_shared_friends
from kithgraph.sources.tables import PROFILE_TEXT_FIELDS, write_table


def load_friend_lists(
    spark: SparkSession, friends: str, output: str, strict: bool = False
) -> DataFrame:
    """Load friend-list text files into a table with one list per user."""
    return write_table(read_adjacency(spark, friends, strict=strict), output)


def load_profiles(
    spark: SparkSession, profiles: str, output: str, strict: bool = False
) -> DataFrame:
    """Load profile text files into a table with one current profile per user."""
    return write_table(read_profiles(spark, profiles, strict), output)


def load_sanitized_edges(friend_lines: DataFrame, output: str) -> DataFrame:
    """Sanitize friend lists containing brackets, quotes or other invalid characters, and write one row per entry."""
    return write_table(
        to_edges(extract_friend_lists(friend_lines, sanitize=True)).select(
            "line_no", "pos", *LISTING
        ),
        output,
    )


def import_pair_report(spark: SparkSession, report: str, output: str) -> DataFrame:
    """Turn a saved shared-friends report into a table with one row per pair and shared friend."""
    friends = distinct_pair_friends(
        with_shared_count(read_shared_friends(spark, report))
    )
    return write_table(friends.select(*PAIR, "friend_id", "shared_count"), output)


def validate_lines(
    friend_lines: DataFrame, profile_lines: DataFrame, output: str
) -> DataFrame:
    """Validate both text inputs and quarantine each invalid line with its failure reason.

    Writes the invalid lines to the ``quarantine`` table, which is returned, and the total, valid and
    invalid line counts per file to ``file_counts``.
    """
    HadoopPath(friend_lines.sparkSession, output).require_absent()
    is_invalid = F.col("reason").isNotNull()

    def to_validation_results(parsed: DataFrame, source: str) -> DataFrame:
        return parsed.withColumnRenamed("fault", "reason").select(
            F.lit(source).alias("source_table"),
            "line_no",
            "file_name",
            "reason",
            F.when(is_invalid, F.col("line_text")).alias("line_text"),
        )

    friends = to_validation_results(parse_friend_lines(friend_lines), "friend_lines")
    results = materialize(
        friends.union(
            to_validation_results(parse_profile_lines(profile_lines), "profile_lines")
        )
    )
    counts = results.groupBy("source_table", "file_name").agg(
        F.count("*").alias("lines_read"),
        F.count_if(~is_invalid).alias("lines_sound"),
        F.count_if(is_invalid).alias("lines_faulty"),
    )
    write_table(counts, f"{output}/file_counts")
    return write_table(results.filter(is_invalid), f"{output}/quarantine")


def export_friend_lists(
    network: Network, profiles: DataFrame, output: str
) -> DataFrame:
    """Write one friend-list line per user with an outgoing edge or a profile, sorted by id.

    Returns each user's ``entry_count`` and ``line_text``. The format requires a whole list on one line,
    so a very long list is sorted in slices that are only concatenated at the end.
    """
    HadoopPath(network.spark, output).require_absent()
    sorted_entries = OrderedGroups.of(
        network.entries, ["user_id"], ["pos", "friend_id"], network.hubs
    )
    user_ids = (
        network.edges.select("user_id").union(profiles.select("user_id")).distinct()
    )
    friends = F.coalesce("friends", empty_id_array())
    lines = materialize(
        user_ids.join(
            sorted_entries.collect("friends", F.col("friend_id")), "user_id", "left"
        ).select(
            "user_id",
            F.size(friends).cast("bigint").alias("entry_count"),
            F.concat_ws("\t", "user_id", format_id_list(friends)).alias("line_text"),
        )
    )
    lines.orderBy("user_id").select("line_text").write.mode("errorifexists").text(
        output
    )
    return lines


def export_profiles(profiles: DataFrame, output: str) -> DataFrame:
    """Write current profiles as text to ``lines``, and those the format cannot represent to the ``held_back`` table.

    Returns each user's ``outcome`` and, if it is ``written``, their ``line_text``. Readers would drop
    a line with ``no_birth_date``, and would misparse one with a ``separator`` inside a field.
    """
    HadoopPath(profiles.sparkSession, output).require_absent()
    outcome = (
        F.when(F.col("birth_date").isNull(), "no_birth_date")
        .when(F.concat_ws("", *PROFILE_TEXT_FIELDS).rlike(r"[,\t\r\n]"), "separator")
        .otherwise("written")
    )
    is_exportable = F.col("outcome") == "written"
    classified = materialize(profiles.withColumn("outcome", outcome))
    results = classified.select(
        "user_id",
        "outcome",
        F.when(is_exportable, format_profile_line()).alias("line_text"),
    )
    results.filter(is_exportable).select("line_text").write.mode("errorifexists").text(
        f"{output}/lines"
    )
    write_table(classified.filter(~is_exportable), f"{output}/held_back")
    return results
