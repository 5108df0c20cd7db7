"""Parse friend lists in the format ``id<TAB>id,id,...``. The list, or both the tab and the list, may be omitted."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.ids import parse_id, sanitize_id_list, split_id_list
from kithgraph.plans.projection import compute_once
from kithgraph.sources.lines import (
    BAD_ID,
    BLANK,
    FIELD_COUNT,
    is_blank,
    read_lines,
    filter_valid_lines,
)


def parse_friend_lines(lines: DataFrame, sanitize: bool = False) -> DataFrame:
    """Add ``user_id``, ``friends`` and ``fault`` (null for a valid line) to every line.

    ``sanitize`` strips brackets, quotes and other invalid characters from the list. The user id is never sanitized.
    """
    text = F.col("line_text")
    fields = F.col("_fields")
    list_text = sanitize_id_list(F.get(fields, 1)) if sanitize else F.get(fields, 1)
    fault = (
        F.when(is_blank(text), BLANK)
        .when(F.size(fields) > 2, FIELD_COUNT)
        .when(F.col("user_id").isNull() | F.col("friends").isNull(), BAD_ID)
    )
    tokenized = lines.withColumn(
        "_fields", F.split(F.rtrim(text, F.lit("\t" if sanitize else "\t,")), "\t")
    )
    parsed = compute_once(
        tokenized, user_id=parse_id(F.get(fields, 0)), friends=split_id_list(list_text)
    )
    return parsed.withColumn("fault", fault).drop("_fields")


def extract_friend_lists(
    lines: DataFrame, sanitize: bool = False, strict: bool = False
) -> DataFrame:
    """Return ``line_no``, ``user_id`` and ``friends`` for each valid line, preserving list order and duplicates."""
    return filter_valid_lines(
        parse_friend_lines(lines, sanitize), ["line_no", "user_id", "friends"], strict
    )


def read_friend_lists(
    spark: SparkSession, path: str, sanitize: bool = False, strict: bool = False
) -> DataFrame:
    """Apply `extract_friend_lists` to the text files at ``path``. A user with multiple lines gets multiple rows."""
    return extract_friend_lists(read_lines(spark, path), sanitize, strict)


def filter_lines_by_users(lines: DataFrame, user_ids: Iterable[int]) -> DataFrame:
    """Filter raw lines to a small set of users without parsing their friend lists."""
    user_id = parse_id(F.substring_index("line_text", "\t", 1))
    return lines.filter(user_id.isin(list(user_ids)))


def read_adjacency(
    spark: SparkSession, path: str, sanitize: bool = False, strict: bool = False
) -> DataFrame:
    """Return one row per user, with their lists concatenated in line order as ``friends``.

    Row size grows with the list, so this format is intended for export. The operators use edges instead.
    """
    sorted_lists = F.sort_array(F.collect_list(F.struct("line_no", "friends")))
    friend_lists = read_friend_lists(spark, path, sanitize, strict)
    return friend_lists.groupBy("user_id").agg(
        F.flatten(sorted_lists["friends"]).alias("friends")
    )
