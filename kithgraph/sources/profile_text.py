"""Parse and format profile text: a user id and nine fields, comma-separated, with no quoting or header.

Spark's CSV reader is unsuitable because quotes are literal characters and trailing commas don't count as fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.dates import format_birth_date, parse_birth_date
from kithgraph.functions.ids import parse_id
from kithgraph.plans.projection import compute_once
from kithgraph.plans.ranking import latest_per_key
from kithgraph.sources.lines import (
    BAD_DATE,
    BAD_ID,
    BLANK,
    FIELD_COUNT,
    is_blank,
    read_lines,
    filter_valid_lines,
)
from kithgraph.sources.tables import PROFILE_FIELDS, PROFILE_TEXT_FIELDS

PROFILE_FIELD_COUNT = 1 + len(PROFILE_FIELDS)


def _with_fields(lines: DataFrame) -> DataFrame:
    return compute_once(lines, fields=F.split(F.rtrim("line_text", F.lit(",")), ","))


def filter_field_count(
    lines: DataFrame, expected_count: int = PROFILE_FIELD_COUNT
) -> DataFrame:
    """Split lines into ``fields`` on commas, ignoring trailing ones, and keep lines with ``expected_count`` fields."""
    return _with_fields(lines).filter(F.size("fields") == expected_count)


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, the profile fields and ``fault`` (null for a valid line) to every line."""
    fields = F.col("fields")
    fault = (
        F.when(is_blank(F.col("line_text")), BLANK)
        .when(F.size(fields) != PROFILE_FIELD_COUNT, FIELD_COUNT)
        .when(F.col("user_id").isNull(), BAD_ID)
        .when(F.col("birth_date").isNull(), BAD_DATE)
    )
    parsed = compute_once(
        _with_fields(lines),
        user_id=parse_id(F.get(fields, 0)),
        birth_date=parse_birth_date(F.get(fields, PROFILE_FIELD_COUNT - 1)),
    )
    text_fields = {
        name: F.get(fields, index)
        for index, name in enumerate(PROFILE_TEXT_FIELDS, start=1)
    }
    return parsed.withColumns({**text_fields, "fault": fault}).drop("fields")


def extract_profile_versions(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return ``line_no``, ``user_id`` and the typed fields for each valid line. A user may have multiple versions."""
    return filter_valid_lines(
        parse_profile_lines(lines), ["line_no", "user_id", *PROFILE_FIELDS], strict
    )


def get_latest_profiles(versions: DataFrame) -> DataFrame:
    """Return the latest profile for each user, by ``line_no`` across all files."""
    return latest_per_key(versions, ["user_id"], ["line_no"]).drop("line_no")


def read_profiles(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read the latest profile for each user from the text files at ``path``."""
    return get_latest_profiles(
        extract_profile_versions(read_lines(spark, path), strict)
    )


def format_profile_line() -> Column:
    """Format a profile row as a text line. Null text fields become empty strings."""
    text_fields = [F.coalesce(name, F.lit("")) for name in PROFILE_TEXT_FIELDS]
    return F.concat_ws(
        ",", "user_id", *text_fields, format_birth_date(F.col("birth_date"))
    )
