"""Line formats, sort orders, writers and readers for the six text reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.ids import format_id_list, parse_id, split_id_list
from kithgraph.plans.projection import compute_once, select_checked
from kithgraph.sources.lines import is_blank


@dataclass(frozen=True)
class ReportLayout:
    """A report's line format and sort order, as column expressions over the input DataFrame."""

    line: Callable[[], Column]
    order: Callable[[], list[Column | str]]


def _to_string_or_empty(value: Column | str) -> Column:
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(column.cast("string"), F.lit(""))


def _format_template(template: str, *values: Column | str) -> Column:
    """Fill each ``{}`` placeholder, rendering nulls as empty strings. Several times faster than ``format_string``."""
    prefix, *suffixes = map(F.lit, template.split("{}"))
    return F.concat(
        prefix,
        *chain.from_iterable(
            zip(map(_to_string_or_empty, values), suffixes, strict=True)
        ),
    )


def _format_summary_fields() -> Column:
    """Format the summary fields, with the average in single precision (e.g. 34.0 or 33.333332)."""
    average = F.col("avg_friend_age").cast("float")
    return _format_template(
        "{},{},{},{},{},{}", "first_name", "age", "address", "city", "state", average
    )


def _format_optional_summary() -> Column:
    fields = ("first_name", "age", "address", "city", "state", "avg_friend_age")
    return F.when(
        F.coalesce(*[F.col(name).cast("string") for name in fields]).isNotNull(),
        _format_summary_fields(),
    )


# Downstream consumers depend on these line formats.
SHARED_FRIENDS = ReportLayout(
    line=lambda: _format_template(
        "{}, {}\t\t{}", "user_a", "user_b", format_id_list("shared", ", ")
    ),
    order=lambda: [_format_template("{}, {}", "user_a", "user_b")],
)
TOP_PAIRS = ReportLayout(
    line=lambda: _format_template(
        "{}, {}\t\t{}\t[{}]",
        "user_a",
        "user_b",
        "shared_count",
        format_id_list("shared", ", "),
    ),
    order=lambda: ["position"],
)
COMMON_FRIENDS = ReportLayout(
    line=lambda: _format_template(
        "{}  {}\t{}", "user_a", "user_b", format_id_list("shared")
    ),
    order=lambda: ["user_a", "user_b"],
)
PAIR_DETAILS = ReportLayout(
    line=lambda: _format_template("{}  {}\t{}", "user_a", "user_b", "details"),
    order=lambda: ["user_a", "user_b"],
)
FRIEND_AGE_SUMMARY = ReportLayout(
    line=lambda: _format_template("{}\t{}", "user_id", _format_optional_summary()),
    order=lambda: ["user_id"],
)
FRIEND_AGE_RANKING = ReportLayout(
    line=lambda: _format_template("{}\t{}", "first_name", _format_summary_fields()),
    order=lambda: [F.desc("avg_friend_age"), "user_id"],
)


def sort_report(df: DataFrame, layout: ReportLayout) -> DataFrame:
    """Sort rows in report order. `SHARED_FRIENDS` sorts lexicographically, so ``1, 10`` precedes ``1, 2``."""
    return df.orderBy(*layout.order())


def format_report(df: DataFrame, layout: ReportLayout) -> DataFrame:
    """Add the formatted ``report_line`` column."""
    return df.withColumn("report_line", layout.line())


def write_report(df: DataFrame, path: str, layout: ReportLayout) -> None:
    """Write a report as text files, globally sorted when read in file name order. Fails if ``path`` exists."""
    write_sorted_report(sort_report(df, layout), path, layout)


def write_sorted_report(df: DataFrame, path: str, layout: ReportLayout) -> None:
    """Like `write_report`, but for rows already sorted in report order within and across partitions."""
    format_report(df, layout).select("report_line").write.mode("errorifexists").text(
        path
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.text(path)
        .toDF("report_line")
        .filter(~is_blank(F.col("report_line")))
    )


def _before_first_tab() -> Column:
    return F.substring_index("report_line", "\t", 1)


def _after_first_tab() -> Column:
    return F.substr("report_line", F.length(_before_first_tab()) + 2)


def _validate_lines(
    parsed: DataFrame, columns: Sequence[str], is_valid: Column
) -> DataFrame:
    """Fail on any malformed line. Reports are machine-generated, so one indicates a wrong or corrupt input."""
    return select_checked(
        parsed, columns, is_valid, F.concat(F.lit("not a report line: "), "report_line")
    )


def _read_pair_lines(spark: SparkSession, path: str, between_users: str) -> DataFrame:
    key = _before_first_tab()
    separator = F.lit(between_users)
    user_columns = {
        name: parse_id(F.split_part(key, separator, F.lit(n)))
        for n, name in enumerate(("user_a", "user_b"), 1)
    }
    parsed = compute_once(_read_lines(spark, path), **user_columns)
    return _validate_lines(
        parsed,
        [*user_columns, "report_line"],
        F.col("user_a").isNotNull() & F.col("user_b").isNotNull(),
    )


def _extract_list_text() -> Column:
    return F.when(
        F.col("report_line").contains("\t"), F.substring_index("report_line", "\t", -1)
    ).otherwise("")


def parse_shared_lists(pair_lines: DataFrame) -> DataFrame:
    """Replace ``report_line`` with ``shared``, its id list deduplicated and sorted in ascending order."""
    parsed = compute_once(
        pair_lines,
        shared=F.sort_array(F.array_distinct(split_id_list(_extract_list_text()))),
    )
    return _validate_lines(
        parsed, parsed.drop("report_line").columns, F.col("shared").isNotNull()
    )


def read_shared_friend_lines(spark: SparkSession, path: str) -> DataFrame:
    """Load each ``report_line`` of a `SHARED_FRIENDS` report with its user pair and ``entry_count`` (0 if no list).

    The count is derived from the separators, so it includes duplicates. Parsing the lists would be much slower.
    """
    list_text = _extract_list_text()
    comma_count = F.octet_length(list_text) - F.octet_length(
        F.replace(list_text, F.lit(","))
    )
    entry_count = F.when(list_text == "", 0).otherwise(comma_count + 1).cast("bigint")
    return _read_pair_lines(spark, path, between_users=",").withColumn(
        "entry_count", entry_count
    )


def read_shared_friends(spark: SparkSession, path: str) -> DataFrame:
    """Load a `SHARED_FRIENDS` report as ``user_a``, ``user_b``, ``shared``. The id list is optional on each line."""
    return parse_shared_lists(read_shared_friend_lines(spark, path).drop("entry_count"))


def read_common_friends(spark: SparkSession, path: str) -> DataFrame:
    """Load a `COMMON_FRIENDS` report as ``user_a``, ``user_b``, ``shared``, including empty lists."""
    return parse_shared_lists(_read_pair_lines(spark, path, between_users="  "))


def read_pair_details(spark: SparkSession, path: str) -> DataFrame:
    """Load a `PAIR_DETAILS` report as ``user_a``, ``user_b``, ``details``."""
    lines = _read_pair_lines(spark, path, between_users="  ")
    return lines.select("user_a", "user_b", _after_first_tab().alias("details"))


def read_friend_age_summary(spark: SparkSession, path: str) -> DataFrame:
    """Load a `FRIEND_AGE_SUMMARY` report. Splits on the first tab only, since addresses may contain tabs."""
    parsed = compute_once(
        _read_lines(spark, path),
        user_id=parse_id(_before_first_tab()),
        fields=F.split(F.nullif(_after_first_tab(), F.lit("")), ","),
    )
    fields = F.col("fields")
    is_valid = F.col("user_id").isNotNull() & (fields.isNull() | (F.size(fields) == 6))
    return _validate_lines(parsed, ["user_id", "fields"], is_valid).select(
        "user_id",
        F.get(fields, 0).alias("first_name"),
        F.get(fields, 1).try_cast("int").alias("age"),
        F.get(fields, 2).alias("address"),
        F.get(fields, 3).alias("city"),
        F.get(fields, 4).alias("state"),
        F.get(fields, 5).try_cast("double").alias("avg_friend_age"),
    )
