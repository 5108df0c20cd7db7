"""Read and write text files as DataFrames of ``line_no``, ``file_name`` and ``line_text``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithgraph.plans.projection import select_checked
from kithgraph.plans.scratch import materialize

# Validation error codes for the ``fault`` column.
BLANK = "blank"
FIELD_COUNT = "field_count"
BAD_ID = "bad_id"
BAD_DATE = "bad_date"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or a folder of text files in parallel.

    ``line_no`` is a struct that sorts by file name, then by position within the file. It needs
    no extra pass over the data; `number_lines` converts it to an integer.
    """
    file_path = F.col("_metadata.file_path")
    position = F.struct(
        file_path.alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_row").alias("row"),
    )
    return (
        spark.read.text(path)
        .select("value", "_metadata", F.monotonically_increasing_id().alias("_row"))
        .select(
            position.alias("line_no"),
            file_path.alias("file_name"),
            F.col("value").alias("line_text"),
        )
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Materialize rows from `read_lines` and number them from 1 across all files. Filtered input can leave gaps.

    Only one row per input split is shuffled to a single partition to compute the split offsets.
    """
    materialized = materialize(
        lines.select(
            "line_no.*", *[name for name in lines.columns if name != "line_no"]
        )
    )
    preceding_splits = Window.orderBy("file", "split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_line_count = F.coalesce(
        F.sum("line_count").over(preceding_splits), F.lit(0)
    )
    offsets = (
        materialized.groupBy("file", "split")
        .agg(
            (F.max("row") - F.min("row") + 1).alias("line_count"),
            F.min("row").alias("first_row"),
        )
        .select(
            "file",
            "split",
            (preceding_line_count + 1 - F.col("first_row")).alias("shift"),
        )
    )
    numbered = materialized.join(materialize(offsets), ["file", "split"]).withColumn(
        "line_no", F.col("row") + F.col("shift")
    )
    return numbered.select(*lines.columns)


def restore_files(lines: DataFrame, path: str) -> str:
    """Write archived lines to text files that follow ``line_no`` order when read in file name order."""
    lines.orderBy("line_no").select("line_text").write.mode("errorifexists").text(path)
    return path


def is_blank(text: Column) -> Column:
    return ~text.rlike(r"[^ \t]")


def filter_valid_lines(
    parsed: DataFrame, columns: Sequence[str], strict: bool
) -> DataFrame:
    """Select ``columns`` from the valid parsed lines. In strict mode, a malformed id fails the job.

    Blank lines and lines with the wrong field count are always skipped. Lines with an invalid date keep a null date.
    """
    fault = F.col("fault")
    if strict:
        message = F.concat(
            F.lit("malformed id in "), "file_name", F.lit(": "), "line_text"
        )
        parsed = select_checked(
            parsed, [*columns, "fault"], ~fault.eqNullSafe(BAD_ID), message
        )
    return parsed.filter(fault.isNull() | (fault == BAD_DATE)).select(*columns)
