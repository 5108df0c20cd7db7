"""Sorting and top-k selection, globally and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_descending(df: DataFrame, sort_col: str, ties: Sequence[str]) -> DataFrame:
    """Sort by ``sort_col`` descending, then by the tiebreakers ``ties`` ascending. The result is range-partitioned."""
    return df.orderBy(F.desc(sort_col), *ties)


def top_k(df: DataFrame, sort_col: str, k: int, ties: Sequence[str]) -> DataFrame:
    """Return the first ``k`` rows of `sort_descending` with their ``position``. Ties at the cutoff add no rows.

    Each task keeps only its top ``k`` rows, which avoids a full sort.
    """
    window = Window.orderBy(F.desc(sort_col), *ties)
    return (
        sort_descending(df, sort_col, ties)
        .limit(k)
        .select(F.row_number().over(window).alias("position"), "*")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in ``rank_col``.

    Spark applies the limit in every map task before the shuffle (``WindowGroupLimit``), so a group
    of any size shuffles at most ``k`` rows per task. By default this applies for ``k`` up to 1,000.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, position).filter(F.col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key according to ``order_by``, treating nulls as oldest."""
    return top_per_group(
        df, keys, [F.desc(name) for name in order_by], 1, "_recency"
    ).drop("_recency")
