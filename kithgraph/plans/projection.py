"""Projections that are evaluated exactly once per row, regardless of downstream filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines a plain projection into every filter on it, which would parse a line or
    intersect two lists several times. The optimizer does not push such filters through a generator.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def select_checked(
    rows: DataFrame, columns: Sequence[str], is_valid: Column, message: Column
) -> DataFrame:
    """Select ``columns``, failing the job with ``message`` if any row does not satisfy ``is_valid``.

    Validating in a filter is unsafe: the optimizer may run a later filter first and drop the row unchecked.
    """
    return rows.select(
        F.inline(
            F.array(
                F.when(is_valid, F.struct(*columns)).otherwise(F.raise_error(message))
            )
        )
    )
