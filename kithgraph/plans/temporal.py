"""As-of joins and validity periods over history tables.

A *history* table has at most one row per key and ``changed_at``, which is null for the initial state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.ordered import OrderedGroups
from kithgraph.plans.scratch import stage
from kithgraph.plans.union import union_all


def _timelines(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    staged = stage(df)
    return OrderedGroups.of(
        staged.rows,
        keys,
        order_by,
        HotKeys.find(staged.rows, *keys, at_most=staged.count),
    )


def as_of_join(
    df: DataFrame,
    time_col: str,
    history: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Add ``fields`` from the key's latest history row at or before each row's ``time_col``, or null if there is none.

    Both inputs are unioned into one timeline per key, so the cost scales with the sum of their sizes, not the product.
    """
    # Changes sort first on equal timestamps. The hash lets many rows with the same timestamp be split across slices.
    lookups = df.withColumns(
        {"_time": F.col(time_col), "_turn": F.xxhash64(*df.columns)}
    )
    changes = history.select(
        *keys, F.col("changed_at").alias("_time"), F.struct(*fields).alias("_change")
    )
    timelines = _timelines(union_all(lookups, changes), keys, ["_time", "_turn"])
    forward_filled = timelines.previous("_then", F.col("_change")).rows.filter(
        F.col("_turn").isNotNull()
    )
    return forward_filled.select(*df.columns, "_then.*")


def build_validity_periods(
    history: DataFrame, keys: Sequence[str], fields: Sequence[str], version_col: str
) -> DataFrame:
    """Return the periods in which a key was ``present`` with unchanged ``fields``, numbered from 1 in ``version_col``.

    ``valid_from`` is null for a period that begins with the initial state, and ``valid_to`` is null for an open period.
    """
    present = F.col("present")
    state = F.struct(
        present, *[F.when(present, F.col(name)).alias(name) for name in fields]
    )
    transitions = (
        _timelines(
            history.select(*keys, *fields, present, "changed_at"), keys, ["changed_at"]
        )
        .previous("_before", state)
        .transform(lambda df: df.filter(~state.eqNullSafe(F.col("_before"))))
        .running_total(version_col, present.cast("int"))
        .following("valid_to", F.col("changed_at"))
        .rows
    )
    valid_from = F.col("changed_at").alias("valid_from")
    return transitions.filter(present).select(
        *keys, F.col(version_col).cast("int"), *fields, valid_from, "valid_to"
    )
