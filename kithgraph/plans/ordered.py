"""Running totals, row numbers and forward/backward fills over groups of any size.

A window function processes each group in a single task. This module instead range-partitions large
groups into consecutive slices. The window runs within each slice, and a summary table with one row
per slice carries over the aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.scratch import materialize, stage

_SLICE = "_slice"
_UNSLICED = -1
_RANKS_PER_ROW = 1024


def _assign_range_slices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Tag rows with their range partition id. Materialized because range bounds vary between evaluations."""
    return materialize(
        df.repartitionByRange(*columns).withColumn(_SLICE, F.spark_partition_id())
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``_keys`` and sorted ascending by ``_order``, which must be unique within a group."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot_keys: HotKeys,
    ) -> OrderedGroups:
        """Slice the groups in ``hot_keys``. Other groups, and input without skew, need only one regular window."""
        flagged = hot_keys.with_ways(df, keys)
        is_hot = F.col("_ways") > 1
        grouped = (
            flagged.filter(~is_hot).drop("_ways").withColumn(_SLICE, F.lit(_UNSLICED))
        )
        if hot_keys:
            grouped = grouped.unionByName(
                _assign_range_slices(
                    flagged.filter(is_hot).drop("_ways"), [*keys, *order_by]
                )
            )
        return cls(grouped, keys, order_by, bool(hot_keys))

    @classmethod
    def whole(cls, df: DataFrame, order_by: Sequence[str]) -> OrderedGroups:
        """Treat the whole table as one sliced group."""
        return cls(_assign_range_slices(df, order_by), [], order_by, True)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    def in_order(self) -> DataFrame:
        """Return the sorted rows of a `whole` table. Each slice becomes a partition, which avoids resampling."""
        shuffle_partitions = int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        initial_partitions = self._rows.sparkSession.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        by_slice = self._rows.repartitionById(
            max(shuffle_partitions, int(initial_partitions or 0)), _SLICE
        )
        return by_slice.sortWithinPartitions(*self._order).drop(_SLICE)

    def within(self, *keys: str) -> OrderedGroups:
        """Add grouping keys. The existing slices stay valid, so no re-sort is needed."""
        return replace(self, _keys=[*self._keys, *keys])

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Filter rows or add columns between window operations. ``func`` must preserve the existing columns."""
        return replace(self, _rows=func(self._rows))

    def numbered(self, output_col: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        return self.running_total(output_col, F.lit(1))

    def running_total(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the cumulative sum of ``value`` within each group, including the current row."""
        slice_window = Window.partitionBy(*self._keys, _SLICE).orderBy(*self._order)
        df = self._rows.withColumn(
            output_col,
            F.sum(value).over(slice_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        if self._sliced:
            carry_window = (
                Window.partitionBy(*self._keys)
                .orderBy(_SLICE)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            df = self._with_carry(df, F.sum(value), F.sum("_carry").over(carry_window))
            df = df.withColumn(
                output_col, F.col(output_col) + F.coalesce("_carry", F.lit(0))
            ).drop("_carry")
        return replace(self, _rows=df)

    def previous(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the last non-null ``value`` among all preceding rows of the group, or null if there is none."""
        return self._nearest(output_col, value, F.asc, F.max_by)

    def following(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the first non-null ``value`` among all following rows of the group, or null if there is none."""
        return self._nearest(output_col, value, F.desc, F.min_by)

    def collect(self, output_col: str, value: Column) -> DataFrame:
        """Collect each group's values into an ordered array. Use only when the output needs them in a single row."""
        sorted_values = F.sort_array(
            F.collect_list(F.struct(*self._order, value.alias("_value")))
        )["_value"]
        slice_arrays = self._rows.groupBy(*self._keys, _SLICE).agg(
            sorted_values.alias(output_col)
        )
        if not self._sliced:
            return slice_arrays.drop(_SLICE)
        concatenated = F.flatten(
            F.sort_array(F.collect_list(F.struct(_SLICE, output_col)))[output_col]
        )
        return slice_arrays.groupBy(*self._keys).agg(concatenated.alias(output_col))

    def _nearest(
        self,
        output_col: str,
        value: Column,
        direction: Callable[[str], Column],
        last_by: Callable[..., Column],
    ) -> OrderedGroups:
        frame = (Window.unboundedPreceding, -1)
        slice_window = (
            Window.partitionBy(*self._keys, _SLICE)
            .orderBy(*map(direction, self._order))
            .rowsBetween(*frame)
        )
        df = self._rows.withColumn(
            output_col, F.last(value, ignorenulls=True).over(slice_window)
        )
        if self._sliced:
            carry_window = (
                Window.partitionBy(*self._keys)
                .orderBy(direction(_SLICE))
                .rowsBetween(*frame)
            )
            last_in_slice = last_by(
                value, F.when(value.isNotNull(), F.struct(*self._order))
            )
            df = self._with_carry(
                df, last_in_slice, F.last("_carry", ignorenulls=True).over(carry_window)
            )
            df = df.withColumn(output_col, F.coalesce(output_col, "_carry")).drop(
                "_carry"
            )
        return replace(self, _rows=df)

    def _with_carry(
        self, df: DataFrame, slice_agg: Column, carry_expr: Column
    ) -> DataFrame:
        """Join the value carried over from other slices. A group has at most one slice per shuffle partition."""
        slice_key = F.struct(*self._keys, _SLICE)
        carry_values = (
            self._rows.filter(F.col(_SLICE) != _UNSLICED)
            .groupBy(*self._keys, _SLICE)
            .agg(slice_agg.alias("_carry"))
            .select(slice_key.alias("_slice_key"), carry_expr.alias("_carry"))
        )
        keyed = df.withColumn("_slice_key", slice_key)
        return keyed.join(materialize(carry_values), "_slice_key", "left").drop(
            "_slice_key"
        )


def join_first_n_per_group(
    df: DataFrame, ranked: DataFrame, keys: Sequence[str], max_rank: Column
) -> DataFrame:
    """Join each row of ``df`` to the first ``max_rank`` rows of its group in ``ranked``, by the rank column ``seat``.

    The cost scales with the output size rather than the group size. A row may request millions of ranks, so the
    range is split into chunks and repartitioned before it is exploded.
    """
    first, last = F.col("_first"), F.col("_last")
    requests = stage(
        df.withColumn("_last", max_rank.cast("bigint"))
        .filter(last > 0)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1), last, F.lit(_RANKS_PER_ROW)))
        )
        .repartition(*df.columns, first)
        .select(
            *df.columns,
            F.explode(
                F.sequence(first, F.least(first + _RANKS_PER_ROW - 1, last))
            ).alias("seat"),
        )
    )
    hot_keys = HotKeys.find(requests.rows, *keys, "seat", at_most=requests.count)
    return hot_keys.join(requests.rows, ranked, [*keys, "seat"]).drop("seat")
