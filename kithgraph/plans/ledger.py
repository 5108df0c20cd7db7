"""Merge-on-read state for iterative algorithms that update few rows per iteration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from kithgraph.plans.hot_keys import broadcast_if_small
from kithgraph.plans.scratch import Staged, read_staged_tables, stage

_MAX_PARTS = 16


class ChangeLogTable:
    """An immutable base table plus a log of changes. The ``aggregations`` merge rows with the same key."""

    def __init__(self, start: Staged, keys: Sequence[str], *aggregations: Column):
        self._parts = [start]
        self._keys = list(keys)
        self._combine = aggregations

    def append(self, changes: Staged) -> None:
        """Append staged changes, which must include all columns of the base table."""
        self._parts.append(changes)
        if len(self._parts) > _MAX_PARTS:
            self._parts[1:] = [stage(self._fold(read_staged_tables(self._parts[1:])))]

    def current(self) -> DataFrame:
        """Return the merged state, with one row per key."""
        return self._fold(read_staged_tables(self._parts))

    def lookup(self, lookup_keys: DataFrame, max_keys: int) -> DataFrame:
        """Return the `current` rows matching ``lookup_keys``, which holds at most ``max_keys`` distinct keys.

        A small key set is broadcast, so only the matching rows are shuffled.
        """
        keys = broadcast_if_small(lookup_keys.select(self._keys), max_keys)
        return self._fold(
            read_staged_tables(self._parts).join(keys, self._keys, "left_semi")
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(self._keys).agg(*self._combine)
            if self._combine
            else df.select(self._keys).distinct()
        )
