"""Parquet tables updated together in atomic, numbered batches.

Each batch writes only its changed rows to its own folder, then creates a single commit marker.
Readers see only committed batches, so an interrupted batch is invisible and a replayed batch is skipped.
Files are never overwritten, renamed or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from kithgraph.filesystem import HadoopPath
from kithgraph.plans.hot_keys import join_counted
from kithgraph.plans.ranking import latest_per_key
from kithgraph.plans.scratch import Staged, scratch_scope, stage
from kithgraph.sources.buckets import read_buckets, write_buckets

# Batch id of the initial load, which precedes all other batches.
INITIAL_BATCH = -(2**63) + 1


@dataclass(frozen=True)
class Table:
    """A table definition, with non-null ``key`` columns and non-key ``values`` given as DDL (``name type, ...``).

    Rows are upserted by key. Setting ``append_only`` declares that rows are never replaced, which
    lets reads skip deduplication. Rows are bucketed by the ``found_by`` columns (the key by default),
    and lookups on those columns read only the matching buckets.
    """

    name: str
    key: str = ""
    values: str = ""
    append_only: bool = False
    found_by: tuple[str, ...] = ()

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(
            ", ".join(ddl for ddl in (self.key, self.values) if ddl)
        )

    @cached_property
    def keys(self) -> list[str]:
        return StructType.fromDDL(self.key).names

    @property
    def columns(self) -> list[str]:
        return self.fields.names

    @property
    def bucket_key(self) -> list[str]:
        return list(self.found_by) or (self.keys if self.key else self.columns)


@dataclass(frozen=True, order=True)
class _Commit:
    """A single batch, or a snapshot covering all batches from ``since`` to ``batch_id``."""

    batch_id: int
    is_snapshot: bool
    since: int
    attempt: str

    @classmethod
    def parse(cls, name: str) -> _Commit:
        kind, batch_id, since, attempt = name.split("_")
        return cls(int(batch_id), kind == "snapshot", int(since), attempt)

    @property
    def name(self) -> str:
        return f"{'snapshot' if self.is_snapshot else 'batch'}_{self.batch_id}_{self.since}_{self.attempt}"


def _filter_active_rows(table: Table, df: DataFrame) -> DataFrame:
    return df.filter(~F.col("_removed")).select(table.columns)


def _is_timestamp_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, TimestampType)


def _stage_with_range(df: DataFrame, column: str) -> Staged:
    value = F.unix_micros(column) if _is_timestamp_column(df, column) else F.col(column)
    return stage(df, lowest=F.min(value), highest=F.max(value))


def _in_range(staged: Staged, column: str) -> Column:
    bounds = [F.lit(staged.metrics[metric]) for metric in ("lowest", "highest")]
    if _is_timestamp_column(staged.rows, column):
        bounds = [F.timestamp_micros(bound.cast("bigint")) for bound in bounds]
    return F.col(column).between(*bounds)


class StoreState:
    """A view of the tables as of a given batch."""

    def __init__(self, spark: SparkSession, folders: Sequence[HadoopPath]):
        self._spark = spark
        self._folders = list(folders)

    def read(self, table: Table) -> DataFrame:
        """Return all active rows of a table."""
        return _filter_active_rows(table, self._latest(table))

    def version_count(self, table: Table) -> int:
        """Count stored rows, including superseded versions and tombstones. Reads only the Parquet footers."""
        return self._scan(table, self._parts(table)).count()

    def lookup(self, table: Table, lookup_keys: DataFrame) -> DataFrame:
        """Return rows matching ``lookup_keys``, which must contain the bucket key and may contain other key columns."""
        return self._matching(
            table,
            _stage_with_range(lookup_keys.distinct(), lookup_keys.columns[0]),
            lookup_keys.columns,
        )

    def _latest(self, table: Table) -> DataFrame:
        """Return the latest version of each key, including tombstones."""
        parts = self._parts(table)
        if table.append_only or len(parts) < 2:
            return self._scan(table, parts)
        # The oldest part holds most of the data, so only the newer parts are sorted by key.
        deltas = self._scan(table, parts[1:])
        unchanged = self._scan(table, parts[:1]).join(deltas, table.keys, "left_anti")
        return unchanged.unionByName(latest_per_key(deltas, table.keys, ["_batch"]))

    def _matching(
        self, table: Table, lookup_keys: Staged, columns: Sequence[str]
    ) -> DataFrame:
        """Return matching rows, pruning by bucket and the leading column's range. Small batches avoid a shuffle join."""
        parts = self._parts(table)
        candidates = self._scan(
            table, parts, lookup_keys.rows.select(table.bucket_key)
        ).filter(_in_range(lookup_keys, columns[0]))
        matched = join_counted(
            candidates,
            lookup_keys.rows.select(*columns),
            lookup_keys.count,
            columns,
            "left_semi",
        )
        if not table.append_only and len(parts) > 1:
            matched = latest_per_key(matched, table.keys, ["_batch"])
        return _filter_active_rows(table, matched)

    def _parts(self, table: Table) -> list[HadoopPath]:
        parts = [folder / table.name for folder in self._folders]
        return [part for part in parts if part.exists()]

    def _scan(
        self, table: Table, parts: Sequence[HadoopPath], keys: DataFrame | None = None
    ) -> DataFrame:
        schema = (
            StructType(list(table.fields))
            .add("_batch", "long")
            .add("_removed", "boolean")
        )
        return read_buckets(self._spark, parts, schema, keys)


class Batch(StoreState):
    """An in-progress batch. It writes each table at most once, and its reads include its own writes."""

    def __init__(
        self,
        spark: SparkSession,
        previous_folders: Sequence[HadoopPath],
        folder: HadoopPath,
        batch_id: int,
    ):
        super().__init__(spark, [*previous_folders, folder])
        self.before = StoreState(spark, previous_folders)
        self.batch_id = batch_id

    def write(
        self,
        table: Table,
        df: DataFrame,
        remove: Column | None = None,
        at_most: int | None = None,
    ) -> DataFrame:
        """Upsert the rows of ``df``, writing tombstones where ``remove`` is true, and return the written rows.

        The rows are counted first to size the buckets, unless ``at_most`` provides an upper bound.
        """
        part = self._folders[-1] / table.name
        versions = df.select(
            *[F.col(field.name).cast(field.dataType) for field in table.fields],
            F.lit(self.batch_id).cast("long").alias("_batch"),
            (F.lit(False) if remove is None else remove).alias("_removed"),
        )
        if at_most is None:
            staged = stage(versions)
            versions, at_most = staged.rows, staged.count
        write_buckets(versions, part, table.bucket_key, at_most)
        return self._scan(table, [part]).select(table.columns)

    def insert_new(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert and return the rows whose key is not in the table. Rows sharing a key must be identical."""

        def filter_new_keys(incoming: DataFrame, existing: DataFrame) -> DataFrame:
            return incoming.join(existing, table.keys, "left_anti")

        return self._merge(table, df.select(table.columns).distinct(), filter_new_keys)

    def keep_latest(
        self, table: Table, df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Upsert and return the latest row per key by ``order_by``, if it is newer than any existing row."""

        def filter_newer_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
            versions = existing.select(
                *table.keys, F.struct(*order_by).alias("_stored")
            )
            joined = incoming.join(versions, table.keys, "left")
            return joined.filter(
                F.col("_stored").isNull() | (F.struct(*order_by) > F.col("_stored"))
            )

        return self._merge(
            table,
            latest_per_key(df.select(table.columns), table.keys, order_by),
            filter_newer_rows,
        )

    def accumulate(self, table: Table, increments: DataFrame) -> DataFrame:
        """Add ``increments`` to the non-key columns of the existing rows and return the new totals for those keys."""
        sums = [
            F.zeroifnull(F.sum(name)).alias(name)
            for name in table.columns
            if name not in table.keys
        ]

        def compute_totals(incoming: DataFrame, existing: DataFrame) -> DataFrame:
            return incoming.unionByName(existing).groupBy(*table.keys).agg(*sums)

        return self._merge(
            table, increments.groupBy(*table.keys).agg(*sums), compute_totals
        )

    def _merge(
        self,
        table: Table,
        incoming: DataFrame,
        resolve: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Merge ``incoming`` (one row per key) with the matching existing rows using ``resolve`` and write the result."""
        if not self._parts(table):
            return self.write(table, incoming)
        staged = _stage_with_range(incoming, table.keys[0])
        return self.write(
            table,
            resolve(staged.rows, self._matching(table, staged, table.keys)),
            at_most=staged.count,
        )


class BatchStore:
    """A versioned store for one job's ``tables``, located in ``folder``.

    When a read would merge more than ``snapshot_every`` parts, the latest parts are compacted into a snapshot.
    An older part is included only once the newer ones reach half its size, so small batches never trigger a
    rewrite of a large table. Superseded folders are needed only to read the `state` of an earlier batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[Table],
        snapshot_every: int = 16,
    ):
        self._spark = spark
        self._data = HadoopPath(spark, folder) / "data"
        self._markers = HadoopPath(spark, folder) / "commits"
        self._tables = tables
        self._snapshot_every = snapshot_every

    @property
    def last_batch_id(self) -> int | None:
        commits = self._live_commits()
        return commits[-1].batch_id if commits else None

    def state(self, batch_id: int | None = None) -> StoreState:
        """Return the latest committed state, or the state as of ``batch_id``."""
        return StoreState(self._spark, self._folders(batch_id))

    def commit(self, batch_id: int, update: Callable[[Batch], object]) -> None:
        """Run ``update`` as batch ``batch_id``, unless it is already committed. New batch ids must increase."""
        committed_ids = [commit.batch_id for commit in self._commits()]
        if batch_id in committed_ids:
            return
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"batch {batch_id} cannot be added after batch {committed_ids[-1]}"
            )
        self._write(
            _Commit(batch_id, False, batch_id, uuid.uuid4().hex),
            self._folders(),
            update,
        )
        if len(self._live_commits()) > self._snapshot_every:
            self._merge_latest_parts()

    def _merge_latest_parts(self) -> None:
        commits = self._live_commits()
        folders = self._folders()
        sizes = [folder.size() for folder in folders]
        start_index = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= 2 * sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )

        def compact_tables(batch: Batch) -> None:
            for table in self._tables:
                # Retain tombstones as long as an older part may still contain their keys.
                versions = batch.before._latest(table).filter(
                    ~F.col("_removed") | F.lit(start_index > 0)
                )
                batch.write(table, versions, remove=F.col("_removed"))

        snapshot = _Commit(
            commits[-1].batch_id, True, commits[start_index].since, uuid.uuid4().hex
        )
        self._write(snapshot, folders[start_index:], compact_tables)

    def _write(
        self,
        commit: _Commit,
        previous_folders: Sequence[HadoopPath],
        update: Callable[[Batch], object],
    ) -> None:
        with scratch_scope(self._spark):
            update(
                Batch(
                    self._spark,
                    previous_folders,
                    self._data / commit.name,
                    commit.batch_id,
                )
            )
        (self._markers / commit.name).create_empty_file()

    def _folders(self, max_batch_id: int | None = None) -> list[HadoopPath]:
        return [self._data / commit.name for commit in self._live_commits(max_batch_id)]

    def _commits(self) -> list[_Commit]:
        return sorted(map(_Commit.parse, self._markers.names()))

    def _live_commits(self, max_batch_id: int | None = None) -> list[_Commit]:
        """Return the batches and snapshots not superseded by a later snapshot."""
        live: list[_Commit] = []
        for commit in self._commits():
            if max_batch_id is None or commit.batch_id <= max_batch_id:
                live = [
                    previous for previous in live if previous.batch_id < commit.since
                ] + [commit]
        return live
