"""Intermediate tables in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. These tables survive executor loss,
support column pruning, and give the optimizer accurate size statistics. Each application writes to
its own uniquely named directory, and nothing outside that directory is ever deleted.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kithgraph.filesystem import HadoopPath

# Up to this table size, computing metrics in one task is faster than using several tasks and a shuffle.
_ONE_TASK_BYTES = 8 << 20

_application_folders: dict[tuple[str, str], str] = {}
_scoped_paths: ContextVar[list[str] | None] = ContextVar("scoped_paths", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kithgraph-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> str:
    checkpoint_dir = _shared_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        app_dir = HadoopPath(spark, checkpoint_dir) / f"kithgraph-{uuid.uuid4().hex}"
        app_dir.make_folder()
        app_dir.delete_at_exit()
        _application_folders[key] = app_dir.path
    return _application_folders[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared path that is deleted when the application or the enclosing `scratch_scope` exits."""
    path = f"{_application_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    scope_paths = _scoped_paths.get()
    if scope_paths is not None:
        scope_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit, to limit storage use in long-running jobs.

    DataFrames built inside the block must not be used after it exits.
    """
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            HadoopPath(spark, path).delete()


@dataclass(frozen=True)
class Staged:
    """A scratch table. ``count`` and ``metrics`` are computed lazily, so their first access must precede `release`."""

    rows: DataFrame
    _aggregates: dict[str, Column]
    _path: str

    @cached_property
    def _measured(self) -> Row:
        aggregates = [metric.alias(name) for name, metric in self._aggregates.items()]
        is_small = (
            HadoopPath(self.rows.sparkSession, self._path).size() <= _ONE_TASK_BYTES
        )
        rows = self.rows.coalesce(1) if is_small else self.rows
        return rows.agg(F.count("*").alias("_count"), *aggregates).collect()[0]

    @property
    def count(self) -> int:
        return self._measured["_count"]

    @property
    def metrics(self) -> dict[str, Any]:
        return {name: self._measured[name] for name in self._aggregates}

    def release(self) -> None:
        """Delete the table without waiting for automatic cleanup."""
        HadoopPath(self.rows.sparkSession, self._path).delete()

    def replaced_by(self, rows: DataFrame, **metrics: Column) -> Staged:
        """`stage` the next iteration's state, then delete this table."""
        next_state = stage(rows, **metrics)
        self.release()
        return next_state


def stage(rows: DataFrame, **metrics: Column) -> Staged:
    """Write ``rows`` to a scratch table that exposes its row count and the given aggregate ``metrics``."""
    return _write(rows, scratch_path(rows.sparkSession, "table"), metrics)


def stage_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], **metrics: Column
) -> Staged:
    """`stage` the result of ``compute`` and delete all intermediate scratch tables it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write(compute(), path, metrics)


def _write(rows: DataFrame, path: str, metrics: dict[str, Column]) -> Staged:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return Staged(
        rows.sparkSession.read.schema(rows.schema).parquet(path), metrics, path
    )


def stage_in_buckets(
    rows: DataFrame, key: str, num_buckets: int, **metrics: Column
) -> Staged:
    """`stage` a table bucketed by ``key``, so that joins and aggregations on ``key`` do not shuffle it.

    Each task writes one file per bucket it has rows for, so ``rows`` should be partitioned by ``key``. Spark reads
    bucketing metadata only from the catalog, so the table is registered there just long enough to load it.
    """
    spark = rows.sparkSession
    table_name = f"kithgraph_{uuid.uuid4().hex}"
    path = scratch_path(spark, "table")
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    rows.write.bucketBy(min(num_buckets, max_buckets), key).saveAsTable(
        table_name, "parquet", path=HadoopPath(spark, path).uri()
    )
    try:
        return Staged(spark.table(table_name), metrics, path)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def read_staged_tables(tables: Sequence[Staged]) -> DataFrame:
    """Read scratch tables with the same schema in a single scan."""
    first = tables[0].rows
    return first.sparkSession.read.schema(first.schema).parquet(
        *[table._path for table in tables]
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table so that downstream steps can reuse it without recomputation."""
    return stage(rows).rows
