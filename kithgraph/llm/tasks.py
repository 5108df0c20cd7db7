"""Utilities for processing text in size-bounded Arrow batches and staging the results of shuffle-heavy jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithgraph.plans.scratch import Staged, stage

SLICE_BYTES = 4 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def record_batch(columns: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def run_start_indices(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def offsets_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def group_indices_by_value(values: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return ``(value, indices)`` for each distinct value, with values and indices in ascending order."""
    order = np.argsort(values, kind="stable")
    starts = run_start_indices(values[order])
    return list(zip(values[order[starts]].tolist(), np.split(order, starts[1:])))


def group_start_indices(
    batch: pa.RecordBatch | pa.Table, keys: Sequence[str]
) -> np.ndarray:
    """Return the start index of each run of rows with equal ``keys``. Keys must be non-null."""
    is_start = np.arange(len(batch)) == 0
    for key in keys:
        is_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(is_start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by ``keys`` so that no group spans batches. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = group_start_indices(combined, keys)[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    spread: bool = True,
) -> DataFrame:
    """Run `mapInArrow` on batches limited to `SLICE_BYTES` of the ``text`` column plus one document.

    If ``spread`` is set and the input has fewer partitions than the cluster has cores, repartition it to match first.
    """

    def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            starts = run_start_indices((np.cumsum(sizes) - sizes) // SLICE_BYTES)
            for start, end in pairwise([*starts, len(batch)]):
                yield batch.slice(start, end - start)

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if spread and df.rdd.getNumPartitions() < parallelism:
        df = df.repartition(parallelism)
    return df.mapInArrow(lambda batches: func(slice_batches(batches)), schema)


def map_text_to_columns(
    df: DataFrame,
    func: Callable[[list[bytes]], Iterable[Sequence]],
    columns: str,
    keep_text: bool = False,
) -> DataFrame:
    """Replace the binary ``text`` column with ``columns``. ``func`` returns one value per text for each column."""
    retained_fields = [
        field for field in df.schema if keep_text or field.name != "text"
    ]
    retained_cols = [field.name for field in retained_fields]
    added_schema = arrow_schema(columns)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = record_batch(func(batch["text"].to_pylist()), added_schema)
            yield pa.record_batch(
                batch.select(retained_cols).columns + added.columns,
                retained_cols + added_schema.names,
            )

    return map_slices(
        df,
        process_batches,
        StructType(retained_fields + StructType.fromDDL(columns).fields),
    )


def stage_with_shuffle_cleanup(df: DataFrame, **metrics: Column) -> Staged:
    """`stage` a DataFrame and delete its shuffle files immediately so they don't accumulate on disk."""
    with freeing_shuffles(df.sparkSession):
        return stage(df, **metrics)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup within the block, so each query's shuffle files are deleted as soon as it finishes."""
    conf = spark.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
