"""Base class for jobs that incrementally apply batches of rows to stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.dates import period_number
from kithgraph.sources.store import Batch, BatchStore, Table

# Checkpoints for `apply_log`: each batch's latest timestamp and the number of rows seen at that timestamp.
_LOG_POSITIONS = Table(
    "log_positions", values="micros bigint, row_count bigint", append_only=True
)


class IncrementalJob(ABC):
    """A job that stores its `tables` in ``folder`` and updates them one batch at a time.

    Supply input in one of three ways: call `apply` with increasing batch ids, call `apply_log`, or
    pass the job to `kithgraph.streaming.runner.start_stream`. A new instance on the same folder resumes
    from the last committed batch.
    """

    tables: ClassVar[tuple[Table, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.store = BatchStore(spark, folder, (*self.tables, _LOG_POSITIONS))

    @abstractmethod
    def update(self, batch: Batch, df: DataFrame) -> None:
        """Write the table updates resulting from ``df`` to ``batch``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Apply one batch atomically, skipping it if ``batch_id`` is already committed."""
        self.store.commit(batch_id, lambda batch: self.update(batch, df))

    def apply_log(
        self, changes: DataFrame, period: timedelta = timedelta(days=1)
    ) -> None:
        """Apply a change log in ``received_at`` order, one batch per ``period``.

        Subsequent runs resume from the last processed timestamp, inclusive. If new rows have arrived at
        that timestamp, they trigger a batch whether or not there are any later rows.
        """
        received_at = F.col("received_at")
        checkpoint = (
            self.read(_LOG_POSITIONS)
            .agg(F.max(F.struct("micros", "row_count")))
            .first()[0]
        )

        def read_since(position: Row | None) -> DataFrame:
            return (
                changes.filter(
                    received_at >= F.timestamp_micros(F.lit(position.micros))
                )
                if position
                else changes
            )

        def process_range(start: Row | None, end: Row, batch: Batch) -> None:
            self.update(
                batch,
                read_since(start).filter(
                    received_at <= F.timestamp_micros(F.lit(end.micros))
                ),
            )
            position_cols = {name: F.lit(value) for name, value in end.asDict().items()}
            batch.write(
                _LOG_POSITIONS,
                changes.sparkSession.range(1, numPartitions=1).withColumns(
                    position_cols
                ),
                at_most=1,
            )

        timestamp_counts = (
            read_since(checkpoint)
            .groupBy(received_at)
            .agg(F.count("*").alias("row_count"))
        )
        last_position = F.max(
            F.struct(F.unix_micros(received_at).alias("micros"), "row_count")
        )
        for _, position in sorted(
            timestamp_counts.groupBy(period_number(received_at, period))
            .agg(last_position)
            .collect()
        ):
            if position != checkpoint:
                self.store.commit(
                    max(self.store.last_batch_id or 0, 0) + 1,
                    partial(process_range, checkpoint, position),
                )
                checkpoint = position

    def read(self, table: Table) -> DataFrame:
        """Read one of the job's tables as of the last committed batch."""
        return self.store.state().read(table)
