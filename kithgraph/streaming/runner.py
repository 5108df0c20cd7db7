"""Run an incremental job as a Structured Streaming query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kithgraph.maintenance.job import IncrementalJob


def start_stream(
    job: IncrementalJob, source: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that applies ``job`` to each micro-batch of ``source``.

    The trigger is a processing-time ``interval`` such as ``"1 minute"`` if given, and ``availableNow`` otherwise.
    Offsets are checkpointed in the job's folder. On restart, Spark replays the unfinished batch with the same
    batch id, which the job commits at most once.
    """
    writer = source.writeStream.foreachBatch(job.apply).option(
        "checkpointLocation", f"{job.folder}/offsets"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def run_available_now(job: IncrementalJob, source: DataFrame) -> DataFrame:
    """Process all data currently available in ``source``, stop, and return the job's result."""
    start_stream(job, source).awaitTermination()
    return job.result()
