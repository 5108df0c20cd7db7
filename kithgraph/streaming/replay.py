"""Replay historical data as a stream to backfill a streaming job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.filesystem import HadoopPath
from kithgraph.plans.scratch import stage

_ROWS_PER_FILE = 250_000


def replay_table(
    df: DataFrame, arrival_col: str, landing_dir: str, num_batches: int = 3
) -> DataFrame:
    """Write ``df`` to ``landing_dir`` and stream it in about ``num_batches`` micro-batches, by ``arrival_col``.

    ``landing_dir`` must not already exist.
    """
    spark = df.sparkSession
    HadoopPath(spark, landing_dir).require_absent()
    files_per_batch = max(1, math.ceil(df.count() / num_batches / _ROWS_PER_FILE))
    # Break ties by input partition id so that rows with equal or null arrival times still span several batches.
    partitioned = df.withColumn("_split", F.spark_partition_id())
    partitioned = partitioned.repartitionByRange(
        num_batches * files_per_batch, arrival_col, "_split"
    )
    staged = stage(
        partitioned.withColumn(
            "_step", F.floor(F.spark_partition_id() / files_per_batch)
        )
    )
    # The file source reads files in modification-time order, so write the batches sequentially.
    for batch_index in range(num_batches):
        batch_df = staged.rows.filter(F.col("_step") == batch_index).select(df.columns)
        batch_df.repartition(files_per_batch).write.mode("append").parquet(landing_dir)
    staged.release()
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def stream_text_files(
    spark: SparkSession, input_dir: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``file_name`` and ``line_text`` of every line in the text files under ``input_dir``, recursively."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return (
        reader.text(input_dir)
        .select("_metadata.file_path", "value")
        .toDF("file_name", "line_text")
    )


def replay_files(lines: DataFrame, landing_dir: str, num_batches: int = 3) -> DataFrame:
    """Write archived lines to ``landing_dir``, partitioned by ``file_name``, and stream them.

    A large file is split into several part files.
    """
    spark = lines.sparkSession
    rebalanced = lines.select("file_name", "line_text").hint("rebalance", "file_name")
    rebalanced.write.mode("errorifexists").partitionBy("file_name").text(landing_dir)
    return stream_text_files(
        spark,
        landing_dir,
        math.ceil(HadoopPath(spark, landing_dir).size() / num_batches),
    )
