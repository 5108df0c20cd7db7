"""Shuffle partition sizing based on estimated workload."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from kithgraph.settings import TASK_ROWS


def repartition_by_load(df: DataFrame, estimated_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to process ``estimated_rows`` rows in total.

    Spark sizes tasks by compressed input size, a poor estimate when rows are exploded or fill a hash table.
    A later grouping by ``keys`` or a superset needs no further shuffle, and each task holds only its partition.
    """
    spark = df.sparkSession
    return df.repartition(
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(estimated_rows / TASK_ROWS.get(spark)),
        ),
        *keys,
    )
