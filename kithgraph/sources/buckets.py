"""Parquet tables hash-partitioned by key, so that small lookups read only a few files.

Buckets are roughly the same size regardless of table size. The bucket count is a power of two, and each
partition value is the bucket count plus the bucket index, so readers can recover both from the folder name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kithgraph.filesystem import HadoopPath
from kithgraph.plans.hot_keys import join_counted
from kithgraph.plans.scratch import scratch_path, stage
from kithgraph.settings import BUCKET_ROWS

_BUCKET_COLUMN = "bucket"


def write_buckets(
    rows: DataFrame, folder: HadoopPath, key: Sequence[str], row_count: int
) -> None:
    """Write about ``row_count`` rows to a new folder, bucketed and sorted by ``key``. Skewed buckets span several files."""
    num_buckets = 1 << (row_count // BUCKET_ROWS.get(rows.sparkSession)).bit_length()
    bucketed = rows.withColumn(
        _BUCKET_COLUMN, num_buckets + F.pmod(F.xxhash64(*key), F.lit(num_buckets))
    ).hint("rebalance", _BUCKET_COLUMN)
    bucketed.sortWithinPartitions(_BUCKET_COLUMN, *key).write.mode(
        "errorifexists"
    ).partitionBy(_BUCKET_COLUMN).parquet(folder.path)


def read_buckets(
    spark: SparkSession,
    folders: Sequence[HadoopPath],
    schema: StructType,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Read bucketed tables. Optional ``keys``, holding the bucket key columns, prunes buckets but does not filter rows."""
    paths = (
        [folder.path for folder in folders]
        if keys is None
        else _find_matching_buckets(folders, schema, keys)
    )
    if paths:
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
    return (
        spark.range(1)
        .limit(0)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
    )


class LookupTable:
    """An immutable table with one row per ``key``, written once and reused across many small joins."""

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        staged = stage(rows)
        self._folder = HadoopPath(
            rows.sparkSession, scratch_path(rows.sparkSession, "lookup")
        )
        self._key = list(key)
        self._schema = staged.rows.schema
        write_buckets(staged.rows, self._folder, key, staged.count)
        staged.release()

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left join ``rows`` to the lookup table on its key.

        Reads only the matching buckets and avoids a shuffle unless there are too many keys to broadcast.
        """
        lookup_keys = stage(rows.select(self._key).distinct())
        candidates = read_buckets(
            rows.sparkSession, [self._folder], self._schema, lookup_keys.rows
        )
        matched = join_counted(
            candidates, lookup_keys.rows, lookup_keys.count, self._key, "left_semi"
        )
        return join_counted(rows, matched, lookup_keys.count, self._key, "left")


def _find_matching_buckets(
    folders: Sequence[HadoopPath], schema: StructType, keys: DataFrame
) -> list[str]:
    """Return the paths of the buckets that ``keys`` hash to. Collects at most one integer per bucket to the driver."""
    prefix = f"{_BUCKET_COLUMN}="
    buckets = {
        f"{folder.path}/{name}": int(name.removeprefix(prefix))
        for folder in folders
        for name in folder.names()
        if name.startswith(prefix)
    }
    bucket_counts = {
        1 << (bucket_id.bit_length() - 1) for bucket_id in buckets.values()
    }
    if bucket_counts <= {1}:
        return list(buckets)
    key_hash = F.xxhash64(
        *[F.col(name).cast(schema[name].dataType) for name in keys.columns]
    )
    remainders = (
        keys.select(F.pmod(key_hash, F.lit(max(bucket_counts)))).distinct().collect()
    )
    matching_ids = {
        count + remainder % count
        for (remainder,) in remainders
        for count in bucket_counts
    }
    return [path for path, bucket_id in buckets.items() if bucket_id in matching_ids]
