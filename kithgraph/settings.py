"""Tuning settings, read from the Spark session configuration so they can be set with ``--conf``.

They only control how work is distributed across tasks and do not affect exact results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting in the Spark session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Row count at which a join or window key is treated as skewed and split across tasks.
HOT_KEY_ROWS = Setting("spark.kithgraph.hotKeyRows", 50_000)

# Approximate maximum number of ids per block. Longer friend lists are split into multiple blocks.
LIST_BLOCK_SIZE = Setting("spark.kithgraph.listBlockSize", 256)

# Maximum row count for broadcasting a narrow table. The table is always counted first.
BROADCAST_ROWS = Setting("spark.kithgraph.broadcastRows", 1_000_000)

# Friend count above which a user's friend list is not expanded into all pairs.
CELEBRITY_FRIENDS = Setting("spark.kithgraph.celebrityFriends", 1_500)

# Approximate maximum rows per hash bucket of a stored table. Lookups read only the matching buckets.
BUCKET_ROWS = Setting("spark.kithgraph.bucketRows", 100_000)

# Target rows per task for in-memory work, such as processing a subgraph.
TASK_ROWS = Setting("spark.kithgraph.taskRows", 1_000_000)
