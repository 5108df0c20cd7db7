"""Stored friend-age averages, refreshed incrementally for birthdays and profile changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.maintenance.job import IncrementalJob
from kithgraph.operators.network import Network
from kithgraph.plans.scratch import materialize
from kithgraph.sources.store import Batch, Table

AGES = Table("ages", key="user_id bigint", values="age int")
# Store integer sums instead of averages so that rounding errors don't accumulate across refreshes.
AGE_TOTALS = Table(
    "age_totals", key="user_id bigint", values="age_sum bigint, known_count bigint"
)


def average_age_from_totals() -> Column:
    return F.try_divide("age_sum", "known_count")


class StoredFriendAges(IncrementalJob):
    """Maintains the average age over each user's friend list entries, ignoring unknown ages.

    Each batch is a full snapshot of known ages (``user_id``, ``age``) at a given date. Only entries whose
    friend's age differs from the stored value are shuffled.
    """

    tables = (AGES, AGE_TOTALS)

    def __init__(self, spark: SparkSession, folder: str, network: Network):
        super().__init__(spark, folder)
        self._network = network

    def update(self, batch: Batch, df: DataFrame) -> None:
        old_age, new_age = F.col("old_age"), F.col("age")
        stored_ages = batch.read(AGES).toDF("user_id", "old_age")
        joined_df = stored_ages.join(
            df.select("user_id", "age"), "user_id", "full_outer"
        )
        changed_ages = materialize(joined_df.filter(~old_age.eqNullSafe(new_age)))
        batch.write(AGES, changed_ages, remove=new_age.isNull())

        deltas = changed_ages.select(
            F.col("user_id").alias("friend_id"),
            (F.zeroifnull(new_age) - F.zeroifnull(old_age)).alias("age_sum"),
            (new_age.isNotNull().cast("int") - old_age.isNotNull().cast("int")).alias(
                "known_count"
            ),
        )
        # Deduplicate after the join, when few rows remain. The join still sees duplicates, so salt by input partition.
        edges = self._network.edges.select("user_id", "pos", "friend_id")
        edge_deltas = self._network.hubs.join(
            edges, deltas, "friend_id", spread_by=F.spark_partition_id()
        ).distinct()
        user_deltas = edge_deltas.groupBy("user_id").agg(
            *[F.sum(name).alias(name) for name in ("age_sum", "known_count")]
        )
        batch.accumulate(AGE_TOTALS, materialize(user_deltas))

    def result(self) -> DataFrame:
        """Return ``avg_friend_age`` for each user who lists at least one friend of known age."""
        return (
            self.read(AGE_TOTALS)
            .select("user_id", average_age_from_totals().alias("avg_friend_age"))
            .dropna()
        )

    def changes_since(self, batch_id: int) -> DataFrame:
        """Return users whose average as of ``batch_id`` (``avg_before``) differs from the current ``avg_after``."""
        previous_df = (
            self.store.state(batch_id)
            .read(AGE_TOTALS)
            .select("user_id", average_age_from_totals().alias("avg_before"))
        )
        joined_df = previous_df.join(
            self.result().toDF("user_id", "avg_after"), "user_id", "full_outer"
        )
        return joined_df.filter(~F.col("avg_before").eqNullSafe(F.col("avg_after")))
