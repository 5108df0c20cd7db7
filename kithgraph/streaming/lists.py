"""Streaming jobs that incrementally maintain friend-list metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithgraph.maintenance.changes import valid_friend_changes
from kithgraph.maintenance.friend_ages import average_age_from_totals
from kithgraph.maintenance.job import IncrementalJob
from kithgraph.maintenance.listings import (
    LISTINGS,
    StoredListings,
    StoredSharedCounts,
    merge_listing_changes,
)
from kithgraph.operators.edges import (
    LISTING,
    PAIR,
    to_bidirectional_edges,
    canonical_pairs,
    drop_empty,
    drop_self_loops,
    ordered_pair,
    requested_users,
    to_edges,
)
from kithgraph.operators.network import Network
from kithgraph.operators.profiles import known_ages
from kithgraph.operators.shared import top_shared_pairs
from kithgraph.plans.scratch import materialize
from kithgraph.plans.union import union_all
from kithgraph.sources.buckets import LookupTable
from kithgraph.sources.friend_text import parse_friend_lines
from kithgraph.sources.store import Batch, Table


class FriendFileIngestion(IncrementalJob):
    """Counts occurrences of each listing in incoming friend-list files and quarantines malformed lines."""

    TIMES_LISTED = Table(
        "times_listed",
        key="user_id bigint, friend_id bigint",
        values="times_listed bigint",
    )
    QUARANTINE = Table(
        "quarantine",
        values="file_name string, line_text string, fault string",
        append_only=True,
    )
    tables = (TIMES_LISTED, QUARANTINE)

    def update(self, batch: Batch, df: DataFrame) -> None:
        is_valid = F.col("fault").isNull()
        lines = materialize(
            parse_friend_lines(df).withColumn(
                "line_text", F.when(~is_valid, F.col("line_text"))
            )
        )
        batch.write(self.QUARANTINE, lines.filter(~is_valid))
        edges = to_edges(lines.filter(is_valid).select("user_id", "friends"))
        batch.accumulate(self.TIMES_LISTED, edges.withColumn("times_listed", F.lit(1)))

    def result(self) -> DataFrame:
        return self.read(self.TIMES_LISTED)


class FriendCounts(StoredListings):
    """Maintains each user's list size and friend count from a stream of friend changes.

    Each batch applies deltas for the affected pairs only. Lists are never fully recounted.
    """

    COUNTS = Table(
        "counts",
        key="user_id bigint",
        values="lists_count bigint, friend_count bigint, mentions bigint",
    )
    tables = (LISTINGS, COUNTS)

    def _load(self, batch: Batch, edges: DataFrame) -> None:
        super()._load(batch, edges)
        batch.write(
            self.COUNTS, Network(edges).degrees.withColumn("mentions", F.lit(0))
        )

    def update(self, batch: Batch, df: DataFrame) -> None:
        changes = drop_self_loops(valid_friend_changes(df))
        affected_edges = to_bidirectional_edges(changes.select(ordered_pair(*LISTING)))
        before = materialize(batch.lookup(LISTINGS, affected_edges))
        upserted = merge_listing_changes(batch, changes)
        after = before.join(upserted, LISTING, "left_anti").unionByName(upserted)
        deltas = self._tally(before, sign=-1).union(self._tally(after, sign=1))
        mentions = affected_edges.select("user_id", F.lit(1).alias("mentions"))
        batch.accumulate(self.COUNTS, union_all(deltas, mentions))

    @staticmethod
    def _tally(listings: DataFrame, sign: int) -> DataFrame:
        direction_count = F.count("*").over(
            Window.partitionBy(F.least(*LISTING), F.greatest(*LISTING))
        )
        return listings.filter("present").select(
            "user_id",
            F.lit(sign).alias("lists_count"),
            (sign * (direction_count - 1)).alias("friend_count"),
        )

    def result(self) -> DataFrame:
        """Return the counts of users who appear in at least one change. `COUNTS` covers all users."""
        return self.read(self.COUNTS).filter(F.col("mentions") > 0).drop("mentions")


class TopPairs(StoredSharedCounts):
    """Publishes the ``k`` pairs with the most shared friends after every batch of friend changes.

    Counts are updated incrementally. A removal can promote any other pair into the top ``k``, so counts are
    also grouped into tiers by bit length, and publishing reads only the highest tiers.
    """

    TIERS = Table(
        "tiers",
        key="digits int, user_a bigint, user_b bigint",
        values="shared_count bigint",
        found_by=("digits",),
    )
    TIER_SIZES = Table("tier_sizes", key="digits int", values="pairs bigint")
    TOP = Table(
        "top_pairs",
        key="batch_id bigint, position int",
        values="user_a bigint, user_b bigint, shared_count bigint",
        append_only=True,
    )
    tables = (*StoredSharedCounts.tables, TIERS, TIER_SIZES, TOP)

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        super().__init__(spark, folder)
        self._k = k

    def _store_counts(self, batch: Batch, updates: DataFrame) -> None:
        super()._store_counts(batch, updates)
        before, after = (
            F.when(F.col(name) > 0, F.length(F.bin(name)))
            for name in ("count_before", "shared_count")
        )
        deltas = updates.select(
            "*",
            F.stack(F.lit(2), before, F.lit(-1), after, F.lit(1)).alias(
                "digits", "pairs"
            ),
        )
        deltas = deltas.dropna(subset=["digits"])
        is_deleted = F.col("pairs") < 0
        batch.write(
            self.TIERS,
            deltas.filter(~(is_deleted & before.eqNullSafe(after))),
            is_deleted,
            at_most=2 * updates.count(),
        )
        batch.accumulate(self.TIER_SIZES, deltas)

        # The unpartitioned window is safe because there are at most 63 tiers.
        higher_pairs = F.sum("pairs").over(Window.orderBy(F.desc("digits"))) - F.col(
            "pairs"
        )
        tiers = (
            batch.read(self.TIER_SIZES)
            .withColumn("higher", higher_pairs)
            .filter(F.col("higher") < self._k)
        )
        top_pairs = top_shared_pairs(
            batch.lookup(self.TIERS, tiers.select("digits")), self._k
        )
        batch.write(
            self.TOP,
            top_pairs.withColumn("batch_id", F.lit(batch.batch_id)),
            at_most=self._k,
        )

    def result(self) -> DataFrame:
        """Return the top pairs of the latest batch. `TOP` also retains those of earlier batches."""
        return (
            self.read(self.TOP)
            .filter(F.col("batch_id") == self.store.last_batch_id)
            .drop("batch_id")
        )


class FriendAgeAverages(IncrementalJob):
    """Maintains each user's average friend age from a stream of list entries.

    Entries are deduplicated regardless of arrival time. Ages are written once to a bucketed lookup table,
    and each batch reads only the ages of the friends it references.
    """

    ENTRIES = Table(
        "entries", key="user_id bigint, pos int, friend_id bigint", append_only=True
    )
    TOTALS = Table(
        "totals",
        key="user_id bigint",
        values="entry_count bigint, known_count bigint, age_sum bigint",
    )
    tables = (ENTRIES, TOTALS)

    def __init__(
        self, spark: SparkSession, folder: str, profiles: DataFrame, as_of: date
    ):
        super().__init__(spark, folder)
        self._ages = LookupTable(
            known_ages(profiles, as_of).toDF("friend_id", "age_sum"), ["friend_id"]
        )

    def update(self, batch: Batch, df: DataFrame) -> None:
        entries_with_ages = self._ages.attach(
            batch.insert_new(self.ENTRIES, drop_empty(df, "friend_id"))
        )
        count_columns = {
            "entry_count": F.lit(1),
            "known_count": F.col("age_sum").isNotNull().cast("int"),
        }
        batch.accumulate(self.TOTALS, entries_with_ages.withColumns(count_columns))

    def result(self) -> DataFrame:
        return (
            self.read(self.TOTALS)
            .withColumn("avg_friend_age", average_age_from_totals())
            .drop("age_sum")
        )


class PairLookups(IncrementalJob):
    """Serves a stream of shared-friend count requests from static friend lists, deduplicating on ``request_id``.

    ``outcome`` is ``invalid`` if a user id is null, ``unknown`` if neither user has any listings, and
    otherwise ``answered``. The lists are indexed once, and each batch reads only the buckets it needs.
    """

    REQUESTS = Table(
        "requests",
        key="request_id bigint",
        values="user_a bigint, user_b bigint",
        append_only=True,
    )
    ANSWERS = Table(
        "answers",
        key="request_id bigint",
        values="outcome string, shared_count bigint",
        append_only=True,
    )
    tables = (REQUESTS, ANSWERS)

    def __init__(self, spark: SparkSession, folder: str, network: Network):
        super().__init__(spark, folder)
        self._index_of = network.listing_index.for_lookups()

    def update(self, batch: Batch, df: DataFrame) -> None:
        requests = batch.insert_new(self.REQUESTS, df)
        is_valid = F.col("user_a").isNotNull() & F.col("user_b").isNotNull()
        valid_requests = requests.filter(is_valid).select(
            "request_id", *ordered_pair(*PAIR)
        )
        users, hot_keys = requested_users(valid_requests)

        index = self._index_of(users.rows, users.count)
        counts = (
            index.overlap(canonical_pairs(valid_requests), hot_keys)
            .counts()
            .filter(F.col("size_a") + F.col("size_b") > 0)
        )
        outcome = F.when(F.col("shared_count").isNull(), "unknown").otherwise(
            "answered"
        )
        responses = hot_keys.join_on_pair(
            valid_requests, counts, PAIR, "left"
        ).withColumn("outcome", outcome)
        invalid_requests = requests.filter(~is_valid).withColumn(
            "outcome", F.lit("invalid")
        )
        batch.write(self.ANSWERS, union_all(responses, invalid_requests))

    def result(self) -> DataFrame:
        return self.read(self.ANSWERS)
