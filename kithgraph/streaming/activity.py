"""Streaming jobs over the friend change log. Each deduplicates on ``change_id``, regardless of arrival time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithgraph.functions.dates import to_microseconds, period_number, period_start
from kithgraph.maintenance.changes import (
    CHANGE_ORDER,
    friend_adds,
    is_valid_friend_change,
)
from kithgraph.maintenance.job import IncrementalJob
from kithgraph.operators.edges import (
    LISTING,
    PAIR,
    to_bidirectional_edges,
    ordered_pair,
)
from kithgraph.plans.hot_keys import HotKeys, join_counted
from kithgraph.plans.ordered import OrderedGroups
from kithgraph.plans.ranking import top_per_group
from kithgraph.plans.scratch import materialize, stage
from kithgraph.plans.union import union_all
from kithgraph.sources.store import Batch, Table


def _elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


class HourlyChanges(IncrementalJob):
    """Counts adds, removals, active users, invalid rows and late rows per UTC hour.

    A late row updates the hour of its event time.
    """

    CHANGES = Table(
        "changes",
        key="change_id bigint",
        values="hour_start timestamp, user_id bigint, valid_type string, late boolean",
        append_only=True,
    )
    ACTIVE = Table(
        "active", key="hour_start timestamp, user_id bigint", append_only=True
    )
    HOURS = Table(
        "hours",
        key="hour_start timestamp",
        values="adds bigint, removes bigint, active_users bigint, invalid_changes bigint, late_changes bigint",
    )
    tables = (CHANGES, ACTIVE, HOURS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, folder)
        self._late_after = late_after

    def update(self, batch: Batch, df: DataFrame) -> None:
        derived_columns = {
            "hour_start": period_start("changed_at", timedelta(hours=1)),
            "valid_type": F.when(is_valid_friend_change(), F.col("change_type")),
            "late": _elapsed_micros("changed_at", "received_at")
            > to_microseconds(self._late_after),
        }
        changes = batch.insert_new(self.CHANGES, df.withColumns(derived_columns))
        is_valid = F.col("valid_type").isNotNull()
        conditions = {
            "adds": F.col("valid_type") == "add",
            "removes": F.col("valid_type") == "remove",
            "invalid_changes": ~is_valid,
            "late_changes": is_valid & F.col("late"),
        }
        deltas = changes.select(
            "hour_start",
            *[cond.cast("int").alias(name) for name, cond in conditions.items()],
        )
        newly_active = batch.insert_new(
            self.ACTIVE, changes.filter(is_valid)
        ).withColumn("active_users", F.lit(1))
        batch.accumulate(self.HOURS, union_all(deltas, newly_active))

    def result(self) -> DataFrame:
        return self.read(self.HOURS)


class ReciprocatedAdds(IncrementalJob):
    """Matches each add with the next add in the opposite direction within ``max_delay`` (one day by default).

    Events can arrive out of order, and a late reply can replace a stored match, so each batch recomputes
    the matches of its affected pairs from their stored adds.
    """

    ADDS = Table(
        "adds",
        key="change_id bigint, user_id bigint, friend_id bigint",
        values="changed_at timestamp",
        append_only=True,
        found_by=("user_id", "friend_id"),
    )
    MATCHES = Table(
        "matches",
        key="change_id bigint",
        values="user_id bigint, friend_id bigint, reply_id bigint, replied_at timestamp",
    )
    tables = (ADDS, MATCHES)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, folder)
        self._within = max_delay

    def update(self, batch: Batch, df: DataFrame) -> None:
        new_adds = batch.insert_new(self.ADDS, friend_adds(df))
        pair_adds = batch.lookup(
            self.ADDS, to_bidirectional_edges(new_adds.select(ordered_pair(*LISTING)))
        )
        history = stage(
            pair_adds.filter(self._close_in_time(new_adds)).select(
                "*", *ordered_pair(*LISTING)
            )
        )
        is_forward = F.col("user_id") < F.col("friend_id")
        event = F.struct(*CHANGE_ORDER)
        with_next_adds = (
            OrderedGroups.of(
                history.rows,
                PAIR,
                CHANGE_ORDER,
                HotKeys.find(history.rows, *PAIR, at_most=history.count),
            )
            .following("next_upward", F.when(is_forward, event))
            .following("next_downward", F.when(~is_forward, event))
            .rows
        )
        reply = F.when(is_forward, F.col("next_downward")).otherwise(
            F.col("next_upward")
        )
        matches = with_next_adds.withColumns(
            {"reply_id": reply["change_id"], "replied_at": reply["changed_at"]}
        )
        batch.write(
            self.MATCHES,
            matches.filter(
                _elapsed_micros("changed_at", "replied_at")
                <= to_microseconds(self._within)
            ),
        )

    def _close_in_time(self, new_adds: DataFrame) -> Column:
        """Return a time-range predicate for file pruning. Adds outside the range cannot match ``new_adds``."""
        event_micros = F.unix_micros("changed_at")
        margin = to_microseconds(self._within)
        bounds = new_adds.agg(
            F.min(event_micros) - margin, F.max(event_micros) + margin
        ).first()
        return F.col("changed_at").between(
            *[F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds]
        )

    def result(self) -> DataFrame:
        return self.read(self.MATCHES)


class AddBursts(IncrementalJob):
    """Flags likely spam: sessions in which one account adds at least ``min_friends`` distinct users.

    An inactivity gap longer than ``max_gap`` ends a session. Sessions are stored with their counts, and a batch
    updates only those within ``max_gap`` of a new add. A late add can merge two sessions: the one with more
    friends keeps its id and inherits the other's friends. Past adds are never rescanned, even for long sessions.
    """

    _SESSION_KEY = "user_id bigint, session_id bigint"
    _SESSION = (
        "first_at timestamp, last_at timestamp, add_count bigint, friend_count bigint"
    )
    ADDS = Table(
        "adds",
        key="change_id bigint",
        values="user_id bigint, friend_id bigint, changed_at timestamp",
        append_only=True,
    )
    SESSIONS = Table(
        "sessions", key=_SESSION_KEY, values=_SESSION, found_by=("user_id",)
    )
    # The same rows are stored twice: once for membership checks and once for lookups by session.
    FRIENDS = Table(
        "friends", key="session_id bigint, friend_id bigint", append_only=True
    )
    FRIEND_LISTS = Table(
        "friend_lists", key=FRIENDS.key, append_only=True, found_by=("session_id",)
    )
    BURSTS = Table("bursts", key=_SESSION_KEY, values=_SESSION)
    tables = (ADDS, SESSIONS, FRIENDS, FRIEND_LISTS, BURSTS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = timedelta(minutes=5),
        min_friends: int = 20,
    ):
        super().__init__(spark, folder)
        self._max_gap = max_gap
        self._min_friends = min_friends

    def update(self, batch: Batch, df: DataFrame) -> None:
        adds = batch.insert_new(self.ADDS, friend_adds(df))
        adds = adds.withColumn("slot", period_number("changed_at", self._max_gap))
        spans = materialize(
            self._joined_spans(
                adds, batch.lookup(self.SESSIONS, adds.select("user_id"))
            )
        )
        superseded_sessions = spans.filter(F.col("session_id") != F.col("heir"))

        slots = spans.select("user_id", "slot", "heir").dropna()
        sessionized_adds = HotKeys.find(adds, "user_id", "slot").join(
            adds, slots, ["user_id", "slot"]
        )
        merged_friends = self._friends_of(
            batch, superseded_sessions.select("session_id", "heir")
        )
        candidates = (
            union_all(sessionized_adds, merged_friends)
            .select("heir", "friend_id")
            .toDF(*self.FRIENDS.keys)
        )
        new_friends = batch.insert_new(self.FRIENDS, candidates)
        batch.write(self.FRIEND_LISTS, new_friends)

        existing_count = F.when(
            F.col("session_id") == F.col("heir"), F.col("friend_count")
        )
        count_deltas = new_friends.select(
            F.col("session_id").alias("heir"), F.lit(1).alias("friend_count")
        )
        sessions = (
            union_all(spans.withColumn("friend_count", existing_count), count_deltas)
            .groupBy("heir")
            .agg(
                *[F.min(name).alias(name) for name in ("user_id", "first_at")],
                F.max("last_at").alias("last_at"),
                *[F.sum(name).alias(name) for name in ("add_count", "friend_count")],
            )
        )
        updates = stage(
            union_all(
                sessions.withColumn("session_id", F.col("heir")), superseded_sessions
            )
        )
        is_deleted = F.col("session_id") != F.col("heir")
        is_burst = F.col("friend_count") >= self._min_friends
        batch.write(self.SESSIONS, updates.rows, is_deleted, at_most=updates.count)
        batch.write(self.BURSTS, updates.rows.filter(is_burst), is_deleted)

    def _joined_spans(self, adds: DataFrame, sessions: DataFrame) -> DataFrame:
        """Return the time slots of new adds and the affected stored sessions, with the merged session id in ``heir``.

        A slot is ``max_gap`` long and cannot span two sessions, so the per-user window runs over slots, not adds.
        """
        slots = adds.groupBy("user_id", "slot").agg(
            F.min("changed_at").alias("first_at"),
            F.max("changed_at").alias("last_at"),
            F.count("*").alias("add_count"),
            F.min("change_id").alias("new_id"),
        )
        user_window = Window.partitionBy("user_id").orderBy("first_at", "slot")
        gap = _elapsed_micros(
            F.max("last_at").over(
                user_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "first_at",
        )
        session_window = Window.partitionBy("user_id", "opened_at")
        largest_session_id = F.max(F.struct("friend_count", "session_id")).over(
            session_window
        )["session_id"]
        return (
            union_all(slots, sessions)
            .withColumn("opens", gap.isNull() | (gap > to_microseconds(self._max_gap)))
            .withColumn(
                "opened_at",
                F.max(F.when(F.col("opens"), F.col("first_at"))).over(user_window),
            )
            .withColumns(
                {
                    "new_id": F.min("new_id").over(session_window),
                    "heir": largest_session_id,
                }
            )
            .dropna(subset=["new_id"])
            .withColumn("heir", F.coalesce("heir", "new_id"))
        )

    def _friends_of(self, batch: Batch, sessions: DataFrame) -> DataFrame:
        friends = batch.lookup(self.FRIEND_LISTS, sessions.select("session_id"))
        return join_counted(friends, sessions, sessions.count(), "session_id")

    def result(self) -> DataFrame:
        return self.read(self.BURSTS).drop("session_id")


class TrendingUsers(IncrementalJob):
    """Ranks the top ``k`` users by how many distinct users added them, in UTC-aligned sliding windows.

    Counts never decrease, so a window's new top ``k`` comes from its previous top ``k`` and the users just updated.
    """

    ADDERS = Table(
        "adders",
        key="window_start timestamp, friend_id bigint, user_id bigint",
        append_only=True,
    )
    COUNTS = Table(
        "counts",
        key="window_start timestamp, friend_id bigint",
        values="adder_count bigint",
    )
    LEADERS = Table(
        "leaders",
        key="window_start timestamp, position int",
        values="friend_id bigint, adder_count bigint",
        found_by=("window_start",),
    )
    tables = (ADDERS, COUNTS, LEADERS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = 10,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, folder)
        self._k = k
        self._length = length
        self._slide = slide

    def update(self, batch: Batch, df: DataFrame) -> None:
        window = F.window("changed_at", self._length, self._slide)
        windowed = friend_adds(df).withColumn("window_start", window["start"])
        new_adders = batch.insert_new(self.ADDERS, windowed)
        updated_counts = batch.accumulate(
            self.COUNTS, new_adders.withColumn("adder_count", F.lit(1))
        )
        previous_top_k = batch.lookup(
            self.LEADERS, updated_counts.select("window_start")
        )
        candidates = (
            self._best(updated_counts)
            .unionByName(previous_top_k)
            .groupBy("window_start", "friend_id")
        )
        batch.write(
            self.LEADERS,
            self._best(candidates.agg(F.max("adder_count").alias("adder_count"))),
        )

    def _best(self, counts: DataFrame) -> DataFrame:
        return top_per_group(
            counts, ["window_start"], [F.desc("adder_count"), "friend_id"], self._k
        )

    def result(self) -> DataFrame:
        return self.read(self.LEADERS)
