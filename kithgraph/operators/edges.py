"""Conversions between friend lists, edges and user pairs.

*Lists* have ``user_id`` and an array ``friends``. *Edges* have one row per list entry, with
``user_id`` and ``friend_id``. *Pairs* have ``user_a`` and ``user_b``, the smaller id first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kithgraph.plans.hot_keys import NO_HOT_KEYS, HotKeys
from kithgraph.plans.scratch import Staged, stage

PAIR = ["user_a", "user_b"]
LISTING = ["user_id", "friend_id"]


def drop_empty(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null or an empty array."""
    if isinstance(df.schema[column].dataType, ArrayType):
        return df.filter(F.array_size(column) > 0)
    return df.filter(F.col(column).isNotNull())


def drop_friendless(friend_lists: DataFrame) -> DataFrame:
    """Drop users whose friend list is null or empty."""
    return drop_empty(friend_lists, "friends")


def to_edges(friend_lists: DataFrame) -> DataFrame:
    """Explode friend lists to one row per entry with a zero-based ``pos``, keeping duplicates and self-loops."""
    other_cols = [name for name in friend_lists.columns if name != "friends"]
    return drop_friendless(friend_lists).select(
        *other_cols, F.posexplode("friends").alias("pos", "friend_id")
    )


def list_entries(edges: DataFrame) -> DataFrame:
    """Return distinct entries with a non-null ``friend_id``. A friend at two positions counts as two entries."""
    return (
        drop_empty(edges, "friend_id").select("user_id", "pos", "friend_id").distinct()
    )


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Keep the edges between two different, non-null users."""
    return edges.filter(F.col("user_id") != F.col("friend_id"))


def listed_others(edges: DataFrame) -> DataFrame:
    """Return distinct directed edges without self-loops, for queries that don't need reciprocity."""
    return drop_self_loops(edges).select(LISTING).distinct()


def select_users(
    df: DataFrame, users: Iterable[int] | DataFrame, hot_keys: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Filter to rows whose ``user_id`` is in ``users``, either a small collection of ids or a DataFrame."""
    if isinstance(users, DataFrame):
        return hot_keys.join(
            df, users.select("user_id").distinct(), "user_id", "left_semi"
        )
    return df.filter(F.col("user_id").isin(list(users)))


def ordered_pair(left: str, right: str) -> list[Column]:
    """Return two non-null id columns as ``user_a`` and ``user_b``, with the smaller id first."""
    return [
        F.least(left, right).alias("user_a"),
        F.greatest(left, right).alias("user_b"),
    ]


def canonical_pairs(
    df: DataFrame, left: str = "user_a", right: str = "user_b"
) -> DataFrame:
    """Return the distinct unordered pairs from two id columns, dropping rows with a null id."""
    return df.dropna(subset=[left, right]).select(ordered_pair(left, right)).distinct()


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct unordered pairs in ``requests``, excluding self-pairs."""
    return canonical_pairs(requests.filter(F.col("user_a") != F.col("user_b")))


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Expand each pair to one edge per direction in a single pass, preserving other columns."""
    directions = F.array(
        F.struct(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id")),
        F.struct(F.col("user_b").alias("user_id"), F.col("user_a").alias("friend_id")),
    )
    return pairs.select(
        F.inline(directions), *[name for name in pairs.columns if name not in PAIR]
    )


def to_ties(edges: DataFrame) -> DataFrame:
    """Return one row per unordered pair with ``a_lists_b`` and ``b_lists_a`` flags. Self-loops set only the first."""
    is_forward = F.col("user_id") <= F.col("friend_id")
    by_pair = edges.dropna(subset=LISTING).groupBy(ordered_pair(*LISTING))
    return by_pair.agg(
        F.bool_or(is_forward).alias("a_lists_b"),
        F.bool_or(~is_forward).alias("b_lists_a"),
    )


def to_directed_ties(ties: DataFrame) -> DataFrame:
    """Expand each tie to one row per direction. ``lists`` flags the outgoing edge and ``returned`` the reverse edge."""

    def build_edge(src: str, dst: str) -> Column:
        return F.struct(
            F.col(f"user_{src}").alias("user_id"),
            F.col(f"user_{dst}").alias("friend_id"),
            F.col(f"{src}_lists_{dst}").alias("lists"),
            F.col(f"{dst}_lists_{src}").alias("returned"),
        )

    other_cols = ties.drop(*PAIR, "a_lists_b", "b_lists_a").columns
    return ties.select(
        F.inline(F.array(build_edge("a", "b"), build_edge("b", "a"))), *other_cols
    )


def friendship_pairs(edges: DataFrame) -> DataFrame:
    """Return ``direction`` and ``friends_since`` for each pair with an edge in either direction.

    ``friends_since`` is the later of the two directions' earliest ``added_at``. It is null if
    either direction is missing or has no timestamp.
    """
    is_forward = F.col("user_id") < F.col("friend_id")
    since_a = F.min(F.when(is_forward, F.col("added_at")))
    since_b = F.min(F.when(~is_forward, F.col("added_at")))
    direction = (
        F.when(F.bool_and(is_forward), "a_to_b")
        .when(F.bool_or(is_forward), "both")
        .otherwise("b_to_a")
    )
    friends_since = F.when(
        since_a.isNotNull() & since_b.isNotNull(), F.greatest(since_a, since_b)
    )
    by_pair = drop_self_loops(edges).groupBy(ordered_pair(*LISTING))
    return by_pair.agg(
        direction.alias("direction"), friends_since.alias("friends_since")
    )


def find_hot_users(
    df: DataFrame, columns: Iterable[str], at_most: int | None = None
) -> HotKeys:
    """Find users who occur often enough across the id ``columns`` to cause task skew."""
    return HotKeys.find(
        df.select(F.explode(F.array(*columns)).alias("user_id")),
        "user_id",
        at_most=at_most,
    )


def requested_users(requests: DataFrame) -> tuple[Staged, HotKeys]:
    """Return the distinct ``user_id`` values in the requested pairs, staged with counts, and their hot keys."""
    user_ids = requests.select(F.explode(F.array(*PAIR)).alias("user_id")).dropna()
    users = stage(
        user_ids.groupBy("user_id").count(), busiest=F.zeroifnull(F.max("count"))
    )
    return users, HotKeys.find(user_ids, "user_id", at_most=users.metrics["busiest"])
