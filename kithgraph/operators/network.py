"""The friend graph derived from an edge table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.operators.edges import (
    LISTING,
    PAIR,
    to_bidirectional_edges,
    drop_self_loops,
    find_hot_users,
    list_entries,
    to_directed_ties,
    to_ties,
)
from kithgraph.operators.list_index import ListIndex
from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.scratch import Staged, materialize, stage


class Network:
    """Views of a social graph shared across operators, each computed at most once.

    A *listing* is a directed edge from a user to an id in their friend list, and need not be
    reciprocated. Two distinct users are *friends* if each lists the other.

    ``edges`` requires ``user_id`` and ``friend_id``, plus ``pos`` when list order or duplicate entries
    matter. Null ids and duplicate rows are ignored. Pass ``clean=True`` if there are none, to skip
    the shuffle that removes them from `entries`.
    """

    def __init__(self, edges: DataFrame, clean: bool = False):
        self.edges = edges
        self._clean = clean

    @property
    def spark(self) -> SparkSession:
        return self.edges.sparkSession

    @cached_property
    def hubs(self) -> HotKeys:
        """Hot users with too many rows for one task. Used to handle skew in joins and windows keyed by user."""
        return find_hot_users(self.edges, LISTING)

    @property
    def entries(self) -> DataFrame:
        """List entries as ``user_id``, ``pos``, ``friend_id``. A friend listed at two positions has two rows."""
        return (
            self.edges.select("user_id", "pos", "friend_id")
            if self._clean
            else list_entries(self.edges)
        )

    @cached_property
    def _ties(self) -> Staged:
        return stage(
            to_ties(self.edges),
            friendships=F.count_if(F.col("a_lists_b") & F.col("b_lists_a")),
        )

    @property
    def ties(self) -> DataFrame:
        """Edge direction flags per unordered pair. A single shuffle deduplicates edges and detects reciprocity."""
        return self._ties.rows

    @property
    def tie_count(self) -> int:
        return self._ties.count

    @property
    def listings(self) -> DataFrame:
        """Distinct directed edges as ``user_id``, ``friend_id``, including self-loops."""
        return to_directed_ties(self.ties).filter("lists").select(LISTING)

    @property
    def links(self) -> DataFrame:
        """Directed edges excluding self-loops, with ``returned`` flagging reciprocated edges."""
        return drop_self_loops(to_directed_ties(self.ties).filter("lists")).drop(
            "lists"
        )

    @property
    def friendships(self) -> DataFrame:
        """Pairs of users who list each other, with ``user_a < user_b``."""
        return self.ties.filter(F.col("a_lists_b") & F.col("b_lists_a")).select(PAIR)

    @property
    def friendship_count(self) -> int:
        return self._ties.metrics["friendships"]

    @property
    def friends(self) -> DataFrame:
        """Friendships as ``user_id``, ``friend_id`` edges, one in each direction."""
        return to_bidirectional_edges(self.friendships)

    @cached_property
    def users(self) -> DataFrame:
        """Every distinct ``user_id`` at either end of an edge, including users with only self-loops or null entries."""
        return materialize(
            self.edges.select(F.explode(F.array(*LISTING)).alias("user_id"))
            .dropna()
            .distinct()
        )

    @cached_property
    def degrees(self) -> DataFrame:
        """Out-degree (``lists_count``), in-degree (``listed_by_count``) and ``friend_count`` per user in `links`."""
        by_user = drop_self_loops(to_directed_ties(self.ties)).groupBy("user_id")
        return materialize(
            by_user.agg(
                F.count_if("lists").alias("lists_count"),
                F.count_if("returned").alias("listed_by_count"),
                F.count_if(F.col("lists") & F.col("returned")).alias("friend_count"),
            )
        )

    @property
    def friend_counts(self) -> DataFrame:
        """The ``friend_count`` of every user with at least one friend."""
        return self.degrees.filter(F.col("friend_count") > 0).select(
            "user_id", "friend_count"
        )

    @cached_property
    def listing_index(self) -> ListIndex:
        """An adjacency list index over `listings`."""
        return ListIndex.build(self.listings)

    @cached_property
    def friend_index(self) -> ListIndex:
        """An adjacency list index over `friends`."""
        return ListIndex.build(self.friends)
