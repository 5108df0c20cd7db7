"""Build each user's activity feed: the latest friend additions and profile edits by the users they list.

A full fan-out would multiply an active user's events by their millions of readers. However, a feed of length N
draws on at most N actors (those with the most recent events) and at most N events per actor. Each listing is
therefore joined to only one event, and each reader to at most N * N more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.filesystem import HadoopPath
from kithgraph.maintenance.changes import (
    CHANGE_ORDER,
    latest_profile_changes,
    valid_friend_changes,
)
from kithgraph.operators.edges import LISTING, drop_self_loops, listed_others
from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.ranking import latest_per_key, top_per_group
from kithgraph.plans.scratch import materialize, stage
from kithgraph.plans.union import union_all
from kithgraph.sources.tables import write_table

_EVENT_COLUMNS = ["actor_id", "change_type", "change_id", "added_id", "changed_at"]


def build_friend_feeds(
    edges: DataFrame,
    friend_changes: DataFrame,
    profile_changes: DataFrame,
    length: int = 10,
) -> DataFrame:
    """Return the latest ``length`` events for each reader (``user_id``), ranked by ``position``.

    Only the latest valid change per listing or profile is used, and it is an event if it is an add or an upsert.
    Readers see all events of the users they list after all changes are applied. Events are ordered newest first,
    then adds before upserts, then by descending change id. Null ids, self-loops and duplicate rows are ignored.
    """
    latest_changes = materialize(
        latest_per_key(
            drop_self_loops(valid_friend_changes(friend_changes)), LISTING, CHANGE_ORDER
        )
    )
    adds = latest_changes.filter("present")
    upserts = latest_profile_changes(profile_changes).filter("present")
    unchanged_edges = listed_others(edges).join(latest_changes, LISTING, "left_anti")
    listings = stage(
        unchanged_edges.union(adds.select(LISTING)).toDF("user_id", "actor_id")
    )
    hot_actors = HotKeys.find(listings.rows, "actor_id", at_most=listings.count)

    newest_first = [F.desc("changed_at"), "change_type", F.desc("change_id")]
    events = (
        union_all(adds, upserts)
        .withColumnsRenamed({"user_id": "actor_id", "friend_id": "added_id"})
        .select(_EVENT_COLUMNS)
    )
    events = materialize(
        top_per_group(events, ["actor_id"], newest_first, length, "recency")
    )
    latest_per_listing = hot_actors.join(
        listings.rows, events.filter(F.col("recency") == 1), "actor_id"
    )
    top_actors = top_per_group(
        latest_per_listing, ["user_id"], newest_first, length
    ).select("user_id", "actor_id")
    feeds = top_per_group(
        hot_actors.join(top_actors, events, "actor_id"),
        ["user_id"],
        newest_first,
        length,
    )
    return feeds.select("user_id", "position", *_EVENT_COLUMNS)


def write_friend_feeds(
    edges: DataFrame,
    friend_changes: DataFrame,
    profile_changes: DataFrame,
    output: str,
    length: int = 10,
) -> DataFrame:
    """Write the result of `build_friend_feeds` to a new table and return it."""
    HadoopPath(edges.sparkSession, output).require_absent()
    return write_table(
        build_friend_feeds(edges, friend_changes, profile_changes, length), output
    )
