"""Incremental maintenance of listings and derived shared-friend counts under adds and removals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.maintenance.changes import (
    CHANGE_ORDER,
    as_initial_state,
    valid_friend_changes,
)
from kithgraph.maintenance.job import IncrementalJob
from kithgraph.operators.edges import LISTING, PAIR, drop_self_loops, ordered_pair
from kithgraph.operators.network import Network
from kithgraph.operators.shared import shared_friend_counts
from kithgraph.plans.hot_keys import HotKeys, tiled_join
from kithgraph.plans.scratch import Staged, materialize, stage
from kithgraph.sources.store import INITIAL_BATCH, Batch, StoreState, Table

_LISTING_KEY = "user_id bigint, friend_id bigint"
# Removed listings are kept as tombstones (present = false) so that a late-arriving older add cannot restore them.
LISTINGS = Table(
    "listings",
    key=_LISTING_KEY,
    values="present boolean, changed_at timestamp, change_id bigint",
    found_by=("user_id",),
)
# Reverse index of everyone who ever listed a user, and approximate per-user row counts for it and the listings.
LISTERS = Table("listers", key=_LISTING_KEY, found_by=("friend_id",))
ROW_COUNTS = Table(
    "row_counts",
    key="user_id bigint",
    values="lists_count bigint, listed_by_count bigint",
)
SHARED_COUNTS = Table(
    "shared_counts", key="user_a bigint, user_b bigint", values="shared_count bigint"
)
# Applying one edit incrementally costs about as much as recomputing counts over this many listings.
_LISTINGS_PER_EDIT = 100
# Batches with fewer edits than this are cheap to apply incrementally, regardless of table size.
_FEWEST_EDITS_TO_RECOUNT = 10_000


def merge_listing_changes(batch: Batch, friend_changes: DataFrame) -> DataFrame:
    """Upsert the latest valid change for each listing and return the rows written."""
    return batch.keep_latest(
        LISTINGS, valid_friend_changes(friend_changes), CHANGE_ORDER
    )


class StoredListings(IncrementalJob):
    """Maintains the listings table from the friend change log, tolerating out-of-order changes."""

    tables = (LISTINGS,)

    def initialize(self, edges: DataFrame) -> None:
        """Write the initial listings. No-op if the store is already initialized."""
        self.store.commit(INITIAL_BATCH, lambda batch: self._load(batch, edges))

    def _load(self, batch: Batch, edges: DataFrame) -> None:
        batch.write(
            LISTINGS, as_initial_state(edges.select(LISTING).dropna().distinct())
        )

    def update(self, batch: Batch, rows: DataFrame) -> None:
        merge_listing_changes(batch, rows)

    def result(self) -> DataFrame:
        """Return the active listings. ``last_changed_at`` is null for those unchanged since the initial load."""
        return (
            self.read(LISTINGS)
            .filter("present")
            .select(*LISTING, F.col("changed_at").alias("last_changed_at"))
        )


class StoredSharedCounts(StoredListings):
    """Incrementally maintains the shared-friend count of every pair of friends with at least one in common.

    A pair shares a third user when four listings exist: the two between them, and one from each to the third.
    Each batch finds the triples that contain an edited listing, and increments or decrements the count for each
    that became complete or incomplete. The cost of an edit is therefore proportional to the shorter of two adjacency
    lists. A batch that edits a large fraction of all listings falls back to a cheaper full recompute. In both
    cases, only the changed pairs are written.
    """

    tables = (LISTINGS, LISTERS, ROW_COUNTS, SHARED_COUNTS)

    def _load(self, batch: Batch, edges: DataFrame) -> None:
        network = Network(edges)
        listing_count = network.tie_count + network.friendship_count
        batch.write(LISTINGS, as_initial_state(network.listings), at_most=listing_count)
        batch.write(LISTERS, network.links, at_most=listing_count)
        batch.write(ROW_COUNTS, network.degrees, at_most=network.degrees.count())
        self._store_counts(
            batch,
            materialize(
                shared_friend_counts(network).withColumn("count_before", F.lit(0))
            ),
        )

    def update(self, batch: Batch, rows: DataFrame) -> None:
        edited = drop_self_loops(merge_listing_changes(batch, rows))
        edit_count = edited.count()
        is_large = edit_count >= _FEWEST_EDITS_TO_RECOUNT
        if is_large and edit_count * _LISTINGS_PER_EDIT >= batch.before.version_count(
            LISTINGS
        ):
            self._note_listers(batch, edited.filter("present"), edit_count)
            changed_counts = _recompute_shared_counts(batch)
        else:
            changed_counts = self._shifted(batch, edited)
        self._store_counts(batch, materialize(changed_counts))

    def _note_listers(self, batch: Batch, listings: DataFrame, at_most: int) -> None:
        added = batch.write(LISTERS, listings, at_most=at_most)
        increments = F.stack(
            F.lit(2), "user_id", F.lit(1), F.lit(0), "friend_id", F.lit(0), F.lit(1)
        )
        batch.accumulate(
            ROW_COUNTS, added.select(increments.alias(*ROW_COUNTS.columns))
        )

    def _shifted(self, batch: Batch, edited: DataFrame) -> DataFrame:
        """Return the pairs whose count changed, computed incrementally from the ``edited`` listings' triples."""
        previous = batch.before.lookup(LISTINGS, edited.select(LISTING)).select(
            *LISTING, F.col("present").alias("was")
        )
        compared = edited.join(previous, LISTING, "left").fillna(False, ["was"])
        flipped = stage(
            compared.filter(F.col("present") != F.col("was")).select(*LISTING, "was")
        )
        self._note_listers(batch, flipped.rows.filter(~F.col("was")), flipped.count)

        deltas = materialize(
            _shared_count_deltas(batch, _touched_triples(batch, flipped), flipped.rows)
        )
        stored = batch.lookup(SHARED_COUNTS, deltas.select(PAIR)).withColumnRenamed(
            "shared_count", "count_before"
        )
        changed_counts = deltas.join(stored, PAIR, "left").fillna(0, ["count_before"])
        return changed_counts.withColumn(
            "shared_count", F.col("count_before") + F.col("shift")
        )

    def _store_counts(self, batch: Batch, moved: DataFrame) -> None:
        """Upsert the pairs whose ``shared_count`` differs from ``count_before``, deleting those that reach zero."""
        batch.write(
            SHARED_COUNTS,
            moved,
            remove=F.col("shared_count") == 0,
            at_most=moved.count(),
        )

    def result(self) -> DataFrame:
        """Return all pairs with a positive ``shared_count``."""
        return self.read(SHARED_COUNTS)

    def changes_since(self, batch_id: int) -> DataFrame:
        """Return the pairs whose ``count_before``, as of ``batch_id``, differs from their current ``count_after``."""
        return _diff_counts(
            self.store.state(batch_id).read(SHARED_COUNTS), self.read(SHARED_COUNTS)
        )


def _recompute_shared_counts(batch: Batch) -> DataFrame:
    """Recompute all counts from the current listings and return the pairs whose count changed."""
    counts = shared_friend_counts(Network(batch.read(LISTINGS).filter("present")))
    return _diff_counts(batch.before.read(SHARED_COUNTS), counts).withColumnRenamed(
        "count_after", "shared_count"
    )


def _touched_triples(state: StoreState, flipped: Staged) -> DataFrame:
    """Find every (pair, ``third``) triple that a flipped listing can complete or break, before or after the batch.

    The listing's owner lists the ``other`` user of such a triple. If the listing points to the third user,
    ``other`` also lists its friend. If it lies within the pair, its friend lists ``other``. In both cases ``other``
    is in the intersection of two adjacency lists, found by scanning the shorter and probing the longer.
    """
    endpoints = flipped.rows.select(F.explode(F.array(*LISTING)).alias("user_id"))
    hot_users = HotKeys.find(endpoints, "user_id", at_most=flipped.count)
    sized = hot_users.attach_to_pair(
        flipped.rows.select(LISTING).toDF(*PAIR),
        materialize(state.lookup(ROW_COUNTS, endpoints)),
    )
    owner, friend, other, in_pair, from_owner = map(
        F.col, (*PAIR, "other", "in_pair", "from_owner")
    )
    friend_size = F.when(in_pair, F.col("lists_count_b")).otherwise(
        F.col("listed_by_count_b")
    )
    walks = materialize(
        sized.withColumn("in_pair", F.explode(F.lit([True, False])))
        .withColumn("from_owner", F.col("lists_count_a") <= friend_size)
        .withColumn("size", F.least("lists_count_a", friend_size))
        .select(
            *PAIR,
            in_pair,
            from_owner,
            "size",
            F.when(from_owner, owner).otherwise(friend).alias("start"),
        )
        .filter(F.col("size") > 0)
    )
    is_forward = from_owner | in_pair
    neighbors = _extend_walks(state, LISTINGS, walks.filter(is_forward)).union(
        _extend_walks(state, LISTERS, walks.filter(~is_forward))
    )

    closing_edge = {
        "user_id": F.when(~from_owner, owner).when(in_pair, friend).otherwise(other),
        "friend_id": F.when(from_owner & ~in_pair, friend).otherwise(other),
    }
    candidates = neighbors.filter((other != owner) & (other != friend))
    probes = stage(
        candidates.withColumns(closing_edge).select(*PAIR, *LISTING, other, in_pair)
    )
    stored = state.lookup(LISTINGS, probes.rows.select(LISTING)).select(LISTING)
    hot_listings = HotKeys.find(probes.rows, *LISTING, at_most=probes.count)
    triples = hot_listings.join(probes.rows, stored, LISTING, "left_semi").withColumns(
        {
            "partner": F.when(in_pair, friend).otherwise(other),
            "third": F.when(in_pair, other).otherwise(friend),
        }
    )
    return triples.select(*ordered_pair("user_a", "partner"), "third").distinct()


def _extend_walks(state: StoreState, table: Table, walks: DataFrame) -> DataFrame:
    """Expand each walk to one row per ``other`` user adjacent to its ``start`` in ``table``."""
    [start_col], starts = table.found_by, walks.select("start", "size").distinct()
    [other_col] = set(LISTING) - {start_col}
    adjacency = stage(
        state.lookup(table, starts.select("start").toDF(start_col))
        .select(start_col, other_col)
        .toDF("start", "other")
    )
    sized = HotKeys.find(adjacency.rows, "start", at_most=adjacency.count).join(
        adjacency.rows, starts, "start"
    )
    return tiled_join(sized, walks, ["start"], "size")


def _shared_count_deltas(
    state: StoreState, triples: DataFrame, flipped: DataFrame
) -> DataFrame:
    """Compute each pair's count delta (``shift``): complete triples after the batch minus those before it."""
    required_edges = F.stack(
        F.lit(4),
        "user_a",
        "user_b",
        "user_b",
        "user_a",
        "user_a",
        "third",
        "user_b",
        "third",
    )
    probes = stage(triples.select("*", required_edges.alias(*LISTING)))
    stored = state.lookup(LISTINGS, probes.rows.select(LISTING)).join(
        flipped, LISTING, "left"
    )
    history = stored.select(
        *LISTING, "present", F.coalesce("was", "present").alias("was")
    )
    matched = HotKeys.find(probes.rows, *LISTING, at_most=probes.count).join(
        probes.rows, history, LISTING
    )
    complete_now, complete_before = (
        (F.count_if(flag_col) == 4).cast("int") for flag_col in ("present", "was")
    )
    by_triple = matched.groupBy(*PAIR, "third").agg(
        (complete_now - complete_before).alias("shift")
    )
    return (
        by_triple.groupBy(PAIR)
        .agg(F.sum("shift").alias("shift"))
        .filter(F.col("shift") != 0)
    )


def _diff_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    def select_counts(pairs: DataFrame, name: str) -> DataFrame:
        return pairs.select(*PAIR, F.col("shared_count").alias(name))

    joined = (
        select_counts(before, "count_before")
        .join(select_counts(after, "count_after"), PAIR, "full_outer")
        .fillna(0)
    )
    return joined.filter(F.col("count_before") != F.col("count_after"))
