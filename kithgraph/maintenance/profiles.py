"""Incremental maintenance of profiles under edits, sign-ups and account closures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.maintenance.changes import (
    CHANGE_ORDER,
    as_initial_state,
    latest_profile_changes,
    valid_profile_changes,
)
from kithgraph.maintenance.job import IncrementalJob
from kithgraph.sources.store import INITIAL_BATCH, Batch, Table
from kithgraph.sources.tables import PROFILE_FIELDS, PROFILE_FIELDS_SCHEMA

# Closed accounts are kept as tombstones (present = false) so that a late-arriving older edit cannot reopen them.
PROFILES = Table(
    "profiles",
    key="user_id bigint",
    values=f"{PROFILE_FIELDS_SCHEMA}, present boolean, changed_at timestamp, change_id bigint",
)


def apply_profile_changes(profiles: DataFrame, profile_changes: DataFrame) -> DataFrame:
    """Apply a change log to ``profiles`` in a single step, without persisting any state."""
    latest_changes = latest_profile_changes(profile_changes)
    upserted = latest_changes.filter("present").select(profiles.columns)
    return profiles.join(latest_changes, "user_id", "left_anti").unionByName(upserted)


class StoredProfiles(IncrementalJob):
    """Maintains one profile per user from the profile change log, tolerating out-of-order changes."""

    tables = (PROFILES,)

    def initialize(self, profiles: DataFrame) -> None:
        """Write the initial profiles, one per user. No-op if the store is already initialized."""
        self.store.commit(
            INITIAL_BATCH,
            lambda batch: batch.write(PROFILES, as_initial_state(profiles)),
        )

    def update(self, batch: Batch, rows: DataFrame) -> None:
        batch.keep_latest(PROFILES, valid_profile_changes(rows), CHANGE_ORDER)

    def result(self) -> DataFrame:
        """Return the active profiles. ``last_changed_at`` is null for those unchanged since the initial load."""
        active = self.read(PROFILES).filter("present")
        return active.select(
            "user_id", *PROFILE_FIELDS, F.col("changed_at").alias("last_changed_at")
        )
