"""State store tests: atomic commits, exactly-once processing and results independent of batch boundaries."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from kithgraph import settings
from kithgraph.maintenance.erasure import closed_accounts, erase_accounts
from kithgraph.maintenance.friend_ages import StoredFriendAges
from kithgraph.maintenance.listings import StoredListings, StoredSharedCounts
from kithgraph.queries.inputs import Inputs
from kithgraph.queries.views import with_table_views
from kithgraph.sources.store import BatchStore, Table
from tests.builders import (
    make_edges,
    friend_changes,
    make_network,
    rows,
    session_settings,
    table,
)
from tests.compare import assert_matches_sql

TOTALS = Table("totals", key="id bigint", values="amount bigint")
SEEN_TABLE = Table("seen", key="id bigint", append_only=True)
AMOUNTS_SCHEMA = "id bigint, amount bigint"


def add(spark, *amounts):
    def update(batch):
        amounts_df = table(spark, AMOUNTS_SCHEMA, amounts)
        batch.accumulate(TOTALS, amounts_df)
        batch.insert_new(SEEN_TABLE, amounts_df)

    return update


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), [TOTALS, SEEN_TABLE])
    assert rows(store.state().read(TOTALS)) == []
    store.commit(0, add(spark, (1, 5)))

    def write_then_fail(batch):
        add(spark, (1, 100), (9, 100))(batch)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        store.commit(1, write_then_fail)
    assert (rows(store.state().read(TOTALS)), rows(store.state().read(SEEN_TABLE))) == (
        [(1, 5)],
        [(1,)],
    )

    reopened_store = BatchStore(spark, str(tmp_path), [TOTALS, SEEN_TABLE])
    for batch_id in (1, 1, 0):
        reopened_store.commit(batch_id, add(spark, (1, 2), (2, 3)))
    assert rows(reopened_store.state().read(TOTALS)) == [(1, 7), (2, 3)]
    assert rows(reopened_store.state(0).read(TOTALS)) == [(1, 5)]


def test_commit_rejects_out_of_order_batch_id(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), [TOTALS, SEEN_TABLE])
    store.commit(5, add(spark, (1, 1)))
    with pytest.raises(ValueError, match="after batch 5"):
        store.commit(0, add(spark, (1, 1)))


def test_snapshots_limit_deltas_merged_on_read(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), [TOTALS, SEEN_TABLE], snapshot_every=2)
    store.commit(0, add(spark, (1, 1), (2, 1)))
    store.commit(
        1,
        lambda batch: batch.write(
            TOTALS, table(spark, AMOUNTS_SCHEMA, [(2, 0)]), remove=F.lit(True)
        ),
    )
    for batch_id in (2, 3):
        store.commit(batch_id, add(spark, (1, 1)))
    totals_df = store.state().read(TOTALS)
    assert (rows(totals_df), rows(store.state().read(SEEN_TABLE))) == (
        [(1, 3)],
        [(1,), (2,)],
    )
    assert len({path.rsplit("/", 1)[0] for path in totals_df.inputFiles()}) == 2


def test_lookup_prunes_files_and_small_batches_do_not_rewrite_base_files(
    spark, tmp_path
):
    store = BatchStore(spark, str(tmp_path), [TOTALS], snapshot_every=2)
    with session_settings(spark, {settings.BUCKET_ROWS.key: "100"}):
        store.commit(
            0,
            lambda batch: batch.write(
                TOTALS, spark.range(10_000).withColumn("amount", F.lit(1))
            ),
        )
    base_files = set(store.state().read(TOTALS).inputFiles())
    store.commit(
        1,
        lambda batch: batch.write(
            TOTALS, table(spark, AMOUNTS_SCHEMA, [(0, 0)]), remove=F.lit(True)
        ),
    )
    for batch_id in (2, 3):
        store.commit(
            batch_id,
            lambda batch: batch.accumulate(
                TOTALS, table(spark, AMOUNTS_SCHEMA, [(1_000, 1)])
            ),
        )

    matched_df = store.state().lookup(
        TOTALS, spark.range(0, 10_000, 1_000).select(F.col("id").cast("int"))
    )
    assert rows(matched_df) == [
        (1_000, 3),
        *((key, 1) for key in range(2_000, 10_000, 1_000)),
    ]
    assert (
        len(base_files.intersection(matched_df.inputFiles()))
        <= 10
        < len(base_files) / 10
    )
    assert len(set(store.state().read(TOTALS).inputFiles()) - base_files) == 1


def test_late_arriving_change_does_not_overwrite_newer_change(spark, tmp_path):
    listings = StoredListings(spark, str(tmp_path))
    listings.initialize(make_edges(spark, {1: [2, 3, None]}))
    listings.apply(
        friend_changes(spark, [(5, 1, 2, "remove", 10), (6, 1, 4, "add", 10)]), 0
    )
    listings.apply(
        friend_changes(
            spark,
            [(7, 1, 2, "add", 9), (4, 1, 4, "remove", 10), (8, 1, 3, "REMOVE", 11)],
        ),
        1,
    )
    listings.initialize(make_edges(spark, {8: [9]}))
    assert rows(listings.result(), "user_id", "friend_id") == [(1, 3), (1, 4)]


def test_apply_log_resumes_from_last_commit(spark, tmp_path):
    change_log = [
        (1, 1, 2, "add", 0),
        (2, 1, 3, "add", 70),
        (3, 1, 4, "add", 80),
        (5, 1, 5, "add", 70),
    ]
    change_log += [(4, 1, 2, "remove", 200)]
    StoredListings(spark, str(tmp_path)).apply_log(
        friend_changes(spark, change_log[:2]), timedelta(hours=1)
    )
    resumed_listings = StoredListings(spark, str(tmp_path))
    resumed_listings.apply_log(friend_changes(spark, change_log), timedelta(hours=1))
    assert rows(resumed_listings.result(), "friend_id") == [(3,), (4,), (5,)]
    assert len(list((tmp_path / "commits").glob("batch_*"))) == 4


def test_apply_log_processes_new_rows_at_high_watermark(spark, tmp_path):
    change_log = [(1, 1, 2, "add", 5), (2, 1, 3, "add", 5)]
    listings = StoredListings(spark, str(tmp_path))
    for received_changes in (change_log[:1], change_log, change_log):
        listings.apply_log(friend_changes(spark, received_changes))
    assert rows(listings.result(), "friend_id") == [(2,), (3,)]
    assert len(list((tmp_path / "commits").glob("batch_*"))) == 2


def test_incremental_counts_match_full_recompute_and_replay_is_idempotent(
    spark, odd_dir, tmp_path
):
    inputs = Inputs(spark, odd_dir)
    counts = StoredSharedCounts(spark, str(tmp_path))
    counts.initialize(inputs.friend_edges)
    for batch_id in (0, 1):
        counts.apply(inputs.friend_changes, batch_id)
    assert_matches_sql(
        counts.result(), with_table_views("SELECT * FROM shared_counts_after"), odd_dir
    )
    assert rows(counts.changes_since(0)) == []


def test_incremental_counts_match_full_recompute_across_batches(
    spark, odd_dir, tmp_path, everything_is_hot
):
    inputs = Inputs(spark, odd_dir)
    counts = StoredSharedCounts(spark, str(tmp_path))
    counts.initialize(inputs.friend_edges)
    counts.apply_log(inputs.friend_changes, timedelta(weeks=1))
    assert_matches_sql(
        counts.result(), with_table_views("SELECT * FROM shared_counts_after"), odd_dir
    )


def test_count_is_deleted_when_both_users_remove_shared_friend_in_same_batch(
    spark, tmp_path, everything_is_hot
):
    counts = StoredSharedCounts(spark, str(tmp_path))
    counts.initialize(
        make_edges(
            spark,
            {
                1: [2, 3, *range(100, 120)],
                2: [1, 3, *range(200, 220)],
                4: [5, 6],
                5: [4, 6],
            },
        )
    )
    assert rows(counts.result()) == [(1, 2, 1), (4, 5, 1)]
    counts.apply(
        friend_changes(spark, [(1, 1, 3, "remove", 0), (2, 2, 3, "remove", 0)]), 0
    )
    assert rows(counts.result()) == [(4, 5, 1)]


def test_friend_age_refresh_is_idempotent(spark, tmp_path):
    averages = StoredFriendAges(
        spark,
        str(tmp_path),
        make_network(spark, {1: [2, 2, 3, None], 2: [4], 3: [5], 4: [3]}),
    )
    initial_ages = [(2, 20), (3, 50), (4, 40)]
    updated_ages = [(2, 23), (3, 50), (5, 9)]
    for batch_id, ages in enumerate([initial_ages, updated_ages, updated_ages]):
        averages.apply(table(spark, "user_id bigint, age int", ages), batch_id)
    assert rows(averages.result()) == [(1, 32.0), (3, 9.0), (4, 50.0)]
    assert rows(averages.changes_since(0)) == [
        (1, 30.0, 32.0),
        (2, 40.0, None),
        (3, None, 9.0),
    ]
    assert rows(averages.changes_since(1)) == []


def test_erasure_removes_exactly_the_rows_referencing_closed_accounts(
    spark, odd_dir, tmp_path, everything_is_hot
):
    inputs = Inputs(spark, odd_dir)
    cleaned = Inputs(spark, str(tmp_path / "out"))
    accounts_df = closed_accounts(inputs.profile_changes).union(
        table(spark, "user_id bigint", [(117,)])
    )
    erase_accounts(
        accounts_df,
        inputs.user_profiles,
        inputs.friend_edges,
        inputs.pair_requests,
        cleaned.folder,
    )
    closed_ids = {user for (user,) in rows(accounts_df)}
    for table_name, id_col_indices in {
        "user_profiles": [1],
        "friend_edges": [0, 2],
        "pair_requests": [1, 2],
    }.items():
        expected = [
            row
            for row in rows(getattr(inputs, table_name))
            if closed_ids.isdisjoint(row[i] for i in id_col_indices)
        ]
        assert rows(getattr(cleaned, table_name)) == expected
