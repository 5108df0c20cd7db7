"""Tests for streaming jobs with restarts, replayed batches and out-of-order data."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kithgraph import settings
from kithgraph.queries import streams
from kithgraph.queries.inputs import Inputs
from kithgraph.sources.buckets import LookupTable
from kithgraph.streaming import activity, lists
from kithgraph.streaming.replay import stream_text_files
from kithgraph.streaming.runner import run_available_now
from tests.builders import (
    AS_OF,
    at_minute,
    make_edges,
    friend_changes,
    make_mutual_lists,
    make_profiles_with_ages,
    rows,
    session_settings,
    write_lines,
)
from tests.compare import assert_matches_sql

JOBS = {
    lists.FriendCounts: ("friend_changes", streams.STREAM_FRIEND_COUNTS_SQL),
    lists.TopPairs: ("friend_changes", streams.STREAM_TOP_TEN_PAIRS_SQL),
    lists.FriendAgeAverages: ("friend_edges", streams.STREAM_FRIEND_AGE_AVERAGE_SQL),
    lists.PairLookups: ("pair_requests", streams.STREAM_PAIR_LOOKUPS_SQL),
    activity.HourlyChanges: ("friend_changes", streams.STREAM_HOURLY_CHANGES_SQL),
    activity.ReciprocatedAdds: ("friend_changes", streams.STREAM_RETURNED_ADDS_SQL),
    activity.AddBursts: ("friend_changes", streams.STREAM_ADD_BURSTS_SQL),
    activity.TrendingUsers: ("friend_changes", streams.STREAM_TRENDING_USERS_SQL),
}


def open_job(job_class, inputs, state_dir):
    static_args = {
        lists.FriendAgeAverages: (inputs.profiles, AS_OF),
        lists.PairLookups: (inputs.network,),
    }
    job = job_class(inputs.spark, state_dir, *static_args.get(job_class, ()))
    if hasattr(job, "initialize"):
        job.initialize(inputs.friend_edges)
    return job


def stop_after(job, method_name):
    original_method = getattr(job, method_name)

    def call_then_interrupt(*args):
        original_method(*args)
        raise InterruptedError

    setattr(job, method_name, call_then_interrupt)
    return job


@pytest.mark.parametrize("kind", JOBS)
def test_exactly_once_with_out_of_order_rows_and_failures_before_and_after_commit(
    spark, odd_dir, tmp_path, kind
):
    inputs = Inputs(spark, odd_dir)
    landing_dir = str(tmp_path / "landing")
    state_dir = str(tmp_path / "state")
    source_name, reference_sql = JOBS[kind]
    source_df = getattr(inputs, source_name)
    source_df.withColumn("order", F.rand(7)).repartitionByRange(2, "order").drop(
        "order"
    ).write.parquet(landing_dir)
    stream_df = (
        spark.readStream.schema(source_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(landing_dir)
    )

    for method_name in ("update", "apply"):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run_available_now(
                stop_after(open_job(kind, inputs, state_dir), method_name), stream_df
            )
    assert_matches_sql(
        run_available_now(open_job(kind, inputs, state_dir), stream_df),
        reference_sql,
        odd_dir,
    )


def test_ingests_each_file_once_and_quarantines_malformed_lines(spark, tmp_path):
    def run_ingestion():
        job = lists.FriendFileIngestion(spark, str(tmp_path / "state"))
        return (
            rows(
                run_available_now(job, stream_text_files(spark, str(tmp_path / "in")))
            ),
            job,
        )

    write_lines(tmp_path / "in" / "b.txt", ["1\t2,2,1", "user\tfriends", "3"])
    assert run_ingestion()[0] == [(1, 1, 1), (1, 2, 2)]
    write_lines(tmp_path / "in" / "a.txt", ["01\t2", "1\t2\t3"])
    edge_counts, job = run_ingestion()
    assert edge_counts == run_ingestion()[0] == [(1, 1, 1), (1, 2, 3)]
    quarantined_rows = rows(job.read(job.QUARANTINE), "line_text", "fault")
    assert quarantined_rows == [("1\t2\t3", "field_count"), ("user\tfriends", "bad_id")]


def test_small_batch_age_lookup_prunes_buckets_and_avoids_shuffle(
    spark, tmp_path, monkeypatch
):
    captured_joins = []
    original_attach = LookupTable.attach

    def attach_spy(age_lookup, entries_df):
        joined_df = original_attach(age_lookup, entries_df)
        buckets = {
            Path(path).parent for path in joined_df.inputFiles() if "/lookup-" in path
        }
        captured_joins.append(
            (buckets, joined_df._jdf.queryExecution().executedPlan().toString())
        )
        return joined_df

    monkeypatch.setattr(LookupTable, "attach", attach_spy)
    profiles_df = make_profiles_with_ages(
        spark, {user_id: user_id % 80 for user_id in range(5_000)}
    )
    with session_settings(
        spark, {settings.BUCKET_ROWS.key: "100", settings.BROADCAST_ROWS.key: "100"}
    ):
        job = lists.FriendAgeAverages(spark, str(tmp_path), profiles_df, AS_OF)
        job.apply(make_edges(spark, {1: [*range(1, 10), -1]}), 0)
    assert rows(job.result()) == [(1, 10, 9, 5.0)]
    [(buckets, plan)] = captured_joins
    assert 1 < len(buckets) <= 10 and all(
        64 <= int(bucket.name.split("=")[1]) < 128 for bucket in buckets
    )
    assert "partitioning" not in plan


def test_late_add_event_merges_two_bursts(spark, tmp_path):
    job = activity.AddBursts(spark, str(tmp_path), min_friends=2)
    add_events = [
        (i, 1, 10 + i, "add", minute) for i, minute in enumerate([0, 5, 15, 16, 21.1])
    ]
    job.apply(friend_changes(spark, add_events), 0)
    assert rows(job.result()) == [
        (1, at_minute(0), at_minute(5), 2, 2),
        (1, at_minute(15), at_minute(16), 2, 2),
    ]
    job.apply(friend_changes(spark, [(9, 1, 10, "add", 10)]), 1)
    assert rows(job.result()) == [(1, at_minute(0), at_minute(16), 5, 4)]


def test_late_reply_with_earlier_event_time_replaces_existing_match(spark, tmp_path):
    job = activity.ReciprocatedAdds(spark, str(tmp_path))
    job.apply(
        friend_changes(
            spark, [(1, 1, 2, "add", 0), (2, 2, 1, "add", 1_440), (0, 1, 2, "add", -1)]
        ),
        0,
    )
    assert rows(job.result(), "change_id", "reply_id") == [(1, 2)]
    job.apply(friend_changes(spark, [(3, 2, 1, "add", 0)]), 1)
    assert rows(job.result(), "change_id", "reply_id") == [(0, 3), (1, 3)]


def test_removals_promote_lower_ranked_pairs_and_can_empty_top_pairs(spark, tmp_path):
    base_ids = range(0, 40, 10)
    job = lists.TopPairs(spark, str(tmp_path))
    job.initialize(
        make_edges(
            spark,
            make_mutual_lists(
                (n + a, n + b) for n in base_ids for a, b in [(0, 1), (0, 2), (1, 2)]
            ),
        )
    )
    assert rows(job.result())[-1] == (10, 30, 31, 1)
    job.apply(friend_changes(spark, [(1, 0, 1, "remove", 0)]), 0)
    assert rows(job.result())[-1] == (10, 31, 32, 1)
    job.apply(
        friend_changes(
            spark,
            [
                (2 + n + a, n + a, n + 1 - a, "remove", 1)
                for n in base_ids
                for a in (0, 1)
            ],
        ),
        1,
    )
    assert rows(job.result()) == []
