"""Releases against a plain model, and feeds and funnels on hand-made cases. The secrets are made up for the tests."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from kithgraph.cli import main
from kithgraph.jobs import release
from kithgraph.jobs.feeds import build_friend_feeds
from kithgraph.maintenance.funnel import attribute_adds_to_requests, daily_funnel
from kithgraph.queries import services
from kithgraph.queries.inputs import Inputs
from kithgraph.queries.views import with_table_views
from tests import brute_force
from tests.builders import at_minute, make_edges, friend_changes, rows, table
from tests.compare import assert_matches_sql, run_sql


def expected_release(data_dir, secret, min_group):
    adjacency = brute_force.links(brute_force.read_stored_lists(data_dir))
    profiles = run_sql(
        with_table_views(
            "SELECT user_id, state, city, year(birth_date) // 10 * 10 FROM profiles"
        ),
        data_dir,
    )
    remaining = dict.fromkeys(adjacency, [None] * 3) | {
        user: quasi_ids for user, *quasi_ids in zip(*profiles.to_pydict().values())
    }
    hmac_key, generalized = hashlib.sha256(secret.encode()).digest(), dict.fromkeys(
        remaining, (None,) * 3
    )
    for grouping_set in ({0, 1, 2}, {0, 2}, {2}):
        masked = {
            user: tuple(
                remaining[user][i] if i in grouping_set else None for i in range(3)
            )
            for user in remaining
        }
        group_sizes = Counter(
            quasi_ids
            for quasi_ids in masked.values()
            if quasi_ids.count(None) == 3 - len(grouping_set)
        )
        generalized |= {
            user: quasi_ids
            for user, quasi_ids in masked.items()
            if group_sizes[quasi_ids] >= min_group
        }
        remaining = {
            user: quasi_ids
            for user, quasi_ids in remaining.items()
            if group_sizes[masked[user]] < min_group
        }
    sorted_users = sorted(
        generalized,
        key=lambda user: hmac.digest(hmac_key, str(user).encode(), "sha256"),
    )
    return sorted(
        (user, pseudonym, *generalized[user], len(adjacency.get(user, ())))
        for pseudonym, user in enumerate(sorted_users, 1)
    )


def test_release_matches_reference_and_pseudonyms_are_uncorrelated_with_user_ids(
    spark, data_dir
):
    result = rows(services.release_pseudonymous_network(spark, data_dir, "first"))
    assert result == expected_release(data_dir, "first", 10)
    assert {row[2:5].count(None) for row in result} == {0, 1, 2, 3}
    assert abs(np.corrcoef(range(len(result)), [row[1] for row in result])[0, 1]) < 0.1


def test_released_tables_are_pseudonymized_and_sorted_by_pseudonym(
    spark, odd_dir, tmp_path, everything_is_hot
):
    (tmp_path / "secret").write_text("second\n")
    table_paths = [
        f"{odd_dir}/{name}.parquet" for name in ("friend_edges", "user_profiles")
    ]
    command = [
        "release",
        "--secret-file",
        f"{tmp_path}/secret",
        "--min-group",
        "2",
        *table_paths,
        f"{tmp_path}/out",
    ]
    assert [
        main([*command, f"{tmp_path}/{key_path}"])
        for key_path in ("out/key", "key", "other-key")
    ] == [1, 0, 1]

    def read_parquet_rows(name):
        return [
            tuple(row.values()) for row in pq.read_table(tmp_path / name).to_pylist()
        ]

    expected = expected_release(odd_dir, "second", 2)
    adjacency = brute_force.links(brute_force.read_stored_lists(odd_dir))
    pseudonyms = dict(read_parquet_rows("key"))
    assert pseudonyms == dict(row[:2] for row in expected)
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "listings",
        "users",
    ]
    assert read_parquet_rows("out/users") == sorted(row[1:5] for row in expected)
    assert read_parquet_rows("out/listings") == sorted(
        (pseudonyms[user], pseudonyms[friend])
        for user in adjacency
        for friend in adjacency[user]
    )


def test_release_writes_nothing_when_k_anonymity_is_violated(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(release, "generalize", lambda users, min_group: users)
    inputs = Inputs(spark, odd_dir)
    with pytest.raises(ValueError, match="fewer than 10 users"):
        release.publish_anonymized_network(
            inputs.network,
            inputs.profiles,
            f"{tmp_path}/out",
            f"{tmp_path}/key",
            "third",
        )
    assert not list(tmp_path.iterdir())


def test_feed_contains_latest_changes_from_currently_listed_friends(spark):
    edges_df = make_edges(spark, {1: [2, 3, 1, None, 2]})
    changes = [
        (1, 1, 3, "remove", 0),
        (2, 1, 4, "add", 9),
        (3, 3, 7, "add", 8),
        (4, 2, 2, "add", 8),
    ]
    changes += [(5, 2, 6, "add", 7), (6, 2, 6, "remove", 7), (7, 2, 1, "add", 5)]
    changes += [(8, 4, 6, "add", 5), (9, 2, 8, "add", 1)]
    profile_changes = [
        (10, 2, "upsert", at_minute(5)),
        (11, 4, "upsert", at_minute(6)),
        (12, 4, "delete", at_minute(6)),
    ]
    profile_changes = table(
        spark,
        "change_id bigint, user_id bigint, change_type string, changed_at timestamp",
        profile_changes * 2,
    )
    assert rows(
        build_friend_feeds(
            edges_df, friend_changes(spark, changes * 2), profile_changes, length=3
        )
    ) == [
        (1, 1, 4, "add", 8, 6, at_minute(5)),
        (1, 2, 2, "add", 7, 1, at_minute(5)),
        (1, 3, 2, "upsert", 10, None, at_minute(5)),
        (2, 1, 1, "add", 2, 4, at_minute(9)),
    ]


def test_build_feeds_command_writes_parquet(spark, odd_dir, tmp_path):
    table_paths = [
        f"{odd_dir}/{name}.parquet"
        for name in ("friend_edges", "friend_changes", "profile_changes")
    ]
    assert [
        main(["build-feeds", *table_paths, f"{tmp_path}/out"]) for _ in range(2)
    ] == [0, 1]
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), services.BUILD_FRIEND_FEEDS_SQL, odd_dir
    )


def test_add_is_attributed_only_to_latest_preceding_request(spark):
    requests = [
        (1, 1, 2, at_minute(0), True),
        (2, 1, 2, at_minute(10), True),
        (3, 1, 2, at_minute(10), True),
        (4, 1, 2, at_minute(30), True),
    ]
    requests += [
        (5, 2, 1, at_minute(-1), None),
        (6, 1, 1, at_minute(0), False),
        (7, None, 1, at_minute(0), False),
    ]
    schema = "request_id bigint, user_a bigint, user_b bigint, requested_at timestamp, invited boolean"
    changes = [
        (1, 1, 2, "add", 10),
        (2, 1, 2, "add", 20),
        (3, 2, 1, "add", 10),
        (4, 1, 2, "add", 30.01),
    ]
    attributed_df = attribute_adds_to_requests(
        table(spark, schema, requests * 2),
        friend_changes(spark, [*changes, (5, 2, 1, "ADD", 40)]),
    )
    assert rows(attributed_df, "request_id", "converted_at", "reciprocated") == [
        (1, None, False),
        (2, None, False),
        (3, at_minute(10), True),
        (4, at_minute(30.01), False),
        (5, at_minute(10), True),
    ]
    assert rows(daily_funnel(attributed_df)) == [
        (date(2024, 5, 31), "unknown", 1, 1, 1, 660.0),
        (date(2024, 6, 1), "yes", 4, 2, 1, pytest.approx(0.3)),
    ]
