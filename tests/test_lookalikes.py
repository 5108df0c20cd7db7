"""Friend suggestions on graphs with many celebrities, and duplicate account detection and merging."""

from __future__ import annotations

import random
from datetime import date

import pytest

from kithgraph import Network, settings
from kithgraph.maintenance.merging import merge_accounts
from kithgraph.operators.similarity import duplicate_accounts
from kithgraph.operators.suggestions import friend_suggestions, suggestion_candidates
from tests import brute_force
from tests.builders import (
    at_minute,
    make_mutual_lists,
    make_network,
    rows,
    session_settings,
    table,
)

PEOPLE_SCHEMA = "user_id bigint, first_name string, last_name string, birth_date date"
BIRTH_DATE = date(1990, 1, 1)


@pytest.fixture
def few_friends_make_a_celebrity(spark):
    with session_settings(spark, {settings.CELEBRITY_FRIENDS.key: "15"}):
        yield


def make_celebrity_fan_lists(num_fans):
    rng = random.Random(num_fans)
    weights = [1 / rank**0.7 for rank in range(1, 31)]
    pairs = {
        (celebrity, fan)
        for fan in range(num_fans)
        for celebrity in rng.choices(range(-30, 0), weights, k=rng.randint(2, 7))
    }
    pairs |= {
        (celebrity, fan)
        for fan in range(0, num_fans, 3)
        for celebrity in (-30, -29, -28)
    }
    return make_mutual_lists(
        sorted(pairs | {(fan, fan + 1) for fan in range(0, num_fans - 1, 2)})
    )


def test_suggestions_are_exact_with_many_celebrities(
    spark, few_friends_make_a_celebrity
):
    lists = make_celebrity_fan_lists(900)
    lists[300] += range(60)
    friends, expected = brute_force.friends(lists), []
    for user in sorted(friends):
        ranked = sorted(
            (-len(friends[user] & friends[candidate]), candidate)
            for candidate in set(friends) - {user, *lists[user]}
        )
        expected += [
            (user, rank, candidate, -neg_count)
            for rank, (neg_count, candidate) in enumerate(ranked[:3], start=1)
            if neg_count <= -3
        ]
    assert rows(friend_suggestions(make_network(spark, lists), k=3)) == expected


def test_candidate_count_scales_linearly_with_fan_count(
    spark, few_friends_make_a_celebrity
):
    small_df, large_df = (
        suggestion_candidates(make_network(spark, make_celebrity_fan_lists(n)), 3, 3)
        for n in (2_000, 8_000)
    )
    assert large_df.count() < 5 * small_df.count()


def test_name_matching_is_independent_of_executor_locale(spark):
    people = [
        (1, "IVÁN", "Ríos", BIRTH_DATE),
        (2, " iván", "RÍOS", BIRTH_DATE),
        (3, "iván", "ríos", BIRTH_DATE),
    ]
    network = make_network(spark, dict.fromkeys([1, 2, 3], [8, 9]))
    profiles = table(spark, PEOPLE_SCHEMA, people)
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert rows(duplicate_accounts(network, profiles)) == [(1, 2, BIRTH_DATE, 2)]
    finally:
        locale.setDefault(original_locale)


def test_transitive_duplicates_are_merged_into_smallest_id(spark, tmp_path):
    profiles = table(
        spark,
        PEOPLE_SCHEMA,
        [
            (user, "Bo", "Li" if user < 5 else "Wu", BIRTH_DATE)
            for user in (1, 2, 3, 4, 7)
        ],
    )
    edges = [
        (1, 7, at_minute(5)),
        (1, 8, None),
        (2, 7, at_minute(2)),
        (2, 7, at_minute(9)),
        (2, 8, None),
        (2, 9, None),
        (3, 8, None),
    ]
    edges += [
        (3, 9, at_minute(1)),
        (3, 1, at_minute(0)),
        (3, 3, at_minute(4)),
        (3, None, None),
        (4, 9, None),
        (7, 2, None),
        (7, 3, at_minute(3)),
    ]
    network = Network(
        table(spark, "user_id bigint, friend_id bigint, added_at timestamp", edges)
    )
    assert rows(merge_accounts(network, profiles, f"{tmp_path}/out")) == [
        (1, 1, at_minute(4), 1),
        (1, 7, at_minute(2), 2),
        (1, 8, None, 3),
        (1, 9, at_minute(1), 2),
        (4, 9, None, 1),
        (7, 1, at_minute(3), 2),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out/retired")) == [(2, 1), (3, 1)]
    assert rows(spark.read.parquet(f"{tmp_path}/out/profiles"), "user_id") == [
        (1,),
        (4,),
        (7,),
    ]
