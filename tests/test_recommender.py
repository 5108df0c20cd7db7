"""Compare the friend recommender with a brute-force reference on graphs with 30 celebrities."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors

from kithgraph import settings
from kithgraph.models import recommender
from tests.builders import (
    FORCE_SKEW_CONF,
    make_mutual_lists,
    make_network,
    rows,
    session_settings,
    table,
)

FANS = range(150)
CELEBRITIES = range(1_000, 1_030)
PROFILES_SCHEMA = "user_id bigint, state string, city string, birth_date date"
LOW_CELEBRITY_THRESHOLD_CONF = {settings.CELEBRITY_FRIENDS.key: "9"}


class CelebrityFanGraph:
    """Test graph in which twelve fans are connected to every celebrity and the rest to a few.

    Also includes fan-to-fan friendships, one-way edges and missing profile data.
    """

    def __init__(self):
        rng = random.Random(0)
        pairs = {
            (fan, celebrity)
            for fan in rng.sample(FANS, 12)
            for celebrity in CELEBRITIES
        }
        pairs |= {
            (fan, celebrity)
            for fan in FANS
            for celebrity in rng.sample(CELEBRITIES[-3:], rng.randint(1, 3))
        }
        pairs |= {
            (fan, celebrity)
            for fan in rng.sample(FANS, 20)
            for celebrity in rng.sample(CELEBRITIES, 4)
        }
        pairs |= {tuple(sorted(rng.sample(FANS, 2))) for _ in range(60)}
        self.friends = {
            user: set(friend_ids)
            for user, friend_ids in make_mutual_lists(pairs).items()
        }
        self.lists = {
            user: sorted(friend_ids) for user, friend_ids in self.friends.items()
        }
        self.lists[149] = sorted(self.friends[149] | set(range(100)))
        self.city = {
            fan: rng.choice(["north", "north", "south", "west", None])
            for fan in FANS[:-5]
        }
        self.born = {
            fan: rng.choice([*range(1985, 1992), 1988, 1988, 1950, None])
            for fan in FANS[:-5]
        }

    def tables(self, spark):
        profile_rows = [
            (fan, "land", self.city[fan], year and date(year, 1, 1))
            for fan, year in self.born.items()
        ]
        return make_network(spark, self.lists), table(
            spark, PROFILES_SCHEMA, profile_rows
        )

    def candidates(self, user):
        for candidate in self.friends.keys() - {user, *self.lists[user]}:
            if common_friends := self.friends[user] & self.friends[candidate]:
                resource_allocation = (
                    sum(
                        math.ceil(1e9 / len(self.friends[friend]))
                        for friend in common_friends
                    )
                    / 1e9
                )
                same_city = self.city.get(user) is not None and self.city[
                    user
                ] == self.city.get(candidate)
                birth_years = self.born.get(user), self.born.get(candidate)
                age_similarity = (
                    0.0
                    if None in birth_years
                    else 1 / math.sqrt(1 + abs(birth_years[0] - birth_years[1]))
                )
                yield candidate, (
                    math.log(resource_allocation),
                    math.log(len(common_friends)),
                    float(same_city),
                    age_similarity,
                )


@pytest.mark.parametrize(
    ("weights", "thresholds"),
    [
        ((0.3, 0.2, 0.7, 2.0), FORCE_SKEW_CONF),
        ((0.0, 0.5, 1.0, 0.0), LOW_CELEBRITY_THRESHOLD_CONF),
    ],
    ids=["everything_counts", "age_is_ignored"],
)
def test_recommendations_match_brute_force_top_k(spark, weights, thresholds):
    graph, expected = CelebrityFanGraph(), []
    for user in sorted(
        user for user, friend_ids in graph.lists.items() if len(friend_ids) >= 3
    ):
        neg_margins = [
            (-sum(w * x for w, x in zip(weights, features)), candidate)
            for candidate, features in graph.candidates(user)
        ]
        for rank, (neg_margin, candidate) in enumerate(sorted(neg_margins)[:10], 1):
            expected.append(
                (user, rank, candidate, pytest.approx(1 / (1 + math.exp(neg_margin))))
            )

    assembler = VectorAssembler(inputCols=list(recommender.SUGGESTION_FEATURES))
    model = SimpleNamespace(
        stages=[
            assembler,
            SimpleNamespace(coefficients=Vectors.dense(weights), intercept=0.0),
        ]
    )
    with session_settings(spark, thresholds):
        assert (
            rows(recommender.recommend_friends(model, *graph.tables(spark))) == expected
        )


def test_training_counts_each_candidate_pair_once_with_full_sampling(spark):
    graph, rng = CelebrityFanGraph(), random.Random(1)
    recent_edges = {tuple(rng.sample(FANS, 2)) for _ in range(80)} | {
        (149, 0),
        (3, 5_000),
        (1_000, 1_001),
    }

    def make_group_key(features, label):
        return *(round(value, 9) for value in features), label

    expected, actual = Counter(), Counter()
    for user in {user for user, _ in recent_edges}:
        expected.update(
            make_group_key(features, (user, candidate) in recent_edges)
            for candidate, features in graph.candidates(user)
        )
    with session_settings(spark, FORCE_SKEW_CONF):
        recent_edges_df = table(spark, "user_id bigint, friend_id bigint", recent_edges)
        for *features, label, weight in rows(
            recommender.training_examples(
                *graph.tables(spark), recent_edges_df, len(FANS)
            )
        ):
            actual[make_group_key(features, label)] += weight
    assert actual == pytest.approx(expected, rel=1e-12)


def test_training_rows_scale_linearly_with_fans_and_weights_estimate_pair_counts(spark):
    row_counts = []
    for num_fans in (1_000, 2_000):
        rng = random.Random(num_fans)
        celebrities_by_fan = {
            fan: set(rng.sample(CELEBRITIES, 4)) for fan in range(-num_fans, 0)
        }
        network = make_network(
            spark,
            make_mutual_lists(
                (fan, celebrity)
                for fan in celebrities_by_fan
                for celebrity in celebrities_by_fan[fan]
            ),
        )
        profiles_df = table(
            spark,
            PROFILES_SCHEMA,
            [(fan, "land", f"town {fan % 3}", None) for fan in celebrities_by_fan],
        )
        recent_edges_df = table(
            spark,
            "user_id bigint, friend_id bigint",
            [(fan, fan + 1) for fan in celebrities_by_fan],
        )
        with session_settings(spark, LOW_CELEBRITY_THRESHOLD_CONF):
            examples = rows(
                recommender.training_examples(
                    network, profiles_df, recent_edges_df, fan_draws=8
                )
            )
        row_counts.append(len(examples))

        expected = Counter(
            (len(celebrities_by_fan[a] & celebrities_by_fan[b]), a % 3 == b % 3)
            for a in celebrities_by_fan
            for b in celebrities_by_fan
            if a != b
        )
        weights = Counter()
        for _, log_shared, same_city, *_, weight in examples:
            weights[round(math.exp(log_shared)), same_city == 1] += weight
        for group_key in product((1, 2, 3), (False, True)):
            assert weights[group_key] == pytest.approx(expected[group_key], rel=0.15)
        assert sum(label for *_, label, _ in examples) == sum(
            bool(celebrities_by_fan[a] & celebrities_by_fan.get(a + 1, set()))
            for a in celebrities_by_fan
        )
    assert row_counts[0] <= 1_000 * (4 * 2 * 8 + 1) and row_counts[1] / row_counts[
        0
    ] == pytest.approx(2, abs=0.1)
