"""Test the models for held-out accuracy, data leakage and handling of edge-case rows."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from kithgraph.models import anomalies, invites, missing_fields, recommender, segments
from kithgraph.queries import predictions
from kithgraph.queries.inputs import Inputs
from kithgraph.queries.views import with_table_views
from tests import brute_force
from tests.builders import (
    AS_OF,
    friend_changes,
    make_mutual_lists,
    make_network,
    make_profiles_with_ages,
    rows,
)
from tests.compare import run_sql


def sql_rows(query, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(with_table_views(query), data_dir).to_pylist()
    ]


def test_invite_predictions_have_high_auc_and_are_calibrated(spark, data_dir):
    result = rows(predictions.predict_invites(spark, data_dir))
    expected_query = """
        SELECT DISTINCT request_id, invited FROM pair_requests
        WHERE user_a <> user_b AND (invited IS NULL OR request_id % 5 = 0)"""
    assert [row[:2] for row in result] == sorted(sql_rows(expected_query, data_dir))
    positives, negatives = (
        [p for _, invited, p in result if invited is label] for label in (True, False)
    )
    assert brute_force.area_under_curve(positives, negatives) >= 0.75
    assert fmean(positives + negatives) == pytest.approx(
        len(positives) / len(positives + negatives), abs=0.05
    )


def test_held_out_invites_do_not_leak_and_saved_model_loads(spark, odd_dir, tmp_path):
    data = Inputs(spark, odd_dir)
    held_out = F.col("request_id") % 5 == 0
    flipped_requests = data.pair_requests.withColumn(
        "invited", F.col("invited") != held_out
    )

    def predict_probabilities(requests, model_name):
        result = invites.predict_invites(
            data.network, data.profiles, requests, held_out, str(tmp_path / model_name)
        )
        return dict(rows(result, "request_id", "probability"))

    original_probs = predict_probabilities(data.pair_requests, "first")
    flipped_probs = predict_probabilities(flipped_requests, "second")
    assert original_probs == pytest.approx(flipped_probs, abs=1e-6)
    assert all(0 <= probability <= 1 for probability in original_probs.values())

    features = invites.invite_features(
        data.network, data.profiles, data.pair_requests
    ).filter(held_out)
    reloaded = PipelineModel.load(str(tmp_path / "first")).transform(features).collect()
    assert [row.probability[1] for row in reloaded] == pytest.approx(
        [original_probs[row.request_id] for row in reloaded]
    )


def test_predicted_ages_beat_median_baseline(spark, data_dir):
    result = rows(predictions.predict_age_from_friends(spark, data_dir))
    expected = sql_rows(
        "SELECT user_id, age FROM aged WHERE user_id % 5 = 0 OR age IS NULL", data_dir
    )
    assert [row[:2] for row in result] == sorted(expected)
    assert all(math.isfinite(predicted) for *_, predicted in result)
    [(median,)] = sql_rows(
        "SELECT median(age) FROM aged WHERE user_id % 5 <> 0", data_dir
    )
    labelled = [(age, predicted) for _, age, predicted in result if age is not None]
    assert fmean(abs(age - predicted) for age, predicted in labelled) <= 0.9 * fmean(
        abs(age - median) for age, _ in labelled
    )


def test_outlier_ages_are_included_in_training(spark, tmp_path):
    cliques = [range(start, start + 5) for start in range(0, 60, 5)]
    network = make_network(
        spark,
        make_mutual_lists(
            (a, b) for clique in cliques for a in clique for b in clique if a < b
        ),
    )
    profiles = make_profiles_with_ages(
        spark, {user: 124 if user < 15 else 20 + user // 5 for user in range(60)}
    )
    predicted = missing_fields.predict_ages(
        network, profiles, AS_OF, F.col("user_id") == 0, str(tmp_path / "model")
    )
    assert rows(predicted) == [(0, 124, pytest.approx(124, abs=10))]


def test_predicted_states_beat_majority_class_baseline(spark, data_dir):
    result = rows(predictions.predict_home_state(spark, data_dir))
    expected = sql_rows(
        "SELECT user_id, state FROM profiles WHERE user_id % 5 = 0 OR state IS NULL",
        data_dir,
    )
    assert [row[:2] for row in result] == sorted(expected)
    [(most_common_state, states)] = sql_rows(
        "SELECT mode(state), list(state) FROM profiles WHERE user_id % 5 <> 0", data_dir
    )
    assert {predicted for *_, predicted in result} <= set(states) - {None}
    labelled = [
        (state, predicted) for _, state, predicted in result if state is not None
    ]
    baseline = fmean(state == most_common_state for state, _ in labelled)
    assert fmean(state == predicted for state, predicted in labelled) >= baseline + 0.25


def test_held_out_ages_and_states_do_not_leak(spark, odd_dir, tmp_path):
    data = Inputs(spark, odd_dir)
    held_out = F.col("user_id") % 5 == 0
    masked_columns = {
        name: F.when(~held_out, F.col(name)) for name in ("birth_date", "state", "city")
    }
    masked_profiles = data.profiles.withColumns(masked_columns)
    ages, states = [], []
    for name, profiles in {"true": data.profiles, "blanked": masked_profiles}.items():
        predicted = missing_fields.predict_ages(
            data.network, profiles, AS_OF, held_out, str(tmp_path / name)
        )
        ages.append(dict(rows(predicted, "user_id", "predicted_age")))
        states.append(
            rows(
                missing_fields.predict_home_states(
                    data.network, profiles, held_out
                ).drop("state")
            )
        )
    assert ages[0] == pytest.approx(ages[1])
    assert states[0] == states[1]


def test_learned_suggestions_are_eligible_and_predict_future_adds(spark, data_dir):
    links = brute_force.links(brute_force.read_stored_lists(data_dir))
    adds = set(sql_rows("SELECT user_id, friend_id FROM adds", data_dir))

    def is_eligible(user, candidate):
        friend_ids = links.get(user, ())
        return (
            len(friend_ids) >= 3
            and candidate in links
            and candidate != user
            and candidate not in friend_ids
        )

    result = rows(predictions.learned_friend_suggestions(spark, data_dir))
    by_user = defaultdict(list)
    for user, rank, candidate, score, added_later in result:
        assert (
            is_eligible(user, candidate)
            and math.isfinite(score)
            and added_later == ((user, candidate) in adds)
        )
        by_user[user].append((-score, candidate))
        assert rank == len(by_user[user]) <= 10
    assert all(ranked == sorted(set(ranked)) for ranked in by_user.values())
    assert sum(added_later for *_, added_later in result) >= 0.25 * sum(
        is_eligible(*add) for add in adds
    )


def test_shared_celebrity_raises_score_and_fallback_excludes_already_listed_users(
    spark, small_data_dir
):
    data = Inputs(spark, small_data_dir)
    model = recommender.train_recommender(data.network, data.profiles)
    fans = [1, 3, *range(100, 2_100)]
    lists = make_mutual_lists([(1, 9), (2, 9), (3, 9), *((0, fan) for fan in fans)]) | {
        50: [0, 1, 2, 3, 9, *range(100, 110)]
    }
    network = make_network(spark, lists)
    profiles = make_profiles_with_ages(spark, {})
    assert recommender.candidate_features(network, profiles).count() < 10 * len(fans)

    suggestions = recommender.recommend_friends(
        model, network, profiles, min_list_size=2
    )
    scores = dict(rows(suggestions.filter("user_id = 1"), "candidate_id", "score"))
    assert scores[3] > scores[2]
    assert suggestions.filter("user_id = 50").count() == 10


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    query = """
        SELECT l.user_id, count(*), count(f.user_id) / count(*), own.age, avg(other.age)
        FROM links l JOIN aged own ON own.user_id = l.user_id LEFT JOIN aged other ON other.user_id = l.friend_id
        LEFT JOIN friends f ON f.user_id = l.user_id AND f.friend_id = l.friend_id
        WHERE own.age IS NOT NULL GROUP BY ALL HAVING count(other.age) > 0"""
    result = np.array(rows(predictions.user_segments(spark, data_dir)))
    np.testing.assert_allclose(
        result[:, :5], sorted(sql_rows(query, data_dir)), rtol=1e-12
    )

    points, labels = np.column_stack([np.log(result[:, 1]), result[:, 2:5]]), result[
        :, 5
    ].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    squared_distances = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.4 * (points**2).sum()
    )


def test_identical_users_form_one_segment_and_saved_model_loads(spark, tmp_path):
    network = make_network(spark, {1: [2, None], 2: [1, 2], 3: [4]})
    profiles = make_profiles_with_ages(spark, {1: 30, 2: 30, 3: 30})
    result = segments.user_segments(network, profiles, AS_OF, str(tmp_path / "model"))
    assert rows(result) == [(1, 1, 1.0, 30, 30.0, 0), (2, 1, 1.0, 30, 30.0, 0)]
    features = segments.segment_features(network, profiles, AS_OF)
    reloaded = PipelineModel.load(str(tmp_path / "model")).transform(features)
    assert rows(reloaded, "user_id", "segment") == [(1, 0), (2, 0)]


def test_embeddings_rank_held_out_friends_above_random_pairs(spark, data_dir):
    friends = brute_force.friends(brute_force.read_stored_lists(data_dir))
    train_degrees = {
        user: sum((user + neighbour) % 10 != 0 for neighbour in neighbours)
        for user, neighbours in friends.items()
    }
    result = rows(predictions.user_embeddings(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        item for item in train_degrees.items() if item[1]
    )

    vectors = np.array([vector for *_, vector in result])
    user_index = {row[0]: n for n, row in enumerate(result)}
    assert vectors.shape[1] == 32
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-4)
    held_out = np.array(
        [
            (user_index[a], user_index[b])
            for a in user_index
            for b in friends[a]
            if (a + b) % 10 == 0 and b in user_index
        ]
    )
    random_pairs = np.random.default_rng(0).integers(len(vectors), size=(50_000, 2))
    similarities = [
        (vectors[pairs[:, 0]] * vectors[pairs[:, 1]]).sum(axis=1)
        for pairs in (held_out, random_pairs)
    ]
    assert brute_force.area_under_curve(*similarities) >= 0.75


def test_injected_fake_account_is_most_suspicious(spark):
    lists = make_mutual_lists(
        (a, b) for a in range(60) for b in range(a + 1, 60) if a // 6 == b // 6
    )
    # Synthetic data: account 99 adds unrelated users in a burst, and user 7 has a placeholder birth date.
    network = make_network(spark, lists | {99: [*range(0, 60, 3), None, 99]})
    profiles = make_profiles_with_ages(
        spark, {user: 30 for user in range(60)} | {7: 124, 98: None}
    )
    changes = friend_changes(
        spark, [(n, 99, n, "add", n) for n in range(30)] + [(50, None, 1, "add", 0)]
    )
    ranked = (
        anomalies.suspicious_accounts(network, profiles, changes, AS_OF)
        .orderBy(F.desc("suspicion"))
        .collect()
    )
    assert [row.user_id for row in ranked[:2]] == [99, 7]
    assert (ranked[0].add_burst, ranked[1].main_sign) == (29, "age_oddness")
    assert [(row.suspicion, row.main_sign) for row in ranked[2:]] == [(0, None)] * 60


def test_genuine_popular_account_is_less_suspicious_than_small_spammer(spark):
    clique_edges = [
        (a, b) for a in range(120) for b in range(a + 1, 120) if a // 6 == b // 6
    ]
    lists = make_mutual_lists([*clique_edges, *((500, user) for user in range(96))]) | {
        999: range(0, 120, 12)
    }
    lists[500] += range(96, 120)
    # Synthetic data: user 500 adds friends throughout the day, account 999 in a single burst.
    adds = [(n, 500, n, "add", 5 * n) for n in range(120)] + [
        (200 + n, 999, n, "add", n) for n in range(10)
    ]
    scored = anomalies.suspicious_accounts(
        make_network(spark, lists),
        make_profiles_with_ages(spark, {}),
        friend_changes(spark, adds),
        AS_OF,
    )
    suspicion = dict(rows(scored, "user_id", "suspicion"))
    assert suspicion[999] > suspicion[500]
