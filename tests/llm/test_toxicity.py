"""Test toxicity scoring on held-out texts. The insults are synthetic nonsense words."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kithgraph.llm.documents import sample_per_label
from kithgraph.llm.toxicity import (
    FtrlProximal,
    fit_toxicity_model,
    hashed_features,
    score_toxicity,
    feature_slots,
)
from tests.builders import rows, table
from tests.llm.corpus import (
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)

LABELLED_SCHEMA = "text string, toxic int"


def generate_labelled_examples(rng, count):
    """Yield (text, label) pairs. Toxic texts contain an insult, or a word pair that is reversed in clean texts."""
    for n in range(count):
        marker = [
            rng.choice(["Grolp!", "snarg"]),
            f"you {generate_text(rng, 1)} toad",
            f"toad {generate_text(rng, 1)} you",
            "",
        ][n % 4]
        yield f"{generate_text(rng, rng.randint(0, 80))} {marker} {generate_text(rng, 20)}", int(
            n % 4 < 2
        )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(
        table(
            spark,
            LABELLED_SCHEMA,
            [
                *generate_labelled_examples(random.Random(0), 1_200),
                (None, 0),
                ("snarg", None),
            ],
        )
    )


def test_ftrl_matches_published_update_rule():
    alpha, beta, l1, l2 = 0.5, 1.0, 0.3, 0.1
    learner = FtrlProximal(6, alpha, beta, l1, l2)
    z = [0.0] * 6
    n = [0.0] * 6
    rng = random.Random(0)

    def weight(i):
        return (
            0.0
            if abs(z[i]) <= l1
            else -(z[i] - math.copysign(l1, z[i])) / ((beta + n[i] ** 0.5) / alpha + l2)
        )

    for _ in range(60):
        active_features = rng.sample(range(5), 2)
        error = 1 / (1 + math.exp(-sum(map(weight, active_features)))) - (
            0 in active_features
        )
        for i in active_features:
            z[i] += error - ((n[i] + error**2) ** 0.5 - n[i] ** 0.5) / alpha * weight(i)
            n[i] += error**2
        learner.update(
            np.array(active_features), np.ones(2, np.float32), int(0 in active_features)
        )
    assert list(learner.weights()) == pytest.approx(
        [weight(i) for i in range(6)], abs=1e-4
    )


def test_features_are_unigrams_bigrams_skip_grams_and_intercept():
    assert len(set(hashed_features(b"a b c d"))) == 4 + 3 + 2 + 1 + 1
    assert list(hashed_features("«A»,\nb!".encode())) == list(hashed_features(b"a b"))


def test_sparse_model_classifies_held_out_texts(spark, model):
    texts, labels = zip(*generate_labelled_examples(random.Random(1), 200))
    scores = rows(score_toxicity(make_documents(spark, enumerate(texts)), model))
    assert (
        sum((score >= 0.5) == label for (_, score), label in zip(scores, labels)) >= 196
    )
    assert len(model.features) < 500


def test_only_l1_penalty_prunes_even_with_over_a_million_features(spark):
    rng = random.Random(4)
    labelled = [
        (" ".join(f"{rng.getrandbits(32):08x}" for _ in range(4_500)), n % 2)
        for n in range(40)
    ]
    features = np.unique(
        np.concatenate([hashed_features(text.encode()) for text, _ in labelled])
    )
    unpenalized, penalized = (
        fit_toxicity_model(table(spark, LABELLED_SCHEMA, labelled), alpha=1e-3, l1=l1)
        for l1 in (0, 1)
    )
    assert len(features) > 1_000_000 and np.array_equal(unpenalized.features, features)
    assert len(penalized.features) < len(features) / 1_000


def test_scores_match_pure_python_reference_model(spark):
    labelled = table(
        spark, LABELLED_SCHEMA, generate_labelled_examples(random.Random(5), 120)
    )
    sample = rows(
        sample_per_label(labelled.toDF("text", "label"), 4_000), "draw", "label", "text"
    )
    slot_by_feature = {
        int(f): int(feature_slots(f))
        for *_, text in sample
        for f in hashed_features(text)
    }
    examples = [
        ({slot_by_feature[feature] for feature in hashed_features(text)}, label)
        for _, label, text in sample
    ]
    counts = Counter((slot, label) for slots, label in examples for slot in slots)
    toxic_fraction = (sum(len(slots) for slots, label in examples if label) + 1) / (
        counts.total() + 2
    )
    z, n = defaultdict(float), defaultdict(float)

    def feature_value(slot):
        log_ratio = abs(
            math.log(
                (counts[slot, 1] / toxic_fraction + 30)
                / (counts[slot, 0] / (1 - toxic_fraction) + 30)
            )
        )
        return (log_ratio, 0.3 * log_ratio, 1)[slot >> 21]

    def weight(slot):
        return (
            0.0
            if abs(z[slot]) <= 1
            else (math.copysign(1, z[slot]) - z[slot]) / (1 + n[slot] ** 0.5)
        )

    def predict_proba(slots):
        return 1 / (
            1 + math.exp(-sum(weight(slot) * feature_value(slot) for slot in slots))
        )

    for slots, label in examples * 2:
        error = predict_proba(slots) - label
        for slot, gradient in [(slot, error * feature_value(slot)) for slot in slots]:
            z[slot] += gradient - (
                (n[slot] + gradient**2) ** 0.5 - n[slot] ** 0.5
            ) * weight(slot)
            n[slot] += gradient**2

    texts = [text for text, _ in generate_labelled_examples(random.Random(6), 40)]
    expected = [
        predict_proba(
            [
                slot_by_feature[f]
                for f in set(hashed_features(text.encode()))
                if f in slot_by_feature
            ]
        )
        for text in texts
    ]
    scores = rows(
        score_toxicity(
            make_documents(spark, enumerate(texts)), fit_toxicity_model(labelled)
        )
    )
    assert [score for _, score in scores] == pytest.approx(expected, abs=1e-4)


def test_detects_insult_at_end_of_long_text(spark, model):
    text = generate_text(random.Random(2), 50_000, "bb")
    (_, clean), (_, toxic) = rows(
        score_toxicity(make_documents(spark, [(0, text), (1, f"{text} grolp")]), model)
    )
    assert clean < 0.5 <= toxic


def test_words_with_common_prefix_share_stem_features():
    def count_shared_features(first, second):
        return len(set(hashed_features(first)) & set(hashed_features(second))) - 1

    assert [
        count_shared_features(b"grolpish", other)
        for other in (b"gro", b"grol", b"grolps", b"grolpiser")
    ] == [0, 1, 2, 4]


def test_detects_unseen_inflections_of_an_insult(spark, model):
    text = generate_text(random.Random(3), 40)
    variants = enumerate(
        f"{text} {word}" for word in ("grolping", "Snargs", "grumbling")
    )
    assert [
        score >= 0.5
        for _, score in rows(score_toxicity(make_documents(spark, variants), model))
    ] == [True, True, False]


def test_handles_edge_case_rows(spark, model):
    result = rows(score_toxicity(make_edge_case_documents(spark), model))
    assert len(result) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in result
    )
    assert dict(result)[1] == dict(result)[2] == dict(result)[3] < 0.5
    assert rows(score_toxicity(make_empty_documents(spark), model)) == []
    empty_model = fit_toxicity_model(table(spark, LABELLED_SCHEMA, []))
    assert rows(score_toxicity(make_documents(spark, [(1, "snarg")]), empty_model)) == [
        (1, 0.5)
    ]


def test_training_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    labelled = table(
        spark,
        "text string, label int",
        [(f"t{n}", int(n < 5)) for n in range(400)] + [("t9", 0)] * 400,
    )
    sample = rows(sample_per_label(labelled, 40), "label", "text")
    assert sample == rows(
        sample_per_label(labelled.repartition(5), 40), "label", "text"
    )
    assert len(set(sample)) == len(sample) and 35 <= len(sample) <= 45
    assert sum(label for label, _ in sample) == 5
