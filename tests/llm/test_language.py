"""Tests for language identification: gradient checks and accuracy on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kithgraph.llm import gru
from kithgraph.llm.language import (
    filter_by_language,
    fit_language_model,
    identify_languages,
)
from tests.builders import rows, table
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    examples = [
        (generate_text(rng, 50, lang), lang) for lang in ["aa"] * 60 + ["bb", "cc"] * 5
    ]
    examples += [("123", "dd"), ("x", None)]
    return fit_language_model(
        table(spark, "text string, lang string", examples), steps=60
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    windows = rng.integers(0, 4, (7, 5))
    classes = rng.integers(0, 2, 5)
    windows[4:, 0] = gru.PAD

    def compute_loss(overrides):
        probabilities = gru.predict_position_probabilities(
            weights | overrides, windows
        )[:, classes, np.arange(5)]
        return -np.log(probabilities[windows != gru.PAD]).mean()

    for name, gradient in gru.compute_gradients(weights, windows, classes).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + perturbation}) - compute_loss(
            {name: weights[name] - perturbation}
        )
        assert loss_delta / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_padding_does_not_affect_predictions():
    weights = gru.init_weights(4, 3, np.random.default_rng(0))
    unpadded, padded = (
        gru.predict_position_probabilities(weights, np.array([[7, 8, 9, *padding]]).T)
        for padding in ([], [gru.PAD] * 5)
    )
    np.testing.assert_allclose(padded[:3], unpadded, rtol=1e-5)
    assert not padded[3:].any()


def reference_probabilities(weights, text):
    """Compute language probabilities one byte and one direction at a time, without batching or padding."""

    def softsign(value):
        return value / (1 + abs(value))

    def iter_hidden_states(direction, window):
        state = np.zeros(weights["recurrent"].shape[-1])
        for byte in window:
            input_proj, hidden_proj = (
                weights["input"][direction, :, byte],
                state @ weights["recurrent"][direction],
            )
            update, reset = (
                (1 + softsign(input_proj[gate] + hidden_proj[gate])) / 2
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * softsign(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    data, probabilities = text.encode().lower(), []
    for window in (data[start : start + 64] for start in range(0, len(data), 64)):
        for forward, backward in zip(
            iter_hidden_states(0, window),
            reversed(list(iter_hidden_states(1, window[::-1]))),
        ):
            exp_logits = np.exp(
                weights["output"][0] @ forward
                + weights["output"][1] @ backward
                + weights["bias"][:, 0]
            )
            probabilities.append(exp_logits / exp_logits.sum())
    return np.mean(probabilities, axis=0)


def test_document_probabilities_match_reference_gru(spark, model):
    rng = random.Random(2)
    texts = [
        " ".join(
            generate_text(rng, 1, lang) for lang in rng.choices([*SYLLABLES], k=n)
        ).title()
        for n in range(1, 40, 3)
    ]
    texts += ["k", "k" * 64, "k" * 65]
    result = rows(identify_languages(make_documents(spark, enumerate(texts)), model))
    for text, (_, lang, score, probabilities) in zip(texts, result, strict=True):
        expected = reference_probabilities(model.weights, text)
        assert probabilities == pytest.approx(expected, abs=1e-5)
        assert (lang, score) == (model.languages[expected.argmax()], max(probabilities))


def test_classifies_held_out_documents_using_full_text(spark, model):
    rng = random.Random(1)
    languages = [*SYLLABLES] * 20
    texts = [
        *(generate_text(rng, 8, lang) for lang in languages),
        f"{generate_text(rng, 4_000, 'aa')} {generate_text(rng, 9_000, 'bb')}",
    ]
    result = rows(identify_languages(make_documents(spark, enumerate(texts)), model))
    assert model.languages == ("aa", "bb", "cc")
    assert [row[1] for row in result] == [*languages, "bb"]
    assert result[-1][3] == pytest.approx([0.27, 0.73, 0], abs=0.05)


def test_handles_edge_case_rows(spark, model):
    result = rows(
        identify_languages(make_edge_case_documents(spark), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [(doc_id, score) for doc_id, lang, score in result if lang == "und"] == [
        (n, 0) for n in (None, 1, 2, 3, 7)
    ]
    assert [lang for doc_id, lang, _ in result if doc_id in (4, -5, 2**40)] == [
        "cc",
        "aa",
        "aa",
        "bb",
        "aa",
    ]
    assert all(0 <= score <= 1 for *_, score in result)
    assert rows(identify_languages(make_empty_documents(spark), model)) == []


def test_language_filter_preserves_all_columns(spark, model):
    documents = make_edge_case_documents(spark)
    filtered = filter_by_language(
        documents.filter("doc_id <> 8"), model, ["bb", "cc"], min_score=0.6
    )
    assert filtered.dtypes == documents.dtypes
    assert rows(filtered) == rows(
        documents.filter("lang IN ('bb', 'cc') AND doc_id <> 7")
    )


def test_model_without_training_labels_predicts_undetermined(spark):
    empty_model = fit_language_model(make_empty_documents(spark))
    assert rows(
        identify_languages(make_documents(spark, [(1, "kalo")]), empty_model)
    ) == [(1, "und", 0.0, [])]
