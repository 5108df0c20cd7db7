"""Test shuffles during user embedding smoothing. The first step should shuffle only IDs."""

from __future__ import annotations

import numpy as np
import pytest

from kithgraph.models import embeddings
from tests.builders import make_network, rows, session_settings
from tests.scaling.graphs import (
    SMALL_TASKS_CONF,
    make_circles_with_hub,
    get_shuffle_columns,
)


def test_first_smoothing_step_does_not_shuffle_initial_vectors(spark):
    friend_lists = make_circles_with_hub()
    network = make_network(spark, friend_lists)
    assert not [
        columns
        for columns in get_shuffle_columns(
            embeddings._smooth_initial_vectors(network, list("wxyz"))
        )
        if len(columns) > 3
    ]

    initial = rows(embeddings.user_embeddings(network, dimensions=4, smoothing_steps=0))
    scaled_vectors = {
        user: np.array(vector) / np.sqrt(degree) for user, degree, vector in initial
    }
    with session_settings(spark, SMALL_TASKS_CONF):
        smoothed = rows(
            embeddings.user_embeddings(
                make_network(spark, friend_lists), dimensions=4, smoothing_steps=1
            )
        )
    assert [row[:2] for row in smoothed] == [row[:2] for row in initial]
    for user, _, vector in smoothed:
        total = sum(scaled_vectors[other] for other in (user, *friend_lists[user]))
        assert vector == pytest.approx(total / np.linalg.norm(total), abs=1e-5)


def test_later_smoothing_steps_shuffle_packed_vectors_not_per_dimension_sums(spark):
    friend_lists = make_circles_with_hub()
    vector_columns = list("stuvwxyz")
    network = make_network(spark, friend_lists)
    initial = embeddings._init_vectors(network.friend_counts, vector_columns)
    smoothed = embeddings._smooth_vectors(network, initial, vector_columns)
    assert all(
        len(columns) < len(vector_columns) for columns in get_shuffle_columns(smoothed)
    )

    scaled_vectors = {
        user: np.array(vector) / np.sqrt(degree)
        for user, degree, *vector in rows(initial)
    }
    for (user, degree, *vector), expected_user in zip(
        rows(smoothed), sorted(friend_lists), strict=True
    ):
        total = sum(scaled_vectors[other] for other in (user, *friend_lists[user]))
        assert (user, degree) == (expected_user, len(friend_lists[user]))
        assert vector == pytest.approx(total / np.linalg.norm(total), abs=1e-5)
