"""Tests for data mixing: targets against reference values, and positions against the schedule's integral."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import PySparkException

from kithgraph.llm.mixing import compute_document_sizes, plan_mix, apply_mix_plan
from kithgraph.llm.queries import plan_curriculum
from tests.builders import rows, table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)


def make_corpus(spark, counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, "word " * 10, None, source) for doc_id, source in enumerate(sources)],
    )


def make_mix_plan(spark, documents, schedules, **options):
    weights = table(spark, "source string, weights array<double>", schedules.items())
    return plan_mix(compute_document_sizes(documents), weights, **options)


def test_redistributes_shortfall_from_small_sources(spark, everything_is_hot):
    documents = make_corpus(
        spark, {"tiny": 1, "small": 10, "large": 60, None: 20, "unlisted": 9}
    )
    plan = make_mix_plan(
        spark,
        documents,
        {"tiny": [1, 1], "small": [0, 2], "large": [1, 1], None: [1, 1]},
    )
    targets = {"tiny": 30, "small": 300, "large": 335, None: 335, "unlisted": 0}
    assert dict(rows(plan, "source", "target")) == pytest.approx(targets)
    assert dict(rows(plan.groupBy("source").sum("taken"))) == pytest.approx(
        targets, abs=5
    )
    assert {
        sampled_words
        for source, sampled_words in rows(plan, "source", "taken")
        if source is None
    } == {10, 20}


def reference_targets(sizes, weights):
    """Allocate all words by weight, repeatedly redistributing any excess over three epochs to uncapped sources."""
    targets, excess = dict.fromkeys(sizes, Fraction(0)), sum(sizes.values())
    while excess:
        uncapped_sources = [
            source for source in sizes if targets[source] < 3 * sizes[source]
        ]
        for source in uncapped_sources:
            targets[source] += excess * Fraction(
                weights[source], sum(map(weights.get, uncapped_sources))
            )
        excess = sum(max(targets[source] - 3 * sizes[source], 0) for source in sizes)
        targets = {
            source: min(target, 3 * sizes[source]) for source, target in targets.items()
        }
    return targets


def assert_matches_reference_mix(result, documents):
    """Check a mix plan against independently computed sizes, with weights cycling through 1, 2, 3 by source name."""
    docs_by_id = {
        doc_id: (len((text or "").encode().split()), source)
        for doc_id, text, source in documents
    }
    sizes = Counter()
    for size, source in docs_by_id.values():
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    )
    plan_rows = rows(result, "doc_id", "size", "source_size", "target", "taken")
    expected = [
        (doc_id, size, sizes[source], pytest.approx(float(targets[source])))
        for doc_id, (size, source) in docs_by_id.items()
    ]
    assert [row[:4] for row in plan_rows] == expected
    for source, target in targets.items():
        source_rows = [
            (size, sampled_words)
            for doc_id, size, *_, sampled_words in plan_rows
            if docs_by_id[doc_id][1] == source
        ]
        epochs = {
            Fraction(sampled_words, size) for size, sampled_words in source_rows if size
        }
        assert (
            epochs <= {0, 1, 2, 3}
            and max(epochs, default=0) - min(epochs, default=0) <= 1
        )
        assert (
            abs(sum(sampled_words for _, sampled_words in source_rows) - target)
            <= max(source_rows)[0] / 2
        )


def test_mix_plan_matches_reference_implementation(spark, everything_is_hot):
    rng = random.Random(0)
    sources = rng.choices(
        ["Z", "a", "b", "c", "é", "😀", "", None], [100, 1, 3, 9, 14, 2, 30, 5], k=400
    )
    texts = [
        "".join(rng.choices("ab \t\n\x0b\x1c\xa0", k=rng.randint(0, 60))) or None
        for _ in sources
    ]
    documents = [*zip(range(400), texts, sources), (400, " ", "blank")]
    plan = plan_curriculum(
        table(spark, "doc_id long, text string, source string", documents)
    )
    assert_matches_reference_mix(plan, documents)


def test_positions_follow_cumulative_schedule_weights(spark):
    schedules = {"rising": [0, 2], "pausing": [3, 0, 0, 3], "flat": [1, 1, 1]}
    plan_rows = rows(
        make_mix_plan(
            spark, make_corpus(spark, dict.fromkeys(schedules, 100)), schedules, share=2
        ),
        "source",
        "positions",
    )
    times = np.linspace(0, 1, 30_001)
    for source, weights in schedules.items():
        cumulative_weights = np.interp(
            times, np.linspace(0, 1, len(weights)), weights
        ).cumsum()
        positions = sorted(
            position
            for name, doc_positions in plan_rows
            if name == source
            for position in doc_positions
        )
        cdf_values = np.interp(
            positions, times, cumulative_weights / cumulative_weights[-1]
        )
        np.testing.assert_allclose(cdf_values, np.arange(0.5, 200) / 200, atol=1e-3)


def test_training_order_follows_positions_regardless_of_partitioning(spark):
    documents = make_corpus(spark, {"early": 30, "late": 90})
    schedules = {"early": [2, 0], "late": [0, 2]}
    plan = make_mix_plan(spark, documents, schedules)
    expected = sorted(
        (position, doc_id)
        for doc_id, positions in rows(plan, "doc_id", "positions")
        for position in positions
    )
    repartitioned_plan = make_mix_plan(spark, documents.repartition(5), schedules)
    assert [
        row.doc_id for row in apply_mix_plan(documents, repartitioned_plan).collect()
    ] == [doc_id for _, doc_id in expected]


def test_handles_edge_case_rows(spark):
    documents = make_edge_case_documents(spark)
    schedules = dict.fromkeys(["web", "Books", "é", None], [1, 1])
    mixed = apply_mix_plan(
        documents, make_mix_plan(spark, documents, schedules, share=5)
    )
    assert mixed.dtypes == documents.dtypes
    non_blank_rows = [row for row in make_edge_case_rows() if (row[1] or "").strip()]
    assert Counter(rows(mixed, "doc_id", "text", "lang", "source")) == Counter(
        non_blank_rows * 3
    )
    assert rows(make_mix_plan(spark, make_empty_documents(spark), schedules)) == []


@pytest.mark.parametrize("weight", [-1, np.nan, np.inf, None])
def test_rejects_invalid_weight(spark, weight):
    with pytest.raises(PySparkException, match="none of them negative"):
        make_mix_plan(spark, make_corpus(spark, {"web": 1}), {"web": [2, weight]})


def test_rejects_multiple_schedules_per_source(spark):
    schedules = table(
        spark, "source string, weights array<double>", [(None, [1, 1]), (None, [1, 2])]
    )
    with pytest.raises(ValueError, match="more than one schedule"):
        plan_mix(compute_document_sizes(make_corpus(spark, {None: 1})), schedules)
