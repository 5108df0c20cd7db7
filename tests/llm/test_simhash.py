"""Test SimHash against a bit-by-bit reference and the Hamming search against an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
import xxhash

from kithgraph.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_links,
)
from kithgraph.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests import brute_force
from tests.builders import make_mutual_lists, rows, table
from tests.llm.corpus import (
    make_documents,
    in_order,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def group_by_hamming_distance(values, max_distance):
    neighbours = {
        a: {b for b in values if ((a ^ b) % 2**64).bit_count() <= max_distance}
        for a in values
    }
    return sorted(map(sorted, brute_force.components(neighbours, values)))


def expected_rows(texts):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in texts]
    for group in group_by_hamming_distance({value for _, value in fingerprints}, 2):
        members = [row for row in fingerprints if row[1] in group]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*member, component_id) for member in members)


@pytest.mark.parametrize(
    ("distance", "partitions", "bucket_rows"),
    [(0, None, 4096), (2, None, 4096), (2, 2, 4096), (2, None, 6), (3, 3, 30)],
)
def test_connected_components_match_all_pairs_comparison(
    spark, distance, partitions, bucket_rows
):
    rng, values = random.Random(distance), set()
    for noise_bits, size in [
        (range(20), 400),
        (range(64), 60),
        (range(50, 64), 40),
        *[(range(64), 3)] * 40,
    ]:
        centre = rng.getrandbits(64)
        values |= {
            to_signed_int64(
                centre ^ sum(1 << b for b in rng.sample(noise_bits, rng.randint(0, 5)))
            )
            for _ in range(size)
        }
    fingerprints = table(spark, "fingerprint bigint", [(value,) for value in values])
    links = make_mutual_lists(
        rows(find_hamming_links(fingerprints, distance, partitions, bucket_rows))
    )
    assert sorted(
        map(sorted, brute_force.components(links, values))
    ) == group_by_hamming_distance(values, distance)


def test_dense_cluster_produces_few_links(spark):
    fingerprints = table(
        spark, "fingerprint bigint", [(value,) for value in range(1_024)]
    )
    assert find_hamming_links(fingerprints, 2).count() < 1_024 * 55 / 2 / 2


def test_allocates_lowest_cost_valid_thresholds():
    costs = np.random.default_rng(0).random((3, 50, 4)).cumsum(axis=2)
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        valid = [
            choice for choice in product(range(-1, 3), repeat=3) if sum(choice) == 0
        ]
        assert tuple(thresholds) == min(
            valid, key=lambda choice: costs[range(3), row, np.add(choice, 1)].sum()
        )


def test_correlated_bits_share_a_partition():
    correlations = np.array(
        [[0.9 if a % 3 == b % 3 else 0.1 for a in range(9)] for b in range(9)]
    )
    assert sorted(map(sorted, group_correlated_bits(correlations, 3))) == [
        [0, 3, 6],
        [1, 4, 7],
        [2, 5, 8],
    ]


def test_near_duplicates_match_brute_force(spark, everything_is_hot):
    rng = random.Random(3)
    originals = [generate_text(rng, 500) for _ in range(3)]
    texts = list(
        enumerate(
            [
                *(
                    f"{rng.choice(originals)} {generate_text(rng, n % 4)}"
                    for n in range(60)
                ),
                "A b",
                "a B",
                "a",
            ]
        )
    )
    result = find_near_duplicates(make_documents(spark, texts))
    assert rows(result, "doc_id", "fingerprint", "component_id") == in_order(
        expected_rows(texts)
    )


def test_handles_edge_case_rows(spark):
    documents = make_edge_case_documents(spark)
    expected = in_order(expected_rows([row[:2] for row in make_edge_case_rows()]))
    assert (
        rows(find_near_duplicates(documents), "doc_id", "fingerprint", "component_id")
        == expected
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert deduplicated.count() == len(
        group_by_hamming_distance({value for _, value, _ in expected}, 2)
    )
    assert rows(drop_near_duplicates(make_empty_documents(spark))) == []
