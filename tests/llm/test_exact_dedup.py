"""Tests for exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kithgraph.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    without_whitespace,
)
from tests.builders import rows
from tests.llm.corpus import (
    make_documents,
    in_order,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def expected_dedup_rows(texts):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        texts, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[b"".join((text or "").encode().split())].append(doc_id)
    return in_order(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in groups.values()
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize("salted", [False, True])
def test_handles_edge_case_rows(spark, request, salted):
    if salted:
        request.getfixturevalue("everything_is_hot")
    result = find_exact_duplicates(
        make_edge_case_documents(spark), without_whitespace, F.length
    )
    assert rows(result, *COLUMNS) == expected_dedup_rows(
        row[:2] for row in make_edge_case_rows()
    )
    assert rows(find_exact_duplicates(make_empty_documents(spark))) == []


def test_keeps_smallest_id_per_distinct_text_despite_hash_collisions(
    spark, everything_is_hot
):
    texts = [(n, ["one", "two", "one ", f"only {n}"][n % 4]) for n in range(60)]
    result = find_exact_duplicates(
        make_documents(spark, texts), content_hash=lambda content: F.length(content) % 2
    )
    assert rows(result, *COLUMNS) == [
        (n, n, 1, True) if n % 4 == 3 else (n, n % 4, 15, n < 4) for n in range(60)
    ]


def test_drop_duplicates_keeps_one_complete_row_per_group(spark):
    documents = make_edge_case_documents(spark)
    deduplicated = drop_exact_duplicates(documents, normalize=without_whitespace)
    assert deduplicated.dtypes == documents.dtypes
    assert [doc_id for (doc_id,) in rows(deduplicated, "doc_id")] == [
        -5,
        1,
        4,
        4,
        7,
        8,
        9,
        2**40,
    ]
    assert set(rows(deduplicated)) <= set(rows(documents))
