"""Test substring deduplication against a brute-force index of all sliding windows."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm import substring_dedup
from kithgraph.llm.substring_dedup import ReferenceBlock, remove_repeated_passages
from tests.builders import rows
from tests.llm.corpus import (
    make_documents,
    in_order,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def expected_dedup_rows(texts, width):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in texts]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for window in sliding_windows(words, width):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, words in tokenized:
        windows = [] if doc_id is None else sliding_windows(words, width)
        removed = {
            i + n
            for i, window in enumerate(windows)
            if first_doc_ids[window] < doc_id
            for n in range(width)
        }
        kept_text = b" ".join(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, len(words), len(removed), kept_text.decode()


small_vocab_word_lists = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40)


@settings(max_examples=300, deadline=None)
@given(small_vocab_word_lists.filter(len), small_vocab_word_lists, st.integers(1, 6))
def test_factors_cover_exactly_the_shared_windows(reference, words, width):
    reference_windows = set(sliding_windows(reference, width))
    expected = {
        i + n
        for i, window in enumerate(sliding_windows(words, width))
        if window in reference_windows
        for n in range(width)
    }
    factors = ReferenceBlock(reference).long_factors(words, width)
    assert {i for start, end in factors for i in range(start, end)} == expected


def test_finds_window_spanning_two_short_greedy_factors():
    reference = ReferenceBlock(b"a b c x b c d e".split())
    assert list(reference.long_factors(b"a b c d e".split(), 4)) == [(1, 5)]


@pytest.mark.parametrize(("block_windows", "fan_out"), [(3, 4096), (512, 4096), (7, 2)])
def test_overlapping_repeats_match_brute_force(
    spark, everything_is_hot, monkeypatch, block_windows, fan_out
):
    monkeypatch.setattr(substring_dedup, "_FAN_OUT", fan_out)
    monkeypatch.setattr(substring_dedup, "_SHARD_TEXT_BYTES", 4_000)
    rng = random.Random(block_windows)
    passage = generate_text(rng, 12)
    texts = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randint(0, 60))))
        for doc_id in rng.sample(range(999), 80)
    ]
    texts += [
        (1_000 + n, f"{generate_text(rng, n % 7)} {passage} {generate_text(rng, 5)}")
        for n in range(300)
    ]
    result = remove_repeated_passages(make_documents(spark, texts), 5, block_windows)
    assert rows(result, *COLUMNS) == in_order(expected_dedup_rows(texts, 5))


def test_merges_spans_and_preserves_repeats_within_a_document(spark):
    texts = [(1, "a b c a b c"), (2, "d e f"), (3, "x a b c d e f y a b c")]
    result = (
        remove_repeated_passages(make_documents(spark, texts), min_words=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.spans for row in result] == [[], [], [(1, 7), (8, 11)]]
    assert [row.kept_text for row in result] == ["a b c a b c", "d e f", "x y"]


def test_handles_edge_case_rows(spark):
    expected = in_order(
        expected_dedup_rows([row[:2] for row in make_edge_case_rows()], 13)
    )
    assert (
        rows(remove_repeated_passages(make_edge_case_documents(spark)), *COLUMNS)
        == expected
    )
    assert rows(remove_repeated_passages(make_empty_documents(spark))) == []
