"""Test spelling variant grouping against an all-pairs word comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kithgraph.llm import spelling
from kithgraph.llm.position_index import find_one_edit_pairs
from kithgraph.llm.spelling import count_words, group_spellings, extract_words
from tests.builders import rows, session_settings, table
from tests.llm.corpus import (
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    with_conflicting_columns,
)

VOCABULARY_SCHEMA = "word string, n bigint"


def are_one_edit_apart(word, other):
    shorter, longer = sorted((word, other), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def find_neighbours_by_deletion(words):
    """Map each word to the words at edit distance 1, for vocabularies too large to compare pairwise."""
    neighbours = defaultdict(set)
    deletion_index = defaultdict(set)
    for word in words:
        for i in range(len(word)):
            deletion_index[word[:i], word[i + 1 :]].add(word)
    for (prefix, suffix), bucket in deletion_index.items():
        for word in bucket:
            neighbours[word] |= bucket - {word}
            if prefix + suffix in words:
                neighbours[word].add(prefix + suffix)
                neighbours[prefix + suffix].add(word)
    return neighbours


def expected_groups(counts, neighbours=None):
    neighbours = neighbours or {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    best = {
        word: min(
            neighbours[word], key=lambda other: (-counts[other], other), default=word
        )
        for word in counts
    }
    parents = {
        word: other for word, other in best.items() if counts[other] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


@given(
    st.lists(
        st.sets(st.text("ab😀", min_size=4, max_size=5), min_size=1, max_size=90),
        min_size=1,
        max_size=4,
    )
)
def test_index_finds_one_edit_pairs_within_each_block(blocks):
    words = [
        (block_id, word)
        for block_id, block in enumerate(blocks)
        for word in sorted(block)
    ]
    code_points = np.array([[*map(ord, word.ljust(5, "a"))] for _, word in words])
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    is_longer = np.array([len(word) == 5 for _, word in words])
    actual = [
        (words[a], words[b])
        for batch in find_one_edit_pairs(code_points, is_longer, starts, True)
        for a, b in zip(*batch)
    ]
    expected = [
        (a, b)
        for a, b in product(words, words)
        if a[0] == b[0] and len(a[1]) == 4 and are_one_edit_apart(a[1], b[1])
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("block_words", [2_048, 5])
def test_groups_match_brute_force_across_block_and_batch_boundaries(
    spark, everything_is_hot, block_words
):
    rng = random.Random(0)
    words = {
        "".join(rng.choices("ab￿😀\0", [8, 8, 1, 1, 1], k=rng.randint(1, 9)))
        for _ in range(900)
    }
    counts = {word: rng.choice([1, 2, 2, 3, 4, 9, 20, 50]) for word in sorted(words)}
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        result = rows(
            group_spellings(
                table(spark, VOCABULARY_SCHEMA, counts.items()), block_words=block_words
            )
        )
    assert (
        result
        == expected_groups(counts)
        == expected_groups(counts, find_neighbours_by_deletion(counts))
    )


def test_common_prefix_does_not_create_oversized_blocks(spark):
    words = [
        ("internationalis" + "".join(suffix), 1)
        for suffix in product("abcde", repeat=5)
    ]
    blocks = spelling._blocks(table(spark, VOCABULARY_SCHEMA, words), 200)
    assert max(
        rows(blocks.groupBy("size", "start", "end", "outside").count(), "count")
    ) <= (200,)


def test_block_size_is_not_quadratic_in_alphabet_size(spark):
    alphabet = [chr(0x4E00 + n) for n in range(60)]
    words = table(
        spark,
        VOCABULARY_SCHEMA,
        [(first + second, 1) for first, second in product(alphabet, ["", *alphabet])],
    )
    blocks = spelling._blocks(words, 200)
    assert max(
        rows(blocks.groupBy("size", "start", "end", "outside").count(), "count")
    ) == (2 * 60,)
    assert set(rows(group_spellings(words), "n_near")) == {
        (59 + 119,),
        (2 * 59 + 2,),
        (2 * 59 + 1,),
    }


def test_long_variant_chain_resolves_to_root(spark):
    chain = [("a" * length, 2**length) for length in range(1, 20)]
    assert (
        rows(group_spellings(table(spark, VOCABULARY_SCHEMA, chain)), "root")
        == [("a" * 19,)] * 19
    )


def test_extracts_letter_runs_and_lowercases_only_ascii(spark):
    documents = make_documents(spark, [(1, "Ärger, ärGER×2 naïve-Ŝo"), (None, "ÄRGER")])
    assert rows(count_words(extract_words(documents))) == [
        ("naïve", 1),
        ("o", 1),
        ("Ärger", 2),
        ("ärger×", 1),
    ]
    assert rows(count_words(extract_words(documents), min_length=5, min_count=2)) == [
        ("Ärger", 2)
    ]


def test_handles_edge_case_rows(spark):
    long_word = "x" * 20_000
    vocabulary = [
        (None, 3),
        ("", 9),
        ("a", 1),
        ("b", 1),
        ("b", 1),
        ("c", None),
        ("d", 0),
        (long_word, 1),
        (long_word + "y", 2),
    ]
    assert rows(
        group_spellings(
            with_conflicting_columns(table(spark, VOCABULARY_SCHEMA, vocabulary))
        )
    ) == [
        ("a", "b", "b", 1, 1, 2),
        ("b", None, "b", 2, 1, None),
        (long_word, long_word + "y", long_word + "y", 1, 1, 2),
        (long_word + "y", None, long_word + "y", 2, 1, None),
    ]
    words = extract_words(make_edge_case_documents(spark))
    counts = Counter(word for (word,) in rows(words, "word") if len(word) < 100)
    result = [
        row
        for row in rows(group_spellings(count_words(words)))
        if row[0] != "x" * 70_000
    ]
    assert result == expected_groups(counts, find_neighbours_by_deletion(counts))
    assert (
        rows(group_spellings(count_words(extract_words(make_empty_documents(spark)))))
        == []
    )


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="above 1"):
        group_spellings(table(spark, VOCABULARY_SCHEMA, []), dominance=1)
