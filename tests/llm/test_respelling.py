"""Respelled texts against a plain substitution. All texts and their typing errors are made up for the tests."""

from __future__ import annotations

import random
import re

from kithgraph.llm.respelling import normalize_spelling
from kithgraph.llm.spelling import (
    LATIN_LETTERS,
    count_words,
    group_spellings,
    extract_words,
)
from tests.builders import rows, table
from tests.llm.corpus import (
    make_documents,
    in_order,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)

GROUPS_SCHEMA = "word string, root string"
LETTER_RUN_PATTERN = re.compile(f"[{LATIN_LETTERS}]+")


def expected_respelled_row(doc_id, text, roots):
    normalized = text and LETTER_RUN_PATTERN.sub(
        lambda match: roots.get(match[0], match[0]), text
    )
    return (
        doc_id,
        normalized,
        sum(word in roots for word in LETTER_RUN_PATTERN.findall(text or "")),
    )


def test_corrects_injected_typos(spark):
    rng = random.Random(0)
    clean = [
        rng.choices(["harbour", "Lantern", "meadow", "THUNDER", "señora"], k=30)
        for _ in range(40)
    ]
    noisy = [
        [word[:2] + word[3:] if i == n else word for i, word in enumerate(text)]
        for n, text in enumerate(clean)
    ]
    documents = make_documents(spark, enumerate(map(", ".join, noisy)))
    groups = group_spellings(count_words(extract_words(documents)), dominance=10)
    assert rows(normalize_spelling(documents, groups)) == [
        (n, ", ".join(text), int(n < 30)) for n, text in enumerate(clean)
    ]


def test_preserves_case_and_word_separators(spark):
    groups = [
        ("teh", "the"),
        ("teh", "thy"),
        ("ist", "ist"),
        ("ist", None),
        (None, "x"),
        ("мр", "мир"),
        (" ", "_"),
    ]
    documents = make_documents(
        spark, [(1, "teh Teh\tTEH😀tEh_tehs ist\n\nмр teh"), (1, " teh! ")]
    )
    result = normalize_spelling(
        documents, table(spark, GROUPS_SCHEMA, groups), r"\p{L}"
    )
    assert rows(result) == [
        (1, " the! ", 1),
        (1, "the The\tTHE😀the_tehs ist\n\nмир the", 6),
    ]


def test_handles_edge_case_rows_and_hot_keys(spark, everything_is_hot):
    roots = {"ka": "kaa", "lo": "l", "ß": "ss", "mina": "mine", "x" * 70_000: "x"}
    groups = table(spark, GROUPS_SCHEMA, roots.items())
    expected = in_order(
        expected_respelled_row(doc_id, text, roots)
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert rows(normalize_spelling(make_edge_case_documents(spark), groups)) == expected
    assert rows(normalize_spelling(make_empty_documents(spark), groups)) == []


def test_text_is_unchanged_without_variants(spark):
    result = normalize_spelling(
        make_edge_case_documents(spark), table(spark, GROUPS_SCHEMA, [])
    )
    assert rows(result) == in_order(
        (doc_id, text, 0) for doc_id, text, *_ in make_edge_case_rows()
    )
