"""Tests for PII detection against reference regular expressions. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

from kithgraph.llm.pii import DISCOVERED_KIND, detect_pii
from tests.builders import rows
from tests.llm.corpus import (
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def seed_spans(text):
    matches = [
        (kind, match)
        for kind, rule in REFERENCE_RULES.items()
        for match in re.finditer(rule[0], text or "")
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_by_id(findings):
    return {
        row.doc_id: [span[:3] for span in row.spans]
        for row in findings.documents.collect()
    }


def test_seed_spans_match_reference_rules_on_random_text(spark):
    rng = random.Random(0)
    fragments = [*"0123456789..@+-- ()ab_\né😀", "a@b.c", "1.2.3.4", "0000255", "256"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1_500)
    ] + ["a@b.c_d@e.f+g@h.i"]
    detected_spans = spans_by_id(detect_pii(make_documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        assert [
            span for span in detected_spans[doc_id] if span[0] != DISCOVERED_KIND
        ] == seed_spans(text)


def test_discovered_identifiers_bootstrap_new_context_patterns(
    spark, everything_is_hot
):
    texts = [f"Contact: user{n}@example.com" for n in range(80)]
    texts += [
        f"{prefix} KD-{n}0417" for n in range(9) for prefix in ("contact:", "member")
    ]
    texts += [f"part PN-{n}0000" for n in range(20)] + [
        f"part user{n}@example.com" for n in range(6)
    ]
    test_texts = [
        "contact: KD-00417.",
        "member ZX9/4411",
        "part PN-00000",
        "contact: 4111111111111112",
        "contact: anyone",
    ]
    documents = make_documents(spark, enumerate(test_texts + texts))

    findings = detect_pii(documents, min_confidence=0.7)
    detected_spans = spans_by_id(findings)
    assert [detected_spans[n] for n in range(5)] == [
        [(DISCOVERED_KIND, 9, 17)],
        [(DISCOVERED_KIND, 7, 15)],
        [],
        [],
        [],
    ]
    assert rows(findings.patterns, "pattern") == [("contact: <>",), ("member <>",)]
    assert spans_by_id(detect_pii(documents, iterations=1, min_confidence=0.7))[1] == []


def test_handles_long_runs_and_thousands_of_matches(spark):
    texts = ["1" * 200_000 + ".1.1", "a" * 200_000 + " @", "a@b" + ".c" * 100_000]
    texts += ["é 10.0.0.1\n" * 5_000, "a-" * 99_999 + " 1"]
    detected_spans = spans_by_id(detect_pii(make_documents(spark, enumerate(texts))))
    assert [detected_spans[n] for n in (0, 1, 2, 4)] == [
        [],
        [],
        [("email", 0, 200_003)],
        [],
    ]
    assert detected_spans[3] == [("ip", 11 * n + 2, 11 * n + 10) for n in range(5_000)]


def test_handles_edge_case_rows(spark):
    assert rows(detect_pii(make_edge_case_documents(spark)).documents, "spans") == [
        ([],)
    ] * len(make_edge_case_rows())
    assert rows(detect_pii(make_empty_documents(spark)).documents) == []
    documents = make_documents(
        spark, [(1, "a@b.c d@e.f"), (1, "a@b.c d@e.f"), (1, " a@b.c"), (None, "a@b.c")]
    )
    result = detect_pii(with_conflicting_columns(documents)).documents
    assert rows(result, "doc_id", "spans.start") == [
        (None, [0]),
        (1, [0, 6]),
        (1, [0, 6]),
        (1, [1]),
    ]
