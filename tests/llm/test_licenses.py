"""Tests for license scanning: alignment against brute force, and detection of notices in synthetic text."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kithgraph.llm.license_texts import COMMON_TEMPLATES, Template
from kithgraph.llm.licenses import (
    TokenizedTemplate,
    align,
    select_best_matches,
    longest_increasing_subsequence,
    scan_licenses,
    words_of,
)
from tests.builders import rows
from tests.llm.corpus import (
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def increases(pairs):
    return all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))


@given(st.permutations(range(7)))
def test_patience_sorting_finds_a_longest_increasing_subsequence(values):
    pairs = list(enumerate(values))
    subsequence = longest_increasing_subsequence(pairs)
    assert increases(subsequence) and set(subsequence) <= set(pairs)
    assert not any(map(increases, combinations(pairs, len(subsequence) + 1)))


@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=25))
def test_alignment_is_common_subsequence_and_complete_for_identical_texts(
    text, template
):
    alignment = align(text, template)
    assert increases(alignment) and all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in alignment
    )
    assert align(text, text) == [(pos, pos) for pos in range(len(text))]


def test_aligns_words_unique_only_within_a_gap():
    assert align("x the a y the b".split(), "the z a the w b".split()) == [
        (1, 0),
        (2, 2),
        (4, 3),
        (5, 5),
    ]


def test_each_template_matches_only_its_own_license(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 30)} the\n{template.text}\nthe {generate_text(rng, 30)}"
        for template in COMMON_TEMPLATES
    ]
    result = rows(
        scan_licenses(make_documents(spark, enumerate(texts))),
        "doc_id",
        "licenses",
        "notices.coverage",
    )
    assert [row[1:] for row in result] == [
        ([template.license], [1.0]) for template in COMMON_TEMPLATES
    ]


def test_detects_edited_repeated_and_distant_notices_without_false_positives(spark):
    license_text = COMMON_TEMPLATES[0].text
    short_notice = "Released under the MIT License"
    padding = generate_text(random.Random(0), 30_000, "cc")
    texts = [
        license_text.upper()
        .replace("FREE OF CHARGE", "by Example Ltd")
        .replace("\n", "\n * "),
        f"{short_notice}. {short_notice}. {padding} All rights reserved",
        "Released under the Other License. License MIT the under released. MIT reserved all its rights.",
        license_text[: len(license_text) // 2] + " sublicense",
    ]
    edited, multi_notice, *unmatched = (
        scan_licenses(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(notice.license, notice.coverage) for notice in edited.notices] == [
        ("MIT", pytest.approx(0.966, abs=0.01))
    ]
    assert [texts[1][notice.start : notice.end] for notice in multi_notice.notices] == [
        short_notice,
        short_notice,
        "All rights reserved",
    ]
    assert [row.notices for row in unmatched] == [[], []]


CREATIVE_COMMONS_TEMPLATE = "This work is licensed under a Creative Commons Attribution-{} International License."
LICENSE_TEXT_CASES = {
    CREATIVE_COMMONS_TEMPLATE.format("NonCommercial-NoDerivatives 4.0"): [
        "CC-BY-NC-ND-4.0"
    ],
    CREATIVE_COMMONS_TEMPLATE.format("NonCommercial-ShareAlike 4.0"): [
        "CC-BY-NC-SA-4.0"
    ],
    CREATIVE_COMMONS_TEMPLATE.format("Non-Commercial-No Derivs 3.0"): [
        "CC-BY-NC-ND-3.0"
    ],
    CREATIVE_COMMONS_TEMPLATE.format("Share Alike 4.0"): ["CC-BY-SA-4.0"],
    CREATIVE_COMMONS_TEMPLATE.format("NoDerivatives-ShareAlike 4.0"): [],
    COMMON_TEMPLATES[3].text.replace("Redistributions", "1. Redistributions"): [
        "BSD-2-Clause"
    ],
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0": [
        "CC-BY-SA-4.0"
    ],
    "This project is licensed under the terms of the MIT license.": ["MIT"],
    "Licensed under the GNU Lesser General Public License, version 2": ["LGPL-2.0"],
    "Licensed under the GNU Library General Public License, version 2": ["LGPL-2.0"],
    "Licenced under the GNU Lesser General Public Licence v2.1": ["LGPL-2.1"],
    "Licensed under the GNU Affero General Public License, version 2": [],
    "Licensed under the GNU General Public License, version 2.1": [],
    "Released under the GNU GPLv3": ["GPL-3.0"],
    "Released under the MIT-0 License": ["MIT-0"],
    "Licensed under the Apache License, Version 1.1 (2 files)": [],
    "This file is not licensed under the MIT License": [],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "spdx-license-identifier: ISC and the rest": ["ISC"],
    "/* SPDX-License-Identifier: MIT-0 */": ["MIT-0"],
    "SPDX-License-Identifier: (gpl-2.0-or-later WITH Classpath-exception-2.0) AND Zlib.\nOR ISC": [
        "GPL-2.0",
        "Zlib",
    ],
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\nThis version of the GNU Lesser General Public License "
    "incorporates the terms and conditions of version 3 of the GNU General Public License": [
        "LGPL-3.0"
    ],
    "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nCREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT "
    "PROVIDE\nLEGAL SERVICES.": ["CC0-1.0"],
    'Mozilla Public License Version 2.0\n====\n1. Definitions\n----\n1.1. "Contributor"\nmeans each individual or '
    'legal entity.\n1.12. "Secondary License" means either the GNU General Public License, Version 2.0, the GNU '
    "Lesser General Public License, Version 2.1, the GNU Affero General Public License, Version 3.0": [
        "MPL-2.0"
    ],
}


def test_single_word_distinguishes_or_rejects_license_variants(spark):
    result = rows(
        scan_licenses(make_documents(spark, enumerate(LICENSE_TEXT_CASES))),
        "doc_id",
        "licenses",
    )
    assert {
        text: licenses for text, (_, licenses) in zip(LICENSE_TEXT_CASES, result)
    } == LICENSE_TEXT_CASES


def test_spdx_tag_reports_expression_and_license_offsets(spark):
    text = "é # SPDX-License-Identifier: (LGPL-2.1+ or LicenseRef-Own) -->"
    [row] = scan_licenses(make_documents(spark, [(1, text)])).collect()
    assert row.expressions == ["(LGPL-2.1+ or LicenseRef-Own)"]
    assert [text[notice.start : notice.end] for notice in row.notices] == [
        "LGPL-2.1+",
        "LicenseRef-Own",
    ]


def test_scan_matches_brute_force_over_all_templates_and_windows(spark):
    rng = random.Random(0)
    templates = [*COMMON_TEMPLATES[:2], *rng.sample(COMMON_TEMPLATES, 25)]
    noise_words = [word for template in templates for word in template.text.split()]

    def apply_random_edits(template_text):
        options = (
            [word, "", f"{rng.choice(noise_words)} {word}"]
            for word in template_text.split()
        )
        return " ".join(rng.choices(variants, [20, 1, 2])[0] for variants in options)

    texts = [
        " ".join(
            apply_random_edits(template.text)
            for template in rng.choices(templates, k=3)
        )
        for _ in range(40)
    ]
    tokenized_templates = [
        TokenizedTemplate.of(template, 0.8) for template in templates
    ]
    expected = [
        select_best_matches(
            (template, template.match(words, start))
            for template in tokenized_templates
            for start in range(len(words))
        )
        for words in map(words_of, texts)
    ]
    result = (
        scan_licenses(make_documents(spark, enumerate(texts)), templates)
        .orderBy("doc_id")
        .collect()
    )
    for text, row, expected_matches in zip(texts, result, expected, strict=True):
        actual = [
            (len(words_of(text[:start])), len(words_of(text[:end])) - 1, *rest)
            for start, end, *rest in row.notices
        ]
        assert actual == expected_matches
    assert 60 < sum(map(len, expected)) < 120


def test_handles_edge_case_rows(spark):
    assert rows(
        scan_licenses(make_edge_case_documents(spark)), "licenses", "notices"
    ) == [([], [])] * len(make_edge_case_rows())
    assert rows(scan_licenses(make_empty_documents(spark))) == []
    documents = make_documents(
        spark, [(None, "İ own terms"), (1, "own terms"), (1, "own terms")]
    )
    result = scan_licenses(
        documents, [Template("B", "own", "Own terms."), Template("A", "", "own terms")]
    )
    assert rows(result, "doc_id", "licenses", "notices.start") == [
        (None, ["A"], [2]),
        (1, ["A"], [0]),
        (1, ["A"], [0]),
    ]
