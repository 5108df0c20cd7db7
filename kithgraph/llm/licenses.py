"""Detect license notices using patience alignment, which tolerates rewrapping, filled-in names and small edits.

Licenses in the same family can differ by a single word, so some edits are not tolerated: a match is rejected
if the text inserts a qualifier or version number into the license name.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.documents import doc_id, text_bytes
from kithgraph.llm.license_texts import (
    COMMON_TEMPLATES,
    NEGATIONS,
    QUALIFIERS,
    SYNONYMS,
    Template,
)
from kithgraph.llm.spdx import parse_spdx_tags
from kithgraph.llm.tasks import map_text_to_columns

# Matches a run of letters or a number such as 2.1. A trailing ".0" is dropped so versions 2 and 2.0 compare equal.
_WORD_PATTERN = re.compile(r"([^\W\d_]+|\d+(?:\.[1-9]\d*)?)(?:\.0\b)?")
# Limit on a notice's span, including insertions, as a multiple of its matched token count.
_MATCH_WINDOW_FACTOR = 1.5
# A token inserted within this distance of a keyword is treated as part of the license name.
_KEYWORD_WINDOW = 4
_NOTICE_TYPE = "struct<start: long, end: long, license: string, coverage: double>"
_FINDINGS_SCHEMA = f"notices array<{_NOTICE_TYPE}>, expressions array<string>"

Pair = tuple[int, int]


def words_of(text: str) -> list[str]:
    """Tokenize text for alignment: strip punctuation, lowercase, and normalize with `SYNONYMS`."""
    tokens = " ".join(_WORD_PATTERN.findall(text)).lower().split()
    return list(map(SYNONYMS.get, tokens, tokens))


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda i: pairs[i][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _find_anchors(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return position pairs for the longest common subsequence of tokens that occur exactly once in each input.

    If there are no such tokens, fall back to the first occurrence of the rarest shared token.
    """
    text_counts = Counter(text)
    template_counts = Counter(template)
    positions = {
        token: pos
        for pos, token in enumerate(template)
        if template_counts[token] == text_counts[token] == 1
    }
    if positions:
        return longest_increasing_subsequence(
            [
                (pos, positions[token])
                for pos, token in enumerate(text)
                if token in positions
            ]
        )
    shared = [token for token in template_counts if token in text_counts]
    rarest = min(
        shared,
        key=lambda token: text_counts[token] + template_counts[token],
        default=None,
    )
    return [(text.index(rarest), template.index(rarest))] if shared else []


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return sorted (text, template) position pairs by matching anchors, then repeating within each gap."""
    matches: list[Pair] = []
    gaps = [((0, 0), (len(text), len(template)))]
    while gaps:
        (start, tmpl_start), (end, tmpl_end) = gaps.pop()
        # Extend each anchor over adjacent equal tokens. The start and end of the text have no anchor to extend.
        while (
            0 < start < end
            and tmpl_start < tmpl_end
            and text[start] == template[tmpl_start]
        ):
            matches.append((start, tmpl_start))
            start, tmpl_start = start + 1, tmpl_start + 1
        while (
            start < end < len(text)
            and tmpl_start < tmpl_end
            and text[end - 1] == template[tmpl_end - 1]
        ):
            end, tmpl_end = end - 1, tmpl_end - 1
            matches.append((end, tmpl_end))
        anchors = [
            (start + i, tmpl_start + j)
            for i, j in _find_anchors(text[start:end], template[tmpl_start:tmpl_end])
        ]
        if anchors:
            matches += anchors
            gaps += zip(
                [(start, tmpl_start), *[(i + 1, j + 1) for i, j in anchors]],
                [*anchors, (end, tmpl_end)],
            )
    return sorted(matches)


@dataclass(frozen=True)
class TokenizedTemplate:
    """A tokenized `Template`. A match requires at least ``needed`` of its tokens in a window of ``reach`` tokens."""

    license: str
    words: list[str]
    key_words: frozenset[str]
    needed: int
    reach: int

    @classmethod
    def of(cls, template: Template, min_coverage: float) -> TokenizedTemplate:
        tokens = words_of(template.text)
        min_matches = math.ceil(round(min_coverage * len(tokens), 9))
        window_size = math.ceil(_MATCH_WINDOW_FACTOR * len(tokens))
        return cls(
            template.license,
            tokens,
            frozenset(words_of(template.key_words)),
            max(min_matches, 1),
            window_size,
        )

    def promising_starts(self, text: list[str]) -> Iterator[int]:
        """Yield the start position of each candidate window.

        A candidate contains all keywords and enough template tokens, in any order. No other window can match.
        """
        template_counts = Counter(self.words)
        next_start = 0
        hits = [pos for pos, token in enumerate(text) if token in template_counts]
        for first, last in zip(hits, hits[self.needed - 1 :]):
            for start in range(max(next_start, last - self.reach + 1), first + 1):
                window_counts = Counter(text[start : start + self.reach])
                next_start = start + 1
                if (
                    self.key_words <= window_counts.keys()
                    and (window_counts & template_counts).total() >= self.needed
                ):
                    yield start

    def match(self, text: list[str], start: int) -> list[int] | None:
        """Return the matched token positions for the window at ``start``, or None if it has no valid match.

        Aligning one window at a time lets tokens serve as unique anchors even if they recur elsewhere in the text.
        """
        alignment = align(text[start : start + self.reach], self.words)
        positions = [start + offset for offset, _ in alignment]
        if len(positions) < self.needed or positions[-1] - positions[
            0
        ] >= _MATCH_WINDOW_FACTOR * len(positions):
            return None
        keyword_positions = [pos for pos in positions if text[pos] in self.key_words]
        if len({text[pos] for pos in keyword_positions}) < len(self.key_words):
            return None
        preceding_tokens = text[
            max(0, positions[0] - alignment[0][1] - 1) : positions[0]
        ]
        is_altered = any(
            map(
                self._is_altered_by,
                _find_insertions_near_keywords(keyword_positions, positions, text),
            )
        )
        return (
            None
            if is_altered or NEGATIONS.intersection(preceding_tokens)
            else positions
        )

    def _is_altered_by(self, token: str) -> bool:
        """Return whether an inserted token is a qualifier or version number that indicates a different license.

        Only short numbers in a versioned license name count. Others are assumed to be clause numbers or years.
        """
        is_version = (
            token[0].isdigit()
            and len(token) <= 3
            and any(keyword[0].isdigit() for keyword in self.key_words)
        )
        return is_version or token in QUALIFIERS


def _find_insertions_near_keywords(
    keyword_positions: list[int], match_positions: list[int], text: list[str]
) -> Iterator[str]:
    """Return the unmatched tokens inside a match that are within `_KEYWORD_WINDOW` tokens of a keyword."""
    insertions = set(range(match_positions[0], match_positions[-1])).difference(
        match_positions
    )
    return (
        text[i]
        for i in insertions
        if any(abs(i - j) <= _KEYWORD_WINDOW for j in keyword_positions)
    )


def select_best_matches(
    matches: Iterable[tuple[TokenizedTemplate, list[int] | None]],
) -> list[tuple[int, int, str, float]]:
    """Greedily select the best non-overlapping matches as (first position, last position, license, coverage)."""
    candidates = set()
    for template, positions in matches:
        if positions:
            edits = (
                len(template.words)
                + positions[-1]
                - positions[0]
                + 1
                - 2 * len(positions)
            )
            candidates.add(
                (
                    edits - len(positions),
                    template.license,
                    positions[0],
                    positions[-1],
                    len(positions) / len(template.words),
                )
            )
    selected, covered_positions = [], set()
    for _, license_id, first, last, coverage in sorted(candidates):
        if covered_positions.isdisjoint(range(first, last + 1)):
            covered_positions.update(range(first, last + 1))
            selected.append((first, last, license_id, coverage))
    return sorted(selected)


def _find_notices(
    text: str, templates: Sequence[TokenizedTemplate]
) -> list[tuple[int, int, str, float]]:
    tokens = words_of(text)
    vocabulary = set(tokens)
    best_matches = select_best_matches(
        (template, template.match(tokens, start))
        for template in templates
        if template.key_words <= vocabulary
        for start in template.promising_starts(tokens)
    )
    spans = (
        [match.span() for match in _WORD_PATTERN.finditer(text)] if best_matches else []
    )
    return [
        (spans[first][0], spans[last][1], license_id, coverage)
        for first, last, license_id, coverage in best_matches
    ]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each document's ``doc_id``, sorted distinct ``licenses``, ``notices`` and SPDX ``expressions``.

    A notice has ``start`` and ``end`` offsets in code points, a ``license``, and a ``coverage`` of at least
    ``min_coverage``. Coverage is the fraction of template tokens matched in order, ignoring case and punctuation.
    Overlapping matches are ranked by matched tokens minus edits, with ties broken by license name.

    Each license in an SPDX tag is also reported as a notice with coverage 1, whether or not it has a template. Tag
    ``expressions`` are returned verbatim, since they distinguish a choice of licenses (OR) from a combination (AND).

    Null or empty text produces no notices, and long text is never truncated. Rows are scanned independently,
    so null IDs and duplicate rows are preserved.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError(
            f"min_coverage must be above 0 and at most 1, not {min_coverage}"
        )
    tokenized_templates = [
        TokenizedTemplate.of(template, min_coverage) for template in templates
    ]
    canonical_ids = {
        template.license.lower(): template.license for template in templates
    }

    def scan_text(text: str) -> tuple[list[tuple], list[str]]:
        tags = list(parse_spdx_tags(text, canonical_ids))
        spdx_notices = [(*mention, 1.0) for tag in tags for mention in tag.licenses]
        return sorted(_find_notices(text, tokenized_templates) + spdx_notices), [
            tag.expression for tag in tags
        ]

    def scan_batch(texts: list[bytes]) -> Iterator[tuple]:
        return zip(*[scan_text(text.decode(errors="replace")) for text in texts])

    licenses = F.sort_array(F.array_distinct("notices.license")).alias("licenses")
    scanned = map_text_to_columns(
        documents.select(doc_id(), text_bytes()), scan_batch, _FINDINGS_SCHEMA
    )
    return scanned.select("doc_id", licenses, "notices", "expressions")
