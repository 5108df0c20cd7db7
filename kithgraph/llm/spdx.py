"""Parser for SPDX tags such as ``SPDX-License-Identifier: (MIT OR Apache-2.0) AND Zlib``."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

_IDENTIFIER = r"[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?"
_OPERAND = rf"(?:\([ \t]*)*{_IDENTIFIER}(?:[ \t]*\))*"
# A lowercase operator is treated as prose unless an uppercase letter or a digit follows.
_OPERATOR = r"\b(?:AND|OR|WITH|(?:and|or|with)(?=[ \t(]+[A-Z0-9]))\b"
_TAG_PATTERN = re.compile(
    rf"(?i:SPDX-License-Identifier):[ \t]*({_OPERAND}(?:[ \t]*{_OPERATOR}[ \t]*{_OPERAND})*)"
)
# Version range suffixes do not change which license an identifier refers to.
_VERSION_RANGE_PATTERN = re.compile(r"(\+|-only|-or-later)$", re.IGNORECASE)
_OPERATORS = ("and", "or", "with")


@dataclass(frozen=True)
class Tag:
    """A parsed SPDX tag: the raw ``expression`` and its ``licenses`` as ``(start, end, name)`` tuples."""

    expression: str
    licenses: list[tuple[int, int, str]]


def parse_spdx_tags(text: str, canonical_ids: Mapping[str, str]) -> Iterator[Tag]:
    """Yield the SPDX tags in a text. An identifier after WITH is a license exception and is not listed as a license.

    ``canonical_ids`` maps known lowercase identifiers to their canonical form. Unknown ones keep their spelling.
    """
    for tag in _TAG_PATTERN.finditer(text):
        licenses, previous = [], None
        for match in re.compile(_IDENTIFIER).finditer(text, *tag.span(1)):
            name = _VERSION_RANGE_PATTERN.sub("", match[0])
            if name.lower() not in _OPERATORS and previous != "with":
                licenses.append((*match.span(), canonical_ids.get(name.lower(), name)))
            previous = name.lower()
        yield Tag(tag[1], licenses)
