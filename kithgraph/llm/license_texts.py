"""Default notice templates for the license scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """One wording of a license. A match must contain all ``key_words``, which distinguish it from similar licenses."""

    license: str
    key_words: str
    text: str


# Maps spelling variants to a canonical token. Applied to both documents and templates.
SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "gplv": "gpl",
    "lgplv": "lgpl",
    "agplv": "agpl",
    "noncommercial": "nc",
    "commercial": "nc",
    "noderivatives": "nd",
    "noderivs": "nd",
    "derivatives": "nd",
    "derivative": "nd",
    "derivs": "nd",
    "sharealike": "sa",
    "alike": "sa",
}
# Tokens that, like version numbers, change which license a name refers to.
QUALIFIERS = frozenset(
    {"lesser", "library", "affero", "lgpl", "agpl", "nc", "nd", "sa"}
)
# Tokens that negate the notice that follows them.
NEGATIONS = frozenset({"not", "never"})

# Creative Commons attribution licenses: abbreviated and full condition names, followed by versions.
_CC_CONDITIONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_VERSIONS = (
    ("2.0", "Generic"),
    ("2.5", "Generic"),
    ("3.0", "Unported"),
    ("4.0", "International"),
)

# GNU licenses as (abbreviation, qualifier before "General Public License", version, publication date).
_GNU_LICENSES = (
    ("GPL", "", "2.0", "June 1991"),
    ("GPL", "", "3.0", "29 June 2007"),
    ("LGPL", "Library", "2.0", "June 1991"),
    ("LGPL", "Lesser", "2.0", "June 1991"),
    ("LGPL", "Lesser", "2.1", "February 1999"),
    ("LGPL", "Lesser", "3.0", "29 June 2007"),
    ("AGPL", "Affero", "3.0", "19 November 2007"),
)

# Common license names as (SPDX identifier, keywords, name).
_NAMES = (
    ("MIT", "mit", "the MIT License"),
    ("MIT-0", "mit 0", "the MIT-0 License"),
    ("MIT-0", "mit no attribution", "the MIT No Attribution License"),
    ("ISC", "isc", "the ISC License"),
    ("Apache-2.0", "apache 2", "the Apache License, Version 2.0"),
    ("Apache-2.0", "apache 2", "the Apache 2.0 License"),
    ("BSD-2-Clause", "bsd 2", "the BSD 2-Clause License"),
    ("BSD-2-Clause", "bsd 2", "the 2-Clause BSD License"),
    ("BSD-3-Clause", "bsd 3", "the BSD 3-Clause License"),
    ("BSD-3-Clause", "bsd 3", "the 3-Clause BSD License"),
    ("BSD-3-Clause-Clear", "bsd 3 clear", "the BSD 3-Clause Clear License"),
    ("MPL-2.0", "mozilla 2", "the Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "cc0", "CC0 1.0"),
    *(
        (f"{short_name}-{version}", *variant)
        for short_name, qualifier, version, _ in _GNU_LICENSES
        for variant in [
            (
                f"gnu {qualifier} {version}",
                f"the GNU {qualifier} General Public License, version {version}",
            ),
            (f"{short_name} {version}", f"the {short_name} {version}"),
        ]
    ),
    *(
        (f"CC-{short_name}-{version}", *variant)
        for short_name, full_name in _CC_CONDITIONS
        for version, port in _CC_VERSIONS
        for variant in [
            (f"cc {short_name} {version}", f"CC {short_name} {version}"),
            (
                f"{full_name} {version}",
                f"a Creative Commons {full_name} {version} {port} License",
            ),
            (f"{full_name} {version}", f"the Creative Commons {full_name} {version}"),
        ]
    ),
)

# The published grants and standard file headers of these licenses.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""
_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

# Opening lines of the full texts of the longer licenses.
_GNU_TITLE = "GNU {} GENERAL PUBLIC LICENSE Version {}, {}"
_APACHE_TITLE = (
    "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"
)
_MPL_TITLE = 'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual'
_CC0_TITLE = "CC0 1.0 Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES."

COMMON_TEMPLATES = (
    Template("MIT", "sublicense", _MIT),
    Template("ISC", "fee", _ISC),
    Template("Apache-2.0", "apache", _APACHE),
    Template("BSD-2-Clause", "redistributions", _BSD_2),
    Template("BSD-3-Clause", "endorse", _BSD_3),
    Template("MPL-2.0", "mozilla", _MPL),
    Template("Unlicense", "unencumbered", _UNLICENSE),
    Template("Apache-2.0", "apache 2 2004", _APACHE_TITLE),
    Template("MPL-2.0", "mozilla 2 definitions", _MPL_TITLE),
    Template("CC0-1.0", "cc0 universal", _CC0_TITLE),
    *(
        Template(
            f"{short_name}-{version}",
            f"gnu {qualifier} {version} {keywords}",
            text.format(qualifier, version, published),
        )
        for short_name, qualifier, version, published in _GNU_LICENSES
        for text, keywords in [(_GNU, "published"), (_GNU_TITLE, published)]
    ),
    Template("LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."),
    *(
        Template(spdx_id, f"under {keywords}", f"{prefix} {name}")
        for spdx_id, keywords, name in _NAMES
        for prefix in (
            "Licensed under",
            "Released under",
            "Distributed under",
            "under the terms of",
        )
    ),
)
