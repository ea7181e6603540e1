"""Normalisation rules, sentence patterns and matching rules for licence detection.

Patterns are regular expressions over normalised text: lower case, words separated by single spaces,
and `NORMALISATION_RULES` applied. Licences are named by their SPDX identifiers.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Licence categories, from least to most restrictive.
KINDS = PUBLIC_DOMAIN, PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED, RESERVED = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "reserved",
)

# Prefilter: only sentences containing one of these keywords are scanned.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "distribut",
    "warrant",
    "liable",
    "public domain",
    "creative commons",
    "creativecommons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "misrepresent",
    "advertising materials",
    "released under",
)

# (pattern, replacement) pairs, applied in order, that map equivalent spellings to a canonical form.
NORMALISATION_RULES = (
    (r"(?<=\d)\+", " or later"),
    (r"[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d)", " "),
    (r" +", " "),
    (r"licenc", "licens"),
    (r"(?:\b|(?<=gpl))(?:version|ver|v) ?(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (r" +", " "),
    (r"(?:gnu )?(?:lesser|library) general public license", "lgpl"),
    (r"(?:gnu )?affero general public license", "agpl"),
    (r"(?:gnu )?general public license", "gpl"),
    (r"(?:gnu )?free documentation license", "gfdl"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (
        r" as published by the free software foundation(?: either)?| of the license(?= or)| at your option",
        "",
    ),
    (r"or any later version", "or later"),
    (r"creative commons|creativecommons org licenses", "cc"),
    (r"cc attribution", "cc by"),
    (r"\bnon ?commercial", "nc"),
    (r"\bshare ?alike", "sa"),
    (r"\bno ?deriv\w*(?: works)?", "nd"),
)

# Phrases that precede the licence names in a grant, and phrases that negate a grant.
GRANT_PATTERN = (
    r"\b(?:(?:licensed|released|distributed|published|available|provided|offered|covered|modify (?:it|this document))"
    r" under|subject to the terms of|governed by|spdx license identifier)\b|^license\b"
)
NEGATED_GRANT_PATTERN = r"\b(?:not|never|no longer|isn t) (?:be |been )?(?:licensed|released|distributed|published|available) under"

# Maps each standard licence sentence ID to a distinctive phrase. The first match takes precedence.
SENTENCE_PATTERNS = {
    "BOOST_PERMISSION": r"permission is hereby granted free of charge to any person or organization obtaining",
    "MIT_PERMISSION": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": r"the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "BOOST_NOTICE": r"the copyright notices in the software and this entire statement",
    "AS_IS": r"software is provided as is without warranty of any kind",
    "BSD_PREAMBLE": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": r"redistributions of source code must retain the (?:above )?copyright notice",
    "BSD_BINARY": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BSD_ADVERTISING": r"all advertising materials mentioning features or use of this software must display",
    "BSD_ENDORSEMENT": r"be used to endorse or promote products derived from this software without",
    "BSD_AS_IS": r"this software is provided (?:by .{0,100})?as is and any express(?:ed)? or implied warranties",
    "ISC_PERMISSION": r"distribute this software for any purpose with or without fee is hereby granted provided that",
    "ZERO_PERMISSION": r"distribute this software for any purpose with or without fee is hereby granted$",
    "ISC_AS_IS": r"software is provided as is and .{0,60}disclaims? all warranties",
    "ZLIB_AS_IS": r"this software is provided as is without any express or implied warranty",
    "ZLIB_PERMISSION": r"permission is granted to anyone to use this software for any purpose including commercial",
    "ZLIB_ORIGIN": r"the origin of this software must not be misrepresented",
    "ZLIB_ALTERED": r"altered source versions must be plainly marked as such",
    "ZLIB_NOTICE": r"this notice may not be removed or altered from any source distribution",
    "NO_LIABILITY": r"in no event (?:shall|will) .{0,120}be (?:held )?liable for any",
    "UNLICENSE_RELEASE": r"free and unencumbered software released into the public domain",
    "UNLICENSE_FREEDOM": r"anyone is free to copy modify publish use compile sell or distribute this software",
    "APACHE_COPY": r"you may obtain a copy of the license at",
    "APACHE_ADDRESS": r"^https? www apache org licenses license 2$",
    "APACHE_AS_IS": r"unless required by applicable law or agreed to in writing software distributed under",
    "APACHE_SEE": r"see the license for the specific language governing permissions",
    "GNU_NO_WARRANTY": r"is distributed in the hope that it will be useful but without any warranty",
    "GNU_SEE": r"see the [al]?gpl for more details",
    "GNU_COPY": r"you should have received a copy of the [al]?gpl",
    "MPL_COPY": r"if a copy of the mpl was not distributed with this file",
}

# Broader fallback patterns, used only if a sentence matches none of the above and grants no named licence.
STATEMENT_PATTERNS = {
    "PUBLIC_DOMAIN": (
        r"(?:dedicated to|released into|placed in|(?:work|file|text|code|document) is in) the public domain"
    ),
    "ALL_RIGHTS": r"all rights reserved",
    "COPYRIGHT": r"copyright (?:c )?\d{4}",
}


class NamedLicense(NamedTuple):
    """A licence detected by its `name` pattern in a grant sentence. `license` is used as that sentence's ID."""

    license: str
    kind: str
    name: str
    followed_by: str = ""


class LicenseRule(NamedTuple):
    """A rule matching the consecutive sentence IDs in `sentences`. A `?` suffix marks an ID as optional."""

    license: str
    kind: str
    sentences: str


def _iter_gnu_licenses() -> Iterator[NamedLicense]:
    families = (
        ("GPL", COPYLEFT, ("1.0", "2.0", "3.0")),
        ("LGPL", WEAK_COPYLEFT, ("2.0", "2.1", "3.0")),
        ("AGPL", COPYLEFT, ("3.0",)),
        ("GFDL", COPYLEFT, ("1.1", "1.2", "1.3")),
    )
    followed_by = "GNU_NO_WARRANTY? GNU_SEE? GNU_COPY?"
    for family, kind, versions in families:
        for version in versions:
            name = f"{family.lower()} {_build_version_pattern(version)}"
            yield NamedLicense(
                f"{family}-{version}-or-later", kind, f"{name} or later", followed_by
            )
            yield NamedLicense(f"{family}-{version}-only", kind, name, followed_by)
        yield NamedLicense(family, kind, family.lower(), followed_by)


def _iter_creative_commons_licenses() -> Iterator[NamedLicense]:
    kinds = dict.fromkeys(["BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND"], RESTRICTED)
    kinds |= {"BY-SA": COPYLEFT, "BY": PERMISSIVE}
    for elements, kind in kinds.items():
        name = f"cc {elements.lower().replace('-', ' ')}"
        for version in ("2.0", "2.5", "3.0", "4.0"):
            yield NamedLicense(
                f"CC-{elements}-{version}",
                kind,
                f"{name} (?:license )?{_build_version_pattern(version)}",
            )
        yield NamedLicense(f"CC-{elements}", kind, name)


def _build_version_pattern(version: str) -> str:
    return re.escape(version.removesuffix(".0"))


# When names share a prefix, list the longer one first. Unversioned names map to unversioned identifiers.
NAMED_LICENSES = (
    NamedLicense("MIT-0", PERMISSIVE, "mit (?:0|no attribution)"),
    NamedLicense("MIT", PERMISSIVE, "mit"),
    NamedLicense(
        "Apache-2.0",
        PERMISSIVE,
        "apache (?:software )?(?:license )?2",
        "APACHE_COPY? APACHE_ADDRESS? APACHE_AS_IS? APACHE_SEE?",
    ),
    NamedLicense("Apache", PERMISSIVE, "apache (?:software )?license"),
    NamedLicense(
        "BSD-2-Clause", PERMISSIVE, "bsd 2 clause|2 clause bsd|simplified bsd"
    ),
    NamedLicense(
        "BSD-3-Clause",
        PERMISSIVE,
        "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    ),
    NamedLicense("BSD", PERMISSIVE, "bsd"),
    NamedLicense("0BSD", PERMISSIVE, "0bsd"),
    NamedLicense("ISC", PERMISSIVE, "isc"),
    NamedLicense("Zlib", PERMISSIVE, "zlib"),
    NamedLicense("BSL-1.0", PERMISSIVE, "boost software license|bsl 1"),
    NamedLicense("Unlicense", PUBLIC_DOMAIN, "unlicense"),
    NamedLicense("CC0-1.0", PUBLIC_DOMAIN, "cc0|cc zero"),
    NamedLicense("MPL-1.1", WEAK_COPYLEFT, r"mpl 1\.1"),
    NamedLicense("MPL-2.0", WEAK_COPYLEFT, "mpl 2", "MPL_COPY?"),
    NamedLicense("EPL-1.0", WEAK_COPYLEFT, "epl 1"),
    NamedLicense("EPL-2.0", WEAK_COPYLEFT, "epl 2"),
    *_iter_gnu_licenses(),
    *_iter_creative_commons_licenses(),
)

_BSD_TEMPLATE = "BSD_PREAMBLE BSD_SOURCE BSD_BINARY {} BSD_AS_IS NO_LIABILITY?"

# If multiple rules match at the same sentence, the first takes precedence.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        "ALL_RIGHTS? " + _BSD_TEMPLATE.format("BSD_ADVERTISING BSD_ENDORSEMENT"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        PERMISSIVE,
        "ALL_RIGHTS? " + _BSD_TEMPLATE.format("BSD_ENDORSEMENT"),
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "ALL_RIGHTS? " + _BSD_TEMPLATE.format("")),
    LicenseRule(
        "MIT", PERMISSIVE, "ALL_RIGHTS? MIT_PERMISSION MIT_NOTICE AS_IS? NO_LIABILITY?"
    ),
    LicenseRule("MIT-0", PERMISSIVE, "MIT_PERMISSION AS_IS NO_LIABILITY?"),
    LicenseRule(
        "BSL-1.0", PERMISSIVE, "BOOST_PERMISSION BOOST_NOTICE AS_IS? NO_LIABILITY?"
    ),
    LicenseRule(
        "ISC", PERMISSIVE, "ALL_RIGHTS? ISC_PERMISSION ISC_AS_IS? NO_LIABILITY?"
    ),
    LicenseRule("0BSD", PERMISSIVE, "ZERO_PERMISSION ISC_AS_IS? NO_LIABILITY?"),
    LicenseRule(
        "Zlib",
        PERMISSIVE,
        "ZLIB_AS_IS? NO_LIABILITY? ZLIB_PERMISSION ZLIB_ORIGIN ZLIB_ALTERED ZLIB_NOTICE",
    ),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "UNLICENSE_RELEASE UNLICENSE_FREEDOM?"),
    *(
        LicenseRule(
            entry.license,
            entry.kind,
            f"ALL_RIGHTS? {entry.license} {entry.followed_by}",
        )
        for entry in NAMED_LICENSES
    ),
    LicenseRule("LicenseRef-PublicDomain", PUBLIC_DOMAIN, "PUBLIC_DOMAIN"),
    LicenseRule("LicenseRef-AllRightsReserved", RESERVED, "ALL_RIGHTS"),
)
