"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns match normalised text: lowercased, with "licence" spelled "license" and each run of non-alphanumeric
characters collapsed to a single space. Licences are named by their SPDX identifiers.
"""

from typing import NamedTuple

# Licence categories, from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")

# Sentences are prefiltered on these keywords, so every sentence matched below must contain one.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "warrant",
    "redistribut",
    "permission",
    "liable",
    "domain",
    "commons",
    "under",
)


class LicenseRule(NamedTuple):
    """A sequence of consecutive sentence ids that identifies a licence. A trailing ``?`` marks an id as optional."""

    license: str
    category: str
    sentences: str


def _build_gnu_pattern(variant: str, abbreviation: str, version: str) -> str:
    name = f"(gnu )?({variant}general public license|{abbreviation})"
    return f"{name}( as published by the free software foundation)?( either)? ?(version |v ?)?{version}"


# Creative Commons conditions other than attribution, the category of each combination, and version patterns.
_CC_CONDITIONS = {
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv[a-z]*( works)?",
    "SA": "sa|share ?alike",
}
_CC_CATEGORIES = {
    ("NC", "ND"): "restricted",
    ("NC", "SA"): "restricted",
    ("NC",): "restricted",
    ("ND",): "restricted",
    ("SA",): "copyleft",
    (): "permissive",
}
_CC_VERSIONS = {"4.0": "4", "3.0": "3", "2.5": "2 5", "2.0": "2"}


def _build_cc_patterns() -> dict[str, tuple[str, str]]:
    """Build a pattern per condition combination and version, plus a fallback for missing or unknown versions."""
    patterns = {}
    for conditions, category in _CC_CATEGORIES.items():
        family = "-".join(["CC-BY", *conditions])
        name = "(cc by|creative commons attribution)" + "".join(
            f" ({_CC_CONDITIONS[code]})" for code in conditions
        )
        for version, version_pattern in _CC_VERSIONS.items():
            patterns[f"{family}-{version}"] = (
                category,
                f"{name}( license)? (version |v ?)?{version_pattern}",
            )
        patterns[f"LicenseRef-{family}"] = category, name
    return patterns


# Licence name patterns. Order matters: a name must precede any name that is a prefix of it.
_LICENSE_NAME_PATTERNS = {
    "AGPL-3.0": ("copyleft", _build_gnu_pattern("affero ", "agpl", "3")),
    "LGPL-3.0": ("copyleft", _build_gnu_pattern("lesser ", "lgpl", "3")),
    "LGPL-2.1": ("copyleft", _build_gnu_pattern("lesser ", "lgpl", "2 1")),
    "GPL-3.0": ("copyleft", _build_gnu_pattern("", "gpl", "3")),
    "GPL-2.0": ("copyleft", _build_gnu_pattern("", "gpl", "2")),
    "GPL-1.0-or-later": ("copyleft", "(gnu )?(general public license|gpl)"),
    "MPL-2.0": ("copyleft", "(mozilla public license|mpl) (version |v ?)?2"),
    "EPL-2.0": ("copyleft", "(eclipse public license|epl) (version |v ?)?2"),
    "Apache-2.0": ("permissive", "apache( software)?( license)? (version |v ?)?2"),
    "MIT": ("permissive", "mit"),
    "ISC": ("permissive", "isc"),
    "BSD-3-Clause": ("permissive", "bsd 3 clause|(3 clause|new|modified) bsd"),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|(2 clause|simplified) bsd"),
    **_build_cc_patterns(),
    "CC0-1.0": ("public-domain", "cc0|creative commons zero"),
    "Unlicense": ("public-domain", "unlicense"),
}
_GRANT_PATTERN = (
    "(spdx license identifier|(?<!not )(?<!never )(?<!no longer )"
    "(licensed|released|distributed|published|available|provided|modify it) under"
    "|is subject to)( the terms of)?( the| an?)?"
)

# The first matching pattern determines the sentence id.
SENTENCE_PATTERNS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice (.{1,40} )?shall be included in all copies",
    "isc-grant": "permission to use copy modify and (or )?distribute this software for any purpose with or without fee",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": "used to endorse or promote products derived from this software without specific prior written",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "apache-as-is": "software distributed under the license is distributed on an as is basis",
    "apache-copy": "you may obtain a copy of the license at",
    "gnu-as-is": "is distributed in the hope that it will be useful but without any warranty",
    "gnu-details": "see the gnu (lesser |affero )?general public license for more details",
    "gnu-copy": "you should have received a copy of the gnu (lesser |affero )?general public license",
    "as-is": "software is provided (by .{1,80} )?as is",
    "not-liable": "in no event shall .{1,80} be liable",
    **{
        f"under-{license}": f"{_GRANT_PATTERN} ({name})"
        for license, (_, name) in _LICENSE_NAME_PATTERNS.items()
    },
    "public-domain": "(?<!not )(dedicated to|released into|placed in(to)?|this [a-z]+ is in) the public domain",
    "rights-reserved": "all rights reserved",
    "copyright": "copyright (c |copyright )?(19|20)[0-9][0-9]",
}

_BSD_COMMON_CLAUSES = "rights-reserved? bsd-grant bsd-source bsd-binary"

# Each rule consumes the sentences it matches, so the longer of two overlapping rules must come first.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_COMMON_CLAUSES} bsd-endorse as-is? not-liable?",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", f"{_BSD_COMMON_CLAUSES} as-is? not-liable?"
    ),
    LicenseRule(
        "MIT", "permissive", "rights-reserved? mit-grant mit-notice as-is? not-liable?"
    ),
    LicenseRule("ISC", "permissive", "rights-reserved? isc-grant as-is? not-liable?"),
    LicenseRule("Unlicense", "public-domain", "unlicense-grant"),
    *(
        LicenseRule(license, category, f"rights-reserved? under-{license}")
        for license, (category, _) in _LICENSE_NAME_PATTERNS.items()
    ),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", "public-domain"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "rights-reserved"),
)
