"""Licence detection rules: sentence patterns for common licences and the sequences that identify each one.

Patterns are matched against normalised sentences: lowercased, with `license` spelled with an s,
and all punctuation except the dots in version numbers replaced by single spaces. Their wording
comes from the public licence texts and notices. Licences are named by their SPDX identifiers.
"""

from __future__ import annotations

import re
from typing import NamedTuple

UNKNOWN_SENTENCE = "other"


class Rule(NamedTuple):
    """Matches a licence when the sentence ids in `sentences` occur consecutively and in order."""

    license: str
    category: str
    sentences: tuple[str, ...]


class RuleSet(NamedTuple):
    """Patterns keyed by sentence id, and rules ordered from most to least specific.

    `cues` are prefilter keywords. Every known sentence contains one, so a text with none can skip sentence splitting.
    """

    cues: tuple[str, ...]
    sentences: dict[str, str]
    rules: tuple[Rule, ...]


_PREFILTER_KEYWORDS = (
    "licen",
    "rights",
    "copyright",
    "permi",
    "warrant",
    "redistribut",
    "acknowledg",
    "under",
    "domain",
)

_GRANT = (
    r"(?<!not )(?<!never )(?<!no longer )(?<!n t )"
    r"(?:(?:licensed|released|distributed|published|available|provided|modify it) under|subject to)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)

# Sentence patterns from full licence texts and their standard headers.
_CLAUSES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose"
    " with or without fee",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display"
    " the following acknowledge?ment",
    "bsd_endorsement": "to endorse or promote products derived from this software without specific prior written"
    " permission",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose"
    " including commercial applications",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "no_warranty": "without any warranty"
    "|as is (?:basis )?(?:without warrant(?:y|ies)|and any express or implied warranties)",
    "or_later": "license or (?:at your option )?any later version"
    "|(?:[al]?gpl|license)(?: ?v| version)? ?[0-9.]+ or later",
    "copyright": "copyright (?:c )?(?:19|20)[0-9]{2}",
    "rights_reserved": "all rights reserved",
}

_TEXT_RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising", "bsd_endorsement"),
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"),
    ),
    Rule("BSD-2-Clause", "permissive", ("bsd_grant", "bsd_source", "bsd_binary")),
    Rule("MIT", "permissive", ("mit_grant", "mit_notice")),
    Rule("MIT-0", "permissive", ("mit_grant", "no_warranty")),
    Rule("ISC", "permissive", ("isc_grant",)),
    Rule("Zlib", "permissive", ("zlib_grant",)),
    Rule("Unlicense", "public_domain", ("unlicense_grant",)),
)

# GNU licence families, each with a pattern for the title after "GNU" and its versions.
_GNU_FAMILIES = {
    "AGPL": ("affero general public license", ("3.0",)),
    "GPL": ("general public license", ("3.0", "2.0")),
    "LGPL": ("(?:lesser|library) general public license", ("3.0", "2.1", "2.0")),
}

# Creative Commons licence categories, and patterns for the spelled-out form of each abbreviation.
_CC_CATEGORIES = {
    "BY-NC-ND": "noncommercial",
    "BY-NC-SA": "noncommercial",
    "BY-NC": "noncommercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_TERM_PATTERNS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:ative)?s",
    "SA": "share ?alike",
}


def _version_pattern(version: str) -> str:
    """Build a regex that matches a version in its long and short forms, from " version 2.0" to "v2"."""
    digits = re.escape(version).replace(r"\.0", r"(?:\.0)?")
    return rf" ?(?:version |v ?)?{digits}(?![.0-9])"


def _named_licenses() -> dict[str, tuple[str, str]]:
    """Map the SPDX id of each licence that a notice can reference to its category and name pattern."""
    licenses = {}
    publisher = "(?: as published by the free software foundation(?: either)?)?"
    for family, (title, versions) in _GNU_FAMILIES.items():
        for version in versions:
            name_pattern = (
                f"(?:gnu )?(?:{title}(?: {family.lower()})?|{family.lower()})"
            )
            licenses[f"{family}-{version}"] = (
                "copyleft",
                name_pattern + publisher + _version_pattern(version),
            )
    for variant, category in _CC_CATEGORIES.items():
        terms = " ".join(
            f"(?:{term.lower()}|{_CC_TERM_PATTERNS[term]})"
            for term in variant.split("-")
        )
        for version in ("4.0", "3.0"):
            licenses[f"CC-{variant}-{version}"] = (
                category,
                f"(?:cc|creative commons) {terms}(?: license)?{_version_pattern(version)}",
            )
    return licenses | {
        "MPL-2.0": (
            "copyleft",
            "(?:mozilla public license|mpl)" + _version_pattern("2.0"),
        ),
        "EPL-2.0": (
            "copyleft",
            "(?:eclipse public license|epl)" + _version_pattern("2.0"),
        ),
        "Apache-2.0": (
            "permissive",
            "apache(?: software)?(?: license)?" + _version_pattern("2.0"),
        ),
        "BSD-3-Clause": ("permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
        "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
        "MIT": ("permissive", "mit(?! 0)"),
        "ISC": ("permissive", "isc"),
        "CC0-1.0": ("public_domain", "(?:cc0|creative commons zero)"),
    }


def _build_common_licenses() -> RuleSet:
    sentences = dict(_CLAUSES)
    rules = list(_TEXT_RULES)
    for spdx_id, (category, pattern) in _named_licenses().items():
        notice_id = "under_" + re.sub(r"\W", "_", spdx_id.lower())
        sentences[notice_id] = f"(?:{_GRANT}|spdx license identifier ){pattern}"
        if spdx_id.partition("-")[0] in _GNU_FAMILIES:
            rules.append(Rule(f"{spdx_id}-or-later", category, (notice_id, "or_later")))
            rules.append(Rule(f"{spdx_id}-only", category, (notice_id,)))
        else:
            rules.append(Rule(spdx_id, category, (notice_id,)))
    # Many open-source licences start with "all rights reserved", which must not also match as proprietary.
    prefixed_rules = [
        rule._replace(sentences=("rights_reserved", *rule.sentences))
        for rule in _TEXT_RULES
    ]
    proprietary_rule = Rule(
        "LicenseRef-All-Rights-Reserved", "proprietary", ("rights_reserved",)
    )
    return RuleSet(
        _PREFILTER_KEYWORDS, sentences, (*prefixed_rules, *rules, proprietary_rule)
    )


COMMON_LICENSES = _build_common_licenses()
