"""Sentence patterns from public licence texts, and the rules that map them to licences."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Licence categories, ordered from most to least restrictive.
TERMS = (
    "proprietary",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
)


@dataclass(frozen=True)
class LicenseRule:
    """A rule that identifies a licence by a sequence of consecutive sentence ids.

    A ``fallback`` rule applies only if no earlier rule matches the document.
    """

    license: str
    terms: str
    sentences: tuple[str, ...]
    fallback: bool = False


@dataclass(frozen=True)
class Rulebook:
    """Sentence patterns and licence rules, each in order of precedence."""

    keywords: Sequence[str]
    """Prefilter keywords. Every licensing sentence contains one, so other sentences are skipped."""
    suspicious: str
    """Regex that flags a normalised sentence as licence-related when no known pattern matches."""
    sentences: Mapping[str, str]
    """Maps each sentence id to a regex to search for in the normalised sentence."""
    rules: Sequence[LicenseRule]


KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "domain",
    "under",
    "subject",
    "endorse",
    "received",
)
LICENSE_HINT_PATTERN = r"\b(?:licens(?:e|es|ed|ing)|redistribut\w+|warrant(?:y|ies))\b"

# Licences that can be granted by name: SPDX identifier, category and normalised name pattern.
_VERSION = r"(?: licenses?)?(?: as published by the free software foundation(?: either)?)? (?:v ?)?"
_GPL = "(?:(?:gnu )?general public|(?:gnu )?gpl)"
_LGPL = "(?:gnu )?(?:(?:lesser|library) general public|lgpl)"
_CC_BY = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
NAMED_LICENSES = (
    ("AGPL-3.0", "copyleft", f"(?:gnu )?(?:affero general public|agpl){_VERSION}3"),
    ("LGPL-3.0", "copyleft", f"{_LGPL}{_VERSION}3"),
    ("LGPL-2.1", "copyleft", f"{_LGPL}{_VERSION}2 1"),
    ("GPL-3.0", "copyleft", f"{_GPL}{_VERSION}3"),
    ("GPL-2.0", "copyleft", f"{_GPL}{_VERSION}2"),
    ("MPL-2.0", "copyleft", f"(?:mozilla public|mpl){_VERSION}2"),
    ("EPL-2.0", "copyleft", f"(?:eclipse public|epl){_VERSION}2"),
    ("Apache-2.0", "permissive", f"apache(?: software)?{_VERSION}2"),
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("CC-BY-NC-SA-4.0", "non-commercial", f"{_CC_BY} {_NC} {_SA}{_VERSION}4"),
    ("CC-BY-NC-ND-4.0", "non-commercial", f"{_CC_BY} {_NC} {_ND}{_VERSION}4"),
    ("CC-BY-NC-4.0", "non-commercial", f"{_CC_BY} {_NC}{_VERSION}4"),
    ("CC-BY-ND-4.0", "no-derivatives", f"{_CC_BY} {_ND}{_VERSION}4"),
    ("CC-BY-SA-4.0", "copyleft", f"{_CC_BY} {_SA}{_VERSION}4"),
    ("CC-BY-SA-3.0", "copyleft", f"{_CC_BY} {_SA}{_VERSION}3"),
    ("CC-BY-4.0", "permissive", f"{_CC_BY}{_VERSION}4"),
    ("CC0-1.0", "public-domain", "(?:cc0|creative commons zero)"),
    ("Unlicense", "public-domain", "unlicense"),
)
_VERB = "(?:licensed|released|distributed|published|provided|available|modify it)"
_GRANT = f"(?:{_VERB} under|subject to|spdx license identifier)(?: the terms of)?(?: the| an?)?"

# Patterns that identify individual sentences of the licence texts, keyed by sentence id.
SENTENCES = {
    "denial": f"(?:not|never|no longer) (?:be |been )?{_VERB} under",
    **{f"grant:{name}": f"{_GRANT} {pattern}" for name, _, pattern in NAMED_LICENSES},
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "copyright notice and this permission notice shall be included in all copies",
    "mit-as-is": "software is provided as is without warranty of any kind",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any",
    "isc-as-is": "software is provided as is and the authors? disclaims? all warranties",
    "bsd-permission": "redistribution and use in source and binary forms with or without",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "bsd-as-is": "as is and any express(?:ed)? or implied warranties",
    "unlicense": "free and unencumbered software released into the public domain",
    "dedication": "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": "distributed under the license is distributed on an as is basis",
    "apache-language": "see the license for the specific language governing permissions",
    "gnu-as-is": "distributed in the hope that it will be useful but without any warranty",
    "gnu-details": "see the gnu (?:lesser |affero )?general public license for more details",
    "gnu-copy": "you should have received a copy of the gnu",
    "reserved": "all rights reserved",
    "copyright": r"copyright(?: c)? \d{4}",
}

_BSD = ("bsd-permission", "bsd-source", "bsd-binary")
RULES = (
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD, "bsd-endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    LicenseRule("MIT", "permissive", ("mit-permission", "mit-notice")),
    LicenseRule("MIT-0", "permissive", ("mit-permission", "mit-as-is")),
    LicenseRule("ISC", "permissive", ("isc-permission", "isc-as-is")),
    LicenseRule("Unlicense", "public-domain", ("unlicense",)),
    *(
        LicenseRule(name, terms, (f"grant:{name}",))
        for name, terms, _ in NAMED_LICENSES
    ),
    LicenseRule("Public-Domain", "public-domain", ("dedication",)),
    # Fallback only, because open licences often start with "All rights reserved" too.
    LicenseRule("All-Rights-Reserved", "proprietary", ("reserved",), fallback=True),
)

COMMON_LICENSES = Rulebook(KEYWORDS, LICENSE_HINT_PATTERN, SENTENCES, RULES)
