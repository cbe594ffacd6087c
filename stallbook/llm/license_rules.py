"""Sentence patterns for the licence scanner, and the rules that map them to licences."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive. A text takes the category of its most restrictive licence.
CATEGORIES = (
    "none",
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

# Prefilter: only sentences containing one of these stems are scanned. Every known sentence has one.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "domain",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
    "vorbehalten",
    "réservés",
    "reservados",
)

# Replacements for equivalent phrases, applied in order after lower-casing and removing punctuation.
NORMALIZATION_RULES = (
    ("licenc", "licens"),
    ("©", "copyright"),
    ("affero general public license", "agpl"),
    ("(lesser|library) general public license", "lgpl"),
    ("general public license", "gpl"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("creative commons attribution", "cc by"),
    ("non ?commercial", "nc"),
    ("share ?alike", "sa"),
    ("no ?deriv(s|atives|ative works)", "nd"),
    (r"( version | ver | v ?|(?<=gpl)v)(?=\d)", " "),
)

_LICENSED_UNDER_PATTERN = r"(?<!not )(licensed|released|distributed|available|published) under (the terms of )?"
_GRANT_PATTERN = (
    rf"({_LICENSED_UNDER_PATTERN}(the |an? )?|spdx license identifier |^license )"
)
_GNU_GRANT_PATTERN = rf"({_GRANT_PATTERN}|modify it under the terms of the )(gnu )?"

# Maps each sentence identifier to a regex for its published wording, matched after normalization.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (c |copyright )?\d{4}",
    "reserved": "all rights reserved|alle rechte vorbehalten|tous droits réservés"
    "|todos los derechos reservados",
    "mit_name": rf"{_GRANT_PATTERN}mit\b",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice shall be included in all copies",
    "isc_name": rf"{_GRANT_PATTERN}isc\b",
    "isc_grant": "permission to use copy modify and (or )?distribute this software for any purpose",
    "bsd2_name": rf"{_GRANT_PATTERN}(bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd3_name": rf"{_GRANT_PATTERN}(bsd 3 clause|3 clause bsd|new bsd)",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorse": "to endorse or promote products derived from this software without specific"
    " prior written permission",
    "apache2": rf"{_GRANT_PATTERN}apache (software )?(license )?2\b",
    "mpl2": rf"({_GRANT_PATTERN}|subject to the terms of the )mpl 2\b",
    "epl2": rf"{_GRANT_PATTERN}epl 2\b",
    "gpl": rf"{_GNU_GRANT_PATTERN}gpl\b",
    "lgpl": rf"{_GNU_GRANT_PATTERN}lgpl\b",
    "agpl": rf"{_GNU_GRANT_PATTERN}agpl\b",
    "gnu2": r"(gpl|foundation( either)?) 2\b(?! 1\b)",
    "gnu2_1": r"(gpl|foundation( either)?) 2 1\b",
    "gnu3": r"(gpl|foundation( either)?) 3\b",
    "cc_by": rf"{_GRANT_PATTERN}cc by\b(?! (nc|sa|nd)\b)",
    "cc_by_sa": rf"{_GRANT_PATTERN}cc by sa\b",
    "cc_by_nd": rf"{_GRANT_PATTERN}cc by nd\b",
    "cc_by_nc": rf"{_GRANT_PATTERN}cc by nc\b(?! (sa|nd)\b)",
    "cc_by_nc_sa": rf"{_GRANT_PATTERN}cc by nc sa\b",
    "cc_by_nc_nd": rf"{_GRANT_PATTERN}cc by nc nd\b",
    "cc3": r"cc by( nc| sa| nd){0,2} 3 0\b",
    "cc4": r"cc by( nc| sa| nd){0,2} 4 0\b",
    "cc0": rf"{_GRANT_PATTERN}(cc0|creative commons zero)\b",
    "unlicense": "free and unencumbered software released into the public domain",
    "public_domain": "(work|file|text|code) is (hereby )?(in|placed in|dedicated to)"
    " the public domain",
    "as_is": "as is .{0,40}warrant|without any warranty",
}

# Fallback for sentences that state licence terms but match none of the patterns above.
UNKNOWN = "unknown"
UNKNOWN_LICENSE_PATTERN = rf"{_LICENSED_UNDER_PATTERN}.{{0,80}}licens|(?<!not )licensed under|spdx license identifier"


class LicenseRule(NamedTuple):
    """A rule that maps a sequence of consecutive sentence identifiers to a licence."""

    license: str
    category: str
    sentences: str


_CREATIVE_COMMONS = {
    "cc_by": "permissive",
    "cc_by_sa": "copyleft",
    "cc_by_nd": "restricted",
    "cc_by_nc": "restricted",
    "cc_by_nc_sa": "restricted",
    "cc_by_nc_nd": "restricted",
}

# Rules are applied in order and consume the sentences they match, so a longer rule must precede any
# rule it contains. Names are SPDX identifiers, with the version omitted if the text has none.
RULES = (
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorse"
    ),
    LicenseRule("BSD-3-Clause", "permissive", "bsd3_name"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd2_name"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice"),
    LicenseRule("MIT", "permissive", "mit_name"),
    LicenseRule("MIT-0", "permissive", "mit_grant as_is"),
    LicenseRule("ISC", "permissive", "isc_grant"),
    LicenseRule("ISC", "permissive", "isc_name"),
    LicenseRule("Apache-2.0", "permissive", "apache2"),
    LicenseRule("MPL-2.0", "weak_copyleft", "mpl2"),
    LicenseRule("EPL-2.0", "weak_copyleft", "epl2"),
    LicenseRule("LGPL-3.0", "weak_copyleft", "lgpl gnu3"),
    LicenseRule("LGPL-2.1", "weak_copyleft", "lgpl gnu2_1"),
    LicenseRule("LGPL", "weak_copyleft", "lgpl"),
    LicenseRule("GPL-3.0", "copyleft", "gpl gnu3"),
    LicenseRule("GPL-2.0", "copyleft", "gpl gnu2"),
    LicenseRule("GPL", "copyleft", "gpl"),
    LicenseRule("AGPL-3.0", "copyleft", "agpl gnu3"),
    LicenseRule("AGPL", "copyleft", "agpl"),
    *(
        LicenseRule(
            terms.upper().replace("_", "-") + version,
            category,
            terms + version_sentence,
        )
        for terms, category in _CREATIVE_COMMONS.items()
        for version, version_sentence in (("-4.0", " cc4"), ("-3.0", " cc3"), ("", ""))
    ),
    LicenseRule("CC0-1.0", "public_domain", "cc0"),
    LicenseRule("Unlicense", "public_domain", "unlicense"),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "public_domain"),
    LicenseRule("LicenseRef-Unknown", "unknown", "bsd_grant"),
    LicenseRule("LicenseRef-Unknown", "unknown", "mit_grant"),
    LicenseRule("LicenseRef-Unknown", "unknown", UNKNOWN),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "reserved"),
)

# Directly before a licence, this sentence is copyright boilerplate and is consumed along with it.
PREAMBLE = "reserved"
