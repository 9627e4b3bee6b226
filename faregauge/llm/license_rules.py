"""Sentence patterns for licence notices, and rules that map sentence sequences to licences."""

from typing import NamedTuple

# Prefilter: sentences without any of these keywords never count as part of a notice, so most texts skip regex matching.
KEYWORDS = (
    "licen",
    "right",
    "under",
    "governed",
    "subject",
    "permi",
    "distribut",
    "warrant",
    "domain",
    "endorse",
    "advertis",
    "misrepresent",
    "later",
    "provided",
    "basis",
)
GRANT = (
    r"(?<!not )(?<!never )"
    r"(?:(?:licensed|released|distributed|available|published|modify it)(?: \w+){0,3}? under"
    r"|spdx license identifier|governed by|subject to)"
    r"(?: (?:the|a|an|terms|and|conditions|of)){0,7}"
)
GNU = r"(?:gnu )?(?:{kind}general public license|{initials})"
VERSION = r"(?: [a-z]+){{0,12}}? ?(?:version |v ?)?{number}"
CREATIVE_COMMONS = r"(?:cc by|creative commons attribution)"
NON_COMMERCIAL = "(?:nc|non ?commercial)"
SHARE_ALIKE = "(?:sa|share ?alike)"
NO_DERIVATIVES = r"(?:nd|no ?deriv\w*)"


def _gnu_pattern(variant: str, acronym: str, version: str | None) -> str:
    """Build a regex for a GNU licence grant with the given version, or an unversioned grant if `version` is None."""
    version_pattern = (
        VERSION.format(number=version)
        if version
        else f"(?!{VERSION.format(number='[23]')}\\b)"
    )
    return f"{GRANT} {GNU.format(kind=variant, initials=acronym)}{version_pattern}"


def _creative_commons_pattern(*terms: str) -> str:
    """Build a regex for a Creative Commons Attribution licence grant with exactly the given additional terms."""
    return (
        " ".join([GRANT, CREATIVE_COMMONS, *terms])
        + f"(?! (?:{NON_COMMERCIAL}|{SHARE_ALIKE}|{NO_DERIVATIVES})\\b)"
    )


# Patterns by sentence id. They match normalised sentences: lowercase words and numbers separated by single spaces.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?(?:19|20)\d\d",
    "all_rights": "all rights reserved",
    "public_domain": "(?<!not )(?:released into|dedicated to|placed in|is in) the public domain",
    "no_warranty": "provided (?:by .{0,80})?as is|without any warranty|on an as is basis",
    "mit_named": f"{GRANT} (?:mit|expat)",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "the above copyright notice and this permission notice shall be included",
    "isc_named": f"{GRANT} isc",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "bsd2_named": f"{GRANT} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd3_named": f"{GRANT} (?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "bsd_permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unlicense_named": f"{GRANT} unlicense",
    "unlicense_permission": "anyone is free to copy modify publish use compile sell or distribute this software",
    "apache2_named": f"{GRANT} apache{VERSION.format(number=2)}",
    "mpl_named": f"{GRANT} (?:mozilla public license|mpl)",
    "gpl2_named": _gnu_pattern("", "gpl", "2"),
    "gpl3_named": _gnu_pattern("", "gpl", "3"),
    "gpl_named": _gnu_pattern("", "gpl", None),
    "lgpl2_named": _gnu_pattern("(?:lesser|library) ", "lgpl", "2"),
    "lgpl3_named": _gnu_pattern("lesser ", "lgpl", "3"),
    "lgpl_named": _gnu_pattern("(?:lesser|library) ", "lgpl", None),
    "agpl3_named": _gnu_pattern("affero ", "agpl", "3"),
    "or_later": "(?:or at your option )?any later version|[0-9] or later",
    "cc0_named": f"{GRANT} (?:cc0|creative commons (?:zero|cc0))",
    "cc_by_named": _creative_commons_pattern(),
    "cc_by_sa_named": _creative_commons_pattern(SHARE_ALIKE),
    "cc_by_nd_named": _creative_commons_pattern(NO_DERIVATIVES),
    "cc_by_nc_named": _creative_commons_pattern(NON_COMMERCIAL),
    "cc_by_nc_sa_named": _creative_commons_pattern(NON_COMMERCIAL, SHARE_ALIKE),
    "cc_by_nc_nd_named": _creative_commons_pattern(NON_COMMERCIAL, NO_DERIVATIVES),
}
# Fallback for licence grants that match none of the patterns above.
UNKNOWN_GRANT = (
    f"{GRANT} (?:\\w+ ){{0,6}}license|(?<!not )licensed under|spdx license identifier"
)

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "unknown",
    "proprietary",
)


class Rule(NamedTuple):
    """A licence name (usually its SPDX identifier) and the consecutive sentence ids that identify it.

    A rule with `yields` set is a fallback that applies only if no other rule matches.
    """

    license: str
    category: str
    sentences: str
    yields: bool = False


# Rules run in order and consume the sentences they match, so a rule must precede any that match part of its sequence.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement",
    ),
    Rule("BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary"),
    Rule("BSD-3-Clause", "permissive", "bsd3_named"),
    Rule("BSD-2-Clause", "permissive", "bsd2_named"),
    Rule("MIT", "permissive", "mit_permission mit_condition"),
    Rule("MIT-0", "permissive", "mit_permission no_warranty"),
    Rule("MIT", "permissive", "mit_named"),
    Rule("ISC", "permissive", "isc_permission"),
    Rule("ISC", "permissive", "isc_named"),
    Rule("Zlib", "permissive", "zlib_permission zlib_origin"),
    Rule("Apache-2.0", "permissive", "apache2_named"),
    Rule("MPL", "weak_copyleft", "mpl_named"),
    Rule("LGPL-2.1-or-later", "weak_copyleft", "lgpl2_named or_later"),
    Rule("LGPL-3.0-or-later", "weak_copyleft", "lgpl3_named or_later"),
    Rule("LGPL-2.1", "weak_copyleft", "lgpl2_named"),
    Rule("LGPL-3.0", "weak_copyleft", "lgpl3_named"),
    Rule("LGPL", "weak_copyleft", "lgpl_named"),
    Rule("GPL-2.0-or-later", "copyleft", "gpl2_named or_later"),
    Rule("GPL-3.0-or-later", "copyleft", "gpl3_named or_later"),
    Rule("AGPL-3.0-or-later", "copyleft", "agpl3_named or_later"),
    Rule("GPL-2.0", "copyleft", "gpl2_named"),
    Rule("GPL-3.0", "copyleft", "gpl3_named"),
    Rule("AGPL-3.0", "copyleft", "agpl3_named"),
    Rule("GPL", "copyleft", "gpl_named"),
    Rule("CC-BY", "permissive", "cc_by_named"),
    Rule("CC-BY-SA", "copyleft", "cc_by_sa_named"),
    Rule("CC-BY-ND", "no_derivatives", "cc_by_nd_named"),
    Rule("CC-BY-NC", "non_commercial", "cc_by_nc_named"),
    Rule("CC-BY-NC-SA", "non_commercial", "cc_by_nc_sa_named"),
    Rule("CC-BY-NC-ND", "non_commercial", "cc_by_nc_nd_named"),
    Rule("CC0-1.0", "public_domain", "cc0_named"),
    Rule("Unlicense", "public_domain", "public_domain unlicense_permission"),
    Rule("Unlicense", "public_domain", "unlicense_named"),
    Rule("Public-Domain", "public_domain", "public_domain"),
    Rule("Unknown", "unknown", "unknown_grant"),
    Rule("All-Rights-Reserved", "proprietary", "all_rights", yields=True),
)
