"""Sentence patterns from public licences and the matching rules used by the licence scanner.

Patterns match whole normalised sentences: lower case, no punctuation, American spelling, letters
and digits split into separate tokens, and "2.0" written as "2". Licences use SPDX identifiers.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "none",
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

# Prefilter: every known sentence contains one of these cues, so texts without any can be skipped.
LICENSE_CUE_PATTERN = (
    "(?i)licen[cs]|(?:released|distributed|published|provided|available) under|subject to the"
    "|rights reserved|permission|redistribut|public domain|free software|warranty|proprietary"
    "|advertising materials|endorse or promote|misrepresented|conditions (?:for use|under)|cc.?0"
).replace(" ", r"[\W_]+")

# Words that negate or hedge a statement, and words that cannot end a sentence.
NEGATION_AND_HEDGE_WORDS = "no|not|never|none|nothing|nobody|neither|nor|cannot|t|if|whether|formerly|previously"
CONTINUATION_WORDS = f"{NEGATION_AND_HEDGE_WORDS}|longer|is|are|was|were|be|been|a|an|the|of|in|that|which|and|or"

SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "https": "http",
    "v": "version",
    "ver": "version",
    "noncommercial": "non commercial",
    "sharealike": "share alike",
    "noderivs": "no derivatives",
    "noderivatives": "no derivatives",
}

# The subject refers to the work either by type, as in "this work is", or by a short name alone.
_AFFIRMATIVE_WORD = rf"(?:(?!(?:{NEGATION_AND_HEDGE_WORDS}|that|which)\b)\S+ )"
_WORK_NOUN = (
    r"(?:work|file|software|code|program|library|package|project|text|content|document|material"
    r"|documentation|data|dataset|image|photo|article|page|site|website|book|font|model)s? "
)
_WORK_PHRASE = rf"(?:(?:this|these|the|all|our|my) {_AFFIRMATIVE_WORD}{{0,5}})?{_WORK_NOUN}{_AFFIRMATIVE_WORD}{{0,8}}|{_AFFIRMATIVE_WORD}{{1,3}}"
_SUBJECT = rf"(?:(?:{_WORK_PHRASE})(?:is|are|was|has been) )?"
_LICENSED_UNDER = (
    _SUBJECT
    + r"(?:(?:licensed|released|distributed|published|provided|(?:made )?available) under"
    r"|license) (?:the terms (?:and conditions )?of )?(?:the |an? )?"
)
_VERSION = r"(?: (?:version )?(?P<version>\d(?:\.\d)?))?"
_OR_LATER = (
    r"(?P<later> or (?:at your option )?(?:any )?later(?: version)?| \+)?(?: only)?"
)
_LICENSE_SUFFIX = (
    r"(?: (?:public )?license)?(?: see(?: \S+){1,24}| http(?: \S+){1,12})?"
)
_GNU = (
    r"(?:gnu )?(?:(?P<lesser>(?:lesser|library) general public license|lgpl)"
    r"|(?P<affero>affero general public license|agpl)|general public license|gpl)v?"
)
_GFDL = r"(?:gnu free documentation license|gfdl)"
_CREATIVE_COMMONS = (
    r"(?:cc by|creative commons attribution)(?P<nc> nc| non commercial)?"
    r"(?:(?P<sa> sa| share alike)|(?P<nd> nd| no derivatives))?"
)

SENTENCE_PATTERNS = {
    "mit_name": rf"{_LICENSED_UNDER}mit{_LICENSE_SUFFIX}",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy"
    r" of this software and associated documentation files the software to deal in the software"
    r" without restriction(?: including without limitation the rights to use copy modify merge"
    r" publish distribute sub ?license and or sell copies of the software and to permit persons to"
    r" whom the software is furnished to do so)? subject to the following conditions",
    "mit_notice": r"the above copyright notice and this permission notice .{0,40}shall be included"
    r" in all copies or substantial portions of the software",
    "mit_as_is": r"the software is provided as is without warranty of any kind express or implied"
    r"(?: including .{1,130} non ?infringement)?",
    "isc_name": rf"{_LICENSED_UNDER}isc{_LICENSE_SUFFIX}",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any"
    r" purpose with or without fee is hereby granted provided that the above copyright notice and"
    r" this permission notice appear in all copies",
    "bsd_name": rf"{_LICENSED_UNDER}(?:bsd )?(?P<clauses>[234]) clause(?: bsd)?{_LICENSE_SUFFIX}",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification"
    r" are permitted provided that the following conditions are met",
    "bsd_source": r"redistributions of source code must retain the above copyright notice"
    r" this list of conditions and the following disclaimer",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice"
    r" .{1,130} provided with the distribution",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software"
    r" must display the following acknowledgment",
    "bsd_endorsement": r"(?:neither )?the names? of .{1,160} be used to endorse or promote products"
    r" derived from this software without specific prior written permission",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose"
    r" including commercial applications and to alter it and redistribute it freely"
    r" subject to the following restrictions",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "apache_name": rf"{_LICENSED_UNDER}apache(?: software)?(?: license)?{_VERSION}(?: the license)?{_LICENSE_SUFFIX}",
    "apache_title": rf"apache license{_VERSION} \S+ \d{{4}}",
    "apache_terms": r"terms and conditions for use reproduction and distribution",
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "mozilla_name": rf"(?:{_LICENSED_UNDER}|{_SUBJECT}subject to the (?:terms of the )?)"
    rf"(?:mozilla public license|mpl){_VERSION}(?: the license)?{_LICENSE_SUFFIX}",
    "boost_name": rf"{_LICENSED_UNDER}boost software license{_VERSION}{_LICENSE_SUFFIX}",
    "boost_title": rf"boost software license{_VERSION} august 17 th 2003",
    "artistic_name": rf"{_LICENSED_UNDER}artistic license{_VERSION}{_LICENSE_SUFFIX}",
    "artistic_title": r"the artistic license",
    "artistic_intent": r"the intent of this document is to state the conditions under which a"
    r" package may be copied such that the copyright holder maintains some semblance of artistic"
    r" control .{1,200} the right to make reasonable modifications",
    "documentation_name": rf"(?:{_LICENSED_UNDER}|permission is granted to copy distribute and or modify"
    rf" this document under the terms of the ){_GFDL}{_VERSION}{_OR_LATER}"
    rf"(?: published by the free software foundation)?{_LICENSE_SUFFIX}",
    "documentation_title": rf"{_GFDL}{_VERSION}(?: \d+)? \S+ \d{{4}}",
    "dual_name": rf"{_SUBJECT}dual licensed under (?:the )?mit(?: license)? (?:and|or) (?:the )?"
    rf"{_GNU}{_VERSION}{_OR_LATER}(?: licenses?)?",
    "eclipse_name": rf"{_LICENSED_UNDER}(?:eclipse public license|epl){_VERSION}{_LICENSE_SUFFIX}",
    "gnu_name": rf"{_LICENSED_UNDER}{_GNU}{_VERSION}{_OR_LATER}{_LICENSE_SUFFIX}",
    "gnu_title": rf"{_GNU}{_VERSION}(?: \d+)? \S+ \d{{4}}",
    "gnu_verbatim": r"everyone is permitted to copy and distribute verbatim copies of this license"
    r" document but changing it is not allowed",
    "gnu_free": r"(?:\S+ ){1,6}is free software",
    "gnu_grant": rf"you can redistribute it and or modify it under the terms of the {_GNU}"
    rf"(?: as published by the free software foundation)?(?: either)?{_VERSION}"
    rf"(?: of the license)?{_OR_LATER}(?: as published by the free software foundation)?",
    "gnu_as_is": r"(?:\S+ ){1,6}is distributed in the hope that it will be useful"
    r" but without any warranty",
    "commons_name": rf"{_LICENSED_UNDER}{_CREATIVE_COMMONS}(?: license)?{_VERSION}"
    rf"(?: international| unported| generic)?{_LICENSE_SUFFIX}",
    "commons_zero_name": rf"{_LICENSED_UNDER}(?:creative commons )?(?:cc 0|zero)"
    rf"(?: 1)?(?: universal)?{_LICENSE_SUFFIX}",
    "commons_zero_title": r"cc 0 1 universal",
    "unlicense_name": rf"{_LICENSED_UNDER}unlicense",
    "unlicense_grant": r"this is free and unencumbered software released into the public domain",
    "public_domain": rf"{_SUBJECT}(?:hereby )?(?:released |placed |dedicated )?(?:in|into|to)"
    r" the public domain",
    "rights_reserved": r"(?:(?:copyright|c|\d{4})(?: \S+){0,12} )?all rights reserved",
    "confidential": rf"{_SUBJECT}(?:proprietary and confidential|confidential and proprietary)",
    "other_grant": r"permission is (?:hereby )?granted (?:free of charge )?to any.{1,900}",
    "other_name": rf"{_SUBJECT}(?:(?:dual )?licensed under(?: \S+){{1,12}}"
    r"|(?:released|distributed) under(?: \S+){1,8} license)",
}

# Maps each optional capture group to the fragment it adds to the SPDX identifier.
SPDX_NAME_PARTS = {
    "lesser": "L",
    "affero": "A",
    "later": "-or-later",
    "nc": "-NC",
    "sa": "-SA",
    "nd": "-ND",
}


class LicenseRule(NamedTuple):
    """Maps an ordered sequence of `sentences` to a `license`; a trailing ? marks one as optional."""

    license: str
    sentences: str


# The first matching rule consumes a sentence, so longer licences must precede those they contain.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule("BSD-3-Clause", "bsd_grant bsd_source bsd_binary bsd_endorsement"),
    LicenseRule("BSD-2-Clause", "bsd_grant bsd_source bsd_binary"),
    LicenseRule("MIT", "mit_grant mit_notice mit_as_is?"),
    LicenseRule("Unlicense", "unlicense_grant"),
    LicenseRule("Zlib", "zlib_grant zlib_origin"),
    LicenseRule("ISC", "isc_grant"),
    LicenseRule("{lesser}{affero}GPL{version}{later}", "gnu_free gnu_grant gnu_as_is?"),
    LicenseRule("{lesser}{affero}GPL{version}{later}", "gnu_name"),
    LicenseRule("{lesser}{affero}GPL{version}", "gnu_title gnu_verbatim"),
    LicenseRule("Apache{version}", "apache_title apache_terms"),
    LicenseRule("Apache{version}", "apache_name apache_compliance?"),
    LicenseRule("MIT OR {lesser}{affero}GPL{version}{later}", "dual_name"),
    LicenseRule("GFDL{version}", "documentation_title gnu_verbatim"),
    LicenseRule("GFDL{version}{later}", "documentation_name"),
    LicenseRule("Artistic-1.0", "artistic_title artistic_intent"),
    LicenseRule("Artistic{version}", "artistic_name"),
    LicenseRule("BSL-1.0", "boost_title other_grant?"),
    LicenseRule("BSL-1.0", "boost_name"),
    LicenseRule("MPL{version}", "mozilla_name"),
    LicenseRule("EPL{version}", "eclipse_name"),
    LicenseRule("CC-BY{nc}{sa}{nd}{version}", "commons_name"),
    LicenseRule("CC0-1.0", "commons_zero_name"),
    LicenseRule("CC0-1.0", "commons_zero_title"),
    LicenseRule("BSD-{clauses}-Clause", "bsd_name"),
    LicenseRule("MIT", "mit_name"),
    LicenseRule("ISC", "isc_name"),
    LicenseRule("Unlicense", "unlicense_name"),
    LicenseRule("LicenseRef-Public-Domain", "public_domain"),
    LicenseRule("LicenseRef-Proprietary", "confidential"),
    LicenseRule("LicenseRef-Unknown", "other_name"),
    LicenseRule("LicenseRef-Unknown", "other_grant"),
    # A grant without its standard conditions may have custom ones, so treat it as unknown.
    LicenseRule("LicenseRef-Unknown", "bsd_grant"),
    LicenseRule("LicenseRef-Unknown", "mit_grant"),
    LicenseRule("LicenseRef-Unknown", "zlib_grant"),
    LicenseRule("LicenseRef-Unknown", "gnu_grant"),
)

# Open licences often start with "all rights reserved", so this applies only if nothing else matches.
FALLBACK_RULE = LicenseRule("LicenseRef-All-Rights-Reserved", "rights_reserved")

# The first pattern that matches the start of a licence identifier determines its category.
CATEGORY_PATTERNS = {
    "proprietary": r"LicenseRef-(?:Proprietary|All-Rights-Reserved)",
    "restricted": r"CC-BY-N[CD]",
    "copyleft": r"[LA]?GPL|GFDL|Artistic|MPL|EPL|CC-BY-SA",
    "permissive": r"MIT|ISC|0?BSD|BSL-1\.0|Zlib|Apache|CC-BY",
    "public_domain": r"CC0|Unlicense|LicenseRef-Public-Domain",
}
