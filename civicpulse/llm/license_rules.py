"""Signature rules for licence notices, in order of precedence.

Patterns match a text reduced to lower-case words with single spaces between them, so "CC
BY-SA 4.0" reads ``cc by sa 4 0``. ``{v}`` stands for a version: a family with versions gives
one rule per version, labelled with it, before its rule for any version.
"""

from __future__ import annotations

from dataclasses import dataclass

# label, keyword that every match holds, weight (how sure a match is), versions, pattern
FAMILIES = [
    ("agpl", "affero", 0.95, "1.0 3.0", r"(?:gnu )?affero general public licen[sc]e(?: version)?(?: v)? ?{v}"),
    ("agpl", "agpl", 0.9, "1.0 3.0", r"agpl ?v? ?{v}"),
    ("lgpl", "lesser", 0.95, "2.1 3.0", r"(?:gnu )?lesser general public licen[sc]e(?: version)?(?: v)? ?{v}"),
    ("lgpl", "library general", 0.95, "2.0", r"(?:gnu )?library general public licen[sc]e(?: version)?(?: v)? ?{v}"),
    ("lgpl", "lgpl", 0.9, "2.0 2.1 3.0", r"lgpl ?v? ?{v}"),
    ("gfdl", "free documentation", 0.95, "1.1 1.2 1.3", r"(?:gnu )?free documentation licen[sc]e(?: version)?(?: v)? ?{v}"),
    ("gpl", "general public", 0.95, "1.0 2.0 3.0", r"(?:gnu )?general public licen[sc]e(?: version)?(?: v)? ?{v}"),
    ("gpl", "gpl", 0.9, "1.0 2.0 3.0", r"(?:gnu )?gpl ?v? ?{v}"),
    ("apache", "apache", 0.95, "1.0 1.1 2.0", r"apache (?:software )?licen[sc]e(?: version)?(?: v)? ?{v}"),
    ("apache", "apache", 0.9, "1.1 2.0", r"apache {v}"),
    ("mpl", "mozilla", 0.95, "1.0 1.1 2.0", r"mozilla public licen[sc]e(?: version)?(?: v)? ?{v}"),
    ("mpl", "mpl", 0.85, "1.0 1.1 2.0", r"mpl ?v? ?{v}"),
    ("epl", "eclipse", 0.95, "1.0 2.0", r"eclipse public licen[sc]e(?: version)?(?: v)? ?{v}"),
    ("epl", "epl", 0.85, "1.0 2.0", r"epl ?v? ?{v}"),
    ("edl", "eclipse", 0.95, "1.0", r"eclipse distribution licen[sc]e(?: version)?(?: v)? ?{v}"),
    ("cddl", "common development", 0.95, "1.0 1.1", r"common development and distribution licen[sc]e(?: version)? ?{v}"),
    ("cddl", "cddl", 0.9, "1.0 1.1", r"cddl ?v? ?{v}"),
    ("cpl", "common public", 0.9, "1.0", r"common public licen[sc]e(?: version)? ?{v}"),
    ("eupl", "european union", 0.95, "1.0 1.1 1.2", r"european union public licen[sc]e(?: version)?(?: v)? ?{v}"),
    ("eupl", "eupl", 0.9, "1.0 1.1 1.2", r"eupl ?v? ?{v}"),
    ("artistic", "artistic", 0.95, "1.0 2.0", r"artistic licen[sc]e(?: version)? ?{v}"),
    ("afl", "academic free", 0.95, "1.2 2.1 3.0", r"academic free licen[sc]e(?: version)? ?{v}"),
    ("osl", "open software", 0.95, "1.0 2.0 2.1 3.0", r"open software licen[sc]e(?: version)? ?{v}"),
    ("ofl", "open font", 0.95, "1.0 1.1", r"(?:sil )?open font licen[sc]e(?: version)? ?{v}"),
    ("bsl", "boost", 0.95, "1.0", r"boost software licen[sc]e(?: version)? ?{v}"),
    ("busl", "business source", 0.95, "1.1", r"business source licen[sc]e(?: version)? ?{v}"),
    ("sspl", "server side", 0.95, "1.0", r"server side public licen[sc]e(?: version)? ?{v}"),
    ("elastic", "elastic", 0.95, "2.0", r"elastic licen[sc]e(?: version)? ?{v}"),
    ("zpl", "zope", 0.95, "2.0 2.1", r"zope public licen[sc]e(?: version)? ?{v}"),
    ("ms-pl", "microsoft", 0.95, "", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", 0.95, "", r"microsoft reciprocal licen[sc]e"),
    ("odbl", "open database", 0.95, "1.0", r"open database licen[sc]e(?: version)? ?{v}"),
    ("odc-by", "open data commons", 0.95, "1.0", r"open data commons attribution licen[sc]e(?: version)? ?{v}"),
    ("pddl", "public domain dedication", 0.95, "1.0", r"public domain dedication and licen[sc]e(?: version)? ?{v}"),
    ("cdla-permissive", "community data", 0.95, "1.0 2.0", r"community data licen[sc]e agreement permissive(?: version)? ?{v}"),
    ("cdla-sharing", "community data", 0.95, "1.0", r"community data licen[sc]e agreement sharing(?: version)? ?{v}"),
    ("ogl", "open government", 0.95, "1.0 2.0 3.0", r"open government licen[sc]e(?: version)?(?: v)? ?{v}"),
    ("openrail", "rail", 0.9, "", r"open ?rail(?: m)?(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", 0.95, "", r"(?:4|four) clause bsd|bsd 4 clause|original bsd licen[sc]e"),
    ("bsd-3-clause", "bsd", 0.95, "", r"(?:3|three) clause bsd|bsd 3 clause|(?:new|modified|revised) bsd licen[sc]e"),
    ("bsd-2-clause", "bsd", 0.95, "", r"(?:2|two) clause bsd|bsd 2 clause|simplified bsd licen[sc]e|freebsd (?:bsd )?licen[sc]e"),
    ("bsd-2-clause", "simplified licen", 0.5, "", r"simplified licen[sc]e"),
    ("0bsd", "bsd", 0.95, "", r"(?:0|zero) clause bsd|0bsd|bsd zero clause"),
    ("bsd", "bsd", 0.85, "", r"bsd (?:style )?licen[sc]e"),
    ("bsd", "redistribution", 0.9, "", r"redistribution and use in source and binary forms with or without modification"),
    ("mit", "mit", 0.95, "", r"(?:the )?mit licen[sc]e|licen[sc]ed under (?:the )?mit"),
    ("mit", "permission is hereby", 0.95, "", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("x11", "x11", 0.9, "", r"x11 licen[sc]e"),
    ("isc", "isc", 0.9, "", r"isc licen[sc]e"),
    ("isc", "permission to use", 0.85, "", r"permission to use copy modify and or distribute this software for any purpose"),
    ("zlib", "zlib", 0.9, "", r"zlib(?: libpng)? licen[sc]e"),
    ("unlicense", "unlicen", 0.95, "", r"(?:the )?unlicen[sc]e"),
    ("wtfpl", "wtfpl", 0.95, "", r"wtfpl(?: 2)?"),
    ("postgresql", "postgresql", 0.95, "", r"postgresql licen[sc]e"),
    ("psf", "psf", 0.95, "2.0", r"psf licen[sc]e(?: agreement)?(?: version)? ?{v}"),
    ("psf", "python", 0.95, "2.0", r"python(?: software foundation)? licen[sc]e(?: agreement)?(?: version)? ?{v}"),
    ("openssl", "openssl", 0.95, "", r"openssl licen[sc]e"),
    ("curl", "curl", 0.9, "", r"curl licen[sc]e"),
    ("w3c", "w3c", 0.95, "", r"w3c (?:software|document)(?: and document)? (?:notice and )?licen[sc]e"),
    ("cc0", "cc0", 0.95, "1.0", r"cc0 ?{v}"),
    ("cc0", "creative commons zero", 0.95, "1.0", r"creative commons zero(?: licen[sc]e)? ?{v}"),
    ("public-domain", "public domain", 0.7, "", r"(?:in|into|released to|dedicated to) the public domain"),
    ("proprietary", "proprietary", 0.7, "", r"proprietary and confidential|confidential and proprietary"),
    ("no-redistribution", "without", 0.7, "", r"may not be (?:reproduced|copied|distributed)[a-z ]{0,60} without"),
    ("all-rights-reserved", "reserved", 0.8, "", r"all rights reserved"),
    ("all-rights-reserved", "tous droits", 0.8, "", r"tous droits r(?:e|é|É)serv(?:e|é|É)s"),
    ("all-rights-reserved", "rechte", 0.8, "", r"alle rechte vorbehalten"),
    ("all-rights-reserved", "derechos", 0.8, "", r"todos los derechos reservados"),
    ("copyright", "copyright", 0.5, "", r"copyright (?:c |©)?(?:19|20)[0-9]{2}"),
    ("licensed", "licen", 0.4, "", r"(?:is |are )?(?:licen[sc]ed|released|distributed) under (?:the )?[^ ]+(?: [^ ]+){0,3} licen[sc]e"),
]

# Creative Commons licences are combinations: their conditions, words and names, and versions.
CC_CONDITIONS = {
    "by-nc-nd": r"(?:by nc nd|attribution non ?commercial no ?deriv[a-z]*)",
    "by-nc-sa": r"(?:by nc sa|attribution non ?commercial share ?alike)",
    "by-nc": r"(?:by nc|attribution non ?commercial)",
    "by-nd": r"(?:by nd|attribution no ?deriv[a-z]*)",
    "by-sa": r"(?:by sa|attribution share ?alike)",
    "by": r"(?:by|attribution)",
}
CC_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
CC_NAMES = {"cc": r"cc", "creative commons": r"creative commons"}


@dataclass(frozen=True)
class Rule:
    """``pattern`` is tried only on texts that hold ``keyword``; earlier rules take precedence."""

    label: str
    keyword: str
    weight: float
    pattern: str


def _with_versions(label: str, keyword: str, weight: float, versions: str, pattern: str) -> list[Rule]:
    rules = []
    for version in versions.split():
        major, minor = version.split(".")
        words = f"{major}(?: {minor})" if minor != "0" else f"{major}(?: 0)?"
        rules.append(Rule(f"{label}-{version}", keyword, weight, pattern.replace("{v}", words)))
    return [*rules, Rule(label, keyword, weight * 0.9, pattern.replace(" ?{v}", "").replace(" {v}", ""))]


def default_rules() -> list[Rule]:
    """All rules, the most specific first."""
    rules = []
    for name, prefix in CC_NAMES.items():
        for conditions, words in CC_CONDITIONS.items():
            pattern = rf"{prefix} {words}(?: international)?(?: licen[sc]e)? ?{{v}}(?: international| unported)?"
            rules += _with_versions(f"cc-{conditions}", name, 0.95, CC_VERSIONS, pattern)
    for family in FAMILIES:
        rules += _with_versions(*family)
    return [rule for rule in rules if rule.pattern]
