"""Signatures of licences: hand-written patterns, each with keywords of which one occurs in every match."""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """Lower ``priority`` wins where two rules match the same place; ``weight`` is the evidence.

    ``keywords`` are in lower case, with single blanks for white space.
    """

    label: str
    keywords: list[str]
    pattern: str
    priority: int
    weight: float


# Label (the SPDX identifier in lower case), keywords parted by |, and pattern of the name. Patterns
# ignore the case of ASCII letters; a blank stands for any white space.
NAMES = [
    ("0bsd", "bsd", r"(?:zero[- ]clause|0-clause) bsd(?: licen[sc]e)?"),
    ("afl-3.0", "academic", r"academic free licen[sc]e(?:,? (?:version|v\.?) ?\d(?:\.\d)?)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e(?:,? (?:version|v\.?) ?\d(?:\.\d)?)?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[sc]e,? (?:version |v\.? ?)?1\.1"),
    ("apache-2.0", "apache", r"apache (?:software )?licen[sc]e(?:,? (?:version |v\.? ?)?2(?:\.0)?)?"),
    ("apsl-2.0", "apple", r"apple public source licen[sc]e(?:,? (?:version |v\.? ?)?\d\.\d)?"),
    ("artistic-1.0", "artistic", r"artistic licen[sc]e,? (?:version |v\.? ?)?1\.0"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e(?:,? (?:version |v\.? ?)?2\.0)?"),
    ("bsd-1-clause", "bsd", r"(?:1|one)[- ]clause bsd(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"(?:(?:2|two)[- ]clause|simplified|freebsd) bsd(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:(?:3|three)[- ]clause|new|revised|modified) bsd(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:(?:4|four)[- ]clause|original) bsd(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd(?:-style)? licen[sc]e"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e(?:[-,]? (?:version |v\.? ?)?1\.0)?"),
    ("busl-1.1", "business", r"business source licen[sc]e(?:,? (?:version |v\.? ?)?1\.1)?"),
    ("cc0-1.0", "cc0", r"cc0(?:[- ]1\.0)?(?: universal)?"),
    ("cc-by-nc-nd", "by-nc-nd|noncommercial-noderiv", r"cc[- ]by-nc-nd(?:[- ]\d\.\d)?|creative commons attribution-noncommercial-noderiv(?:ative)?s"),
    ("cc-by-nc-sa", "by-nc-sa|noncommercial-sharealike", r"cc[- ]by-nc-sa(?:[- ]\d\.\d)?|creative commons attribution-noncommercial-sharealike"),
    ("cc-by-nc", "by-nc|noncommercial", r"cc[- ]by-nc(?:[- ]\d\.\d)?|creative commons attribution-noncommercial"),
    ("cc-by-nd", "by-nd|noderiv", r"cc[- ]by-nd(?:[- ]\d\.\d)?|creative commons attribution-noderiv(?:ative)?s"),
    ("cc-by-sa", "by-sa|sharealike", r"cc[- ]by-sa(?:[- ]\d\.\d)?|creative commons attribution-sharealike"),
    ("cc-by", "creative commons", r"creative commons attribution(?: \d\.\d)?(?: international| unported| generic)?"),
    ("cddl-1.0", "common development", r"common development and distribution licen[sc]e(?:,? (?:version |v\.? ?)?1\.\d)?"),
    ("cecill-2.1", "cecill", r"cecill(?:-[bc])?(?: free software)? licen[sc]e"),
    ("cpal-1.0", "common public attribution", r"common public attribution licen[sc]e"),
    ("cpl-1.0", "common public", r"common public licen[sc]e"),
    ("ecl-2.0", "educational", r"educational community licen[sc]e"),
    ("efl-2.0", "eiffel", r"eiffel forum licen[sc]e"),
    ("elastic-2.0", "elastic", r"elastic licen[sc]e(?:,? (?:version |v\.? ?)?2(?:\.0)?)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e(?: -)?,? (?:version |v\.? ?)?1\.0"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e(?:(?: -)?,? (?:version |v\.? ?)?2\.0)?"),
    ("eupl-1.2", "european union", r"european union public licen[sc]e(?:,? (?:version |v\.? ?)?1\.\d)?"),
    ("gfdl-1.3", "free documentation", r"(?:gnu )?free documentation licen[sc]e(?:,? (?:version |v\.? ?)?1\.\d)?"),
    ("gpl-1.0", "general public", r"(?:gnu )?general public licen[sc]e,? (?:version |v\.? ?)1(?:\.0)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[sc]e,? (?:version |v\.? ?)2(?:\.0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[sc]e,? (?:version |v\.? ?)3(?:\.0)?"),
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e"),
    ("hpnd", "historical", r"historical permission notice and disclaimer"),
    ("icu", "icu", r"icu licen[sc]e"),
    ("ipl-1.0", "ibm", r"ibm public licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("lgpl-2.1", "general public", r"(?:gnu )?(?:lesser|library) general public licen[sc]e,? (?:version |v\.? ?)2(?:\.\d)?"),
    ("lgpl-3.0", "general public", r"(?:gnu )?lesser general public licen[sc]e,? (?:version |v\.? ?)3(?:\.0)?"),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public licen[sc]e"),
    ("lppl-1.3c", "latex", r"latex project public licen[sc]e"),
    ("mit-0", "no attribution", r"mit no attribution(?: licen[sc]e)?"),
    ("mit", "mit licen|expat|x11", r"(?:mit|expat|x11) licen[sc]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e,? (?:version |v\.? ?)?1\.1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e(?:,? (?:version |v\.? ?)?2\.0)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("mulanpsl-2.0", "mulan", r"mulan permissive software licen[sc]e"),
    ("ncsa", "ncsa", r"(?:university of illinois/)?ncsa open source licen[sc]e"),
    ("nposl-3.0", "non-profit", r"non-profit open software licen[sc]e"),
    ("odbl-1.0", "open database", r"open database licen[sc]e"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution licen[sc]e"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[sc]e(?:,? (?:version |v\.? ?)?1\.\d)?"),
    ("ogl-3.0", "open government", r"open government licen[sc]e(?: v\d\.\d)?"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("osl-3.0", "open software", r"open software licen[sc]e(?:,? (?:version |v\.? ?)?\d\.\d)?"),
    ("parity-7.0.0", "parity", r"parity public licen[sc]e"),
    ("pddl-1.0", "public domain", r"public domain dedication and licen[sc]e"),
    ("php-3.01", "php", r"php licen[sc]e"),
    ("polyform", "polyform", r"polyform (?:noncommercial|small business|shield|strict) licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("psf-2.0", "python|psf", r"python software foundation licen[sc]e|psf licen[sc]e"),
    ("qpl-1.0", "q public", r"q public licen[sc]e"),
    ("rpl-1.5", "reciprocal", r"reciprocal public licen[sc]e"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("sspl-1.0", "server side", r"server side public licen[sc]e"),
    ("sleepycat", "sleepycat", r"sleepycat licen[sc]e"),
    ("unlicense", "unlicen", r"(?:the )?unlicen[sc]e"),
    ("upl-1.0", "universal permissive", r"universal permissive licen[sc]e"),
    ("vim", "vim", r"vim licen[sc]e"),
    ("w3c", "w3c", r"w3c software (?:notice and )?licen[sc]e"),
    ("wtfpl", "want to public", r"do what the \w+ you want to public licen[sc]e"),
    ("zlib", "zlib", r"(?:zlib|zlib/libpng) licen[sc]e"),
    ("zpl-2.1", "zope", r"zope public licen[sc]e"),
]

# Sentences of licence texts and notices: label, keywords, pattern, weight.
NOTICES = [
    ("apache-2.0", "apache.org", r"https?://(?:www\.)?apache\.org/licenses/license-2\.0(?:\.txt|\.html)?", 1.0),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms, with or without modification", 1.0),
    ("cc-by", "creativecommons", r"https?://creativecommons\.org/licenses/by/\d\.\d", 1.0),
    ("cc-by-nc", "creativecommons", r"https?://creativecommons\.org/licenses/by-nc/\d\.\d", 1.0),
    ("cc-by-nc-nd", "creativecommons", r"https?://creativecommons\.org/licenses/by-nc-nd/\d\.\d", 1.0),
    ("cc-by-nc-sa", "creativecommons", r"https?://creativecommons\.org/licenses/by-nc-sa/\d\.\d", 1.0),
    ("cc-by-nd", "creativecommons", r"https?://creativecommons\.org/licenses/by-nd/\d\.\d", 1.0),
    ("cc-by-sa", "creativecommons", r"https?://creativecommons\.org/licenses/by-sa/\d\.\d", 1.0),
    ("cc0-1.0", "creativecommons", r"https?://creativecommons\.org/publicdomain/zero/1\.0", 1.0),
    ("copyright", "copyright", r"copyright (?:\(c\)|©)? ?(?:19|20)\d\d", 0.5),
    ("gpl", "gnu.org", r"https?://(?:www\.)?gnu\.org/(?:licenses|copyleft)/gpl[-.\w]*", 1.0),
    ("isc", "permission to use", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose", 1.0),
    ("lgpl", "gnu.org", r"https?://(?:www\.)?gnu\.org/(?:licenses|copyleft)/lgpl[-.\w]*", 1.0),
    ("mit", "permission is hereby", r"permission is hereby granted, free of charge, to any person obtaining a copy", 1.0),
    ("mpl-2.0", "mozilla.org", r"https?://(?:www\.)?mozilla\.org/(?:en-us/)?mpl/2\.0", 1.0),
    ("no-redistribution", "not be reproduced|not be copied|not be redistributed", r"(?:may|must) not be (?:reproduced|copied|redistributed)", 0.8),
    ("proprietary", "proprietary", r"(?:proprietary and confidential|confidential and proprietary)", 0.8),
    ("public-domain", "public domain", r"(?:released into|placed in|dedicated to|is in) the public domain", 0.8),
    ("reserved", "reserved", r"(?:all|some) rights reserved", 0.6),
    ("unlicense", "unlicen", r"https?://(?:www\.)?unlicense\.org", 1.0),
]


def rules() -> list[Rule]:
    """All rules: the notices, and for each licence its name, a grant under it and its SPDX line."""
    out = [Rule(label, keywords.split("|"), pattern, 1, weight) for label, keywords, pattern, weight in NOTICES]
    for label, parted, name in NAMES:
        keywords = parted.split("|")
        out.append(Rule(label, keywords, rf"(?:licen[sc]ed|released|distributed|published|available) under (?:the )?(?:terms of the )?(?:{name})", 2, 1.0))
        out.append(Rule(label, keywords, f"(?:{name})", 3, 0.7))
        identifier = label.replace(".", r"\.")
        out.append(Rule(label, ["spdx-license-identifier"], rf"spdx-license-identifier: ?{identifier}(?:-only|-or-later|\+)?(?![\w.-])", 0, 1.0))
    spaced = [r.pattern.replace("[- ]", "(?:-| )").replace(" ?", r"\s*").replace(" ", r"\s+") for r in out]
    return [r._replace(pattern=rf"(?i)(?<!\w)(?:{pattern})(?!\w)") for r, pattern in zip(out, spaced)]


# Every match of a rule holds one of these, so a text without them needs no rule.
GATES = (
    "licen", "copyright", "rights", "cc", "creative commons", "bsd", "mit no", "permission", "redistribut",
    "gnu.org", "mozilla.org", "creativecommons", "must not be", "may not be", "proprietary", "public domain",
)
