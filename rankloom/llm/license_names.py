"""Read the short wordings by which texts name their license, such as "released under the GPL, version 2".

A license is named after words that put something under it, in its SPDX tag or in a link to
it.  Several may follow in a row ("under the MIT License or Apache-2.0").  The version is
read where it stands next to the name, so versions are not mistaken for each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

# Upper case becomes lower case, and ASCII other than letters, digits, dots and colons a space.
PLAIN = np.array(
    [ord(chr(b).lower()) if chr(b).isalnum() or chr(b) in ".:" else 32 for b in range(128)] + list(range(128, 256)), np.uint8
)

# The names of each license.  A blank stands for any number of them.
VERSIONED = {
    "AGPL": "(?:gnu )?affero (?:general public LICENSE|gpl)(?: agpl)?|(?:gnu )?agpl",
    "LGPL": "(?:gnu )?(?:lesser|library) (?:general public LICENSE|gpl)(?: lgpl)?|(?:gnu )?lgpl",
    "GPL": "(?:gnu )?general public LICENSE(?: gpl)?|(?:gnu )?gpl",
    "GFDL": "(?:gnu )?free documentation LICENSE(?: gfdl)?|(?:gnu )?g?fdl",
    "Apache": r"apache(?: software)? LICENSE|apache(?= v?[12]\b)|apache\.org licenses LICENSE|asl(?= v?[12]\b)",
    "MPL": "mozilla public LICENSE(?: mpl)?|mpl",
    "EPL": "eclipse public LICENSE(?: epl)?|epl",
}
UNVERSIONED = {
    "MIT-0": "mit 0|mit no attribution",
    # "mit" alone is a German word, so it must stand in a tag, in a list or at an end.
    "MIT": r"(?:mit|expat)(?: x11| expat)?(?: open source| software)? LICENSE|(?<=:\x20)mit|opensource\.org LICENSEs? mit"
    r"|mit(?=[.:]|\x20\x20|\x20?$| (?:and|or|apache)\b)",
    "BSD-2-Clause": "(?:(?:2|two) clause|simplified|freebsd) bsd|bsd (?:2|two) clause",
    "BSD-3-Clause": "(?:(?:3|three) clause|new|modified|revised) bsd|bsd (?:3|three) clause",
    "BSD": "bsd LICENSE",
    "0BSD": "0bsd|zero clause bsd",
    "ISC": r"isc LICENSE|isc(?=[.:]|\x20\x20|\x20?$)",
    "BSL-1.0": r"boost software LICENSE|bsl 1\.0",
    "Unlicense": "unlicense",
    "CC0-1.0": r"cc0|creative commons (?:cc0|zero)|creativecommons\.org publicdomain zero",
}
# Creative Commons licenses are named by their parts.
PARTS = {"BY": "attribution|by", "NC": "non ?commercial|nc", "SA": "share ?alike|sa", "ND": "no ?deriv(?:ative)?s?(?: works)?|nd"}


def pattern(text: str) -> re.Pattern[bytes]:
    """Compile ``text``, where a blank stands for any number of them and LICENSE for both spellings."""
    return re.compile(text.replace("LICENSE", "licen[cs]e").replace(" ?", " *").replace(" ", " +").replace(" +*", " *").encode())


def choice(names: dict[str, str], kind: str) -> str:
    return "|".join(f"(?P<{kind}{i}>{name})" for i, name in enumerate(names.values()))


NUMBER = r"\d(?:\.\d)?(?![0-9a-z]|\.\d)"
FIXED_NAME = pattern(f"(?:{choice(UNVERSIONED, 'n')})(?![a-z0-9])")
VERSIONED_NAME = pattern(
    rf"(?:(?:version|v\.?) ?(?P<before>{NUMBER})(?: only| or(?: any)? later(?: version)?)? of the )?"
    rf"(?:{choice(VERSIONED, 'n')}"
    rf"|(?:creative commons(?: LICENSE)?|cc|creativecommons\.org licenses)(?P<parts>(?: (?:{'|'.join(PARTS.values())})\b)+))"
    # The GPL's own notice names the publisher before the version.
    r"(?: LICENSE)?(?: as published by(?: the)? free software foundation)?(?: either)?(?: international| unported)?"
    rf"(?:(?: (?:version|ver\.?|v\.?))? ?v?(?P<after>{NUMBER}))?(?![a-z0-9])"
)
PART_NAMES = {part: pattern(rf"\b(?:{names})\b") for part, names in PARTS.items()}
LEAD = pattern(
    r"\b(?:under|LICENSE(?: identifier)? ?:|LICENSE is|subject to|governed by|covered by|(?:terms|conditions|provisions|copy) of)"
    r"(?: (?:the|an?|this|these|its|our|terms|conditions|provisions|and|or|of|to|either|both|any|standard|permissive|free|open|source|following)\b)* "
    r"|\bhttps?: (?:www\.)?(?:(?:gnu|spdx|mozilla|eclipse)\.org (?:LICENSEs?|legal) )?"
    # With its version this name can't be anything else.
    r"|\b(?=cc by (?:(?:nc|sa|nd) )*\d\.\d)"
)
NEXT = pattern(r"(?: LICENSE)?(?: (?:or|and|later|any|at|your|option|version|the|an?|either|only|international)\b)* ")


def named_licenses(plain: bytes) -> Iterator[tuple[str, int, int]]:
    """``(license, start, end)`` of every license named in a text that went through ``PLAIN``.

    A license has its SPDX name, without a version if the text gives none.
    """
    done = 0
    for lead in LEAD.finditer(plain):
        at = lead.end()
        while at >= done and (found := FIXED_NAME.match(plain, at) or VERSIONED_NAME.match(plain, at)):
            yield license_id(found), found.start(), found.end()
            done = found.end()
            if more := NEXT.match(plain, done):
                at = more.end()
            else:
                break


def license_id(found: re.Match[bytes]) -> str:
    """The SPDX name for a match of one of the two patterns."""
    groups = found.groupdict()
    at = next((int(g[1:]) for g, held in groups.items() if g[0] == "n" and held is not None), None)
    if found.re is FIXED_NAME:
        return list(UNVERSIONED)[at]
    name = list(VERSIONED)[at] if at is not None else "-".join(["CC", *[p for p, names in PART_NAMES.items() if names.search(groups["parts"])]])
    version = (groups["after"] or groups["before"] or b"").decode()
    return f"{name}-{version if '.' in version else version + '.0'}" if version else name
