"""Links of pages that are not well-formed XML, read as a browser's tokeniser reads them.

Tags, attributes and character references are recognised by the rules of the HTML
standard, with two exceptions that suit pages meant as XHTML: attribute names keep their
case, and a start tag that ends in ``/>`` opens nothing.  Comments, scripts and styles hold
no tags, and a tag that the page's end cuts off is none.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.entities import html5

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from rankloom.functions.body_links import BODY_DIV_ID

# A comment, a tag with its name, or a declaration that runs to the next '>'.
MARKUP = re.compile(r"<(?:(?P<comment>!--)|(?P<end>/?)(?P<name>[A-Za-z][^\t\n\f />]*)|[!?/])")
# The '>' of a tag, or its next attribute; an open quote never ends.
TAG_PART = re.compile(
    r"""(?P<gap>[\t\n\f /]*)(?:(?P<close>>)|(?P<name>[^\t\n\f />][^\t\n\f />=]*)"""
    r"""(?:[\t\n\f ]*=[\t\n\f ]*(?:"(?P<double>[^"]*)"|'(?P<single>[^']*)'|(?P<open>["'])|(?P<bare>[^\t\n\f >]*)))?)"""
)
SHORT_COMMENT, COMMENT_END = re.compile("-?>"), re.compile("--!?>")
STYLE_END = re.compile(r"</style(?=[\t\n\f />])", re.I)
SCRIPT_MARK = re.compile(r"<!--|-->|</?script(?=[\t\n\f />])", re.I)
REFERENCE = re.compile(r"&(?:#(?P<decimal>[0-9]+);?|#[xX](?P<hex>[0-9A-Fa-f]+);?|(?P<name>[A-Za-z][A-Za-z0-9]*;?))")


def attribute_text(raw: str) -> str:
    """An attribute's value with its character references resolved."""
    return REFERENCE.sub(lambda found: _character(found, raw), raw) if "&" in raw else raw


def _character(found: re.Match, raw: str) -> str:
    name = found["name"]
    if name:
        # Without its ';', a name is only text if '=' follows, as in "?a=1&copy=2".
        is_text = not name.endswith(";") and raw[found.end() : found.end() + 1] == "="
        return found[0] if is_text else html5.get(name, found[0])
    digits, base = (found["decimal"], 10) if found["decimal"] else (found["hex"], 16)
    digits = digits.lstrip("0")
    code = int(digits, base) if 0 < len(digits) < 9 else 0
    if not 0 < code < 0x110000 or 0xD800 <= code < 0xE000:
        return "\ufffd"
    if 0x80 <= code < 0xA0:  # these stand for the characters of Windows-1252, where it has any
        return bytes([code]).decode("cp1252", "ignore") or chr(code)
    return chr(code)


def _script_end(html: str, at: int) -> int:
    """Where the end tag of a script stands.  Inside a comment, a script may hold another one."""
    in_comment = in_inner = False
    while mark := SCRIPT_MARK.search(html, at):
        at = mark.end()
        if mark[0] == "<!--":
            in_comment, at = True, at - 2  # its dashes may also end it: "<!-->"
        elif mark[0] == "-->":
            in_comment = in_inner = False
        elif mark[0][1] != "/":
            in_inner = in_comment
        elif in_inner:
            in_inner = False
        else:
            return mark.start()
    return len(html)


def tags(html: str) -> Iterator[tuple[str, bool, dict[str, str], bool]]:
    """``(name, is_end, attributes, opens)`` of every tag, with its name in lower case and raw values."""
    at = 0
    while markup := MARKUP.search(html, at):
        at = markup.end()
        if markup["comment"]:
            end = SHORT_COMMENT.match(html, at) or COMMENT_END.search(html, at)
            at = end.end() if end else len(html)
            continue
        if not markup["name"]:
            at = html.find(">", at) + 1 or len(html)
            continue
        attributes: dict[str, str] = {}
        while (part := TAG_PART.match(html, at)) and not part["close"] and not part["open"]:
            at = part.end()
            attributes.setdefault(part["name"], part["double"] or part["single"] or part["bare"] or "")
        if part is None or part["open"]:
            return
        at = part.end()
        name, is_end = markup["name"].lower(), bool(markup["end"])
        opens = not is_end and not part["gap"].endswith("/")
        yield name, is_end, attributes, opens
        if opens and name == "script":
            at = _script_end(html, at)
        elif opens and name == "style":
            end = STYLE_END.search(html, at)
            at = end.start() if end else len(html)


def soup_hrefs(html: str | None) -> list[str]:
    """Hrefs of the ``a`` tags in a page's body divisions, in order, with repeats.

    A body runs from a ``div`` whose ``id`` is ``bodycontent`` (any case) to the end tag that
    balances its ``div`` tags, or to the end of the page.
    """
    hrefs, depth = [], 0
    for name, is_end, attributes, opens in tags((html or "").replace("\r\n", "\n").replace("\r", "\n")):
        if name == "div":
            if depth:
                depth += opens - is_end
            elif opens and attribute_text(attributes.get("id", "")).lower() == BODY_DIV_ID:
                depth = 1
        elif depth and name == "a" and not is_end and "href" in attributes:
            hrefs.append(attribute_text(attributes["href"]))
    return hrefs


def _read_batch(html: pa.Array) -> pa.Array:
    return pa.array([soup_hrefs(page.as_py()) for page in html], pa.list_(pa.string()))


# Ship this module's code with the UDF, as workers need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_soup_links_udf = arrow_udf(_read_batch, T.ArrayType(T.StringType(), False))


def soup_links(html: Column) -> Column:
    """Column of :func:`soup_hrefs`; empty where ``html`` is null."""
    return _soup_links_udf(html)
