"""Strict-XML extraction of the anchors inside a page's body-content division.

A page is read as an XML 1.0 document with the standard library's expat parser:
no namespace processing and no loading of external DTDs.  An entity that is not
declared (``&nbsp;``) is an error unless a DOCTYPE names an external DTD, which
expat then leaves unread.  Any error makes the whole page malformed, and a
malformed page contributes no links at all; it still stays a node of the graph.

A body division is a non-nested ``div`` (tag name in any case) whose attribute named
exactly ``id`` has the value ``bodycontent`` in any case.  A nested division with the
same id is an ordinary element.  Every element named ``a`` (any case) at any depth
inside it contributes the value of its attribute named exactly ``href``.

This is the only per-row Python in the link pipeline: Spark has no tolerant XML
parser (``xpath`` fails the whole job on one malformed page), so parsing runs in an
Arrow-batched UDF and everything after it (decoding, matching, cleaning) runs in
the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rankloom.schemas import BODY_LINKS

# Value of the body division's id attribute, compared case-insensitively.
BODY_DIV_ID = "bodycontent"

# Pages whose results are held as Python objects at a time.
PAGES_AT_ONCE = 256


def page_bytes(html: str | pa.Buffer | None) -> bytes | pa.Buffer:
    """A page as UTF-8: text is encoded, a buffer is used in place, and null is empty."""
    if html is None:
        return b""
    return html.encode("utf-8", "surrogatepass") if isinstance(html, str) else html


def read_pages(html: pa.Array, read: Callable[[list[pa.Buffer | None]], pa.Array]) -> pa.Array:
    """The results of ``read`` for all pages of a batch, a few pages at a time.

    Pages are passed on as views of the batch, never as copies, so a worker needs little more
    memory than the batch itself and the results in Arrow form.
    """
    starts = range(0, max(len(html), 1), PAGES_AT_ONCE)
    return pa.concat_arrays([read([page.as_buffer() for page in html.slice(start, PAGES_AT_ONCE)]) for start in starts])


def parse_body_hrefs(html: str | pa.Buffer | None) -> tuple[bool, list[str]]:
    """Return ``(well_formed, hrefs)`` for one page's HTML, given as text or as UTF-8.

    ``hrefs`` lists the raw href values, entities resolved, in document order with
    repeats.  Empty or missing HTML is not a document, so it is malformed.
    """
    if not html:
        return False, []
    hrefs: list[str] = []
    depth = 0

    def start(name: str, attrs: dict[str, str]) -> None:
        nonlocal depth
        if depth:
            depth += 1
            if len(name) == 1 and name.lower() == "a":
                href = attrs.get("href")
                if href is not None:
                    hrefs.append(href)
        elif len(name) == 3 and name.lower() == "div":
            ident = attrs.get("id")
            if ident is not None and len(ident) == len(BODY_DIV_ID) and ident.lower() == BODY_DIV_ID:
                depth = 1

    def end(name: str) -> None:
        nonlocal depth
        if depth:
            depth -= 1

    # The encoding argument overrides any encoding named in an XML declaration: the
    # text is already decoded, exactly as a reader over characters would see it.
    parser = expat.ParserCreate("UTF-8")
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    try:
        parser.Parse(page_bytes(html), True)
    except (expat.ExpatError, ValueError):
        return False, []
    return True, hrefs


def _parse_pages(pages: list[pa.Buffer | None]) -> pa.Array:
    flags: list[bool] = []
    lists: list[list[str]] = []
    for page in pages:
        ok, hrefs = parse_body_hrefs(page)
        flags.append(ok)
        lists.append(hrefs)
    return pa.StructArray.from_arrays(
        [pa.array(flags, pa.bool_()), pa.array(lists, pa.list_(pa.string()))],
        names=["well_formed", "hrefs"],
    )


def _parse_batch(html: pa.Array) -> pa.Array:
    return read_pages(html, _parse_pages)


# Ship this module's code with the UDF, so Python workers need not import the package
# (they may start in any folder, on hosts where it is not installed).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_body_links_udf = arrow_udf(_parse_batch, BODY_LINKS)


def body_links(html: Column) -> Column:
    """Column of ``struct<well_formed: boolean, hrefs: array<string>>`` for ``html``."""
    return _body_links_udf(html)
