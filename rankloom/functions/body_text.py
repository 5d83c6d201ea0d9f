"""Text inside the body divisions of well-formed pages, and the words of a text."""

from __future__ import annotations

import sys
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from rankloom.functions.body_links import BODY_DIV_ID, page_bytes, read_pages

# Everything but letters, marks and numbers of any script.
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"


def parse_body_text(html: str | pa.Buffer | None) -> str:
    """The text of a page's body divisions, with a blank for each tag, comment and unknown entity.

    Pages are read, and body divisions found, as for their links; a malformed page has no text.
    """
    parts: list[str] = []
    depth = 0

    def start(name: str, attrs: dict[str, str]) -> None:
        nonlocal depth
        if depth or (name.lower() == "div" and attrs.get("id", "").lower() == BODY_DIV_ID):
            depth += 1
            parts.append(" ")

    def end(name: str) -> None:
        nonlocal depth
        if depth:
            depth -= 1
            parts.append(" ")

    def text(data: str) -> None:
        if depth:
            parts.append(data)

    def gap(*_: object) -> None:
        parts.append(" ")

    parser = expat.ParserCreate("UTF-8")
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, text
    parser.CommentHandler = parser.ProcessingInstructionHandler = parser.SkippedEntityHandler = gap
    try:
        parser.Parse(page_bytes(html), True)
    except (expat.ExpatError, ValueError):
        return ""
    return "".join(parts)


def _read_batch(html: pa.Array) -> pa.Array:
    return read_pages(html, lambda pages: pa.array([parse_body_text(page) for page in pages], pa.string()))


# Ship this module's code with the UDF, as workers need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_body_text_udf = arrow_udf(_read_batch, T.StringType())


def body_text(html: Column) -> Column:
    """Column of :func:`parse_body_text`."""
    return _body_text_udf(html)


def distinct_words(text: Column) -> Column:
    """The different words of a text in lower case: longest runs of letters, marks and numbers."""
    words = F.transform(F.split(text, BETWEEN_WORDS), F.lower)
    return F.array_distinct(F.filter(words, lambda word: word != ""))
