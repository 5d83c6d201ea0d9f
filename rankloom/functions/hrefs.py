"""Column expressions that turn a raw href into the page name it links to.

Both steps stay inside the JVM (whole-stage codegen): decoding uses Spark's
``try_url_decode``, which is Java's form-style URL decoding, and matching uses
``regexp_extract``, which is Java's regex engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable link: starts with '.', has a directory part, and ends in lower-case ".html";
# group 1 is the file name, which may not contain '~'.
LINK_TARGET_PATTERN = r"^\..*/([^~]+)\.html$"

# A '%' that is not followed by two hexadecimal digits makes the whole href undecodable.
BAD_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"


def decode_href(href: Column) -> Column:
    """Decode an href once from URL form, keeping the raw text when decoding fails.

    Decoding is form-style: '+' becomes a space, every ``%XX`` is one byte and the
    bytes are read as UTF-8 with invalid sequences replaced by U+FFFD.  Any '%' not
    followed by two hex digits leaves the href unchanged.  Null stays null.
    """
    bad_escape = href.contains("%") & href.rlike(BAD_ESCAPE_PATTERN)
    return F.when(bad_escape, href).otherwise(F.coalesce(F.try_url_decode(href), href))


def link_target(decoded: Column) -> Column:
    """Page name a decoded href points to, or null when the href is not a usable link.

    Directories are dropped (equal file names in different folders are one page);
    fragments, queries, absolute and root-relative URLs and names with '~' give null.
    """
    target = F.regexp_extract(decoded, LINK_TARGET_PATTERN, 1)
    return F.when(target != "", target)


def href_target(href: Column) -> Column:
    """Decode then resolve a raw href: the target page name, or null."""
    return link_target(decode_href(href))


def resolved_targets(hrefs: Column) -> Column:
    """The targets of an array of raw hrefs, unusable ones left out, order and repeats kept.

    Each href is decoded and matched exactly once: inside the array, no filter on the
    result can be pushed below the computation and evaluate it again.
    """
    def matched(href: Column) -> Column:
        # Empty when there is no match, so the filter below needs no second evaluation.
        return F.regexp_extract(decode_href(href), LINK_TARGET_PATTERN, 1)

    return F.filter(F.transform(hrefs, matched), lambda target: target != "")
