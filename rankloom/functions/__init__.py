"""Column-level building blocks: href decoding and resolution, strict-XML link
extraction, and rank text handling."""

from rankloom.functions.body_links import body_links, parse_body_hrefs
from rankloom.functions.hrefs import decode_href, href_target, link_target, resolved_targets
from rankloom.functions.numbers import format_rank, parse_rank

__all__ = [
    "body_links",
    "decode_href",
    "format_rank",
    "href_target",
    "link_target",
    "parse_body_hrefs",
    "parse_rank",
    "resolved_targets",
]
