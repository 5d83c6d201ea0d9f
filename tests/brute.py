"""Brute-force model of the link-graph jobs in plain Python, for tests.

It shares no code with the library: decoding, link matching, graph cleaning and
ranking are written again from the rules, over Python lists, sets and dicts, and
pages are parsed with ``xml.sax`` rather than the library's expat handler.
"""

from __future__ import annotations

import io
import math
import re
import xml.sax
import xml.sax.handler
from collections import Counter, defaultdict

# Java's "^\..*/([^~]+)\.html$": '.' stops at line terminators and '$' also matches
# before one final line terminator.
TARGET = re.compile(
    "^\\.[^\n\r\u0085\u2028\u2029]*/([^~]+)\\.html(?:\r\n|[\n\r\u0085\u2028\u2029])?\\Z", re.S
)
HEX = set("0123456789abcdefABCDEF")


def url_decode(text: str) -> str:
    """Form-style decoding; any '%' without two hex digits keeps the text unchanged."""
    out: list[str] = []
    pending = bytearray()
    i = 0
    while i < len(text):
        ch = text[i]
        if ch == "%":
            pair = text[i + 1 : i + 3]
            if len(pair) < 2 or pair[0] not in HEX or pair[1] not in HEX:
                return text
            pending.append(int(pair, 16))
            i += 3
            continue
        if pending:
            out.append(pending.decode("utf-8", "replace"))
            pending = bytearray()
        out.append(" " if ch == "+" else ch)
        i += 1
    if pending:
        out.append(pending.decode("utf-8", "replace"))
    return "".join(out)


def target_of(href: str) -> str | None:
    match = TARGET.match(url_decode(href))
    return match.group(1) if match else None


class _BodyAnchors(xml.sax.handler.ContentHandler):
    def __init__(self) -> None:
        super().__init__()
        self.depth = 0
        self.hrefs: list[str] = []

    # SAX callback names are fixed by the xml.sax API.
    def startElement(self, name, attrs):
        if self.depth == 0:
            if name.lower() == "div" and (attrs.get("id") or "").lower() == "bodycontent" and "id" in attrs:
                self.depth = 1
            return
        self.depth += 1
        if name.lower() == "a" and "href" in attrs:
            self.hrefs.append(attrs["href"])

    def endElement(self, name):
        if self.depth:
            self.depth -= 1


def parse_page(html: str | None) -> tuple[bool, list[str]]:
    if not html:
        return False, []
    handler = _BodyAnchors()
    parser = xml.sax.make_parser()
    parser.setFeature(xml.sax.handler.feature_namespaces, False)
    parser.setFeature(xml.sax.handler.feature_external_ges, False)
    parser.setFeature(xml.sax.handler.feature_external_pes, False)
    parser.setContentHandler(handler)
    source = xml.sax.xmlreader.InputSource()
    source.setByteStream(io.BytesIO(html.encode("utf-8")))
    source.setEncoding("UTF-8")
    try:
        parser.parse(source)
    except xml.sax.SAXException:
        return False, []
    return True, handler.hrefs


def split_record(value: str | None) -> tuple[str, str] | str:
    """(page, html) for a record, else the rejection reason."""
    if value is None or value == "":
        return "empty"
    if ":" not in value:
        return "no_delimiter"
    page, html = value.split(":", 1)
    if page == "":
        return "empty_name"
    if "~" in page:
        return "tilde_name"
    return page, html


class DumpModel:
    """Everything the dump jobs compute, from ``[(line_id, shard, value), ...]``."""

    def __init__(self, rows: list[tuple[int, str, str]]):
        self.rows = rows
        self.records: list[tuple[int, str, str]] = []
        self.rejected: dict[int, str] = {}
        for line_id, _shard, value in rows:
            got = split_record(value)
            if isinstance(got, str):
                self.rejected[line_id] = got
            else:
                self.records.append((line_id, got[0], got[1]))
        self.parsed = {line_id: (page, *parse_page(html)) for line_id, page, html in self.records}
        self.nodes = Counter(page for _, page, _ in self.records)
        self.occurrences: Counter = Counter()
        for page, _ok, hrefs in self.parsed.values():
            for href in hrefs:
                dst = target_of(href)
                if dst is not None:
                    self.occurrences[(page, dst)] += 1
        self.edges = {(s, d) for (s, d) in self.occurrences if s != d and d in self.nodes}
        self.adjacency = {page: [] for page in self.nodes}
        for s, d in self.edges:
            self.adjacency[s].append(d)
        for links in self.adjacency.values():
            links.sort(key=lambda x: x.encode("utf-8"))

    def report(self) -> dict[str, int]:
        linked_to = {d for _, d in self.edges}
        occ = self.occurrences
        return {
            "n_lines": len(self.rows),
            "n_empty_lines": sum(1 for _, _, v in self.rows if not v),
            "n_records": len(self.records),
            "n_malformed": sum(1 for _, ok, _ in self.parsed.values() if not ok),
            "n_nodes": len(self.nodes),
            "n_links": sum(occ.values()),
            "n_self_links": sum(n for (s, d), n in occ.items() if s == d),
            "n_missing_targets": sum(n for (s, d), n in occ.items() if d not in self.nodes),
            "n_edges": len(self.edges),
            "n_dangling": sum(1 for links in self.adjacency.values() if not links),
            "n_no_inlinks": sum(1 for p in self.nodes if p not in linked_to),
        }

    def unlinked(self) -> dict[str, str]:
        any_ok = defaultdict(bool)
        for page, ok, _ in self.parsed.values():
            any_ok[page] |= ok
        has_target = {s for (s, _d) in self.occurrences}
        out = {}
        for page, links in self.adjacency.items():
            if links:
                continue
            out[page] = "malformed" if not any_ok[page] else ("no_targets" if page not in has_target else "all_dropped")
        return out

    def missing(self) -> dict[str, tuple[int, int]]:
        out: dict[str, list] = {}
        for (s, d), n in self.occurrences.items():
            if d not in self.nodes:
                entry = out.setdefault(d, [0, set()])
                entry[0] += n
                entry[1].add(s)
        return {d: (n, len(srcs)) for d, (n, srcs) in out.items()}


def pagerank(adjacency: dict[str, list[str]], start: dict[str, float] | None = None, steps: int = 10,
             damping: float = 0.85) -> tuple[dict[str, float], list[tuple[float, float, float]]]:
    """Ranks after ``steps`` steps and per-step (l1, max, sum); lists ranked as written."""
    n = len(adjacency)
    if n == 0:
        return {}, []
    ranks = dict(start) if start is not None else {p: 1.0 / n for p in adjacency}
    history = []
    for _ in range(steps):
        dangling = math.fsum(ranks[p] for p, links in adjacency.items() if not links)
        inbound: dict[str, list[float]] = defaultdict(list)
        for p, links in adjacency.items():
            for d in links:
                inbound[d].append(ranks[p] / len(links))
        new = {p: 0.15 / n + damping * (math.fsum(inbound.get(p, [])) + dangling / n) for p in adjacency}
        changes = [abs(new[p] - ranks[p]) for p in adjacency]
        history.append((math.fsum(changes), max(changes), math.fsum(new.values())))
        ranks = new
    return ranks, history


def read_snapshot(rows: list[tuple[int, str, str]], with_rank: bool):
    """(valid pages {page: (links, rank)}, {line_id: reason}) of a saved snapshot."""
    number = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")
    reasons: dict[int, str] = {}
    first: dict[str, int] = {}
    for line_id, _shard, value in sorted(rows):
        if value == "":
            reasons[line_id] = "empty"
        elif value in first:
            reasons[line_id] = "repeat"
        else:
            first[value] = line_id
    parsed = {}
    for value, line_id in first.items():
        fields = value.split("~~")
        page = fields[0]
        if with_rank:
            rank = None
            if number.match(fields[-1]):
                rank = float(fields[-1])
                if math.isinf(rank):
                    rank = None
            if len(fields) < 2:
                reasons[line_id] = "too_few_fields"
            elif page == "":
                reasons[line_id] = "empty_page"
            elif rank is None:
                reasons[line_id] = "bad_rank"
            else:
                parsed[line_id] = (page, [f for f in fields[1:-1] if f], rank)
        else:
            if page == "":
                reasons[line_id] = "empty_page"
            else:
                parsed[line_id] = (page, [f for f in fields[1:] if f], None)
    per_page = Counter(page for page, _, _ in parsed.values())
    pages = {}
    for line_id, (page, links, rank) in parsed.items():
        if per_page[page] > 1:
            reasons[line_id] = "conflict"
        else:
            pages[page] = (links, rank)
    return pages, reasons
