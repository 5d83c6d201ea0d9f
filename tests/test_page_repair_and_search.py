"""Links regained from malformed pages, and the search index, against plain Python versions."""

from __future__ import annotations

import re
import tracemalloc
import unicodedata
import xml.sax
from collections import Counter, defaultdict
from html.parser import HTMLParser

import pyarrow as pa
import pytest

from brute import DumpModel, _BodyAnchors, pagerank, target_of
from rankloom.functions.body_links import _parse_batch
from rankloom.functions.body_text import _read_batch, parse_body_text
from rankloom.functions.tag_soup import soup_hrefs
from rankloom.operators.search import top_pages_by_word
from rankloom.plans import dump_queries
from table_reader import table_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    tables_dir = f"{data_root}/{request.param}"
    return tables_dir, DumpModel(table_rows(tables_dir, "page_dump", ["line_id", "shard", "value"]))


class SoupLinks(HTMLParser):
    """The standard library's tolerant parser, which gives attribute names in lower case only."""

    def __init__(self, html):
        super().__init__()
        self.depth, self.hrefs = 0, []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        attrs = {name: value for name, value in attrs if re.search(rf"[\s\"']{name}\b", self.get_starttag_text())}
        if tag == "div" and (self.depth or (attrs.get("id") or "").lower() == "bodycontent"):
            self.depth += 1
        elif tag == "a" and self.depth and "href" in attrs:
            self.hrefs.append(attrs["href"] or "")

    def handle_startendtag(self, tag, attrs):
        if tag == "a":
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.depth -= tag == "div" and self.depth > 0


def test_links_of_malformed_pages(spark, case):
    tables_dir, model = case
    links = Counter()
    for line_id, page, html in model.records:
        if not model.parsed[line_id][1]:
            links.update((page, target_of(href)) for href in SoupLinks(html).hrefs)
    expected = {(s, d): n for (s, d), n in links.items() if d in model.nodes and s != d and (s, d) not in model.edges}
    found = dump_queries.salvage_malformed_pages(spark, tables_dir).collect()
    assert len(found) == len(expected) > 0
    assert {(r.src, r.dst): r.n_links for r in found} == expected


@pytest.mark.parametrize(
    ("body", "hrefs"),
    [
        ("<a href=x>&<br><A class='b' href = 'y' href=z>", ["x", "y"]),
        ("<a HREF=x><a href><a href=/><a href= >", ["", "/", ""]),
        ("<a href='?a=1&copy=2&amp;b&#233;&lt&notin;&copyx;&#x80;&#0;'>", ["?a=1&copy=2&bé<∉&copyx;€�"]),
        ("<!-- <a href=x> --><a href=1><!--><a href=2><!---><a href=3><!--x--!><a href=4>", ["1", "2", "3", "4"]),
        ("<script>'<a href=x>'</scripts></script ><style><a href=y></style><a href=z>", ["z"]),
        ("<script><!-- <script></script><a href=x> --></script><a href=y>", ["y"]),
        ("<script><!--></script><a href=x><script/><a href=y>", ["x", "y"]),
        ("<div/><div><a href=1></div><a href=2></div><a href=3><div id=BODYCONTENT><a href=4>", ["1", "2", "4"]),
        ("</><? <a href=x>1 < 2 <3></ a><a href=y><a title=\"'>'\"href=z><a href='cut off>", ["y", "z"]),
        ("", []),
    ],
)
def test_tags_as_browsers_read_them(body, hrefs):
    assert soup_hrefs(f"<a href=before><div id=bodyContent>{body}") == hrefs
    assert soup_hrefs(f"<div ID=bodyContent>{body.replace('id=BODY', 'id=')}") == []


class BodyText(_BodyAnchors):
    """The text inside body divisions, with a blank for each tag."""

    def __init__(self):
        super().__init__()
        self.text = []

    def startElement(self, name, attrs):
        super().startElement(name, attrs)
        self.text.append(" ")

    def endElement(self, name):
        super().endElement(name)
        self.text.append(" ")

    def characters(self, content):
        self.text.append(content if self.depth else "")


def words_of(text):
    return {word.lower() for word in "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text).split(" ")} - {""}


def test_search_index(spark, case):
    tables_dir, model = case
    pages = defaultdict(set)
    for line_id, page, html in model.records:
        handler = BodyText()
        if model.parsed[line_id][1]:
            # Comments and unknown entities join words here, so they become tags first.
            xml.sax.parseString(re.sub(r"<!--.*?-->", "<i/>", html, flags=re.S).encode(), handler)
        for word in words_of(page) | words_of("".join(handler.text)):
            pages[word].add(page)
    ranks, _ = pagerank(model.adjacency)
    found = defaultdict(list)
    for r in dump_queries.search_pages(spark, tables_dir).orderBy("word", "position").collect():
        found[r.word].append(r)
    assert set(found) == set(pages)
    for word, rows in found.items():
        best = sorted(pages[word], key=lambda p: (-float(f"{ranks[p]:.9g}"), p.encode()))[:10]
        assert [(r.position, r.page, r.n_pages) for r in rows] == [(i + 1, p, len(pages[word])) for i, p in enumerate(best)]
        assert [r.rank for r in rows] == pytest.approx([ranks[p] for p in best], rel=1e-9)


def test_body_text_separates_words():
    page = "<x>no<div id='bodyContent'>caf&#233;<b>s</b>a<!-- no -->b<?no?>c<![CDATA[d]]></div>no</x>"
    assert parse_body_text(page).split() == ["café", "s", "a", "b", "cd"]
    with_entity = "<!DOCTYPE x SYSTEM 'x.dtd'><div id='bodycontent'>a&nbsp;b</div>"
    assert parse_body_text(with_entity).split() == ["a", "b"]
    assert parse_body_text("<div id='bodycontent'>a&nbsp;b</div>") == parse_body_text(None) == ""


def test_ties_go_by_page_name(spark):
    words = spark.createDataFrame([(p, ["w"]) for p in "cabdb"], "page string, words array<string>")
    ranks = spark.createDataFrame([("a", 0.1), ("b", 0.1 + 1e-14), ("c", 0.3), ("d", 0.2)], "page string, rank double")
    found = top_pages_by_word(words, ranks, k=3).orderBy("position").collect()
    assert [(r.page, r.n_pages) for r in found] == [("c", 4), ("d", 4), ("a", 4)]
    assert top_pages_by_word(words.limit(0), ranks).collect() == []


@pytest.mark.parametrize("read_batch", [_parse_batch, _read_batch])
def test_a_batch_of_pages_is_not_held_as_python_objects(read_batch):
    page = f"<html><div id='bodyContent'><a href='./a.html'/>{'word ' * 4000}</div></html>"
    batch = pa.array([page, None, ""] * 1000)
    tracemalloc.start()
    result = read_batch(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(result) == len(batch) and result[:3].to_pylist() == result[-3:].to_pylist()
    assert peak < batch.nbytes / 4
