"""Record, parsing, link and ranking rules on small dumps built here.

All page names, HTML and links below are made up for the tests.
"""

from __future__ import annotations

import math

import pytest

from rankloom.functions.body_links import parse_body_hrefs
from rankloom.operators import rank as R
from rankloom.operators.extract import link_occurrences
from rankloom.operators.records import rejected_lines, split_page_records
from rankloom.plans import dump as D

LINK = '<a href="./A.html"/>'
DTD = '<!DOCTYPE html PUBLIC "-//X//Y" "x.dtd">'


def _lines(spark, values):
    rows = [(i, "shard-0", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id BIGINT, shard STRING, value STRING")


def test_dump_line_rules(spark):
    values = ["", "no delimiter", ":<html/>", "Talk~A:<html/>", "A:<p>x:y</p>", "B:", "Caf%C3%A9:<html/>", "A :<x/>"]
    lines = _lines(spark, values)
    records = {r.line_id: (r.page, r.html) for r in split_page_records(lines).collect()}
    assert records == {4: ("A", "<p>x:y</p>"), 5: ("B", ""), 6: ("Caf%C3%A9", "<html/>"), 7: ("A ", "<x/>")}
    rejected = {r.line_id: r.reason for r in rejected_lines(lines).collect()}
    assert rejected == {0: "empty", 1: "no_delimiter", 2: "empty_name", 3: "tilde_name"}


@pytest.mark.parametrize(
    "html, well_formed, count",
    [
        (f'<div id="bodyContent"><p><b>{LINK}</b></p>{LINK}</div>', True, 2),
        (f'<html>{LINK}<div id="bodyContent"/>{LINK}</html>', True, 0),
        ('<DIV id="BODYCONTENT"><A href="./A.html"/></DIV>', True, 1),
        (f'<div ID="bodyContent">{LINK}</div>', True, 0),
        ('<div id="bodyContent"><a HREF="./A.html"/><a name="x"/></div>', True, 0),
        (f'<html><div id="bodyContent">{LINK}</div><div id="bodyContent">{LINK}</div></html>', True, 2),
        (f'<div id="bodyContent"><div id="bodyContent">{LINK}</div>{LINK}</div>', True, 2),
        (f'<div id="bodyContent"><o:p/>{LINK}</div>', True, 1),
        (f'{DTD}<div id="bodyContent">&nbsp;{LINK}</div>', True, 1),
        (f'<div id="bodyContent">&nbsp;{LINK}</div>', False, 0),
        (f'<div id="bodyContent">{LINK}<br></div>', False, 0),
        (f'<div id="bodyContent">{LINK} a & b</div>', False, 0),
        (f'<div id="bodyContent">{LINK}</div>x', False, 0),
        ("", False, 0),
        (None, False, 0),
        ('<div id="bodyContent"><a href="./a&amp;b.html"/></div>', True, 1),
    ],
)
def test_strict_xml_body_links(html, well_formed, count):
    ok, hrefs = parse_body_hrefs(html)
    assert ok is well_formed
    assert len(hrefs) == count


def test_entities_resolved_in_hrefs():
    assert parse_body_hrefs('<div id="bodyContent"><a href="./a&amp;b.html"/></div>') == (True, ["./a&b.html"])


@pytest.mark.parametrize(
    "href, target",
    [
        ("../../articles/b/B.html", "B"),
        ("./Caf%C3%A9.html", "Café"),
        ("./a+b.html", "a b"),
        ("./C%2B%2B.html", "C++"),
        ("./a+%zz%20.html", "a+%zz%20"),
        ("./AC%2FDC.html", "DC"),
        ("./a~b/C.html", "C"),
        ("./a/.html", "a/"),
        ("./B.html%0A", "B"),
        ("./x%+1.html", "x%+1"),
        ("./User~B.html", None),
        ("./User%7EB.html", None),
        ("./B.html#top", None),
        ("./B.HTML", None),
        ("B.html", None),
        ("/a/B.html", None),
        ("http://example.com/B.html", None),
    ],
)
def test_href_targets(spark, href, target):
    html = f'<div id="bodyContent"><a href="{href}"/></div>'
    parsed = spark.createDataFrame([("S", html)], "page STRING, html STRING")
    from rankloom.operators.extract import extract_body_links

    got = [r.dst for r in link_occurrences(extract_body_links(parsed)).collect()]
    assert got == ([] if target is None else [target])


def _graph_dump(spark):
    # Five made-up pages; raw links A->B twice, A->C, A->A, B->C, B->Ghost, C->A, C->D, D->D.
    def page(name, targets):
        anchors = "".join(f'<a href="./{t}.html"/>' for t in targets)
        return f'{name}:<div id="bodyContent">{anchors}</div>'

    return _lines(
        spark,
        [page("A", ["B", "B", "C", "A"]), page("B", ["C", "Ghost"]), page("C", ["A", "D"]), page("D", ["D"]), "E:<p/>"],
    )


def test_five_page_graph_and_exact_ranks(spark):
    adjacency = D.link_graph(D.parse_dump(_graph_dump(spark)))
    assert {r.page: list(r.links) for r in adjacency.collect()} == {
        "A": ["B", "C"], "B": ["C"], "C": ["A", "D"], "D": [], "E": []
    }
    expected = {
        1: {"A": 0.183, "B": 0.183, "C": 0.353, "D": 0.183, "E": 0.098},
        2: {"A": 0.227795, "B": 0.155545, "C": 0.311095, "D": 0.227795, "E": 0.077770},
        10: {"A": 0.215229201938, "B": 0.171635439899, "C": 0.317692917697, "D": 0.215229201938, "E": 0.080213238527},
    }
    for steps, values in expected.items():
        run = D.rank_graph(adjacency, iterations=steps)
        got = {r.page: r.rank for r in run.ranks.collect()}
        for page, value in values.items():
            assert got[page] == pytest.approx(value, abs=1e-12)
    top = [r.page for r in R.top_k_pages(run.ranks, 2).collect()]
    assert top == ["C", "A"]
    assert R.top_k_pages(run.ranks, 50).count() == 5


def test_keep_missing_variant(spark):
    from rankloom.operators import graph as G

    parsed = D.parse_dump(_graph_dump(spark))
    graph = G.adjacency_with_missing(G.distinct_pages(parsed), link_occurrences(parsed))
    run = D.rank_graph(graph.select("page", "links"))
    got = {r.page: r.rank for r in run.ranks.collect()}
    assert got["Ghost"] == pytest.approx(0.153947706150, abs=1e-12)
    assert got["C"] == pytest.approx(0.231864194579, abs=1e-12)
    assert math.fsum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_degenerate_graphs(spark):
    empty = D.rank_graph(D.link_graph(D.parse_dump(_lines(spark, ["", "junk"]))))
    assert empty.num_pages == 0 and empty.ranks.count() == 0
    one = D.rank_graph(D.link_graph(D.parse_dump(_lines(spark, ["Only:<p/>"]))))
    assert [r.rank for r in one.ranks.collect()] == [pytest.approx(1.0)]
    cycle = _lines(spark, [f'{a}:<div id="bodyContent"><a href="./{b}.html"/></div>' for a, b in ("XY", "YZ", "ZX")])
    ranks = [r.rank for r in D.rank_graph(D.link_graph(D.parse_dump(cycle))).ranks.collect()]
    assert ranks == [pytest.approx(1 / 3, abs=1e-15)] * 3


def test_repeated_names_pool_links(spark):
    lines = _lines(
        spark,
        [
            'A:<div id="bodyContent"><a href="./B.html"/></div>',
            'A:<div id="bodyContent"><a href="./C.html"/></div>',
            "B:<p/>",
            "C:<bad",
        ],
    )
    adjacency = {r.page: list(r.links) for r in D.link_graph(D.parse_dump(lines)).collect()}
    assert adjacency == {"A": ["B", "C"], "B": [], "C": []}


def test_result_independent_of_row_order_and_partitions(spark):
    lines = _graph_dump(spark)
    base = {r.page: r.rank for r in D.rank_graph(D.link_graph(D.parse_dump(lines))).ranks.collect()}
    shuffled = lines.union(lines).repartition(3).orderBy("value", ascending=False)
    again = {r.page: r.rank for r in D.rank_graph(D.link_graph(D.parse_dump(shuffled))).ranks.collect()}
    assert again.keys() == base.keys()
    for page in base:
        assert again[page] == pytest.approx(base[page], abs=1e-12)


def test_ranking_by_ids_equals_ranking_by_names(spark):
    # Made-up saved lists with repeats, self-links and a name that has no line.
    graph = spark.createDataFrame(
        [("A", ["B", "B", "A", "Nowhere"]), ("B", ["C"]), ("C", ["A", "D"]), ("D", [])],
        "page STRING, links ARRAY<STRING>",
    )
    by_name = {r.page: (r.out_degree, r.rank) for r in D.rank_graph(graph, compact_ids=False).ranks.collect()}
    by_id = {r.page: (r.out_degree, r.rank) for r in D.rank_graph(graph, compact_ids=True).ranks.collect()}
    assert by_id.keys() == by_name.keys()
    for page, (degree, rank) in by_name.items():
        assert by_id[page][0] == degree
        assert by_id[page][1] == pytest.approx(rank, rel=1e-12)


def test_per_step_samples_match_the_steps(spark):
    # Made-up graph of 300 pages in a ring with chords; sampling every page checks the deltas.
    names = [f"p{i}" for i in range(300)]
    rows = [(n, [names[(i + 1) % 300], names[(i * 7) % 300]]) for i, n in enumerate(names)]
    graph = spark.createDataFrame(rows, "page STRING, links ARRAY<STRING>")
    steps = {}
    for n in (1, 2, 3):
        steps[n] = {r.page: r.rank for r in D.rank_graph(graph, iterations=n).ranks.collect()}
    run = D.rank_graph(graph, iterations=3, sample_rate=1.0)
    got = run.samples.collect()
    assert sorted({r.step for r in got}) == [1, 2, 3]
    for r in got:
        before = steps[r.step - 1][r.page] if r.step > 1 else 1 / 300
        assert r.rank == pytest.approx(steps[r.step][r.page], rel=1e-12)
        assert r.delta == pytest.approx(steps[r.step][r.page] - before, abs=1e-15)
    assert len(got) == 3 * 300
