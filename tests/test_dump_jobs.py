"""Dump jobs against the brute-force model, on real and odd tables."""

from __future__ import annotations

import math

import pytest

from brute import DumpModel, pagerank
from table_reader import table_rows
from rankloom.plans import dump_queries as Q

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    tables_dir = f"{data_root}/{request.param}"
    rows = table_rows(tables_dir, "page_dump", ["line_id", "shard", "value"])
    return tables_dir, DumpModel(rows)


def test_page_records_and_rejects(spark, case):
    tables_dir, model = case
    got = {r.line_id: (r.page, r.html) for r in Q.dump_page_records(spark, tables_dir).collect()}
    assert got == {line_id: (page, html) for line_id, page, html in model.records}
    rejected = {r.line_id: r.reason for r in Q.rejected_dump_lines(spark, tables_dir).collect()}
    assert rejected == model.rejected
    assert set(got).isdisjoint(rejected)


def test_extract_body_links(spark, case):
    tables_dir, model = case
    got = {r.line_id: (r.page, r.well_formed, list(r.hrefs)) for r in Q.extract_body_links(spark, tables_dir).collect()}
    assert got == {k: (p, ok, h) for k, (p, ok, h) in model.parsed.items()}


def test_nodes_and_count(spark, case):
    tables_dir, model = case
    got = {r.page: r.n_records for r in Q.dump_nodes(spark, tables_dir).collect()}
    assert got == dict(model.nodes)
    assert Q.count_pages(spark, tables_dir).collect()[0].num_pages == len(model.nodes)


def test_occurrences_edges_missing(spark, case):
    tables_dir, model = case
    occ = {(r.src, r.dst): r.n for r in Q.dump_link_occurrences(spark, tables_dir).collect()}
    assert occ == dict(model.occurrences)
    edges = {(r.src, r.dst) for r in Q.dump_edges(spark, tables_dir).collect()}
    assert edges == model.edges
    missing = {r.dst: (r.n_links, r.n_sources) for r in Q.missing_link_targets(spark, tables_dir).collect()}
    assert missing == model.missing()


def test_build_link_graph(spark, case):
    tables_dir, model = case
    got = {r.page: list(r.links) for r in Q.build_link_graph(spark, tables_dir).collect()}
    assert got == model.adjacency


def test_cleaning_report_and_unlinked(spark, case):
    tables_dir, model = case
    rows = Q.graph_cleaning_report(spark, tables_dir).collect()
    assert len(rows) == 1 and rows[0].asDict() == model.report()
    report = rows[0]
    assert report.n_self_links + report.n_missing_targets <= report.n_links
    assert report.n_edges <= report.n_links - report.n_self_links - report.n_missing_targets
    got = {r.page: r.reason for r in Q.unlinked_pages(spark, tables_dir).collect()}
    assert got == model.unlinked()


def test_dump_pagerank_and_report(spark, case):
    tables_dir, model = case
    expected, history = pagerank(model.adjacency)
    rows = Q.dump_pagerank(spark, tables_dir).collect()
    got = {r.page: r.rank for r in rows}
    assert set(got) == set(expected)
    for page, rank in expected.items():
        assert got[page] == pytest.approx(rank, rel=1e-9, abs=1e-15)
    assert {r.page: r.out_degree for r in rows} == {p: len(v) for p, v in model.adjacency.items()}
    n = len(expected)
    assert math.fsum(got.values()) == pytest.approx(1.0, abs=1e-9)
    assert min(got.values()) >= 0.15 / n - 1e-15

    top = Q.rank_pages(spark, tables_dir).collect()
    ordered = sorted(expected.items(), key=lambda kv: (-round(kv[1], 12), kv[0].encode("utf-8")))
    assert len(top) == min(101, n)
    assert [r.page for r in top] == [p for p, _ in ordered[: len(top)]]

    steps = Q.rank_deltas_by_step(spark, tables_dir).orderBy("step").collect()
    assert [r.step for r in steps] == list(range(1, 11))
    for r, (l1, mx, total) in zip(steps, history):
        assert r.l1_change == pytest.approx(l1, rel=1e-9, abs=1e-15)
        assert r.max_change == pytest.approx(mx, rel=1e-9, abs=1e-15)
        assert r.rank_sum == pytest.approx(total, abs=1e-9)
        assert r.max_change <= r.l1_change


def test_pagerank_keep_missing(spark, case):
    tables_dir, model = case
    nodes = set(model.nodes) | {d for (s, d) in model.occurrences if s != d}
    adjacency = {p: [] for p in nodes}
    for s, d in {(s, d) for (s, d) in model.occurrences if s != d}:
        adjacency[s].append(d)
    expected, _ = pagerank(adjacency)
    rows = Q.pagerank_keep_missing(spark, tables_dir).collect()
    assert {r.page: r.in_dump for r in rows} == {p: p in model.nodes for p in nodes}
    for r in rows:
        assert r.rank == pytest.approx(expected[r.page], rel=1e-9, abs=1e-15)
    assert math.fsum(r.rank for r in rows) == pytest.approx(1.0, abs=1e-9)


def test_id_keyed_ranking_with_snapshots(spark, data_root, tmp_path_factory):
    import tempfile

    from rankloom.plans import dump as D
    from rankloom.sources.text import read_table

    tables_dir = f"{data_root}/sf0.01"
    model = DumpModel(table_rows(tables_dir, "page_dump", ["line_id", "shard", "value"]))
    expected, _ = pagerank(model.adjacency)
    adjacency = D.link_graph(D.parse_dump(read_table(spark, tables_dir, "page_dump")))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = D.rank_graph(adjacency, compact_ids=True, snapshot_dir=work)
    got = {r.page: r.rank for r in run.ranks.collect()}
    assert got.keys() == expected.keys()
    for page, rank in expected.items():
        assert got[page] == pytest.approx(rank, rel=1e-9)
    last = {line.value.split("~~")[0]: float(line.value.split("~~")[-1]) for line in spark.read.text(f"{work}/output10").collect()}
    assert last == got
