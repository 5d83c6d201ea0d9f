"""Saved-snapshot jobs against the brute-force model, on real and odd tables."""

from __future__ import annotations

import math

import pytest

from brute import pagerank, read_snapshot
from table_reader import table_rows
from rankloom.plans import snapshot_queries as Q

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _rows(tables_dir, name):
    return table_rows(tables_dir, name, ["line_id", "shard", "value"])


def test_invalid_lines(spark, tables):
    for name, query, with_rank in (
        ("graph_snapshot", Q.invalid_graph_lines, False),
        ("rank_snapshot", Q.invalid_rank_lines, True),
    ):
        _, reasons = read_snapshot(_rows(tables, name), with_rank)
        got = {r.line_id: r.reason for r in query(spark, tables).collect()}
        assert got == reasons, name


def test_init_ranks_and_out_degrees(spark, tables):
    pages, _ = read_snapshot(_rows(tables, "graph_snapshot"), False)
    rows = Q.init_ranks(spark, tables).collect()
    assert {r.page: list(r.links) for r in rows} == {p: links for p, (links, _) in pages.items()}
    assert all(r.rank == 1.0 / len(pages) for r in rows)
    assert math.fsum(r.rank for r in rows) == pytest.approx(1.0, abs=1e-12)
    degrees = {r.page: (r.out_degree, r.is_dangling) for r in Q.out_degrees(spark, tables).collect()}
    assert degrees == {p: (len(links), not links) for p, (links, _) in pages.items()}


def test_rank_saved_graph(spark, tables):
    pages, _ = read_snapshot(_rows(tables, "graph_snapshot"), False)
    adjacency = {p: [d for d in links] for p, (links, _) in pages.items()}
    # Shares to names without a line are lost: keep them in the lists (degree as
    # written) but never give those names a rank.
    expected = _rank_as_written(adjacency, None, 10)
    got = {r.page: r.rank for r in Q.rank_saved_graph(spark, tables).collect()}
    assert set(got) == set(expected)
    for page, rank in expected.items():
        assert got[page] == pytest.approx(rank, rel=1e-9, abs=1e-15)


def _rank_as_written(adjacency, start, steps):
    n = len(adjacency)
    ranks = dict(start) if start else {p: 1.0 / n for p in adjacency}
    for _ in range(steps):
        dangling = math.fsum(ranks[p] for p, links in adjacency.items() if not links)
        inbound = {}
        for p, links in adjacency.items():
            for d in links:
                inbound.setdefault(d, []).append(ranks[p] / len(links))
        ranks = {p: 0.15 / n + 0.85 * (math.fsum(inbound.get(p, [])) + dangling / n) for p in adjacency}
    return ranks


def test_resume_and_single_step(spark, tables):
    pages, _ = read_snapshot(_rows(tables, "rank_snapshot"), True)
    adjacency = {p: links for p, (links, _) in pages.items()}
    start = {p: rank for p, (_, rank) in pages.items()}
    final = _rank_as_written(adjacency, start, 3)
    got = {r.page: r.rank for r in Q.resume_ranking(spark, tables).collect()}
    assert set(got) == set(final)
    for page, rank in final.items():
        assert got[page] == pytest.approx(rank, rel=1e-9, abs=1e-15)
    one = _rank_as_written(adjacency, start, 1)
    stepped = {r.page: r.rank for r in Q.pagerank_step(spark, tables).collect()}
    for page, rank in one.items():
        assert stepped[page] == pytest.approx(rank, rel=1e-9, abs=1e-15)
    n = len(pages)
    assert min(stepped.values()) >= 0.15 / n - 1e-15
    sample = Q.sample_rank_deltas(spark, tables).collect()
    expected_count = 0.002 * n
    assert abs(len(sample) - expected_count) <= 4 * math.sqrt(expected_count) + 3
    for r in sample:
        assert r.rank == pytest.approx(one[r.page], rel=1e-9)
        assert r.delta == pytest.approx(one[r.page] - start[r.page], abs=1e-9 * start[r.page] + 1e-15)


def test_rank_shares(spark, tables):
    pages, _ = read_snapshot(_rows(tables, "rank_snapshot"), True)
    contribs = {}
    for p, (links, rank) in pages.items():
        for d in set(links):
            contribs[(p, d)] = rank * links.count(d) / len(links)
    got = {(r.src, r.dst): r.contrib for r in Q.rank_contributions(spark, tables).collect()}
    assert set(got) == set(contribs)
    for key, value in contribs.items():
        assert got[key] == pytest.approx(value, rel=1e-12)
    inbound = {}
    for (_, d), c in contribs.items():
        inbound.setdefault(d, []).append(c)
    got_in = {r.page: r.in_sum for r in Q.sum_inbound(spark, tables).collect()}
    assert set(got_in) == set(inbound)
    for page, parts in inbound.items():
        assert got_in[page] == pytest.approx(math.fsum(parts), rel=1e-9)
    attached = {r.page: (list(r.links), r.rank, r.in_sum) for r in Q.attach_inbound(spark, tables).collect()}
    assert set(attached) == set(pages)
    for p, (links, rank) in pages.items():
        assert attached[p][0] == links and attached[p][1] == rank
        assert attached[p][2] == pytest.approx(math.fsum(inbound.get(p, [])), rel=1e-9, abs=0.0)


def test_dangling_and_top(spark, tables):
    pages, _ = read_snapshot(_rows(tables, "rank_snapshot"), True)
    row = Q.dangling_mass(spark, tables).collect()[0]
    assert row.num_pages == len(pages)
    assert row.n_dangling == sum(1 for links, _ in pages.values() if not links)
    assert row.dangling_mass == pytest.approx(math.fsum(r for links, r in pages.values() if not links), rel=1e-12)
    assert row.total_rank == pytest.approx(math.fsum(r for _, r in pages.values()), rel=1e-12)
    top = [(r.page, r.rank) for r in Q.top_pages_report(spark, tables).collect()]
    ordered = sorted(((p, r) for p, (_, r) in pages.items()), key=lambda pr: (-pr[1], pr[0].encode("utf-8")))
    assert top == ordered[:101]


def test_brute_pagerank_matches_fixture():
    # Five-page graph after cleaning; expected values are exact-arithmetic results.
    adjacency = {"A": ["B", "C"], "B": ["C"], "C": ["A", "D"], "D": [], "E": []}
    ranks, _ = pagerank(adjacency, steps=10)
    assert ranks["C"] == pytest.approx(0.317692917697, abs=1e-12)
    assert ranks["E"] == pytest.approx(0.080213238527, abs=1e-12)
