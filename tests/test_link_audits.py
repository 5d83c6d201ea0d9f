"""Jobs that repair and explain the link graph, against the brute-force model."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from brute import DumpModel, pagerank, target_of
from table_reader import table_rows
from rankloom.plans import anchor_queries, dump_queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    tables_dir = f"{data_root}/{request.param}"
    return tables_dir, DumpModel(table_rows(tables_dir, "page_dump", ["line_id", "shard", "value"]))


def in_order(names):
    return sorted(names, key=lambda name: name.encode("utf-8"))


def test_lost_links_are_recovered(spark, case):
    tables_dir, model = case
    named = defaultdict(list)
    for page in model.nodes:
        named[(target_of(f"./{page}.html") or "").replace("_", " ").strip(" ")].append(page)
    expected = {}
    for (src, target), n in model.occurrences.items():
        name = target.replace("_", " ").strip(" ")
        if target in model.nodes or not name or len(named.get(name, [])) != 1:
            continue
        dst = named[name][0]
        if dst != src and (src, dst) not in model.edges:
            targets, total = expected.get((src, dst), ([], 0))
            expected[src, dst] = (in_order([*targets, target]), total + n)
    found = dump_queries.recover_lost_links(spark, tables_dir).collect()
    assert len(found) == len(expected)
    assert {(r.src, r.dst): (r.targets, r.n_links) for r in found} == expected


def test_ranks_are_explained(spark, case):
    tables_dir, model = case
    before, _ = pagerank(model.adjacency, steps=9)
    after, _ = pagerank(model.adjacency)
    amounts = defaultdict(dict)
    for src, dst in model.edges:
        amounts[dst][src] = 0.85 * before[src] / len(model.adjacency[src])
    found = {r.page: r for r in dump_queries.explain_ranks(spark, tables_dir).collect()}
    assert set(found) == set(after)
    for page, r in found.items():
        largest = max(amounts[page].values(), default=0.0)
        sources = in_order(q for q, amount in amounts[page].items() if amount >= largest * (1 - 1e-9))
        assert (r.n_inlinks, r.top_source) == (len(amounts[page]), sources[0] if sources else None)
        expected = (after[page], math.fsum(amounts[page].values()), largest)
        assert (r.rank, r.link_rank, r.top_amount) == pytest.approx(expected, rel=1e-9)


def test_labels_of_each_edge(spark, case):
    tables_dir, model = case
    expected = defaultdict(set)
    for src, href, text in table_rows(tables_dir, "href_log", ["src", "href", "anchor_text"]):
        dst = target_of(href) if src is not None and href is not None else None
        if dst in model.nodes and dst != src:
            label = (text or "").replace("\u200b", "").strip()
            expected[src, dst] |= {label} - {""}
    found = anchor_queries.anchor_text_labels(spark, tables_dir).collect()
    assert {(r.src, r.dst): r.labels for r in found} == {edge: in_order(labels) for edge, labels in expected.items()}
    assert len(found) == len(expected)
