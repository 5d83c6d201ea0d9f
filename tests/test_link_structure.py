"""Components and regions of the link graph against plain reachability."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from brute import DumpModel
from table_reader import table_rows
from rankloom.operators.structure import link_structure
from rankloom.plans import dump_queries


def reached(starts, links):
    found, waiting = set(starts), list(starts)
    while waiting:
        for page in links[waiting.pop()]:
            if page not in found:
                found.add(page)
                waiting.append(page)
    return found


def expected_structure(adjacency):
    forward = {p: [q for q in links if q in adjacency] for p, links in adjacency.items()}
    backward = {p: [] for p in forward}
    for p, links in forward.items():
        for q in links:
            backward[q].append(p)
    name = {}
    for p in sorted(forward, key=str.encode):
        if p not in name:
            name |= dict.fromkeys(reached([p], forward) & reached([p], backward), p)
    sizes = Counter(name.values())
    core = min(sizes, key=lambda c: (-sizes[c], c.encode()), default=None)
    inside = [p for p in name if name[p] == core]
    before, after = reached(inside, backward), reached(inside, forward)
    joined = reached(inside, {p: forward[p] + backward[p] for p in forward})
    regions = {}
    for p in name:
        if name[p] == core:
            regions[p] = "core"
        else:
            regions[p] = "in" if p in before else "out" if p in after else "tendril" if p in joined else "apart"
    return {(p, name[p], sizes[name[p]], regions[p]) for p in name}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_structure_of_the_dump(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    model = DumpModel(table_rows(tables_dir, "page_dump", ["line_id", "shard", "value"]))
    found = list(map(tuple, dump_queries.link_structure(spark, tables_dir).collect()))
    assert len(found) == len(set(found)) == len(model.nodes)
    assert set(found) == expected_structure(model.adjacency)


def test_structure_of_sparse_graphs(spark):
    # Few links, so there are long chains, several cycles and pages apart from all others.
    random = np.random.default_rng(1)
    pages = [f"p{i}" for i in range(60)]
    adjacency = {p: sorted({pages[j] for j in random.integers(0, 60, i % 3)} - {p}) for i, p in enumerate(pages)}
    adjacency |= {f"q{i}": [f"q{(i + 1) % 4}"] for i in range(4)} | {"r": ["q1", "nowhere"], "alone": []}
    graph = spark.createDataFrame(list(adjacency.items()), "page string, links array<string>")
    found = link_structure(graph)
    assert set(map(tuple, found.collect())) == expected_structure(adjacency)
    assert link_structure(graph.limit(0)).collect() == []
