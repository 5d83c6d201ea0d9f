"""Properties on random graphs: mass, lower bound, cleaning laws, format round trips.

The page names and links are generated, not real.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute import pagerank as brute_pagerank
from rankloom.operators import rank as R
from rankloom.plans import dump as D
from rankloom.sources.sinks import adjacency_lines, ranked_lines
from rankloom.sources.snapshots import valid_pages

NAMES = st.sampled_from(["A", "B", "C", "D", "E", "F", "Ghost", "a b", "Ünï"])
GRAPHS = st.dictionaries(NAMES, st.lists(NAMES, max_size=6), min_size=1, max_size=7)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _dump_rows(graph):
    rows = []
    for i, (page, targets) in enumerate(sorted(graph.items())):
        anchors = "".join(f'<a href="./{t}.html"/>' for t in targets)
        rows.append((i, "s", f'{page}:<div id="bodyContent">{anchors}</div>'))
    return rows


@SLOW
@given(graph=GRAPHS)
def test_ranks_are_a_distribution_with_a_floor(spark, graph):
    lines = spark.createDataFrame(_dump_rows(graph), "line_id BIGINT, shard STRING, value STRING")
    adjacency = D.link_graph(D.parse_dump(lines))
    rows = D.rank_graph(adjacency).ranks.collect()
    n = len(graph)
    assert len(rows) == n
    assert math.fsum(r.rank for r in rows) == pytest_approx(1.0)
    assert all(r.rank >= 0.15 / n - 1e-15 for r in rows)
    clean = {p: sorted({t for t in ts if t != p and t in graph}, key=str.encode) for p, ts in graph.items()}
    expected, _ = brute_pagerank(clean)
    for r in rows:
        assert math.isclose(r.rank, expected[r.page], rel_tol=1e-9)


@SLOW
@given(graph=GRAPHS)
def test_cleaning_is_idempotent_and_text_round_trips(spark, graph):
    lines = spark.createDataFrame(_dump_rows(graph), "line_id BIGINT, shard STRING, value STRING")
    adjacency = D.link_graph(D.parse_dump(lines))
    first = {r.page: list(r.links) for r in adjacency.collect()}
    reread = valid_pages(_with_ids(spark, adjacency_lines(adjacency)), with_rank=False)
    assert {r.page: list(r.links) for r in reread.collect()} == first
    rebuilt = D.link_graph(D.parse_dump(spark.createDataFrame(_dump_rows(first), "line_id BIGINT, shard STRING, value STRING")))
    assert {r.page: list(r.links) for r in rebuilt.collect()} == first

    ranked = R.init_ranks(adjacency, len(first))
    back = valid_pages(_with_ids(spark, ranked_lines(ranked)), with_rank=True).collect()
    assert {r.page: (list(r.links), r.rank) for r in back} == {p: (l, 1.0 / len(first)) for p, l in first.items()}


def _with_ids(spark, lines):
    rows = [(i, "s", r.value) for i, r in enumerate(lines.collect())]
    return spark.createDataFrame(rows, "line_id BIGINT, shard STRING, value STRING")


def pytest_approx(value):
    import pytest

    return pytest.approx(value, abs=1e-9)
