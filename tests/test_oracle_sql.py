"""Saved-snapshot jobs against the DuckDB SQL kept beside their code."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pytest

import rankloom.plans
from rankloom.plans import snapshot_queries

SQL_DIR = Path(rankloom.plans.__file__).resolve().parent
TABLES = ("page_dump", "href_log", "graph_snapshot", "rank_snapshot")


def _norm(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def _same(left, right):
    left, right = sorted(map(_norm, left), key=repr), sorted(map(_norm, right), key=repr)
    assert len(left) == len(right)
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-15)
            else:
                assert x == y


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_snapshot_jobs_match_sql(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    files = sorted(SQL_DIR.glob("*.sql"))
    assert files
    for path in files:
        query = getattr(snapshot_queries, path.stem)
        got = [tuple(r) for r in query(spark, tables).collect()]
        _same(got, con.execute(path.read_text()).fetchall())
