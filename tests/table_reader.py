"""Read test tables without Spark."""

from __future__ import annotations

import pyarrow.parquet as pq


def table_rows(tables_dir: str, name: str, columns: list[str]) -> list[tuple]:
    """Rows of a Parquet test table, read without Spark."""
    table = pq.read_table(f"{tables_dir}/{name}.parquet", columns=columns)
    return list(zip(*[table.column(c).to_pylist() for c in columns]))
