"""Inputs and outputs: text dumps and snapshots, warehouse tables, text sinks."""

from rankloom.sources.sinks import write_adjacency, write_ranked, write_top_report
from rankloom.sources.snapshots import invalid_lines, read_adjacency, read_ranked, snapshot_entries, valid_pages
from rankloom.sources.text import read_lines, read_table

# A dump is read like any folder of text lines.
read_page_dump = read_lines

__all__ = [
    "invalid_lines",
    "read_adjacency",
    "read_page_dump",
    "read_ranked",
    "read_lines",
    "read_table",
    "snapshot_entries",
    "valid_pages",
    "write_adjacency",
    "write_ranked",
    "write_top_report",
]
