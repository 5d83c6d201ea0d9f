"""Incremental jobs on Structured Streaming: the dump graph as dump files land, and
from a crawler's anchor log, how often and in which periods each edge was seen."""

from rankloom.streaming.anchor_edges import (
    anchor_links,
    current_edge_counts,
    current_link_periods,
    link_periods,
    start_anchor_edge_stream,
    supported_counts,
)
from rankloom.streaming.dump_graph import (
    current_adjacency,
    dump_file_stream,
    graph_events,
    start_dump_graph_stream,
)

__all__ = [
    "anchor_links",
    "current_adjacency",
    "current_edge_counts",
    "current_link_periods",
    "dump_file_stream",
    "graph_events",
    "link_periods",
    "start_anchor_edge_stream",
    "start_dump_graph_stream",
    "supported_counts",
]
