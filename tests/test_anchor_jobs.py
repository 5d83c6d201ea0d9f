"""Anchor-log jobs against the brute-force decoder and matcher."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from brute import target_of, url_decode
from table_reader import table_rows
from rankloom.plans import anchor_queries as Q
from rankloom.streaming import current_edge_counts, current_link_periods, start_anchor_edge_stream


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_and_resolve(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    rows = table_rows(tables, "href_log", ["anchor_id", "src", "href"])
    anchors = {a: (s, h) for a, s, h in rows if h is not None}
    got = {r.anchor_id: (r.src, r.href, r.decoded) for r in Q.decode_hrefs(spark, tables).collect()}
    assert got == {a: (s, h, url_decode(h)) for a, (s, h) in anchors.items()}
    resolved = {r.anchor_id: (r.src, r.dst) for r in Q.resolve_href_targets(spark, tables).collect()}
    expected = {a: (s, target_of(h)) for a, (s, h) in anchors.items() if target_of(h) is not None}
    assert resolved == expected
    assert all(dst and "~" not in dst for _, dst in resolved.values())


def test_link_periods_of_a_restarted_stream(spark, tmp_path):
    start = datetime(2026, 3, 1)
    week, tick = timedelta(days=7), timedelta(microseconds=1)
    # Made-up sightings of the edge A to B: two exactly a week apart share a period.
    moments = [start, start + week, start + 2 * week + tick, start + 3 * week]
    rows = [(i, "A", "./x/B.html", t) for i, t in enumerate(moments)]
    rows += [(0, *rows[0][1:]), (10, "A", "./x/C.html", start), (11, "A", "./x/A.html", start), (12, None, "./x/B.html", start)]
    last = (13, "Z", None, start + 4 * week)  # no link, but the log reaches that far
    late = (14, "A", "./x/B.html", start + 1.5 * week)
    schema = "anchor_id long, src string, href string, seen_at timestamp"
    nodes = spark.createDataFrame([("A",), ("B",)], "page string")

    def land_and_run(index, part):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{tmp_path}/landing/part{index}")
        log = spark.readStream.schema(schema).parquet(f"{tmp_path}/landing/*")
        start_anchor_edge_stream(log, f"{tmp_path}/seen", f"{tmp_path}/state", {"availableNow": True}).awaitTermination()
        found = current_link_periods(spark, f"{tmp_path}/seen", nodes).collect()
        return {(r.src, r.dst, r.first_seen, r.last_seen, r.n_anchors, r.is_open) for r in found}

    assert land_and_run(0, rows) == {("A", "B", moments[0], moments[1], 2, False), ("A", "B", moments[2], moments[3], 2, True)}
    # A late sighting joins the periods; the last one is now exactly a week old.
    assert land_and_run(1, [last, late, rows[1]]) == {("A", "B", moments[0], moments[3], 5, True)}
    assert current_edge_counts(spark, f"{tmp_path}/seen", nodes).collect() == [("A", "B", 5)]
