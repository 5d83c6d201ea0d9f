"""Text formats, compressed input, file-to-file jobs and restarts.

Dumps here are small made-up pages written to a fresh scratch folder.
"""

from __future__ import annotations

import bz2
import os
import tempfile

import pytest

from rankloom.plans import dump as D
from rankloom.plans.jobs import rank_dump_files, resume_from_snapshot
from rankloom.sources.snapshots import valid_pages
from rankloom.sources.text import read_lines
from rankloom.streaming import current_adjacency, start_dump_graph_stream


def _page(name, targets):
    anchors = "".join(f'<a href="../x/{t}.html"/>' for t in targets)
    return f'{name}:<html><div id="bodyContent">{anchors}</div></html>'


DUMP = [
    _page("A", ["B", "C", "C"]),
    _page("B", ["C", "Missing"]),
    _page("C", ["A"]),
    "",
    "Talk~A:<p/>",
    "D:<p>unclosed",
    _page("E", ["E", "A"]),
]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write_dump(folder, lines, compressed):
    os.makedirs(folder)
    half = len(lines) // 2
    for i, part in enumerate((lines[:half], lines[half:])):
        text = "\n".join(part) + "\n"
        if compressed:
            with bz2.open(f"{folder}/part-{i}.txt.bz2", "wt", encoding="utf-8") as out:
                out.write(text)
        else:
            with open(f"{folder}/part-{i}.txt", "w", encoding="utf-8") as out:
                out.write(text)


@pytest.mark.parametrize("compressed", [False, True])
def test_whole_job_on_text_dump(spark, scratch, compressed):
    _write_dump(f"{scratch}/dump", DUMP, compressed)
    work = f"{scratch}/work"
    top = {r.page: r.rank for r in rank_dump_files(spark, f"{scratch}/dump", work).collect()}
    assert set(top) == {"A", "B", "C", "D", "E"}

    adjacency = sorted(l.value for l in spark.read.text(f"{work}/output").collect())
    assert adjacency == ["A~~B~~C", "B~~C", "C~~A", "D", "E~~A"]
    for step in range(0, 11):
        assert spark.read.text(f"{work}/output{step}").count() == 5
    samples = spark.read.parquet(f"{work}/rank_samples")
    assert samples.columns == ["step", "page", "rank", "delta"]

    report = [l.value for l in spark.read.text(f"{work}/top100_Pages").collect()]
    assert len(report) == 5
    pages = [line.split("   ")[0] for line in report]
    ranks = [float(line.split("   ")[1]) for line in report]
    assert ranks == sorted(ranks, reverse=True)
    assert dict(zip(pages, ranks)) == pytest.approx(top, rel=0, abs=0)

    # The last snapshot parses back to exactly the final ranks.
    saved = valid_pages(read_lines(spark, f"{work}/output10"), with_rank=True)
    assert {r.page: r.rank for r in saved.collect()} == top


def test_adjacency_round_trip(spark, scratch):
    _write_dump(f"{scratch}/dump", DUMP, False)
    work = f"{scratch}/work"
    rank_dump_files(spark, f"{scratch}/dump", work, iterations=1)
    graph = {r.page: list(r.links) for r in D.link_graph(D.parse_dump(read_lines(spark, f"{scratch}/dump"))).collect()}
    again = {r.page: list(r.links) for r in valid_pages(read_lines(spark, f"{work}/output"), with_rank=False).collect()}
    assert again == graph


def test_resume_restarts_from_newest_complete_snapshot(spark, scratch):
    _write_dump(f"{scratch}/dump", DUMP, False)
    first = f"{scratch}/first"
    full = {r.page: r.rank for r in rank_dump_files(spark, f"{scratch}/dump", first).collect()}

    work = f"{scratch}/resume"
    resumed = {r.page: r.rank for r in resume_from_snapshot(spark, f"{first}/output7", work, saved_step=7).collect()}
    assert resumed == pytest.approx(full, rel=1e-12)
    # A second run finds output10 complete and reports the same result.
    again = {r.page: r.rank for r in resume_from_snapshot(spark, f"{first}/output7", work, saved_step=7).collect()}
    assert again == resumed


def test_resume_starts_anew_when_its_input_was_replaced(spark, scratch):
    _write_dump(f"{scratch}/dump", DUMP, False)
    rank_dump_files(spark, f"{scratch}/dump", f"{scratch}/first", iterations=2)
    saved = f"{scratch}/saved"

    def resumed(work):
        return {r.page: r.rank for r in resume_from_snapshot(spark, saved, f"{scratch}/{work}", saved_step=7, final_step=8).collect()}

    spark.read.text(f"{scratch}/first/output2").write.text(saved)
    before = resumed("work")
    spark.read.text(f"{scratch}/first/output0").write.mode("overwrite").text(saved)
    after = resumed("work")
    assert after != before
    assert after == resumed("other")


def test_stream_restart_neither_loses_nor_double_counts(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    lines = [line for line in DUMP if line]
    schema = "value STRING"

    def land(index, part):
        spark.createDataFrame([(v,) for v in part], schema).coalesce(1).write.parquet(f"{landing}/part{index}")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        query = start_dump_graph_stream(stream, f"{scratch}/events", f"{scratch}/state", trigger={"availableNow": True})
        query.awaitTermination()

    land(0, lines[:2])
    run()
    partial = {r.page: list(r.links) for r in current_adjacency(spark, f"{scratch}/events").collect()}
    assert partial == {"A": ["B"], "B": []}
    land(1, lines[2:])
    land(2, lines[:1])
    run()
    final = {r.page: list(r.links) for r in current_adjacency(spark, f"{scratch}/events").collect()}
    assert current_adjacency(spark, f"{scratch}/no-such-stream").collect() == []
    batch = {r.page: list(r.links) for r in D.link_graph(D.parse_dump(spark.createDataFrame([(v,) for v in DUMP], schema))).collect()}
    assert final == batch


def test_stream_keeps_no_state_of_the_links_it_has_read(spark, scratch):
    lines = [line for line in DUMP if line]
    for index in range(3):  # every line lands three times
        spark.createDataFrame([(v,) for v in lines], "value STRING").coalesce(1).write.parquet(f"{scratch}/landing/part{index}")
    stream = spark.readStream.schema("value STRING").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing/*")
    query = start_dump_graph_stream(stream, f"{scratch}/events", f"{scratch}/state", trigger={"availableNow": True})
    query.awaitTermination()
    batches = [progress for progress in query.recentProgress if progress.numInputRows]
    assert len(batches) == 3
    assert not any(progress.stateOperators for progress in batches)
    got = current_adjacency(spark, f"{scratch}/events").collect()
    assert sorted((r.page, list(r.links)) for r in got) == [("A", ["B", "C"]), ("B", ["C"]), ("C", ["A"]), ("D", []), ("E", ["A"])]


def test_build_graph_and_top_report_files(spark, scratch):
    from rankloom.plans.jobs import build_graph_files, top_report_files

    _write_dump(f"{scratch}/dump", DUMP, True)
    assert build_graph_files(spark, f"{scratch}/dump", f"{scratch}/adjacency") == 5
    assert sorted(l.value for l in spark.read.text(f"{scratch}/adjacency").collect()) == [
        "A~~B~~C", "B~~C", "C~~A", "D", "E~~A"
    ]
    work = f"{scratch}/work"
    top = {r.page: r.rank for r in rank_dump_files(spark, f"{scratch}/dump", work, iterations=2).collect()}
    report = top_report_files(spark, f"{work}/output2", f"{scratch}/report", k=3).collect()
    assert [r.page for r in report] == [p for p, _ in sorted(top.items(), key=lambda kv: (-kv[1], kv[0]))][:3]
    assert len(spark.read.text(f"{scratch}/report/top100_Pages").collect()) == 3


def test_stream_from_landing_text_files(spark, scratch):
    from rankloom.streaming import dump_file_stream

    _write_dump(f"{scratch}/landing", DUMP, True)
    stream = dump_file_stream(spark, f"{scratch}/landing")
    query = start_dump_graph_stream(stream, f"{scratch}/events", f"{scratch}/state", trigger={"availableNow": True})
    query.awaitTermination()
    got = {r.page: list(r.links) for r in current_adjacency(spark, f"{scratch}/events").collect()}
    assert got == {"A": ["B", "C"], "B": ["C"], "C": ["A"], "D": [], "E": ["A"]}


def test_links_wait_for_their_targets(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    lines = [line for line in DUMP if line]
    schema = "value STRING"

    def land_and_run(index, part):
        spark.createDataFrame([(v,) for v in part], schema).coalesce(1).write.parquet(f"{landing}/part{index}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        start_dump_graph_stream(stream, f"{scratch}/graph", f"{scratch}/state", trigger={"availableNow": True}).awaitTermination()
        return {r.page: list(r.links) for r in current_adjacency(spark, f"{scratch}/graph").collect()}

    # A links to B and C, which arrive later.
    assert land_and_run(0, lines[:1]) == {"A": []}
    assert land_and_run(1, lines[1:2])["A"] == ["B"]
    batch = {r.page: list(r.links) for r in D.link_graph(D.parse_dump(spark.createDataFrame([(v,) for v in DUMP], schema))).collect()}
    assert land_and_run(2, lines[2:]) == batch
