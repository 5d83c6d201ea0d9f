"""Physical plans: the shapes that keep the jobs cheap at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from rankloom.operators import rank as R
from rankloom.plans import dump as D


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _dump(spark):
    # Made-up pages: a small cycle with one dangling page.
    rows = [
        (1, "s", 'A:<div id="bodyContent"><a href="./B.html"/><a href="./C.html"/></div>'),
        (2, "s", 'B:<div id="bodyContent"><a href="./C.html"/></div>'),
        (3, "s", 'C:<div id="bodyContent"><a href="./A.html"/></div>'),
        (4, "s", "D:<p/>"),
    ]
    return spark.createDataFrame(rows, "line_id BIGINT, shard STRING, value STRING")


def test_top_k_is_bounded_take_ordered(spark):
    ranked = spark.range(1000).select(F.col("id").cast("string").alias("page"), F.rand(1).alias("rank"))
    assert "TakeOrderedAndProject" in _plan(R.top_k_pages(ranked, 101))


def test_step_has_one_exchange_and_no_broadcast(spark):
    adjacency = D.link_graph(D.parse_dump(_dump(spark)))
    table, n = R.prepare_graph(adjacency)
    ranks = table.select("page", "out_degree", F.lit(1.0 / n).alias("rank"))
    ranks, _ = R._write_ranks(ranks.withColumn("_previous", F.col("rank")), 0)
    step = R._advance(table, ranks, n, 0.0, R.DAMPING)
    step.write.format("noop").mode("overwrite").save()
    plan = step._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "Broadcast" not in plan
    assert "Bucketed: true" in plan


def test_html_is_parsed_once_then_read_from_checkpoint(spark):
    parsed = D.parse_dump(_dump(spark))
    plan = _plan(D.link_graph(parsed))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "html" not in parsed.columns


def test_step_plans_do_not_grow(spark):
    adjacency = D.link_graph(D.parse_dump(_dump(spark)))
    sizes = []

    def hook(step, ranks, stats):
        sizes.append(len(ranks._jdf.queryExecution().analyzed().toString()))

    R.pagerank(adjacency, iterations=4, on_step=hook)
    assert len(set(sizes)) == 1


def test_shares_are_split_without_a_shuffle(spark):
    rows = [("a", ["b", "c", "b", "b"], 0.5), ("b", [], 0.25), ("c", ["a", "nowhere"], 0.25)]
    ranked = spark.createDataFrame(rows, "page string, links array<string>, rank double")
    shares = R.rank_contributions(ranked)
    assert "Exchange" not in _plan(shares)
    found = {(r.src, r.dst): r.contrib for r in shares.collect()}
    assert found == {("a", "b"): 0.375, ("a", "c"): 0.125, ("c", "a"): 0.125, ("c", "nowhere"): 0.125}
    assert _plan(R.sum_inbound(shares)).count("Exchange") == 1


def test_equal_in_links_give_equal_ranks_and_no_step_is_left(spark):
    # Made-up pages: x0 to x3 are linked from the same 60 sources, whose ranks all differ.
    sources = [f"s{i}" for i in range(60)]
    rows = [(s, [f"x{j}" for j in range(4)] + sources[: i // 2]) for i, s in enumerate(sources)]
    rows += [(f"x{j}", []) for j in range(4)]
    graph = spark.createDataFrame(rows, "page string, links array<string>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    tables = {t.name for t in spark.catalog.listTables()}
    found = set()
    try:
        for partitions in (1, 3, 7):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            ranks = R.pagerank(graph.repartition(partitions + 1), iterations=5).collect()
            found.add(len({r.rank for r in ranks if r.page.startswith("x")}))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {1}
    assert len({t.name for t in spark.catalog.listTables()} - tables) == 3  # one result per run
