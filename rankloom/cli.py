"""Command line: run a ranking job with spark-submit or ``python -m rankloom``.

    python -m rankloom build-graph  DUMP_DIR  ADJACENCY_DIR
    python -m rankloom rank-dump    DUMP_DIR  WORK_DIR [--iterations 10] [--top 101]
    python -m rankloom rank-graph   GRAPH_DIR WORK_DIR [--iterations 10] [--top 101]
    python -m rankloom resume       RANKS_DIR WORK_DIR --saved-step 7 [--final-step 10]
    python -m rankloom top-report   RANKS_DIR WORK_DIR [--top 101]
    python -m rankloom stream-dump  LANDING_DIR GRAPH_DIR STATE_DIR

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory,
shuffle partitions and ``spark.checkpoint.dir`` (a folder on shared storage, needed
by the ranking loop) are set the usual way, e.g. with ``spark-submit --conf``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rankloom.operators.rank import ITERATIONS
from rankloom.plans.dump import TOP_K
from rankloom.plans.jobs import (
    build_graph_files,
    rank_dump_files,
    rank_graph_files,
    resume_from_snapshot,
    top_report_files,
)
from rankloom.streaming.dump_graph import dump_file_stream, start_dump_graph_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rankloom", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("rank-dump", "rank-graph"):
        cmd = commands.add_parser(name)
        cmd.add_argument("input")
        cmd.add_argument("work_dir")
        cmd.add_argument("--iterations", type=int, default=ITERATIONS)
        cmd.add_argument("--top", type=int, default=TOP_K)
    build = commands.add_parser("build-graph")
    build.add_argument("input")
    build.add_argument("output")
    report = commands.add_parser("top-report")
    report.add_argument("input")
    report.add_argument("work_dir")
    report.add_argument("--top", type=int, default=TOP_K)
    stream = commands.add_parser("stream-dump")
    stream.add_argument("landing_dir")
    stream.add_argument("graph_dir")
    stream.add_argument("state_dir")
    stream.add_argument("--files-per-batch", type=int, default=1)
    resume = commands.add_parser("resume")
    resume.add_argument("input")
    resume.add_argument("work_dir")
    resume.add_argument("--saved-step", type=int, required=True)
    resume.add_argument("--final-step", type=int, default=ITERATIONS)
    resume.add_argument("--top", type=int, default=TOP_K)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"rankloom {args.command}").getOrCreate()
    if args.command == "build-graph":
        print(build_graph_files(spark, args.input, args.output))
    elif args.command == "top-report":
        top_report_files(spark, args.input, args.work_dir, k=args.top)
    elif args.command == "stream-dump":
        lines = dump_file_stream(spark, args.landing_dir, args.files_per_batch)
        start_dump_graph_stream(lines, args.graph_dir, args.state_dir).awaitTermination()
    elif args.command == "rank-dump":
        rank_dump_files(spark, args.input, args.work_dir, iterations=args.iterations, k=args.top)
    elif args.command == "rank-graph":
        rank_graph_files(spark, args.input, args.work_dir, iterations=args.iterations, k=args.top)
    else:
        resume_from_snapshot(
            spark, args.input, args.work_dir, args.saved_step, final_step=args.final_step, k=args.top
        )


if __name__ == "__main__":
    main()
