"""Building the link graph while dump files land.

Every dump line is turned into graph events in one pass: one ``node`` event for the
record's name and one ``link`` event per other page that its body links to.  Spark's own
file sink appends them to a Parquet table.  The sink records which files belong to
finished batches, so a restart neither loses nor repeats an event, and readers never see
half a batch.  A batch needs no shuffle and no state from earlier ones, so its cost depends
only on the lines that it reads.

The graph follows from that table at any time: a link is an edge once its target is a
node, whichever came first, and events of a line or name that landed again change nothing.  After the last batch it is exactly the batch graph of the
whole dump.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankloom.functions.body_links import body_links
from rankloom.functions.hrefs import resolved_targets
from rankloom.operators import graph as G
from rankloom.operators.records import split_page_records

EVENT_SCHEMA = "kind STRING, src STRING, dst STRING"


def graph_events(lines: DataFrame) -> DataFrame:
    """``(kind, src, dst)`` events of dump lines (batch or streaming), each once per record."""
    records = split_page_records(lines, keep=())
    parsed = records.select("page", body_links(F.col("html")).getField("hrefs").alias("hrefs"))

    def link_event(target: Column) -> Column:
        return F.struct(F.lit("link").alias("kind"), F.col("page").alias("src"), target.alias("dst"))

    node_event = F.struct(F.lit("node").alias("kind"), F.col("page").alias("src"), F.lit("").alias("dst"))
    link_events = F.transform(F.array_distinct(resolved_targets(F.col("hrefs"))), link_event)
    events = parsed.select(F.explode(F.concat(F.array(node_event), link_events)).alias("e"))
    flat = events.select("e.kind", "e.src", "e.dst")
    return flat.where((F.col("kind") == "node") | (F.col("dst") != F.col("src")))


def dump_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming dump lines ``(value)`` of the text files (plain or compressed) landing in a folder."""
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(landing_dir)


def append_to_table(
    rows: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None, query_name: str | None
) -> StreamingQuery:
    """Start appending a stream's rows to the Parquet table in ``table_dir``, each exactly once."""
    writer = rows.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def finished_rows(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The rows of all finished batches that a stream appended; none before the first."""
    try:
        return spark.read.schema(schema).parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def start_dump_graph_stream(
    lines: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start collecting the graph events of a streaming DataFrame of dump lines in ``table_dir``.

    ``checkpoint_dir`` keeps the source offsets, and must stay the same across restarts.  ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (e.g. ``{"availableNow": True}``).
    """
    return append_to_table(graph_events(lines), table_dir, checkpoint_dir, trigger, query_name)


def current_adjacency(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(page, links)`` of the graph as of the last finished batch."""
    events = finished_rows(spark, table_dir, EVENT_SCHEMA)
    nodes = G.distinct_pages(events.where("kind = 'node'").select(F.col("src").alias("page")))
    links = events.where("kind = 'link'").select("src", "dst")
    adjacency = G.build_adjacency(nodes, G.drop_missing_targets(links, nodes))
    # Few links are repeated, so they are dropped from the lists rather than by a shuffle of all links.
    return adjacency.select("page", F.array_distinct("links").alias("links"))
