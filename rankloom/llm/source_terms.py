"""Compare the vocabulary of a corpus's sources, language by language.

For each source, the report says how far its use of words is from every other source of
the same language, and which words it uses more than the language as a whole.

A corpus repeats few different chunks (runs of text between white space, without the
punctuation around them) very often, so the work is split there:

1. Map tasks count chunks per language and source.  Only these counts are shuffled.
2. Each globally distinct chunk is cut into its terms once, and the terms are joined back.
3. Terms are counted per source, and those of fewer than three documents are left out.  A
   chunk in one or two documents names them all by its first and last one, so the
   documents of a rare term can be told apart when it has several chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankloom.llm.text_units import Units, byte_set, sliced, utf8_parts
from rankloom.session import cut_lineage

# A run of ASCII letters and non-ASCII characters, once A-Z are in lower case.
TERM = r"[^\x00-\x60\x7B-\x7F]+"
LOWERED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
WHITE_SPACE = byte_set(b" \t\n\v\f\r")
# What is in no term; around a chunk it makes no difference.
NO_TERM = "".join(c for c in map(chr, range(128)) if not c.islower())
# A term is kept if at least three documents of its language hold it.  First and last
# documents tell no more than that, so the number is fixed.
LEAST_DOCUMENTS = 3
SHARE_UNIT = 1_000_000_000
BLOCK_CELLS = 1 << 20

CHUNKS = "lang string, source string, chunk string, n long, n_documents long, first long, last long"


def chunk_counts(documents: DataFrame) -> DataFrame:
    """``CHUNKS``: how often each source has each chunk, and in which documents.

    ``documents``: ``lang``, ``source``, ``row`` (a number of its own for every row) and
    ``text``.  Each source also has one empty chunk, which it never counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
            row = batch.column(2).to_numpy()
            data, offsets = utf8_parts(batch.column(3))
            units = Units(LOWERED[data], offsets, WHITE_SPACE)
            chunks = pc.ascii_trim(units.distinct.cast(pa.large_string()), NO_TERM).dictionary_encode()
            size = len(chunks.dictionary) + 1  # the last one is the empty chunk of every source
            held = np.repeat(np.arange(len(row)), np.diff(units.bounds)) * size + chunks.indices.to_numpy()[units.codes]
            held, times = np.unique(held, return_counts=True)  # by document and chunk
            held = np.concatenate([held, np.arange(len(row)) * size + size - 1])
            times = np.concatenate([times, np.zeros(len(row), np.int64)])
            document = held // size
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            place = group[document] * size + held % size
            order = np.argsort(place, kind="stable")
            place, document = place[order], document[order]
            starts = np.flatnonzero(np.diff(place, prepend=-1))
            group, chunk = place[starts] // size, place[starts] % size
            columns = [
                lang.dictionary.take(pa.array(group // len(source.dictionary))),
                source.dictionary.take(pa.array(group % len(source.dictionary))),
                pa.concat_arrays([chunks.dictionary, pa.array([""], pa.large_string())]).take(pa.array(chunk)).cast(pa.string()),
                pa.array(np.add.reduceat(times[order], starts)),
                pa.array(np.diff(np.append(starts, len(place)))),
                pa.array(np.minimum.reduceat(row[document], starts)),
                pa.array(np.maximum.reduceat(row[document], starts)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "chunk", "n", "n_documents", "first", "last"])

    counted = documents.select("lang", "source", "row", "text").mapInArrow(count, CHUNKS)
    return counted.groupBy("lang", "source", "chunk").agg(
        F.sum("n").alias("n"),
        F.sum("n_documents").alias("n_documents"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def usual_terms(found: DataFrame) -> DataFrame:
    """``(lang, source, term, n, lang_n)``: counts of terms in ``LEAST_DOCUMENTS`` documents of a language or more.

    ``found`` has one row for each term of each chunk of a source.  A document has one
    source, so the chunk in most documents gives a source's least number of them, and the
    sum over its chunks the largest.  Only where the two leave it open are documents compared.
    """
    per_source = found.groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.max("n_documents").alias("least"), F.sum("n_documents").alias("most")
    )
    of_term = Window.partitionBy("lang", "term")
    sums = {"lang_n": F.sum("n").over(of_term), "least": F.sum("least").over(of_term), "most": F.sum("most").over(of_term)}
    likely = cut_lineage(per_source.withColumns(sums).where(F.col("most") >= LEAST_DOCUMENTS), "terms")
    is_open = F.col("least") < LEAST_DOCUMENTS
    asked = likely.where(is_open).select("lang", "term").distinct()
    holders = found.join(asked, ["lang", "term"]).select("lang", "term", F.explode(F.array("first", "last")).alias("document")).distinct()
    enough = holders.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= LEAST_DOCUMENTS)
    settled = likely.where(~is_open).union(likely.where(is_open).join(enough, ["lang", "term"], "left_semi").select(likely.columns))
    return settled.select("lang", "source", "term", "n", "lang_n")


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share of all terms, in billionths, as if each had occurred once more; at least 1."""
    exact = (n + 1).cast("decimal(19,0)") * F.lit(SHARE_UNIT).cast("decimal(10,0)")
    in_long = F.call_function("div", (n + 1) * SHARE_UNIT, total + terms)  # quicker, where it can't overflow
    return F.when(n < SHARE_UNIT, in_long).otherwise(F.call_function("div", exact, (total + terms).cast("decimal(19,0)"))) + 1


def excess(p: Column, q: Column) -> Column:
    """How much the share ``p`` stands out where ``q`` is expected."""
    return F.call_function("div", (p - q) * (p - q), q)


def pair_sums(rows: DataFrame) -> DataFrame:
    """``(lang, one, other, value)``: the excess of each source over each other, summed over terms.

    ``rows`` has one row per term: ``lang``, ``absent`` (by source, the share of a term it
    does not have) and ``present`` (source number and share, where it has this one).  Map
    tasks sum over their terms, so no pair of sources is listed per term.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column(0).dictionary_encode()
            of_row = lang.indices.to_numpy()
            for code, name in enumerate(lang.dictionary):
                members = np.flatnonzero(of_row == code)
                absent = batch.column(1)[int(members[0])].values.to_numpy()
                sums = np.zeros((len(absent), len(absent)), np.int64)
                step = max(1, BLOCK_CELLS // len(absent))
                for i in range(0, len(members), step):
                    part = batch.column(2).take(pa.array(members[i : i + step]))
                    shares = np.tile(absent, (len(part), 1))
                    numbers, present = part.flatten().flatten()
                    term = np.repeat(np.arange(len(part)), pc.list_value_length(part).to_numpy())
                    shares[term, numbers.to_numpy()] = present.to_numpy()
                    for source in range(len(absent)):
                        beyond = shares[:, source : source + 1] - shares
                        sums[source] += (beyond * beyond // shares).sum(axis=0)
                one, other = np.indices(sums.shape).reshape(2, -1)
                columns = [pa.array([name.as_py()] * sums.size, pa.string()), pa.array(one), pa.array(other), pa.array(sums.ravel())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "one", "other", "value"])

    sums = rows.select("lang", "absent", "present").mapInArrow(add, "lang string, one long, other long, value long")
    return sums.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))


def source_divergence(
    documents: DataFrame, most_terms: int = 200, text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of a language apart.

    In part ``pair`` the items are all other sources of the language, the most different one
    first.  In part ``term`` they are terms that the source uses more than the language does,
    up to ``most_terms`` of them.  Equal values are ordered by item.

    Null texts, languages and sources count as empty.  Terms are runs of letters, with A-Z
    as a-z; those in fewer than three documents of a language are left out.  A source without
    any term is still compared.  Every row is a document of its own, repeated rows too, and
    an empty table gives an empty result.  Other columns are not read.
    """
    columns = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))]
    chunks = cut_lineage(chunk_counts(documents.select(*columns, F.monotonically_increasing_id().alias("row"))), "chunks")
    terms = chunks.select("chunk").distinct().select("chunk", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term"))
    found = cut_lineage(chunks.join(terms, "chunk").drop("chunk"), "found")

    counts = cut_lineage(usual_terms(found), "usual")
    n_terms = counts.select("lang", "term").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    in_lang = Window.partitionBy("lang")
    sources = chunks.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(n_terms, "lang", "left")
    sources = cut_lineage(
        sources.na.fill(0).withColumns(
            {"lang_total": F.sum("total").over(in_lang), "number": F.row_number().over(in_lang.orderBy("source")) - 1}
        ),
        "sources",
    )

    shares = counts.join(sources, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    expected = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    above = shares.withColumn("q", expected).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess(F.col("p"), F.col("q")).alias("value")
    )
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = above.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most_terms)

    # With no terms at all, nothing is counted and every pair is 0.
    numbered = F.sort_array(F.collect_list(F.struct("number", "source", share(F.lit(0), F.col("total"), F.col("terms")).alias("p"))))
    langs = sources.where("terms > 0").groupBy("lang").agg(numbered.alias("all")).select("lang", F.col("all.p").alias("absent"))
    present = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "p")).alias("present"))
    sums = pair_sums(present.join(langs, "lang"))
    ends = sources.select("lang", "source", F.col("number").alias("one"))
    pairs = ends.join(ends.toDF("lang", "item", "other"), "lang").where("one != other").join(sums, ["lang", "one", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    return pairs.withColumn("rank", F.row_number().over(best_first)).union(top)
