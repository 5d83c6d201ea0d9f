"""Exact top-k search by inner product: a k-nearest-neighbour join over Voronoi cells.

Every vector belongs to the cell of its nearest pivot.  A cell is summed up by its size
and radius, from which follow bounds on the product of a query with any vector in it.  The
bounds of all cells give each query a score that its k-th best surely reaches, and the
query is copied only to the cells that can beat it.  Cells are solved on their own, large
ones in blocks, and the blocks' best rows are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankloom.session import cut_lineage

PIVOTS = 64
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
# Doubles hold whole numbers exactly up to here.
EXACT_DOUBLES = 2.0**53


def scaled(vector: str, factor: int = 1024) -> Column:
    """Every component x of ``vector`` as the whole number floor(factor * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor))


def usable(vector: str) -> Column:
    """Whether ``vector`` is not null and holds only finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def matrix(vectors: pa.Array, width: int, kind: type = np.float64) -> np.ndarray:
    """The vectors as rows of numbers; a short one is filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy()
    if (sizes == width).all():
        return flat.reshape(len(vectors), width).astype(kind)
    rows = np.zeros((len(vectors), width), kind)
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows


def cells_to_search(
    points: np.ndarray, needed: np.ndarray, centres: np.ndarray, sizes: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """``(query, cell)``: the cells that can hold one of a query's best products.

    ``points`` are the queries, each of which is sure to find its best in any cells with
    ``needed`` vectors in all.  Cells have ``sizes``, and ``radii`` around their ``centres``.
    """
    middle = points @ centres.T
    slack = np.sqrt((points**2).sum(1))[:, None] * radii
    # Room for rounding, in proportion to what was added up.
    slack += 1e-9 * np.sqrt((points**2).sum(1))[:, None] * (1 + np.sqrt((centres**2).sum(1)))
    order = np.argsort(slack - middle, axis=1)  # best lower bound first
    enough = (np.cumsum(sizes[order], axis=1) >= needed[:, None]).argmax(axis=1)
    surely = np.take_along_axis(middle - slack, order, axis=1)[np.arange(len(points)), enough]
    surely[sizes.sum() < needed] = -np.inf
    return np.nonzero(middle + slack >= surely[:, None])


def top_products(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``(query_id, rank, key, score)``: each query's ``k`` vectors with the largest inner products.

    ``vector`` holds lists of whole numbers.  Queries are the rows where ``is_query``
    holds; each is compared with every row but those of its own ``key``.  Equal scores are
    ranked by the smaller key, and a query with fewer than ``k`` partners gets them all.
    Rows with a null key or vector take no part, a shorter vector counts as filled up with
    zeros, and repeated rows are separate partners.  A repeated query is answered once, and
    queries that share a key but not their vector are each answered and ranked on their own.  Products must fit 64-bit whole
    numbers.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).where("id is not null and vector is not null")
    pivots = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()
    extent = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    width = extent[0] or 0
    kind = np.float64 if width * float(extent[1] or 0) ** 2 < EXACT_DOUBLES else np.int64
    if not width:  # no vectors, or only empty ones, whose products are all 0
        width = 1
    centres = np.array([[*p[0], *[0] * (width - len(p[0]))] for p in pivots], np.float64).reshape(-1, width)
    if not len(centres):
        centres = np.zeros((1, width))
    shared = spark.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value
        for batch in batches:
            points = matrix(batch.column(1), width)
            apart = (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)
            cell = apart.argmin(axis=1)
            distance = np.sqrt(np.maximum(0, apart[np.arange(len(cell)), cell]))
            columns = [*batch.columns, pa.array(cell, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "asks", "cell", "distance"])

    schema = "id long, vector array<long>, asks boolean, cell int, distance double"
    placed = cut_lineage(rows.mapInArrow(assign, schema), "cells")
    # One row per pivot.
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("size"), F.max("distance").alias("radius")).collect()
    sizes, radii = np.zeros(len(centres), np.int64), np.full(len(centres), -np.inf)
    for r in cells:
        sizes[r["cell"]], radii[r["cell"]] = r["size"], r["radius"] + 1e-6 * (1 + r["radius"])

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = np.flatnonzero(sizes)
        for batch in batches:
            # These cells' members may include all rows of the query's own key.
            needed = k + batch.column(3).to_numpy()
            query, cell = cells_to_search(matrix(batch.column(1), width), needed, shared.value[full], sizes[full], radii[full])
            columns = [*[c.take(pa.array(query)) for c in batch.columns[:3]], pa.array(full[cell], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "query", "cell"])

    # Rows that share a key but not their vector are queries of their own, told apart by its hash.
    own = placed.groupBy("id").agg(F.count(F.lit(1)).alias("own"), F.max("asks").alias("asks")).where("asks").select("id", "own")
    distinct = placed.where("asks").select("id", "vector", F.xxhash64("vector").alias("query")).distinct()
    asking_rows = distinct.join(own, "id").select("id", "vector", "query", "own")
    queries = cut_lineage(asking_rows.mapInArrow(reach, "id long, vector array<long>, query long, cell int"), "queries")
    asked = np.zeros(len(centres), np.int64)
    for r in queries.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect():
        asked[r["cell"]] = r["n"]

    def blocks(numbers: np.ndarray, most: int) -> Column:
        """How many blocks of ``most`` rows each cell's rows are dealt to."""
        return F.element_at(F.array(*[F.lit(int(-(-n // most))) for n in numbers]), F.col("cell") + 1)

    def every(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    # Vectors are copied once per block of the queries that ask for their cell, if any do.
    held, asking = blocks(sizes, BLOCK_VECTORS), blocks(asked, BLOCK_QUERIES)
    data = placed.where(asking > 0).select("id", "vector", "cell", F.pmod(F.xxhash64("id"), held).cast("int").alias("block"), every(asking).alias("part"))
    part = F.pmod(F.xxhash64("id"), asking).cast("int").alias("part")
    copies = queries.select("id", "vector", "query", "cell", every(held).alias("block"), part)

    def solve(asking: pa.Table, held: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 4]
        if len(asking) and len(held):
            held = held.sort_by("id").combine_chunks()
            ids, asking = held["id"].to_numpy(), asking.combine_chunks()
            points = matrix(held["vector"].combine_chunks(), width, kind)
            products = matrix(asking["vector"].combine_chunks(), width, kind) @ points.T
            for key_asked, query, scores in zip(asking["id"].to_numpy(), asking["query"].to_numpy(), products, strict=True):
                near = np.flatnonzero(ids != key_asked)
                if len(near) > k:
                    near = near[scores[near] >= np.partition(scores[near], -k)[-k]]
                near = near[np.argsort(-scores[near], kind="stable")][:k]
                found.append([np.full(len(near), key_asked), np.full(len(near), query), ids[near], scores[near].astype(np.int64)])
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        return pa.table(dict(zip(("query_id", "query", "id", "score"), columns, strict=True)))

    keys = ["cell", "block", "part"]
    best = copies.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(solve, "query_id long, query long, id long, score long")
    ranked = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    rank = F.row_number().over(ranked).alias("rank")
    return best.select("query_id", rank, F.col("id").alias(key), "score").where(F.col("rank") <= k)
