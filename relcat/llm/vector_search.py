"""Exact top-k search by inner product with vector-approximation files.

The vectors' approximation is a table of its own: for each component the cell, one byte, on a
grid that spans a block of vectors. A search scans only the cells. They bound every score from
above and below, which leaves a few candidates a query. Exact vectors are then read for these
alone, those with the highest bounds first; their kth score tells which others can still matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relcat.llm.tables import stored

#: Cells of the grid in each component; a cell's number fits a byte.
CELLS = 256
#: Vectors whose cells lie in one row.
BLOCK = 1 << 15
#: Queries that meet a block at a time.
QUERIES = 1024
#: Blocks of cells that one copy of the queries serves.
SHARED = 16
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Pairs of blocks handed to Python at a time, 2 to 3 MB each.
PAIRS_PER_BATCH = 16


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``v``: every component x as floor(scale * x).

    Vectors that are null, or hold a null or non-finite component, are left out.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where(F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("v")))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _blocks(rows: DataFrame, size: int, pack: Callable[[np.ndarray], dict[str, bytes]], columns: str) -> DataFrame:
    """Rows of ``vec_id`` and ``v`` in blocks of at most ``size``: ``ids`` and what ``pack`` makes
    of the vectors, as little-endian numbers."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= size:
                yield from packed(held)
                held = []
        yield from packed(held)

    def packed(held: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(held) if held else pd.DataFrame({"vec_id": [], "v": []})
        for start in range(0, len(rows), size):
            part = rows[start:start + size]
            yield pd.DataFrame([{"ids": part["vec_id"].to_numpy("<i8").tobytes(), **pack(_matrix(part["v"]))}])

    return rows.mapInPandas(run, f"ids binary, {columns}")


def cells(vectors: np.ndarray) -> dict[str, bytes]:
    """The vectors' cells, and the grid they lie on: its lower end and its step by component."""
    low, high = vectors.min(0).astype(float), vectors.max(0).astype(float)
    step = np.maximum((high - low) / CELLS, 1e-300)
    return {"cells": np.minimum((vectors - low) / step, CELLS - 1).astype(np.uint8).tobytes(),
            "low": low.astype("<f8").tobytes(), "step": step.astype("<f8").tobytes()}


def bounds(queries: np.ndarray, cells: np.ndarray, low: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of every vector (column) with every query (row)."""
    width = max(queries.shape[1], len(low))
    shared = min(queries.shape[1], len(low))
    q, low, step, cells = queries[:, :shared].astype(float), low[:shared], step[:shared], cells[:, :shared]
    scaled = q * step
    size = np.abs(scaled).max(initial=1e-30)  # keeps the product within the range of 32-bit floats
    inner = ((scaled / size).astype(np.float32) @ cells.T.astype(np.float32)).astype(float) * size
    middle = inner + (q @ low + scaled.sum(1) / 2)[:, None]
    # half a cell, the rounding of the 32-bit product, and that of everything else
    slack = np.abs(scaled).sum(1) * (0.5 + (width + 4) * CELLS * 2.0**-23) + np.abs(q) @ np.abs(low) * 1e-12 + 1e-6
    return middle - slack[:, None], middle + slack[:, None]


def possible(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, block: tuple[np.ndarray, ...], k: int) -> pd.DataFrame:
    """The vectors of a block that can be among the best ``k`` of each query: ``query_id``,
    ``vec_id`` and ``most``, the greatest score that the cells allow."""
    found = []
    for start in range(0, len(queries), 64):
        least, most = bounds(queries[start:start + 64], *block)
        for i, query_id in enumerate(query_ids[start:start + 64]):
            other = np.flatnonzero(ids != query_id)
            enough = min(k, len(other))
            if enough:
                floor = np.partition(least[i][other], -enough)[-enough]
                near = other[most[i][other] >= floor]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near], "most": most[i][near]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "most": []})


def candidates(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Scan the cells of ``vectors``: ``query_id``, ``vec_id`` and ``most``, once for every pair that
    can be among a query's best ``k`` within its block."""
    spark = vectors.sparkSession
    files = stored(_blocks(vectors, BLOCK, cells, "cells binary, low binary, step binary"), "cells")
    count = files.count()
    parts = max(-(-count // SHARED), min(count, spark.sparkContext.defaultParallelism), 1)
    asked = _blocks(queries, QUERIES, lambda v: {"queries": v.astype("<i8").tobytes()}, "queries binary")
    # every block of queries is sent to every part of the cells, and meets its blocks one by one
    met = (files.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))
           .join(asked.withColumnRenamed("ids", "query_ids")
                 .withColumn("part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)"))), "part").drop("part"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                query_ids, ids = np.frombuffer(pair.query_ids, "<i8"), np.frombuffer(pair.ids, "<i8")
                block = (np.frombuffer(pair.cells, np.uint8).reshape(len(ids), -1), np.frombuffer(pair.low, "<f8"),
                         np.frombuffer(pair.step, "<f8"))
                yield possible(query_ids, np.frombuffer(pair.queries, "<i8").reshape(len(query_ids), -1), ids, block, k)

    found = met.mapInPandas(run, "query_id long, vec_id long, most double")
    rows = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, str(PAIRS_PER_BATCH))
    try:
        return stored(found.groupBy("query_id", "vec_id").agg(F.max("most").alias("most")), "candidates")
    finally:
        spark.conf.set(ARROW_ROWS, rows)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, of whole numbers; beyond the 64-bit range they stay at its end."""
    size = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if size < 2**62:
        return (a * b).sum(1)
    return np.array([min(max(s, -(2**63)), 2**63 - 1) for s in (a.astype(object) * b).sum(1)], np.int64)


def exact_scores(pairs: DataFrame, queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of the pairs, read from the exact vectors."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = _matrix(pd.concat([batch["q"], batch["v"]]))
            yield batch[["query_id", "vec_id"]].assign(score=inner_products(both[:len(batch)], both[len(batch):]))

    return (pairs.select("query_id", "vec_id").join(vectors.select("vec_id", "v"), "vec_id")
            .join(queries.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q")), "query_id")
            .mapInPandas(run, "query_id long, vec_id long, score long"))


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best
    vectors by inner product, all if there are fewer; ties go to the smaller ``vec_id``.

    Both sides hold ``vec_id`` and ``v`` (whole numbers); a vector is no answer to a query of
    its own id, and rows without an id take no part. An id that several rows ask for is one
    query, with the greatest of their vectors; repeated rows of ``vectors`` are answers of their
    own. Shorter vectors read as if they ended in zeros.
    """
    queries = stored(queries.where("vec_id is not null").groupBy("vec_id").agg(F.max("v").alias("v")), "queries")
    vectors = vectors.where("vec_id is not null")
    near = candidates(queries, vectors, k)
    order = Window.partitionBy("query_id").orderBy(F.desc("most"), "vec_id")
    first = near.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k)
    read = stored(exact_scores(first, queries, vectors), "scores")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = read.withColumn("rank", F.row_number().over(best))
    certain = ranked.where(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
    # the rest whose bound does not fall short of the kth score read so far
    rest = (near.join(first.select("query_id", "vec_id"), ["query_id", "vec_id"], "left_anti")
            .join(certain, "query_id").where(F.col("most") >= F.col("kth")))
    return (read.unionByName(exact_scores(rest, queries, vectors)).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
