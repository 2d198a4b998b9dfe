"""Connected components of large graphs, with no unbounded part of them in one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relcat.llm.tables import stored

#: Links that one task may join up (16 MB); larger graphs are contracted in rounds of joins.
ONE_TASK = 1_000_000


def components(links: DataFrame, one_task: int = ONE_TASK) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every node in ``links`` (``a``, ``b``)."""
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    if edges.count() <= one_task:
        return stored(edges.coalesce(1).mapInPandas(_join_up, "id long, component long"), "components")
    return _in_rounds(edges)


def _join_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    edges = pd.concat([pd.DataFrame({"a": [], "b": []}, dtype="int64"), *batches])
    nodes, ends = np.unique(edges[["a", "b"]].to_numpy(np.int64), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    least = np.arange(len(nodes))
    while (least[a] != least[b]).any():
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, least[a], low)
        np.minimum.at(least, least[b], low)
        while (least[least] != least).any():
            least = least[least]
    yield pd.DataFrame({"id": nodes, "component": nodes[least]})


def _in_rounds(edges: DataFrame) -> DataFrame:
    """Large-star and small-star steps take turns: every node hands its larger, then its smaller
    neighbours to the smallest one it knows, until each component is one star. Smallest
    neighbours are partially aggregated minimums and links meet them in joins, so the hub of a
    huge component can be split over tasks. Each round is stored, so that a lost executor
    costs one round at most.
    """
    nodes = stored(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "nodes")
    edges, before = edges.where("a > b"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # large star: what is larger than a node goes to the node's smallest neighbour
        large = stored(edges.select(F.col("a").alias("far"), F.col("b").alias("a")).join(least, "a")
                       .select(F.col("far").alias("a"), F.col("m").alias("b")).distinct(), "links")
        # small star: what is smaller than a node goes there too, and so does the node
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(large.join(small, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
                       .unionByName(small.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(edges, nodes["id"] == edges["a"], "left").select("id", F.coalesce("b", "id").alias("component"))
