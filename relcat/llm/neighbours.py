"""Near-duplicate vectors by cosine similarity, found with NN-descent.

Every distinct vector keeps a short list of its nearest neighbours known so far. Each round
compares the neighbours of every vector with each other, as neighbours of neighbours are likely
neighbours, until the lists hardly change. Links above the threshold form groups. A list that
holds nothing but links is too short for its vector, so the lists are then enlarged by the whole
group and by the nearest vectors outside it, which another descent finds; links among these join
groups, until every list reaches beyond its vector's links. An audit of some vectors against all
others measures the recall, and too low a value starts again with longer lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relcat.llm.graph import components
from relcat.llm.tables import per_batch, stored

COSINE = 0.95
#: Neighbours kept for each vector at first.
NEIGHBOURS = 6
#: Random orders along which the first neighbours are looked for, and the vectors compared there.
ORDERS, NEARBY = 6, 128
#: A descent ends when fewer than this share of all list entries are new.
SETTLED = 0.02
#: Vectors of one group that stand for it at one place of an order.
STAND_INS = 8
#: Groups, and vectors without one, whose links the audit looks for, and the share to be found.
AUDITED, RECALL = 1024, 0.98
#: Vectors of one group that are compared at a time.
BLOCK = 512


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units), "<f8").reshape(len(units), -1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """The distinct vectors: ``id`` (smallest ``vec_id``), ``copies`` and ``unit``, the vector at
    length 1 as little-endian doubles. Vectors that are null, zero or hold a null or non-finite
    component are left out; shorter ones read as if they ended in zeros."""
    fine = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) \
        & F.exists("embedding", lambda c: c != 0)
    usable = vectors.where(F.col("embedding").isNotNull() & fine).select("vec_id", "embedding")
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 1

    def make():
        def run(batch: pd.DataFrame) -> pd.DataFrame:
            x = np.zeros((len(batch), width))
            for i, v in enumerate(batch["embedding"]):
                x[i, :len(v)] = v
            x /= np.abs(x).max(1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            return pd.DataFrame({"vec_id": batch["vec_id"], "unit": [v.tobytes() for v in x]})
        return run

    return per_batch(usable, make, "vec_id long, unit binary")


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of the neighbours ``b`` found for each ``a``."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return (found.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.min("new").alias("new"))
            .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k).drop("_n"))


def _best_pairs(ids: np.ndarray, groups: np.ndarray, units: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's ``k`` nearest among the given ones of other groups."""
    cosine = units @ units.T
    cosine[groups[:, None] == groups] = -2
    k = min(k, len(ids) - 1)
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k] if k > 0 else np.empty((len(ids), 0), int)
    value = np.take_along_axis(cosine, near, 1)
    real = value > -2
    return np.repeat(ids, real.sum(1)), ids[near][real], value[real]


def first_neighbours(units: DataFrame, k: int) -> DataFrame:
    """Neighbours of other groups among the vectors close by in several random orders.

    An order sorts the vectors by the signs of random projections; it is dealt out over many
    tasks by range, so one crowded direction can be split. Where many vectors of one group lie
    together, a few are compared with others, and the descent takes their finds to the rest.
    """
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["unit"])
            planes = np.random.default_rng(k).normal(size=(x.shape[1], ORDERS * 16))
            signs = ((x @ planes) > 0).reshape(len(x), ORDERS, 16) @ (1 << np.arange(16))
            for i in range(ORDERS):
                yield pd.DataFrame({"place": signs[:, i] + (i << 16), "id": batch["id"], "component": batch["component"], "unit": batch["unit"]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch.groupby(["place", "component"]).cumcount() < STAND_INS]
            for at in range(0, len(batch), NEARBY):
                part = batch[at:at + NEARBY]
                a, b, cosine = _best_pairs(part["id"].to_numpy(), part["component"].to_numpy(), _matrix(part["unit"]), k)
                yield pd.DataFrame({"a": a, "b": b, "cosine": cosine, "new": True})

    ordered = units.select("id", "component", "unit").mapInPandas(keys, "place long, id long, component long, unit binary")
    return _nearest(ordered.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
                    .mapInPandas(compare, "a long, b long, cosine double, new boolean"), k)


def descend(units: DataFrame, graph: DataFrame, links: DataFrame, k: int) -> DataFrame:
    """Refine the ``graph`` of neighbours in other groups (``a``, ``b``, ``cosine``) until it
    settles. ``links`` (``a``, ``b``) inside the groups hand on what one of their vectors finds."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [_best_pairs(np.asarray(ids), np.asarray(groups), _matrix(pd.Series(list(vectors))), 3)
                   for ids, groups, vectors in zip(batch["ids"], batch["groups"], batch["units"], strict=True)]
            a, b, cosine = (np.concatenate(part) for part in zip(*out, strict=True)) if out else ([], [], [])
            yield pd.DataFrame({"a": a, "b": b, "cosine": cosine, "new": True})

    total = max(units.count(), 1)
    while True:
        known = graph.withColumn("new", F.lit(False))
        # a vector much sought after keeps its k nearest seekers, as many as it seeks itself
        back = _nearest(known.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine", "new"), k)
        around = (known.unionByName(back).select("a", "b").unionByName(links).distinct()
                  .join(units.select(F.col("id").alias("b"), "component", "unit"), "b")
                  .groupBy("a").agg(F.collect_list(F.struct("b", "component", "unit")).alias("m"))
                  .select(F.col("m.b").alias("ids"), F.col("m.component").alias("groups"), F.col("m.unit").alias("units")))
        found = around.mapInPandas(compare, "a long, b long, cosine double, new boolean")
        graph = stored(_nearest(found.unionByName(known).unionByName(
            known.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine", "new")), k), "neighbours")
        if graph.where("new").count() <= SETTLED * k * total:
            return graph


def join_groups(units: DataFrame, links: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """All ``links`` (``a``, ``b``), with those that descents add to the given ones, and the groups
    they form: no list of nearest vectors outside a group holds a link any more."""
    while True:
        groups = components(links)
        grouped = stored(units.select("id", "unit").join(groups, "id", "left")
                         .select("id", "unit", F.coalesce("component", "id").alias("component")), "vectors")
        graph = descend(grouped, first_neighbours(grouped, k).drop("new"), links, k)
        more = stored(graph.where(F.col("cosine") >= COSINE).select("a", "b"), "links")
        if more.isEmpty():
            return links, groups
        links = stored(links.unionByName(more), "links")


def audit(units: DataFrame, groups: DataFrame) -> float:
    """Mean share of a linked vector's links that lie in its group, by comparing some vectors with
    all. Every group counts once, whatever its size, as does every vector without one."""
    order = F.xxhash64("id"), F.col("id")
    one_each = groups.groupBy("component").agg(F.min(F.struct(order[0].alias("h"), "id")).alias("m")).select("m.id")
    parts = []
    for ids in (one_each, units.select("id").join(groups, "id", "left_anti")):
        part = units.select("id", "unit").join(ids.orderBy(*order).limit(AUDITED), "id").toPandas()
        parts.append(part.assign(weight=ids.count() / max(len(part), 1)))
    sample = pd.concat([part for part in parts if len(part)] or parts)
    if sample.empty:
        return 1.0
    shared = units.sparkSession.sparkContext.broadcast((sample["id"].to_numpy(), _matrix(sample["unit"])))

    def make():
        ids, vectors = shared.value

        def run(batch: pd.DataFrame) -> pd.DataFrame:
            i, j = np.nonzero(vectors @ _matrix(batch["unit"]).T >= COSINE)
            a, b = ids[i], batch["id"].to_numpy()[j]
            return pd.DataFrame({"a": a, "b": b})[a != b]
        return run

    true = per_batch(units.select("id", "unit"), make, "a long, b long")
    of = lambda n: groups.select(F.col("id").alias(n), F.col("component").alias(f"group_{n}"))
    met = true.join(of("a"), "a", "left").join(of("b"), "b", "left")
    found = met.groupBy("a").agg(F.avg(F.when(F.col("group_a") == F.col("group_b"), 1.0).otherwise(0.0)).alias("share")).toPandas()
    if found.empty:
        return 1.0
    weight = sample.set_index("id")["weight"].loc[found["a"]].to_numpy()
    return float(np.average(found["share"], weights=weight))


def count_links(units: DataFrame, groups: DataFrame) -> DataFrame:
    """``id`` and ``links``: how many vectors, copies included, each grouped vector links with.

    Groups are compared in blocks, and a pair of blocks sends on one number for each vector.
    """
    sizes = groups.groupBy("component").agg((F.count(F.lit(1)) / BLOCK + 1).cast("int").alias("blocks"))
    blocks = (groups.join(sizes, "component").join(units, "id")
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
              .groupBy("component", "block").agg(F.collect_list(F.struct("id", "copies", "unit")).alias("m")))
    blocks = stored(blocks.select("component", "m.id", "m.copies", "m.unit"), "groups")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                near = _matrix(pd.Series(list(pair.unit))) @ _matrix(pd.Series(list(pair.other))).T >= COSINE
                near[np.asarray(pair.id)[:, None] == np.asarray(pair.other_id)] = True
                yield pd.DataFrame({"id": pair.id, "links": near @ np.asarray(pair.other_copies)})

    other = blocks.select("component", F.col("id").alias("other_id"), F.col("copies").alias("other_copies"), F.col("unit").alias("other"))
    return (blocks.join(other, "component").mapInPandas(compare, "id long, links long")
            .groupBy("id").agg((F.sum("links") - 1).alias("links")))


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors with a cosine of
    COSINE or more), ``component_id`` (smallest ``vec_id`` reachable by links, itself included)
    and ``kept``, whether it is that one.

    Vectors that are null, zero or hold null or non-finite components link with nothing. Equal
    vectors are compared once and count as often as they occur. Other columns are not read.
    """
    every = stored(unit_vectors(vectors), "vectors")
    units = stored(every.groupBy("unit").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    k, links = NEIGHBOURS, units.sparkSession.createDataFrame([], "a long, b long")
    while True:
        links, groups = join_groups(units, links, k)
        if audit(units, groups) >= RECALL:
            break
        k *= 2
    linked = units.select("unit", "id", "copies").join(groups, "id", "left").join(count_links(units, groups), "id", "left").select(
        "unit", F.coalesce("links", F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    found = every.join(linked, "unit").select("vec_id", "n_links", "component_id")
    return (vectors.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
