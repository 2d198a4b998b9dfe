"""A Merkle manifest of a table: one digest that vouches for every row, and proofs for single rows.

Rows are leaves, put in order within groups. Every 16 neighbouring nodes have a parent whose
digest is that of their digests in a row, up to one node a group; the groups' nodes lie under one
root in the same way. What is stored is a graph addressed by content: a digest and the digests
of its children. Equal parts of the tree are stored once.

A proof is found from the root down. The digits of a leaf's rank, to base 16, tell which child
leads to it, and the children not taken are what a verifier needs, from the leaf upwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relcat.llm.tables import stored

#: Children of a node.
WIDTH = 16
#: One level of a proof: the digests left and right of the node on the way, in a row.
SEGMENT = "struct<left: string, right: string>"


def digest(text: Column) -> Column:
    """SHA-256 of UTF-8 text, as lowercase hexadecimal digits."""
    return F.sha2(text, 256)


def row_digest(*columns: Column) -> Column:
    """The digest of a row: of each value's length in bytes, a colon and the value, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]))


@dataclass(frozen=True)
class Manifest:
    """A stored tree: ``leaves`` (the given rows with the ``_rank`` of each in its group and the
    group's ``_place``), ``children`` (of every inner digest), ``groups`` (each group's digest and
    number of leaves by its place) and the ``root`` digest, null for an empty table."""

    leaves: DataFrame
    children: DataFrame
    groups: DataFrame
    root: str | None
    depth: int
    top_depth: int


def ranked(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` stored, with each row's rank in its group (``_rank``) and the group's size (``_count``).

    The table is sorted over all tasks, so one group may hold any share of its rows. Only the
    number of rows that each task has of each group is gathered to place the tasks' rows.
    """
    rows = stored(df.orderBy(group, *order).withColumn("_at", F.monotonically_increasing_id()), "manifest")
    task = F.shiftright("_at", 33).alias("_task")
    parts = rows.groupBy(group, task).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(group)
    parts = stored(parts.select(
        F.col(group).alias("_group"), F.col("_task").alias("_of"), F.sum("_n").over(whole).alias("_count"),
        (F.sum("_n").over(whole.orderBy("_task")) - F.col("_n") - F.col("_first")).alias("_shift")), "manifest")
    return (rows.join(parts, rows[group].eqNullSafe(parts["_group"]) & (task == parts["_of"]))
            .select(*df.columns, (F.col("_at") + F.col("_shift")).alias("_rank"), "_count"))


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame, int]:
    """Records of all inner nodes over ``nodes`` (``_place``, ``_rank``, ``_count``, ``digest``), the
    last node of every group, and the number of levels."""
    largest = nodes.agg(F.max("_count")).first()[0] or 0
    records, tops, depth = [], nodes.where("_count = 1").select("_place", "digest"), 0
    while largest > 1:
        parents = (nodes.where("_count > 1")
                   .groupBy("_place", F.floor(F.col("_rank") / WIDTH).alias("_rank"))
                   .agg(F.transform(F.array_sort(F.collect_list(F.struct("_rank", "digest"))),
                                    lambda c: c["digest"]).alias("children"),
                        F.ceil(F.max("_count") / WIDTH).alias("_count")))
        nodes = stored(parents.withColumn("digest", digest(F.array_join("children", ""))), "manifest")
        records.append(nodes.select("digest", "children"))
        tops = tops.unionByName(nodes.where("_count = 1").select("_place", "digest"))
        largest, depth = -(-largest // WIDTH), depth + 1
    return records, tops, depth


def build(rows: DataFrame, group: str, order: list[str]) -> Manifest:
    """The manifest of ``rows``, whose column ``digest`` holds their digests.

    Groups and rows ascend, null first; text compares by its UTF-8 bytes. Rows that are equal in
    ``order`` follow their digests, so that equal tables have equal roots. Columns whose names
    begin with an underscore are the manifest's own.
    """
    leaves = ranked(rows, group, [*order, "digest"])
    groups = ranked(leaves.groupBy(group).agg(F.max("_count").alias("_leaves")).withColumn("_all", F.lit(0)), "_all",
                    [group])
    places = stored(groups.select(F.col(group).alias("_group"), F.col("_rank").alias("_place"), "_leaves",
                                  F.col("_count").alias("_groups")), "manifest")
    leaves = stored(leaves.join(places.select("_group", "_place"), leaves[group].eqNullSafe(places["_group"]))
                    .drop("_group"), "manifest")
    records, tops, depth = _levels(leaves.select("_place", "_rank", "_count", "digest"))
    groups = stored(tops.join(places, "_place").select("_place", "_leaves", "_groups", "digest"), "manifest")
    above, root, top_depth = _levels(groups.select(F.lit(0).alias("_place"), F.col("_place").alias("_rank"),
                                                   F.col("_groups").alias("_count"), "digest"))
    first = root.first()
    empty = leaves.sparkSession.createDataFrame([], "digest string, children array<string>")
    children = empty
    for record in records + above:
        children = children.unionByName(record)
    return Manifest(leaves, stored(children.dropDuplicates(["digest"]), "manifest"), groups,
                    first["digest"] if first else None, depth, top_depth)


def _descend(reached: DataFrame, wanted: DataFrame, children: DataFrame) -> DataFrame:
    """One level down: from the nodes ``reached`` (at ``_node``, with the ``_path`` so far) to the places
    ``wanted`` below them, taking the child that the last digit of ``_rank`` names."""
    digit = (F.col("_rank") % WIDTH).cast("int")
    family = reached.join(children.withColumnRenamed("digest", "_digest"), "_digest")
    others = F.struct(F.array_join(F.slice("children", 1, digit), "").alias("left"),
                      F.array_join(F.slice("children", digit + 2, WIDTH), "").alias("right"))
    return (wanted.withColumn("_node", F.floor(F.col("_rank") / WIDTH))
            .join(family.select("_place", "_node", "_top", "_path", "children"), ["_place", "_node"])
            .select(*wanted.columns, "_top", F.get("children", digit).alias("_digest"),
                    F.concat("_path", F.array(others)).alias("_path")))


def _walk(start: DataFrame, requests: DataFrame, children: DataFrame, depth: int, sizes: Column) -> DataFrame:
    """Requests (``_place``, ``_rank``) with the ``_path`` from their group's node, ``_top``, to their leaf.

    Requests that share the way so far go down as one row. ``sizes`` is the group's number of
    leaves: a smaller group joins in at the level where its tree begins.
    """
    reached = None
    for level in range(depth, -1, -1):
        span = WIDTH ** level
        # the group's own node is the only one of its level, and no level above has fewer
        begins = start.where((sizes <= span) & ((sizes > span // WIDTH) if level else F.lit(True)))
        here = begins.select("_place", F.lit(0).cast("long").alias("_rank"), F.col("_digest").alias("_top"), "_digest",
                             "_path")
        wanted = (requests if level == 0 else
                  requests.select("_place", F.floor(F.col("_rank") / span).alias("_rank")).distinct())
        found = wanted.join(here, ["_place", "_rank"]).select(*wanted.columns, "_top", "_digest", "_path")
        if reached is not None:
            nodes = reached.withColumnRenamed("_rank", "_node")
            found = found.unionByName(_descend(nodes, wanted, children))
        reached = found
    return reached


def proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests`` (rows of ``manifest.leaves``, any columns) with their ``proof``: per level, from
    the leaf to the root, the digests ``left`` and ``right`` of the node on the way; and with
    ``group_digest``, the digest of the leaf's group.
    """
    no_path = F.array().cast(f"array<{SEGMENT}>")
    root = manifest.groups.limit(1).select(F.lit(0).alias("_place"), F.lit(manifest.root).alias("_digest"),
                                           no_path.alias("_path"), "_groups")
    places = manifest.groups.select(F.lit(0).alias("_place"), F.col("_place").alias("_rank"), "_leaves")
    groups = _walk(root, places, manifest.children, manifest.top_depth, F.col("_groups"))
    starts = stored(groups.select(F.col("_rank").alias("_place"), "_digest", "_path", "_leaves"), "manifest")
    found = _walk(starts, requests, manifest.children, manifest.depth, F.col("_leaves"))
    return found.select(*requests.columns, F.col("_top").alias("group_digest"), F.reverse("_path").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to; it differs from the manifest's root if
    the row has changed."""
    return F.aggregate(proof, leaf, lambda node, level: digest(F.concat(level["left"], node, level["right"])))


def siblings(proof: Column) -> Column:
    """All digests of a proof in a row, from the leaf to the root, each level from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")
