"""Walks along first-parent links of the commit history.

Commit chains can be as long as a product's history, and one product can hold a large share
of all commits, so the walks never follow links one step at a time and never gather a
product's history in one place. Commits are numbered in blocks of neighbours in time, where most
parents lie too. Each block finds by itself where its commits' ways leave it, and only the links
between blocks are walked, by pointer doubling: in round k every one knows where it leads after 2^k
blocks, so log2(blocks) rounds of hash joins cover any chain. Where parents lie far apart, more
links lie between blocks; the results are the same.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relcat import session

#: A number's upper bits name its block: ``monotonically_increasing_id`` counts 33 bits in each partition.
BLOCK_BITS = 33


def _rounds(links: DataFrame) -> int:
    """Doubling rounds after which every chain has ended; only loops of links go on."""
    return links.count().bit_length()


def numbered_links(commits: DataFrame, choose: Callable = F.min) -> DataFrame:
    """(id, product, commit, parent_id): every commit numbered once, its parent by number.

    The walks shuffle these 8-byte numbers instead of product names and 40-character hashes.
    The numbers are fixed by a table, so a recomputed task cannot renumber anything. ``choose``
    picks the parent of a commit that is stored with several.
    """
    session.work_root(commits.sparkSession)
    made = F.min("committed_at" if "committed_at" in commits.columns else F.lit(0))
    nodes = commits.groupBy("product", "commit").agg(choose("parent").alias("parent"), made.alias("_made"))
    numbered = _table(nodes.repartitionByRange("product", "_made", "commit").drop("_made")
                      .withColumn("id", F.monotonically_increasing_id()))
    parents = numbered.select("product", F.col("commit").alias("parent"), F.col("id").alias("parent_id"))
    return _table(numbered.join(parents, ["product", "parent"], "left")
                  .select("id", "product", "commit", "parent_id"))


def _pending(state: DataFrame) -> bool:
    return state.where(F.col("jump").isNotNull()).limit(1).count() > 0


def _stable(state: DataFrame) -> DataFrame:
    return state.checkpoint(eager=True)


def _table(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, for use in a further walk.

    Spark's size estimate of a walk's result is a product over all its rounds; starting the next
    walk from it would make planning take longer than the work. A table's size is known.
    """
    path = session.new_folder(df.sparkSession, "history")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _by_block(rows: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``work`` on the rows of each block; a missing ``parent_id`` is -1 there, as numbers are not negative."""
    return (rows.withColumn("parent_id", F.coalesce("parent_id", F.lit(-1)))
            .groupBy(F.shiftright("id", BLOCK_BITS)).applyInPandas(work, schema))


def _parent_places(ids: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """The place of each commit's parent among the sorted ``ids`` of a block; its own place where the
    way ends or leaves the block. A loop within the block is left at one of its commits."""
    own = np.arange(len(ids))
    at = np.minimum(np.searchsorted(ids, parents), len(ids) - 1)
    up = np.where(ids[at] == parents, at, own)
    far, low = up, own
    for _ in range(len(ids).bit_length()):
        far, low = far[far], np.minimum(low, low[far])
    on_loop = far[up[far] != far]  # after so many steps a way has ended or is on a loop, and every commit of it is met
    up[low[on_loop]] = low[on_loop]
    return up


def _ways_out(links: DataFrame) -> DataFrame:
    """(id, end, steps, parent_id): the last commit on each one's way through its block and the number of
    steps to it. The last ones themselves have their parent, if any."""
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        ids, parents = rows["id"].to_numpy(), rows["parent_id"].to_numpy()
        own, end = np.arange(len(ids)), _parent_places(ids, parents)
        last = end == own
        steps = np.where(last, 0, 1)
        while (end[end] != end).any():
            steps, end = steps + steps[end], end[end]
        return pd.DataFrame({"id": ids, "end": ids[end], "steps": steps, "parent_id": np.where(last, parents, -1)})

    found = _by_block(links.select("id", "parent_id"), work, "id long, end long, steps long, parent_id long")
    return _table(found.withColumn("parent_id", F.nullif("parent_id", F.lit(-1))))


def _between_blocks(ways: DataFrame) -> DataFrame:
    """(id, parent_id, jump, steps): where the ways that leave a block leave the next one, after how many steps."""
    leaving = _table(ways.where(F.col("parent_id").isNotNull()).select("id", "parent_id"))
    through = ways.select(F.col("id").alias("parent_id"), F.col("end").alias("jump"), (F.col("steps") + 1).alias("steps"))
    return _table(leaving.join(through, "parent_id").select("id", "parent_id", "jump", "steps"))


def _summed(state: DataFrame, rounds: int) -> DataFrame:
    """(id, depth, last): the depths of ``state`` (id, jump, depth) added up along the jumps to their
    end, and the id there.

    Ids whose jumps never end are left out.
    """
    state = state.select("id", "jump", "depth", F.col("id").alias("last"))
    while rounds and _pending(state):
        target = state.select(F.col("id").alias("jump"), F.col("jump").alias("_next"), F.col("depth").alias("_add"), F.col("last").alias("_last"))
        walking = state.where(F.col("jump").isNotNull()).drop("last")
        stepped = walking.join(target, "jump").select(
            "id", F.col("_next").alias("jump"), (F.col("depth") + F.col("_add")).alias("depth"), F.col("_last").alias("last"))
        state = _stable(state.where(F.col("jump").isNull()).unionByName(stepped))
        rounds -= 1
    return state.where(F.col("jump").isNull()).select("id", "depth", "last")


def _walked(links: DataFrame) -> DataFrame:
    """(id, depth, last): the number of commits on each one's way up the parent links, itself included,
    and the last of them; both are null where the way runs into a loop."""
    ways = _ways_out(links)
    between = _between_blocks(ways).select("id", "jump", F.col("steps").alias("depth"))
    roots = ways.where("id = end and parent_id is null").select("id", F.lit(None).cast("long").alias("jump"), F.lit(1).cast("long").alias("depth"))
    state = _stable(between.unionByName(roots))
    ends = _table(_summed(state, _rounds(state)).withColumnRenamed("id", "end"))
    return ways.join(ends, "end", "left").select("id", (F.col("steps") + F.col("depth")).alias("depth"), "last")


def history_depth(commits: DataFrame) -> DataFrame:
    """(product, commit, depth): commits reachable by parent links, the commit included.

    Commits whose parent links run into a loop have no depth and are left out; see
    ``looping_commits``.
    """
    links = numbered_links(commits)
    return links.join(_walked(links).where(F.col("depth").isNotNull()), "id").select("product", "commit", "depth")


def history_size(commits: DataFrame) -> DataFrame:
    """(product, commit, size): like ``history_depth``, but for every commit: a loop that the
    parent links run into counts each of its commits once."""
    links = numbered_links(commits)
    return links.join(sizes(links), "id").select("product", "commit", "size")


def sizes(links: DataFrame) -> DataFrame:
    """(id, size) of every commit's history; see ``history_size``."""
    walked = _table(_walked(links).select("id", "depth"))
    found = walked.where(F.col("depth").isNotNull())
    looping = _table(walked.where(F.col("depth").isNull()).select("id"))
    if looping.limit(1).count():
        looping = _stable(links.select("id", "parent_id").join(looping, "id"))
        found = found.unionByName(_summed(_loops_as_ends(looping), _rounds(looping)).drop("last"))
    return found.withColumnRenamed("depth", "size")


def _loops_as_ends(looping: DataFrame) -> DataFrame:
    """The steps of commits that lead into loops, where a loop's commits end the walk with its length."""
    state = looping.select("id", F.col("parent_id").alias("jump"), F.col("id").alias("low"))
    for _ in range(_rounds(looping)):
        target = state.select(F.col("id").alias("jump"), F.col("jump").alias("_next"), F.col("low").alias("_low"))
        state = _stable(state.join(target, "jump").select("id", F.col("_next").alias("jump"), F.least("low", "_low").alias("low")))
    # more steps than there are commits end on a loop, and pass every commit of it: its smallest id names it
    on_loop = state.join(state.select(F.col("jump").alias("id")).distinct(), "id").select("id", "low")
    lengths = on_loop.join(on_loop.groupBy("low").agg(F.count(F.lit(1)).alias("_length")), "low").drop("low")
    steps = looping.select("id", F.col("parent_id").alias("jump"), F.lit(1).cast("bigint").alias("depth"))
    return steps.join(lengths, "id", "left").select(
        "id", F.when(F.col("_length").isNull(), F.col("jump")).alias("jump"), F.coalesce("_length", "depth").alias("depth"))


def first_ancestor_in(commits: DataFrame, chosen: DataFrame) -> DataFrame:
    """(product, commit, ancestor): for every commit the first of the ``chosen`` (product, commit) on
    its way up the parent links, itself included; commits that meet none are left out."""
    links = numbered_links(commits)
    marked = links.join(chosen.select("product", "commit").distinct(), ["product", "commit"]).select("id")
    ancestors = links.select(F.col("id").alias("ancestor_id"), F.col("commit").alias("ancestor"))
    return (links.join(first_ancestors(links, _table(marked)), "id").join(ancestors, "ancestor_id")
            .select("product", "commit", "ancestor"))


def first_ancestors(links: DataFrame, chosen: DataFrame) -> DataFrame:
    """(id, ancestor_id): see ``first_ancestor_in``. ``chosen`` holds each id once."""
    cut = links.select("id", "parent_id").join(chosen.select("id", F.lit(True).alias("_chosen")), "id", "left").select(
        "id", F.when(F.col("_chosen").isNull(), F.col("parent_id")).alias("parent_id"))
    return _walked(cut).select("id", F.col("last").alias("ancestor_id")).join(
        chosen.select(F.col("id").alias("ancestor_id")), "ancestor_id")


def looping_commits(commits: DataFrame) -> DataFrame:
    """(product, commit) of the commits whose parent links run into a loop, as rejects."""
    return (commits.select("product", "commit").distinct()
            .join(history_depth(commits), ["product", "commit"], "left_anti"))


def earliest_descendant_value(commits: DataFrame, values: DataFrame) -> DataFrame:
    """For every commit, the smallest ``value`` among commits that reach it by parent links.

    ``values`` holds (product, commit, value) with an orderable ``value``; a commit reaches
    itself. Values travel upward: in round k each commit sends its best so far to its
    ancestor 2^k steps up, where a partially aggregated ``min`` merges them, so a commit with
    many descendants is no hot spot.
    """
    links = numbered_links(commits)
    best = values.groupBy("product", "commit").agg(F.min("value").alias("v"))
    state = _stable(links.join(best, ["product", "commit"], "left")
                    .select("id", F.col("parent_id").alias("jump"), "v"))
    rounds = _rounds(links)
    while rounds and _pending(state):
        sent = (state.where(F.col("jump").isNotNull() & F.col("v").isNotNull())
                .groupBy(F.col("jump").alias("id")).agg(F.min("v").alias("_got")))
        target = state.select(F.col("id").alias("jump"), F.col("jump").alias("_next"))
        # finished commits all have a null jump: they skip the join, where they would be one key
        walking = state.where(F.col("jump").isNotNull()).join(target, "jump", "left").select("id", F.col("_next").alias("jump"), "v")
        state = _stable(state.where(F.col("jump").isNull()).unionByName(walking, allowMissingColumns=True).join(sent, "id", "left")
                        .select("id", "jump", F.least("v", "_got").alias("v")))
        rounds -= 1
    found = state.where(F.col("v").isNotNull()).select("id", F.col("v").alias("value"))
    return links.join(found, "id").select("product", "commit", "value")


def least_descendant_ranks(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """(id, rank): the smallest of the ``ranks`` (id, rank) among the commits that reach each one;
    commits that none reaches are left out.

    Ranks travel upward: first between blocks, where in round k each way out sends its best so far
    to the one 2^k blocks on and a partially aggregated ``min`` merges them, so a commit with many
    descendants is no hot spot; then each block passes on what has reached it.
    """
    ways = _ways_out(links)
    between = _between_blocks(ways)
    own = ways.join(ranks, "id").groupBy(F.col("end").alias("id")).agg(F.min("rank").alias("rank"))
    state = _stable(between.select("id", "jump").join(own, "id", "left"))
    rounds = _rounds(state)
    while rounds and _pending(state):
        sent = (state.where(F.col("jump").isNotNull() & F.col("rank").isNotNull())
                .groupBy(F.col("jump").alias("id")).agg(F.min("rank").alias("_got")))
        target = state.select(F.col("id").alias("jump"), F.col("jump").alias("_next"))
        # finished ways all have a null jump: they skip the join, where they would be one key
        walking = state.where(F.col("jump").isNotNull()).join(target, "jump", "left").select("id", F.col("_next").alias("jump"), "rank")
        state = _stable(state.where(F.col("jump").isNull()).unionByName(walking).join(sent, "id", "left")
                        .select("id", "jump", F.least("rank", "_got").alias("rank")))
        rounds -= 1
    arrived = (between.select("id", "parent_id").join(state.where(F.col("rank").isNotNull()), "id")
               .groupBy(F.col("parent_id").alias("id")).agg(F.min("rank").alias("rank")))

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        given = rows[rows["rank"] >= 0]
        rows = rows[rows["rank"] < 0].sort_values("id")
        ids = rows["id"].to_numpy()
        none = np.iinfo(np.int64).max
        least, up = np.full(len(ids), none), _parent_places(ids, rows["parent_id"].to_numpy())
        np.minimum.at(least, np.searchsorted(ids, given["id"].to_numpy()), given["rank"].to_numpy())
        while True:
            sent = least.copy()
            np.minimum.at(least, up, sent)
            if (up[up] == up).all():
                break
            up = up[up]
        return pd.DataFrame({"id": ids, "rank": least})[least < none]

    no_rank, no_parent = F.lit(-1).cast("long").alias("rank"), F.lit(None).cast("long").alias("parent_id")
    both = links.select("id", "parent_id", no_rank).unionByName(ranks.unionByName(arrived).select("id", no_parent, "rank"))
    return _by_block(both, work, "id long, rank long")
