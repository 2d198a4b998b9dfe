"""Repeated and nearly repeated lines of a corpus, found by MinHash.

Every line gets a MinHash signature of its character shingles. Lines that agree on a whole band
of it are candidates, and their exact Jaccard similarity decides. Linked lines form groups, of
which the first line in the corpus stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from relcat.llm.graph import components
from relcat.llm.tables import one_text_each, per_batch, several_texts, stored, with_marks
from relcat.llm.text import blocks, char_codes, mix

SHINGLE = 8
SIMILARITY = 0.8
#: Bands and their rows: a pair of similarity 0.8 shares a band with probability 0.985, one of
#: 0.9 practically always, and unrelated lines about never.
BANDS, ROWS = 8, 4
#: Classes by which a line's shingles are counted, and lines of one band compared at a time.
CLASSES, BLOCK = 64, 512
_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def bands(lines: list[str]) -> np.ndarray:
    """Band keys of each line's signature. A line shorter than a shingle is one shingle."""
    codes, bounds = char_codes([line.ljust(SHINGLE, "\0") for line in lines])
    h = codes.astype(np.uint64) + np.uint64(1)
    factor, width = 0x9E3779B97F4A7C15, 1
    while width < SHINGLE:  # each step joins two neighbouring shingles of half the width
        h = h[:-width] * np.uint64(factor) + h[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    inside = np.ones(codes.size, bool)
    inside[(bounds[1:, None] - np.arange(1, SHINGLE)).ravel()] = False
    h = (mix(h[inside[:h.size]]) >> np.uint64(32)).astype(np.uint32)
    starts = bounds[:-1] - (SHINGLE - 1) * np.arange(len(lines))
    key, turned = np.zeros((len(lines), BANDS), np.uint64), np.empty_like(h)
    for i, factor in enumerate(_FACTORS):
        np.multiply(h, factor, out=turned)
        turned ^= turned >> np.uint32(15)
        key[:, i // ROWS] = mix(key[:, i // ROWS] + np.minimum.reduceat(turned, starts) + np.uint64(i + 1))
    return key.view(np.int64)


def shingles(line: str) -> set[str]:
    return {line[i:i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


def similarity(a: set[str], b: set[str]) -> float:
    """Jaccard similarity of two lines' shingles."""
    both = len(a & b)
    return both / (len(a) + len(b) - both)


def sketch(line: str) -> np.ndarray:
    """How many of a line's shingles fall into each class by their hash (255 at most)."""
    classes = [xxh64_intdigest(s.encode("utf-8", "surrogatepass")) % CLASSES for s in shingles(line)]
    return np.minimum(np.bincount(classes, minlength=CLASSES), 255).astype(np.uint8)


def may_be_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which sketches of ``a`` (rows) and ``b`` (columns) can belong to similar lines.

    Lines differ in at least as many shingles as their class counts do, and similar ones in no
    more than a fixed share. So this rules out no similar pair; lines with over 255 shingles in
    a class are never ruled out.
    """
    a, b = a.astype(np.int16), b.astype(np.int16)
    apart = np.concatenate([np.abs(a[i:i + 32, None] - b).sum(2) for i in range(0, len(a), 32)])
    most = (a.sum(1)[:, None] + b.sum(1)) * ((1 - SIMILARITY) / (1 + SIMILARITY))
    return (apart <= most + 1e-6) | (a.max(1) == 255)[:, None] | (b.max(1) == 255)


def all_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 0) and ``hash`` of every line that is not blank; ``bands`` is
    given where a task meets a line for the first time, else null."""
    def make():
        seen: set[int] = set()

        def run(batch: pd.DataFrame) -> pd.DataFrame:
            ids, numbers, hashes, keys, new, where = [], [], [], [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                for number, line in enumerate((text or "").split("\n")):
                    if line and not line.isspace():
                        h = xxh64_intdigest(line.encode("utf-8", "surrogatepass"), 42)
                        if h not in seen:
                            seen.add(h)
                            new.append(line)
                            where.append(len(ids))
                        ids.append(doc_id)
                        numbers.append(number)
                        hashes.append(h)
            for _, some in blocks(new, 1 << 18):
                keys += list(bands(some))
            column = np.full(len(ids), None, object)
            for at, key in zip(where, keys, strict=True):
                column[at] = key
            return pd.DataFrame({"doc_id": ids, "line": numbers, "hash": np.array(hashes, np.uint64).view(np.int64),
                                 "bands": column})
        return run

    return per_batch(docs.select("doc_id", "text"), make, "doc_id long, line int, hash long, bands array<long>")


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``: line hashes) whose lines are similar enough."""
    def make():
        def run(batch: pd.DataFrame) -> pd.DataFrame:
            of = {t: shingles(t) for t in {*batch["text_a"], *batch["text_b"]}}
            near = [similarity(of[x], of[y]) >= SIMILARITY for x, y in zip(batch["text_a"], batch["text_b"], strict=True)]
            return batch.loc[np.array(near, bool), ["a", "b"]]
        return run

    both = (pairs.distinct().join(texts.select(F.col("hash").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("hash").alias("b"), F.col("text").alias("text_b")), "b"))
    return per_batch(both.select("a", "b", "text_a", "text_b"), make, "a long, b long")


def similar_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``id`` (a line's hash) and ``component`` of all lines with a similar but different one.

    In each band, lines are first compared with the most frequent one, which variants tend to
    come from. Where that leaves a band's lines
    in several groups, lines of different groups are compared with each other. So a family of
    many variants costs about one comparison each, and no link between groups is lost.
    """
    # one shuffle deals the bands out and finds those with more than one line
    band = Window.partitionBy("band")
    shared = (lines.where(F.col("bands").isNotNull()).select("hash", F.explode("bands").alias("band"))
              .withColumn("low", F.min("hash").over(band)).withColumn("high", F.max("hash").over(band))
              .where("low <> high").select("band", "hash").distinct())
    often = lines.groupBy("hash").agg(F.count(F.lit(1)).alias("copies"))
    members = stored(shared.join(often, "hash"), "bands")
    most = members.groupBy("band").agg(F.max(F.struct("copies", "hash"))["hash"].alias("first"))
    members = stored(members.drop("copies").join(most, "band"), "bands")
    wanted = members.select("hash").distinct()
    texts = stored(docs.select(F.explode(F.split("text", "\n", -1)).alias("text"))
                   .select(F.xxhash64("text").alias("hash"), "text").join(wanted, "hash", "left_semi")
                   .groupBy("hash").agg(F.first("text").alias("text")), "lines")
    near_first = stored(verified(members.where("hash <> first").select(
        F.col("first").alias("a"), F.col("hash").alias("b")), texts), "links")
    groups = components(near_first)
    member = (members.join(groups, members["hash"] == groups["id"], "left")
              .select("band", "hash", "first", F.coalesce("component", "hash").alias("group")))
    split = (member.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low <> high").select("band"))
    rest = stored(member.where("hash <> first").join(split, "band"), "bands")
    return components(near_first.unionByName(_across(rest, texts)))


def _across(rest: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between similar lines of one band that join different groups.

    Lines of a band meet in blocks of bounded size. Sketches rule out most pairs, similarity
    decides on the others, and only links that join what was apart leave a task. So thousands
    of lines with a passage in common give few links, not millions of pairs.
    """
    def make_sketches():
        def run(batch: pd.DataFrame) -> pd.DataFrame:
            return batch.assign(sketch=[sketch(t).tobytes() for t in batch["text"]])
        return run

    def make():
        def run(batch: pd.DataFrame) -> pd.DataFrame:
            out = []
            for r in batch.itertuples():
                x, y = (np.frombuffer(b"".join(m), np.uint8).reshape(-1, CLASSES) for m in (r.sketch, r.sketch_b))
                near = (r.hash[:, None] < r.hash_b) & (r.group[:, None] != r.group_b) & may_be_similar(x, y)
                group, group_b, of = r.group.copy(), r.group_b.copy(), {}
                for i, j in np.argwhere(near).tolist():
                    if group[i] != group_b[j]:
                        a, b = (of.get(t) or of.setdefault(t, shingles(t)) for t in (r.text[i], r.text_b[j]))
                        if similarity(a, b) >= SIMILARITY:
                            out.append((r.hash[i], r.hash_b[j]))
                            old, new = group_b[j], group[i]
                            group[group == old], group_b[group_b == old] = new, new
            return pd.DataFrame(out, columns=["a", "b"])
        return run

    sketches = per_batch(texts.join(rest.select("hash").distinct(), "hash", "left_semi"), make_sketches,
                         "hash long, text string, sketch binary")
    sizes = rest.groupBy("band").agg((F.count(F.lit(1)) / BLOCK + 1).cast("int").alias("blocks"))
    columns = "hash", "group", "text", "sketch"
    blocks = stored(rest.join(sizes, "band").join(sketches, "hash").withColumn("block", F.pmod("hash", "blocks"))
                    .groupBy("band", "block").agg(F.collect_list(F.struct(*columns)).alias("m"))
                    .select("band", *[f"m.{c}" for c in columns]), "bands")
    other = blocks.select("band", *[F.col(c).alias(f"{c}_b") for c in columns])
    return per_batch(blocks.join(other, "band"), make, "a long, b long")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank: ``doc_id``, ``line`` (from 0), the first line of its group
    (``kept_doc_id``, ``kept_line``: smallest ``doc_id``, then smallest number) and ``kept``,
    whether it is that line.

    Equal lines are always in one group. A null text has no lines. Of a repeated row's lines,
    all copies at the kept place are kept. Other columns are not read.
    """
    lines = stored(all_lines(docs), "lines")
    groups = similar_lines(docs, lines)
    grouped = (lines.select("doc_id", "line", "hash").join(groups, lines["hash"] == groups["id"], "left")
               .select("doc_id", "line", F.coalesce("component", "hash").alias("group")))
    first = grouped.groupBy("group").agg(F.min(F.struct("doc_id", "line")).alias("kept"))
    return grouped.join(first, "group").select(
        "doc_id", "line", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line"),
        ((F.col("doc_id") == F.col("kept.doc_id")) & (F.col("line") == F.col("kept.line"))).alias("kept"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with only the kept lines in ``text``, blank ones included; ``n_chars``, where
    there is one, follows. A document that loses all its lines goes; one that had none stays. Rows
    without an id, and further texts of an id, stay as they are.
    """
    several = several_texts(docs)
    gone = repeated_lines(one_text_each(docs, several)).where("not kept")
    marked, (lost_lines,) = with_marks(
        docs, gone.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lost")), several)

    def make():
        def run(batch: pd.DataFrame) -> pd.DataFrame:
            texts, stays = batch["text"].tolist(), np.ones(len(batch), bool)
            for i, lost in enumerate(batch.pop(lost_lines)):
                if lost is not None:
                    gone = set(lost.tolist())
                    texts[i] = "\n".join(t for n, t in enumerate(texts[i].split("\n")) if n not in gone)
                    stays[i] = bool(texts[i].strip())
            batch["text"] = texts
            return batch[stays]
        return run

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    out = per_batch(marked, make, schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
