"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints that differ in few bits agree almost entirely on at least one segment of their
bits. Every fingerprint is indexed under each of its segments; lookups enumerate the small
Hamming ball around each segment and check the complete distance of what they find.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from relcat.llm.graph import components
from relcat.llm.tables import per_batch, stored, unused

SHINGLE = 4
DISTANCE = 4
#: (lowest bit, bits, radius): a pair within DISTANCE lies within the radius on some segment,
#: as the radii plus one each add up to DISTANCE + 1.
SEGMENTS = ((0, 22, 1), (22, 22, 1), (44, 20, 0))
#: The same for more distinct fingerprints than short segments can tell apart.
LONG_SEGMENTS = ((0, 33, 2), (33, 31, 1))
MANY = 1 << 23


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """64 bits, each set if it is set in over half the XXH64 hashes of the word shingles.

    ASCII letters are lower-cased; words end at ASCII white space. A text of fewer words is one
    shingle, and one without a word has fingerprint 0.
    """
    raw = b" ".join(text.encode("utf-8", "surrogatepass").lower().split())
    if not raw:
        return 0
    gaps = np.flatnonzero(np.frombuffer(raw, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(raw)]
    spans = zip(starts, ends[shingle - 1:], strict=False) if len(ends) >= shingle else [(0, len(raw))]
    hashes = np.array([xxh64_intdigest(raw[a:b], 42) for a, b in spans], "<u8")
    votes = sum(np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                .sum(0, dtype=np.int64) for i in range(0, len(hashes), 4096))
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits`` (the fingerprint as a signed 64-bit number) of every row."""
    def make():
        def run(batch: pd.DataFrame) -> pd.DataFrame:
            bits = np.array([fingerprint(t or "", shingle) for t in batch["text"]], np.uint64)
            return batch[["doc_id", "text_hash"]].assign(bits=bits.view(np.int64))
        return run

    return per_batch(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), make,
                     "doc_id long, text_hash long, bits long")


def ball(bits: int, radius: int) -> list[int]:
    """All numbers of ``bits`` bits with at most ``radius`` (0 to 2) of them set."""
    single = [1 << i for i in range(bits)] if radius else []
    return [0, *single, *(a | b for a in single for b in single if a < b and radius > 1)]


def _keys(segments: tuple, lookup: bool) -> Column:
    """The table keys of a fingerprint: its segments, or the balls around them."""
    keys = []
    for i, (low, size, radius) in enumerate(segments):
        part = F.shiftrightunsigned("bits", low).bitwiseAND((1 << size) - 1)
        for flip in ball(size, radius) if lookup else [0]:
            keys.append(part.bitwiseXOR(F.lit(flip).cast("long")).bitwiseOR(F.lit(i << 40).cast("long")))
    return F.explode(F.array(*keys))


def links(distinct: DataFrame, segments: tuple = SEGMENTS, distance: int = DISTANCE) -> DataFrame:
    """Pairs (``a``, ``b``) of different fingerprints (``bits``) within ``distance``."""
    table = distinct.select(F.col("bits").alias("a"), _keys(segments, False).alias("key"))
    lookups = distinct.select(F.col("bits").alias("b"), _keys(segments, True).alias("key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return lookups.join(table, (table["key"] == lookups["key"]) & (F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_hash``, ``bits`` and ``component_id`` of every row of ``docs``: the smallest
    ``doc_id`` reachable over documents whose fingerprints differ in at most DISTANCE bits; and
    ``group``, a number that the same documents share.

    A null text reads as empty; texts without a word share fingerprint 0. Only distinct
    fingerprints are compared, however many documents share one. Repeated rows give repeated
    results; other columns are not read.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprints")
    segments = SEGMENTS if distinct.count() < MANY else LONG_SEGMENTS
    groups = components(links(distinct, segments))
    first = (distinct.join(groups, distinct["bits"] == groups["id"], "left")
             .select("bits", F.coalesce("component", "bits").alias("group"), "first"))
    smallest = first.groupBy("group").agg(F.min("first").alias("component_id"))
    of_bits = first.join(smallest, "group").select("bits", "group", "component_id")
    return prints.join(of_bits, "bits").select("doc_id", "text_hash", "bits", "group", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One row of each group of near-duplicates: that of the smallest ``doc_id``, rows without an id
    coming last, and of one id's different texts that with the smallest hash."""
    found = stored(near_duplicates(docs, shingle), "near_duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    doc_id, text = unused(docs, "first_id"), unused(docs, "first_text")
    chosen = found.groupBy("group").agg(first).select(F.col("first.doc_id").alias(doc_id),
                                                      F.col("first.text_hash").alias(text))
    same = F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(text))
    kept = docs.join(chosen, same, "left_semi")
    # only rows that repeat need to be compared whole
    repeated = stored(found.groupBy(F.col("doc_id").alias(doc_id), F.col("text_hash").alias(text)).count()
                      .where("count > 1").drop("count"), "repeated_rows")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, same, "left_anti").unionByName(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
