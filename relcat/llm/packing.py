"""Packing tokenised documents into training sequences of a fixed length.

Which lengths share a sequence is decided on the histogram of lengths alone, as a linear
program over configurations (sets of lengths that fit a sequence): multiplicative weights set
a price on every length, a knapsack dynamic program finds the most valuable configurations at
those prices, and each is used a whole number of times. The one or two pieces of a length that
this rounding leaves over are placed by best fit. Spark then hands every piece a place of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relcat.llm.bpe import byte_level_encoding, read_spec
from relcat.llm.tables import stored

CAPACITY = 1024
#: How strongly a length of which little is placed gains in price.
PULL = 0.1
#: How much more a token of the most wanted length counts than room that is filled.
EXTRA = 0.1
#: Room that a configuration may leave; more only where no better one remains.
ROOM = 7
#: Pieces left of a length, on average, that best fit takes rather than sequences with room.
FEW = 2
#: Pieces of one length that are numbered together.
NUMBERED = 1000


def pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """The documents as token ids, cut to fit a sequence: ``doc_id``, ``piece`` (from 0),
    ``start`` (the document's ids before it), ``length`` and ``ids``, the piece's ids as
    little-endian unsigned 32-bit numbers.

    Every document ends with ``end_id``; a null text reads as empty and has that id alone. Only
    documents longer than ``capacity`` are cut, into full pieces after a first one that takes
    the remainder. Repeated rows give repeated pieces; other columns are not read.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, end = byte_level_encoding(spec.value), np.array([end_id], "<u4")
        for batch in batches:
            for at in range(0, len(batch), 200):
                out = []
                for doc_id, text in zip(batch["doc_id"][at:at + 200], batch["text"][at:at + 200], strict=True):
                    ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4"), end)
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                    out += [(doc_id, i, a, b - a, ids[a:b].tobytes())
                            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
                yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, piece int, start long, length long, ids binary")


def fillings(price: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For every room up to ``len(price) - 1``, one of the lengths (sorted, repeats allowed) that
    fill it at the greatest total price, or 0 if none fits. The rest of the filling is that of
    the room that this length leaves."""
    worth, one = np.zeros(len(price)), np.zeros(len(price), np.int64)
    fitting = np.searchsorted(lengths, np.arange(len(price)), side="right")
    for room in np.flatnonzero(fitting):
        options = price[lengths[:fitting[room]]] + worth[room - lengths[:fitting[room]]]
        best = options.argmax()
        worth[room], one[room] = options[best], lengths[best]
    return one


def configurations(counts: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """How often to fill a sequence with which lengths, so that all pieces have a place.

    ``counts[l]`` is the number of pieces of length l; the capacity is ``len(counts) - 1``. Each
    pricing step yields the best configuration around every length over half a sequence, and
    around the shorter ones once those are placed. Half of the pieces that it has of each length
    go into it, so that the next step can price anew what remains.
    """
    capacity = len(counts) - 1
    sizes, left, plan = np.arange(capacity + 1), counts.astype(np.int64).copy(), []
    if left[capacity]:
        plan.append((int(left[capacity]), np.array([capacity])))
        left[capacity] = 0
    need, room_allowed = np.maximum(left, 1), ROOM
    while (lengths := np.flatnonzero(left > 1)).size:
        # every share placed of a length lowers its weight by a factor
        weight = (1 + sizes / capacity) * np.exp(PULL * left / need)
        one = fillings(sizes * (1 + EXTRA * weight / weight.max()), lengths)
        placed = False
        long = lengths[2 * lengths > capacity]
        for length in (long if long.size else lengths)[::-1]:
            chosen, room = [length], capacity - length
            while one[room]:
                chosen.append(one[room])
                room -= one[room]
            kinds, times = np.unique(chosen, return_counts=True)
            if left[kinds].min() < 2:
                continue
            times = np.minimum(times, left[kinds] // 2)
            if capacity - kinds @ times <= room_allowed:
                whole = int((left[kinds] // (2 * times)).min())
                plan.append((whole, np.repeat(kinds, times)))
                left[kinds] -= whole * times
                placed = True
        if not placed:
            if left.sum() <= FEW * np.count_nonzero(left):
                break
            room_allowed = 2 * room_allowed + 1
    return plan + [(1, np.array(lengths)) for lengths in best_fit(left)]


def best_fit(counts: np.ndarray) -> list[list[int]]:
    """Sequences filled one piece at a time, longest first, each where it leaves least room."""
    capacity, filled = len(counts) - 1, []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has exactly r tokens of room
    for length in np.repeat(np.arange(capacity + 1), counts)[::-1].tolist():
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = capacity, len(filled)
            filled.append([])
        filled[at].append(length)
        with_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return filled


def places(plan: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
    """For each length, which numbers of its pieces go to which sequences, at which offset."""
    rows, sequence, used = [], 0, {}
    for times, lengths in plan:
        offset = 0
        for length in lengths.tolist():
            first = used.get(length, 0)
            rows.append((length, first, sequence, offset))
            used[length] = first + times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(
        ["length", "first"], ignore_index=True)


def place(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``cut`` with ``sequence_id`` and ``offset``: where each piece lies, without gaps from 0.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); other columns stay. The
    driver sees one count per length. Pieces of one length are numbered in groups of bounded
    size, however many there are. Repeated rows get places of their own.
    """
    cut = stored(cut, "pieces")
    found = cut.groupBy("length").count().collect()
    counts = np.zeros(capacity + 1, np.int64)
    for row in found:
        counts[row["length"]] = row["count"]
    plan = places(configurations(counts))
    spark = cut.sparkSession

    groups = spark.createDataFrame([(int(n), int(c) // NUMBERED + 1) for n, c in enumerate(counts) if c]
                                   or [(0, 1)], "length long, groups long")
    grouped = (cut.join(F.broadcast(groups), "length")
               .withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), "groups")).drop("groups"))
    sizes = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("length", "_group", (F.sum("_n").over(
        Window.partitionBy("length").orderBy("_group")) - F.col("_n")).alias("_before"))
    own = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = (grouped.withColumn("_own", F.row_number().over(own) - 1).join(before, ["length", "_group"])
                .withColumn("_number", F.col("_before") + F.col("_own")).drop("_group", "_before", "_own"))

    table = spark.sparkContext.broadcast(plan.to_numpy())

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length, first, sequence, offset = table.value.T
        key = length << 44 | first
        for batch in batches:
            at = np.searchsorted(key, batch["length"].to_numpy() << 44 | batch["_number"].to_numpy(), side="right") - 1
            batch["sequence_id"] = sequence[at] + batch.pop("_number").to_numpy() - first[at]
            batch["offset"] = offset[at]
            yield batch[names]

    names = [*cut.columns, "sequence_id", "offset"]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema)
    return numbered.mapInPandas(look_up, f"{kept}, sequence_id long, offset long")
