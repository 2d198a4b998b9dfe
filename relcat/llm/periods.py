"""Stretches of text that repeat themselves with a fixed period, such as looping output.

Words become numbers. For blocks of 4, 8, 16, ... words, a convolution gives the sum of squared
differences between a block and every place in the window that follows it; where the sum is zero
the block occurs again. The distance of such a place is a possible period. Neighbouring blocks
that recur at one distance are joined, and the ends are extended word by word.

The convolutions are number-theoretic transforms, so their sums are exact whole numbers modulo a
prime. A sum that is zero only modulo the prime is ruled out when the words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: 15 * 2**27 + 1: products of two residues fit into 64 bits, and lengths up to 2**27 have roots.
PRIME = np.uint64(2013265921)
_GENERATOR = 31
#: Runs are at least this long, and at least two periods long.
SHORTEST = 12
#: Numbers that one step of the transforms or comparisons works on at a time (16 MB).
AT_ONCE = 1 << 21


@cache
def _roots(size: int, inverse: bool) -> np.ndarray:
    """Powers of a primitive root of unity of order ``size``, half of them."""
    root = pow(_GENERATOR, (int(PRIME) - 1) // size, int(PRIME))
    root = pow(root, -1, int(PRIME)) if inverse else root
    powers = np.ones(1, np.uint64)
    while powers.size < size // 2:
        step = np.uint64(pow(root, powers.size, int(PRIME)))
        powers = np.concatenate([powers, powers * step % PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of every row, its places in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) * _roots(2 * half, False) % PRIME], 2)
        half //= 2
    return rows.reshape(count, size)


def back(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _roots(2 * half, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME], 2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, int(PRIME))) % PRIME


def recurrences(values: np.ndarray, starts: np.ndarray, block: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks (their places in ``starts``) and distances, from ``nearest`` to 3 * ``block`` more, at
    which the blocks of ``values`` occur again: where the sum of squared differences is zero.

    ``values`` are residues, with enough of them behind the last block for its window.
    """
    size = 4 * block
    found = []
    for first in range(0, starts.size, max(1, AT_ONCE // size)):
        part = starts[first:first + max(1, AT_ONCE // size), None]
        own, window = values[part + np.arange(block)], values[part + nearest + np.arange(size)]
        squares = np.zeros((part.size, size + 1), np.uint64)
        np.cumsum(window * window % PRIME, axis=1, out=squares[:, 1:])
        places = size - block + 1
        alone = (own * own % PRIME).sum(axis=1, keepdims=True) + squares[:, block:] - squares[:, :places]
        reversed_block = np.zeros((part.size, size), np.uint64)
        reversed_block[:, 0] = own[:, 0]
        reversed_block[:, size - block + 1:] = own[:, :0:-1]
        both = back(transform(window) * transform(reversed_block) % PRIME)[:, :places]
        at, distance = np.nonzero(alone % PRIME == both * np.uint64(2) % PRIME)
        found.append((at + first, distance + nearest))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(map(np.concatenate, zip(*found)))


def _grow(words: np.ndarray, left: np.ndarray, right: np.ndarray, distance: np.ndarray, low: np.ndarray,
          high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Extend the stretches [left, right), whose words recur ``distance`` later, as far as words
    agree between ``low`` and ``high``, some words of all stretches at a time."""
    left, right = left.copy(), right.copy()
    for ends, step in ((left, -1), (right, 1)):
        active = np.arange(left.size)
        width = 8
        while active.size:
            reach = np.arange(width) * step + (step < 0) * -1
            done = []
            for some in np.array_split(active, active.size * width // AT_ONCE + 1):
                at = ends[some, None] + reach
                inside = (at >= low[some, None]) & (at + distance[some, None] < high[some, None])
                at = np.where(inside, at, 0)
                same = inside & (words[at] == words[np.where(inside, at + distance[some, None], 0)])
                agree = np.where(same.all(axis=1), width, same.argmin(axis=1))
                ends[some] += agree * step
                done.append(some[agree == width])
            active, width = np.concatenate(done), min(2 * width, 1 << 12)
    return left, right


def runs(words: np.ndarray, bounds: np.ndarray) -> pd.DataFrame:
    """All runs of several texts: ``text``, ``start``, ``length`` and ``period``, in words.

    ``words`` are the texts' words as numbers, one text after the other, which ``bounds``
    separates. A run has the smallest period that it repeats, is at least two periods and
    ``SHORTEST`` words long, and cannot be extended.
    """
    n = words.size
    text = np.repeat(np.arange(bounds.size - 1), np.diff(bounds))
    in_text = text * (words.max(initial=0) + 1) + words
    order = np.argsort(in_text, kind="stable")
    again = np.full(n, n, np.int64)  # how far ahead in its text a word occurs next
    same = in_text[order[1:]] == in_text[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    found = pd.DataFrame({c: np.empty(0, np.int64) for c in ("text", "start", "length", "period")})
    longest = int(np.diff(bounds).max(initial=0))
    values, block = None, 4
    while 2 * max(1, 2 * block - 2) <= longest or block == 4:
        nearest, farthest = 1 if block == 4 else 2 * block - 2, 4 * block - 3
        # a block can only occur again where each of its words does
        missing = np.concatenate([[0], np.cumsum(again > farthest)])
        starts = np.concatenate([np.arange(a, b - block, block - 1) for a, b in zip(bounds[:-1], bounds[1:])
                                 if b - a >= max(SHORTEST, 2 * nearest)] or [np.empty(0, np.int64)])
        starts = starts[missing[starts + block] == missing[starts]]
        if starts.size:
            if values is None or values.size < n + 6 * block:
                values = np.concatenate([words.astype(np.uint64) % PRIME, np.zeros(6 * block, np.uint64)])
            at, distance = recurrences(values, starts, block, nearest)
            first = starts[at]
            fits = (distance <= farthest) & (first + distance + block <= bounds[text[first] + 1])
            found = _add(found, _stretches(words, bounds, text, first[fits], distance[fits], block, found))
        block *= 2
    return found.sort_values(["text", "start", "period"], ignore_index=True)


def _add(found: pd.DataFrame, more: pd.DataFrame) -> pd.DataFrame:
    """One row a stretch: a multiple of a run's period gives the same stretch again."""
    both = pd.concat([found, more]) if len(found) else more
    return both.groupby(["text", "start", "length"], as_index=False)["period"].min()


def _new(bounds: np.ndarray, first: np.ndarray, distance: np.ndarray, block: int, found: pd.DataFrame) -> np.ndarray:
    """Which recurrences do not just show a run again that is known from a shorter period."""
    end, period = np.zeros(bounds[-1], np.int64), np.ones(bounds[-1], np.int64)
    for row in found.assign(at=bounds[found["text"]] + found["start"]).sort_values("length").itertuples():
        end[row.at:row.at + row.length], period[row.at:row.at + row.length] = row.at + row.length, row.period
    return (first + distance + block > end[first]) | (distance % period[first] != 0)


def _stretches(words: np.ndarray, bounds: np.ndarray, text: np.ndarray, first: np.ndarray, distance: np.ndarray,
               block: int, found: pd.DataFrame) -> pd.DataFrame:
    """The runs that blocks at ``first`` belong to, which recur after ``distance`` words."""
    fresh = _new(bounds, first, distance, block, found)
    first, distance = first[fresh], distance[fresh]
    equal = [(words[f[:, None] + np.arange(block)] == words[(f + d)[:, None] + np.arange(block)]).all(axis=1)
             for f, d in zip(*(np.array_split(x, first.size * block // AT_ONCE + 1) for x in (first, distance)))]
    first, distance = first[np.concatenate(equal)], distance[np.concatenate(equal)]
    order = np.lexsort((first, distance, text[first]))
    first, distance = first[order], distance[order]
    # blocks overlap by a word: neighbours that recur at one distance belong to one stretch
    apart = (first[1:] - first[:-1] != block - 1) | (distance[1:] != distance[:-1])
    opens, closes = (np.flatnonzero(x[:first.size]) for x in (np.append(True, apart), np.append(apart, True)))
    left, right, distance = first[opens], first[closes] + block, distance[opens]
    low, high = bounds[text[left]], bounds[text[left] + 1]
    of = text[left]
    left, right = _grow(words, left, right, distance, low, high)
    length = right - left + distance
    whole = length >= np.maximum(SHORTEST, 2 * distance)
    return pd.DataFrame({"text": of, "start": left - low, "length": length, "period": distance})[whole]


def _batch(texts: list[str | None]) -> tuple[list[list[bytes]], pd.DataFrame]:
    """Words of every text and the runs among them."""
    split = [(t or "").encode().split() for t in texts]  # parts bytes at ASCII white space only
    bounds = np.cumsum([0, *map(len, split)])
    numbers, _ = pd.factorize(np.array([w for words in split for w in words], object))
    return split, runs(numbers.astype(np.int64), bounds)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (by start, then period) and ``collapsed`` of every row of ``docs``.

    Words are stretches without ASCII white space, numbered from 0; equal bytes are equal words.
    ``collapsed`` holds the words joined by single spaces, without those that a run repeats: of
    every run only the first period stays, unless another run repeats it. A null or empty text
    has no runs and an empty ``collapsed``. Repeated rows give repeated results; other columns
    are not read.
    """
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.iloc[first:first + 200]
                split, found = _batch(part["text"].tolist())
                of = {t: rows[["start", "length", "period"]].to_dict("records") for t, rows in found.groupby("text")}
                collapsed = []
                for i, words in enumerate(split):
                    if i in of:
                        keep = np.zeros(len(words) + 1, np.int64)
                        for run in of[i]:  # +1 where the repeated part begins, -1 behind it
                            keep[run["start"] + run["period"]] += 1
                            keep[run["start"] + run["length"]] -= 1
                        words = [w for w, repeated in zip(words, np.cumsum(keep)) if not repeated]
                    collapsed.append(b" ".join(words).decode())
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "runs": [of.get(i, []) for i in range(len(part))],
                                    "collapsed": collapsed})

    return docs.select("doc_id", "text").mapInPandas(
        work, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
