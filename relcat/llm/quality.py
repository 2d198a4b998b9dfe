"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is labelled good or bad from its own shape and its neighbours'. The
forward-backward marginals, weighted by line length, add up to the document's quality.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from relcat.llm.tables import per_batch
from relcat.llm.text import SpanHasher, blocks, char_codes, lower_codes, row_sums, word_spans

BINS = 8
PER_CLASS = 4000
STEPS = 150


@dataclass(frozen=True)
class QualityModel:
    """``edges``: bin edges of each line measure; ``weights``: of the features for "good";
    ``moves[a, b]``: score of a line in state b after one in state a (1 is good);
    ``slope`` and ``shift``: from a document's share of good text to its score."""

    edges: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    slope: float
    shift: float


def line_measures(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of every line, the lines' lengths in characters (line break included) and the
    number of lines before each text. An empty text is one empty line."""
    codes, bounds = char_codes([t + "\n" for t in texts])
    breaks = np.flatnonzero(codes == 10)
    line = np.concatenate([[0], breaks + 1])
    first = np.searchsorted(line, bounds)
    lower = lower_codes(codes)
    starts, ends = word_spans(codes, bounds)
    hasher = SpanHasher(lower)
    words = hasher(starts, ends)
    word_line = np.searchsorted(starts, line)

    is_word = np.zeros(codes.size + 1, np.int8)
    np.add.at(is_word, starts, 1)
    np.add.at(is_word, ends, -1)
    is_word = np.cumsum(is_word[:-1], dtype=np.int8)
    chars = row_sums(is_word, line)
    upper = row_sums(lower != codes, line)
    digits = row_sums((codes >= 48) & (codes < 58), line)
    marks = row_sums((codes > 32) & (is_word == 0), line)
    n_words = np.diff(word_line)
    again = np.zeros(words.size)
    again[1:] = words[1:] == words[:-1]
    lengths = np.diff(line)
    ended = np.isin(codes[np.maximum(line[1:] - 2, 0)], [ord(c) for c in ".!?:;\"'"]) & (lengths > 1)

    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    content = np.lexsort((hasher(line[:-1], line[1:]), text_of))
    same = hasher(line[:-1], line[1:])[content]
    repeated = np.zeros(lengths.size)
    repeated[content[1:]] = (same[1:] == same[:-1]) & (text_of[content][1:] == text_of[content][:-1])

    of = lambda part, whole: part / np.maximum(whole, 1)
    return np.column_stack([
        np.log1p(lengths), of(upper, chars), of(marks, chars + marks), of(digits, chars + marks),
        of(chars, n_words), of(row_sums(again, word_line), n_words), repeated, ended,
    ]), lengths, first


def features(measures: np.ndarray, first: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Each line's measures by bin, then the binned measures of the line before and after it
    (as one number each; 0 at a document's ends), and a constant."""
    level = np.stack([np.searchsorted(e, m, side="left") for e, m in zip(edges, measures.T, strict=True)], 1)
    own = (level[:, :, None] == np.arange(BINS)).reshape(len(level), -1)
    near = np.zeros((2, *level.shape))
    near[0, 1:], near[1, :-1] = level[:-1] / BINS, level[1:] / BINS
    near[0, first[:-1]], near[1, first[1:] - 1] = 0, 0
    return np.concatenate([own, near[0], near[1], np.ones((len(level), 1))], 1)


def forward_backward(good: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginal probability of "good" per line, and the expected moves between states.

    All documents advance together, one line each per step.
    """
    order = np.argsort(-np.diff(first), kind="stable")
    start, length = first[:-1][order], np.diff(first)[order]
    active = np.searchsorted(-length, -np.arange(length[0]), side="left") if len(length) else []
    emit = np.exp(np.stack([-good, good], 1) / 2 - np.abs(good)[:, None] / 2)
    step = np.exp(moves)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    for t, n in enumerate(active):
        at = start[:n] + t
        a = emit[at] * (ahead[at - 1] @ step if t else 1.0)
        ahead[at] = a / a.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = start[:active[t]] + t
        b = emit[at] * back[at]
        pair = ahead[at - 1][:, :, None] * step * b[:, None, :]
        expected += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        b = b @ step.T
        back[at - 1] = b / b.sum(1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(1), expected


def good_share(texts: list[str], edges: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities of being good, one per text."""
    measures, lengths, first = line_measures(texts)
    p, _ = forward_backward(features(measures, first, edges) @ weights, first, moves)
    return row_sums(p * lengths, first) / row_sums(lengths, first)


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def train(sample: pd.DataFrame) -> QualityModel:
    """Fit the field to ``sample`` (``text``, ``y``, ``weight``), every line bearing its
    document's label. ``weight`` is the number of labelled documents that a row stands for.

    A sample without both labels gives a model that scores every text by the label it saw
    (0.5 for an empty sample).
    """
    sizes = line_measures([""])[0].shape[1]
    weights, moves = np.zeros(sizes * (BINS + 2) + 1), np.zeros((2, 2))
    if sample["y"].nunique() < 2:
        known = float(_logit(sample["y"].mean())) if len(sample) else 0.0
        return QualityModel(np.zeros((sizes, BINS - 1)), weights, moves, 0.0, known)
    parts = [line_measures(texts) for _, texts in blocks(sample["text"].tolist())]
    measures = np.concatenate([p[0] for p in parts])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[2]) for p in parts]))])
    edges = np.quantile(measures, np.arange(1, BINS) / BINS, axis=0).T
    edges[:, -1] = np.maximum(edges[:, -1], edges[:, 0] + 1e-9)
    spread = measures.max(0)  # rare values of a mostly constant measure get bins of their own
    flat = edges[:, 0] == edges[:, -2]
    edges[flat] = edges[flat, :1] + (spread[flat] - edges[flat, 0])[:, None] * np.geomspace(0.02, 0.8, BINS - 1)
    x = features(measures, first, edges)
    y = np.repeat(sample["y"].to_numpy(float), np.diff(first))
    # both labels count alike, and so do all documents; within one, lines count by their length
    lengths = np.concatenate([p[1] for p in parts])
    each = lengths / np.repeat(row_sums(lengths, first), np.diff(first))
    each = np.where(y == 1, each / each[y == 1].sum(), each / each[y == 0].sum()) / 2
    inner = np.ones(len(y), bool)
    inner[first[:-1]] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[np.flatnonzero(inner) - 1].astype(int), y[inner].astype(int)), 1)

    rate, m, v = 0.1, np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for t in range(1, STEPS + 1):
        p, expected = forward_backward(x @ weights, first, moves)
        slope = np.concatenate([x.T @ ((y - p) * each) - 1e-4 * weights,
                                ((seen - expected) / max(len(y), 1)).ravel() - 1e-3 * moves.ravel()])
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        move = rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
        weights, moves = weights + move[:-4], moves + move[-4:].reshape(2, 2)

    p, _ = forward_backward(x @ weights, first, moves)
    share, label = _logit(row_sums(p * lengths, first) / row_sums(lengths, first)), sample["y"].to_numpy(float)
    weight = sample["weight"].to_numpy(float)
    a, b = 1.0, 0.0
    for _ in range(50):  # Newton steps of a logistic fit, held by a weak prior
        q = 1 / (1 + np.exp(-(a * share + b)))
        w = weight * q * (1 - q)
        h = np.array([[(w * share ** 2).sum() + 1, (w * share).sum()], [(w * share).sum(), w.sum() + 1]])
        da, db = np.linalg.solve(h, [(weight * (label - q) * share).sum() - (a - 1), (weight * (label - q)).sum() - b])
        a, b = max(a + da, 1e-3), b + db
    return QualityModel(edges, weights, moves, a, b)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality``: the probability (0 to 1) that a document is good.

    A null or empty text is one empty line. Repeated rows give repeated results, other columns
    stay as they are; a column named ``quality`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        m = shared.value

        def run(batch: pd.DataFrame) -> pd.DataFrame:
            share = np.empty(len(batch))
            for start, texts in blocks(batch["text"].tolist()):
                share[start:start + len(texts)] = good_share(texts, m.edges, m.weights, m.moves)
            batch["quality"] = 1 / (1 + np.exp(-(m.slope * _logit(share) + m.shift)))
            return batch
        return run

    kept = docs.drop("quality")
    return per_batch(kept, make, _schema(kept, "quality double"))


def _schema(df: DataFrame, more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), more])
