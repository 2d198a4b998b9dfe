"""Toxic texts, found by a small convolutional network over hashed word embeddings.

Filters one, two and three words wide slide over the whole text; each filter's largest answer
anywhere in the text feeds a logistic output. Thresholds are calibrated by language, where the
language is told from the text's own function words.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from relcat.llm.tables import per_batch
from relcat.llm.text import blocks, words_of

BUCKETS = 1 << 16
SIZE = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
PREFIXES = (4, 5)
PER_CLASS = 4000
#: Descent steps of BATCH documents each.
STEPS = 250
BATCH = 128
#: Score from which a text counts as toxic; each language's own threshold is moved here.
THRESHOLD = 0.7
PAD = max(WIDTHS)

#: Frequent function words that tell languages apart.
FUNCTION_WORDS = {
    "en": "the of and to is that it was for with are this be from",
    "fr": "le les des et est un une du dans que qui pour pas sur",
    "de": "der die und das von zu den mit ist nicht ein eine dem sich",
    "es": "el los y en por las del se lo su al una con no",
}


@dataclass
class ToxicityModel:
    """Embeddings by bucket (the last row is padding), filters by width, output weights, and
    the logit threshold of each language (the last one: of any other)."""

    embed: np.ndarray
    filters: list[np.ndarray]
    out: np.ndarray
    bias: float
    cuts: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))


def word_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word and of its first letters, the offsets of the texts, and each text's
    language number. ``PAD`` padding words end every text, so that a filter fits an empty one."""
    starts, ends, first, hasher = words_of(texts)
    spans = [ends, *(np.minimum(ends, starts + n) for n in PREFIXES)]
    keys = np.stack([((hasher(starts, e) ^ np.uint64(i * 0x5851F42D)) >> np.uint64(48)).astype(np.int32)
                     for i, e in enumerate(spans)], 1)
    known = np.bincount(np.repeat(np.arange(len(texts)), np.diff(first)) * (len(FUNCTION_WORDS) + 1)
                        + _language_of_bucket()[keys[:, 0]], minlength=len(texts) * (len(FUNCTION_WORDS) + 1))
    known = known.reshape(len(texts), -1)[:, :-1]
    language = np.where(known.max(1) > 0, known.argmax(1), len(FUNCTION_WORDS))
    bounds = first + PAD * np.arange(len(texts) + 1)
    out = np.full((bounds[-1], keys.shape[1]), BUCKETS, np.int32)
    out[np.arange(len(keys)) + PAD * np.repeat(np.arange(len(texts)), np.diff(first))] = keys
    return out, bounds, language


def _language_of_bucket() -> np.ndarray:
    global _BY_BUCKET
    if _BY_BUCKET is None:
        table = np.full(BUCKETS, len(FUNCTION_WORDS), np.uint8)
        for i, words in enumerate(FUNCTION_WORDS.values()):
            starts, ends, _, hasher = words_of([words])
            table[(hasher(starts, ends) >> np.uint64(48)).astype(int)] = i
        _BY_BUCKET = table
    return _BY_BUCKET


_BY_BUCKET: np.ndarray | None = None


def _answers(x: np.ndarray, filters: list[np.ndarray], bounds: np.ndarray) -> np.ndarray:
    """Answer of every filter at every word; windows that leave their text answer nothing."""
    x = np.concatenate([x, np.zeros((PAD - 1, SIZE), np.float32)])
    n = len(x) - PAD + 1
    out = np.concatenate([sum(x[j:j + n] @ f[j] for j in range(len(f))) for f in filters], 1)
    for back in range(1, PAD):
        out[bounds[1:] - back] = -np.inf
    return out


def _logits(model: ToxicityModel, keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    x = sum(model.embed[keys[:, i]] for i in range(keys.shape[1]))
    best = np.maximum.reduceat(_answers(x, model.filters, bounds), bounds[:-1], axis=0)
    return np.maximum(best, 0) @ model.out + model.bias


def _evidence(keys: np.ndarray, bounds: np.ndarray, y: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How surely each bucket goes with label 1: the signed root of its likelihood ratio over
    those documents of ``rows`` that hold it, less what a word of a single document reaches by
    chance."""
    n1, n0 = max(y.sum(), 1), max((1 - y).sum(), 1)
    a, b = np.zeros((2, BUCKETS + 1))
    for i in rows.tolist():
        held = np.unique(keys[bounds[i]:bounds[i + 1]])
        (a if y[i] else b)[held] += 1
    share = (a + b) / (n1 + n0)
    gain = a * np.log(np.maximum(a, 1e-9) / (n1 * share + 1e-9)) + b * np.log(np.maximum(b, 1e-9) / (n0 * share + 1e-9))
    sure = np.maximum(np.sqrt(np.maximum(2 * gain, 0)) - 2.5, 0)
    return np.clip(np.where(a / n1 > b / n0, sure, -sure), -10, 10) / 10


def train(sample: pd.DataFrame, seed: int = 7) -> ToxicityModel:
    """Fit the network to ``sample`` (``text``, ``y``); every fifth row only sets thresholds.

    A sample without both labels gives a model that answers with the label it saw (0 for an
    empty sample).
    """
    rng = np.random.default_rng(seed)
    model = ToxicityModel(
        rng.normal(0, 0.02, (BUCKETS + 1, SIZE)).astype(np.float32),
        [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
        rng.normal(0, 0.1, len(WIDTHS) * FILTERS).astype(np.float32), 0.0)
    y = sample["y"].to_numpy(np.float64)
    if sample["y"].nunique() < 2:
        model.out[:], model.bias = 0, 6.0 if y.sum() else -6.0
        return model
    parts = [word_buckets(texts) for _, texts in blocks(sample["text"].tolist())]
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))])
    language = np.concatenate([p[2] for p in parts])
    keys = np.empty((bounds[-1], parts[0][0].shape[1]), np.int32)
    end = len(keys)
    while parts:  # each part goes as soon as it is copied
        part = parts.pop()[0]
        keys[end - len(part):end] = part
        end -= len(part)
    check = np.arange(len(y)) % 5 == 4
    fit = ~check if len(np.unique(y[check])) == len(np.unique(y[~check])) == 2 else np.ones(len(y), bool)

    model.embed[:, 0] = _evidence(keys, bounds, y, np.flatnonzero(fit))
    model.embed[BUCKETS] = 0
    for f in model.filters:  # the first filter of each width starts from that evidence
        f[:, :, 0] = 0
        f[:, 0, 0] = 1 / len(f)
    model.out[::FILTERS] = 2
    model.bias = -2.0
    _descend(model, keys, bounds, y, np.flatnonzero(fit), rng)

    z = np.concatenate([_logits(model, keys[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
                        for i, j in _runs(len(y))])
    held = check if (~fit).any() else fit
    model.cuts[:] = _cut(z[held], y[held])
    for i in range(len(FUNCTION_WORDS)):
        own = held & (language == i)
        if min(y[own].sum(), (1 - y[own]).sum()) >= 10:
            model.cuts[i] = _cut(z[own], y[own])
    return model


def _runs(n: int, size: int = 256) -> list[tuple[int, int]]:
    return [(i, min(i + size, n)) for i in range(0, n, size)]


def _cut(z: np.ndarray, y: np.ndarray) -> float:
    """The logit that parts the labels with the fewest errors, both labels weighing the same
    within a factor of the square root of their numbers; in the middle of its gap."""
    order = np.argsort(z)
    z, y = z[order], y[order]
    weigh = np.where(y == 1, np.sqrt((1 - y).sum() / y.sum()), 1.0)
    errors = np.concatenate([[0], np.cumsum(weigh * y)]) + np.concatenate([np.cumsum((weigh * (1 - y))[::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())
    i = best[len(best) // 2]
    return float((z[max(i - 1, 0)] + z[min(i, len(z) - 1)]) / 2)


def _descend(model: ToxicityModel, keys: np.ndarray, bounds: np.ndarray, y: np.ndarray, rows: np.ndarray,
             rng: np.random.Generator, rate: float = 0.05) -> None:
    """AdaGrad over small batches; only the words under each filter's largest answer learn."""
    squares = [np.full_like(a, 1e-2) for a in (model.embed, *model.filters, model.out)]
    bias_square = 1e-2

    def step(a: np.ndarray, s: np.ndarray, g: np.ndarray, at=...) -> None:
        s[at] += g * g
        a[at] -= rate * g / np.sqrt(s[at])

    batches = max(1, len(rows) // BATCH)
    for _ in range(-(-STEPS // batches)):
        for some in np.array_split(rng.permutation(rows), batches):
            size = np.diff(bounds)[some]
            local = np.concatenate([[0], np.cumsum(size)])
            k = keys[np.repeat(bounds[some] - local[:-1], size) + np.arange(local[-1])]
            x = sum(model.embed[k[:, i]] for i in range(k.shape[1]))
            answers = _answers(x, model.filters, local)
            at = np.stack([answers[i:j].argmax(0) + i for i, j in zip(local[:-1], local[1:], strict=True)])
            best = np.maximum(np.take_along_axis(answers, at, 0), 0)
            wrong = (1 / (1 + np.exp(-(best @ model.out + model.bias))) - y[some]).astype(np.float32) / len(some)
            back = wrong[:, None] * model.out * (best > 0)
            touched, slopes = [], []
            for n, f in enumerate(model.filters):
                own = slice(n * FILTERS, (n + 1) * FILTERS)
                grad = np.empty_like(f)
                for j in range(len(f)):
                    words = np.minimum(at[:, own] + j, len(k) - 1)
                    grad[j] = np.einsum("df,dfe->ef", back[:, own], x[words])
                    to_words = back[:, own, None] * f[j].T
                    for c in range(k.shape[1]):
                        touched.append(k[words, c].ravel())
                        slopes.append(to_words.reshape(-1, SIZE))
                step(f, squares[n + 1], grad + 1e-5 * f)
            used, where = np.unique(np.concatenate(touched), return_inverse=True)
            grad = np.zeros((len(used), SIZE), np.float32)
            np.add.at(grad, where, np.concatenate(slopes))
            grad[used == BUCKETS] = 0
            step(model.embed, squares[0], grad, used)
            step(model.out, squares[-1], best.T @ wrong)
            bias_square += wrong.sum() ** 2
            model.bias -= rate * float(wrong.sum() / np.sqrt(bias_square))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``toxicity`` (0 to 1, toxic from ``THRESHOLD``) of every row of ``docs``.

    A null text reads as empty. Repeated rows give repeated results; other columns are not
    read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        m = shared.value

        def run(batch: pd.DataFrame) -> pd.DataFrame:
            out = np.empty(len(batch))
            for start, texts in blocks(batch["text"].tolist()):
                keys, bounds, language = word_buckets(texts)
                z = _logits(m, keys, bounds) - m.cuts[language] + np.log(THRESHOLD / (1 - THRESHOLD))
                out[start:start + len(texts)] = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            return pd.DataFrame({"doc_id": batch["doc_id"], "toxicity": out})
        return run

    return per_batch(docs.select("doc_id", "text"), make, "doc_id long, toxicity double")
