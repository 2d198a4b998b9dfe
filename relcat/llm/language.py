"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of hashed n-grams are summed over every labelled document; the log-probability matrix
(buckets x languages, a fixed number of rows) is broadcast, and each batch of texts is scored
as a sparse product: gather the matrix rows of its n-grams, sum them by document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relcat.llm.tables import per_batch
from relcat.llm.text import blocks, char_codes, lower_codes, row_sums

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"
#: Weight of one n-gram: overlapping n-grams are not independent, so each counts for less.
TEMPER = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob[bucket, i]``: log-probability of an n-gram bucket in ``languages[i]``."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that start at each character (one column per order) and the
    offsets of the texts. Digits and punctuation read as spaces; n-grams running past a text's
    end are cut there by a space."""
    codes, bounds = char_codes([*(f" {t} " for t in texts), "  "])
    codes = _letters()[np.minimum(lower_codes(codes), (1 << 16) - 1)]
    h = np.zeros(codes.size, np.uint32)
    out = np.empty((codes.size, len(ORDERS)), np.int32)
    for i in range(len(ORDERS)):
        h[:codes.size - i] = h[:codes.size - i] * np.uint32(0x01000193) ^ codes[i:]
        out[:, i] = ((h * np.uint32(0x9E3779B1)) ^ np.uint32(i * 0x5BD1)) >> np.uint32(32 - 15)
    return out[:bounds[-2]], bounds[:-1]


@cache
def _letters() -> np.ndarray:
    """The first 65,536 code points with all but letters replaced by a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(1 << 16)], np.uint32)


def ngram_counts(docs: DataFrame) -> DataFrame:
    """(lang, bucket, n) over all documents with a text and a language.

    Each task adds up its own documents first and emits at most one row per language and
    bucket, whatever share of the corpus one language holds.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                mine = total.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                mine[BUCKETS] += len(rows)
                for _, texts in blocks(rows["text"].tolist()):
                    mine[:BUCKETS] += np.bincount(ngram_buckets(texts)[0].ravel(), minlength=BUCKETS)
        for lang, n in total.items():
            used = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "bucket": used.astype(np.int32), "n": n[used]})

    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")
    return (known.mapInPandas(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def train(docs: DataFrame) -> LanguageModel:
    """Learn from every row of ``docs`` that has a text and a ``lang``.

    The driver gets one count per language and bucket. Without any such row the model knows
    no language and calls every text ``und``.
    """
    counts = ngram_counts(docs).toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    n = np.zeros((BUCKETS + 1, len(languages)))
    n[counts["bucket"], np.searchsorted(languages, counts["lang"]) if languages else []] = counts["n"]
    seen = n[:BUCKETS] + 0.5
    return LanguageModel(languages, np.log(np.maximum(n[BUCKETS], 1) / max(n[BUCKETS].sum(), 1)),
                         np.log(seen / seen.sum(0)).astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Every row of ``docs`` by ``doc_id``, its language (``lang_pred``) and that language's
    posterior probability (``score``).

    A null text or one without a letter is ``und`` with score 0. Repeated rows give repeated
    results; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        m = shared.value

        def score(batch: pd.DataFrame) -> pd.DataFrame:
            names, best = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            for start, texts in blocks(batch["text"].tolist()) if m.languages else ():
                grams, bounds = ngram_buckets(texts)
                logits = m.log_prior + TEMPER * row_sums(sum(m.log_prob[grams[:, i]] for i in range(len(ORDERS))), bounds)
                p = np.exp(logits - logits.max(1, keepdims=True))
                p /= p.sum(1, keepdims=True)
                has_letter = row_sums(_has_letter(texts), bounds) > 0
                rows = start + np.flatnonzero(has_letter)
                names[rows] = np.array(m.languages, object)[p.argmax(1)[has_letter]]
                best[rows] = p.max(1)[has_letter]
            return pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": best})
        return score

    return per_batch(docs.select("doc_id", "text"), make, "doc_id long, lang_pred string, score double")


def _has_letter(texts: list[str]) -> np.ndarray:
    codes = char_codes([f" {t} " for t in texts])[0]
    found = _letters()[np.minimum(codes, (1 << 16) - 1)] != 32
    high = np.flatnonzero(codes >= 1 << 16)
    found[high] = [chr(c).isalpha() for c in codes[high]]
    return found
