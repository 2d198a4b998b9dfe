"""Manifests, periodic runs and piece encoding against plain versions of themselves.

All texts and rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from relcat.llm import manifest, periods, pieces, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \n\t", "one", "one", "日本語 текст 😀", "a\x00b\x01c", "İ ß\n\nİ ß", "x  y   z" + " " * 40, "▁a ▁"]


# Manifest

def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(level: list[str]) -> list[list[str]]:
    levels = [level]
    while len(level) > 1:
        level = [sha("".join(level[i:i + 16])) for i in range(0, len(level), 16)]
        levels.append(level)
    return levels


def plain_path(levels: list[list[str]], i: int) -> list[tuple[str, str]]:
    path = []
    for level in levels[:-1]:
        first = i // 16 * 16
        path.append(("".join(level[first:i]), "".join(level[i + 1:first + 16])))
        i //= 16
    return path


def plain_leaf(row, text) -> str:
    values = row[0], row[3], row[2], row[4], text
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("sizes", [[1], [17], [1, 16, 17, 300], [3] * 20])
def test_manifest_equals_a_plain_tree_and_finds_changed_rows(spark, sizes):
    rows = [(i, f"Text {s} {i}" if i % 7 else None, "en", None if s == 0 else f"é{s}", i)
            for s, n in enumerate(sizes) for i in range(n)]
    now = [r[1].lower() if r[1] and r[0] % 3 == 0 else r[1] for r in rows]
    df = spark.createDataFrame([(*r, t) for r, t in zip(rows, now)], SCHEMA + ", text_now string").repartition(5)
    got = {(r["doc_id"], r["leaf"]): r for r in queries.verify_documents(df).collect()}
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, s or ""))
    trees = [plain_tree([plain_leaf(r, r[1]) for r in rows if r[3] == s]) for s in sources]
    top = plain_tree([t[-1][0] for t in trees])
    assert len(got) == len(rows)
    for row, text in zip(rows, now):
        s = sources.index(row[3])
        path = plain_path(trees[s], row[0]) + plain_path(top, s)
        folded = plain_leaf(row, text)
        for left, right in path:
            folded = sha(left + folded + right)
        r = got[row[0], plain_leaf(row, row[1])]
        assert (r["subroot"], r["root"], r["folded_root"]) == (trees[s][-1][0], top[-1][0], folded)
        assert r["proof_sha256"] == sha("".join(a + b for a, b in path))
        assert r["verified"] == (text == row[1])


def test_manifest_of_repeated_rows_and_of_none(spark):
    df = spark.createDataFrame([(None, None, None, None, None)] * 40, SCHEMA).withColumn("text_now", F.col("text"))
    got = queries.verify_documents(df).collect()
    assert len(got) == 40 and all(r["verified"] for r in got)
    assert len({r["root"] for r in got}) == len({r["leaf"] for r in got}) == 1
    assert queries.verify_documents(df.limit(0)).count() == 0


def test_proofs_of_some_rows_equal_those_of_all(spark):
    rows = spark.range(700).select("id", (F.col("id") % 3).alias("part"), manifest.digest(F.col("id").cast("string")).alias("digest"))
    tree = manifest.build(rows, "part", ["id"])
    some = {r["id"]: r["proof"] for r in manifest.proofs(tree, tree.leaves.where("id % 100 = 5")).collect()}
    every = {r["id"]: r["proof"] for r in manifest.proofs(tree, tree.leaves).collect()}
    assert sorted(some) == list(range(5, 700, 100)) and all(every[i] == proof for i, proof in some.items())


# Periodic runs

def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch of every period, shortest period first."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(12, 2 * period):
                found.setdefault((i, j - i + period), period)
            i = max(i + 1, j)
    return sorted((start, length, period) for (start, length), period in found.items())


def looping_words(rnd: random.Random) -> list[str]:
    kinds = rnd.choice([1, 2, 3, 5, 50])
    words = [str(rnd.randrange(kinds)) for _ in range(rnd.randint(0, rnd.choice([15, 60, 250])))]
    for _ in range(rnd.randint(0, 3)):
        start = rnd.randrange(len(words) + 1)
        period = rnd.randint(1, max(1, (len(words) - start) // 2))
        for i in range(start, rnd.randint(start, len(words))):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_and_collapsed_text_equal_a_plain_search(spark):
    rnd = random.Random(5)
    texts = [looping_words(rnd) for _ in range(600)] + [["a"] * 5000, ["a", "b", "c"] * 700 + ["a", "x"]]
    df = spark.createDataFrame([(i, " \n".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in periods.periodic_runs(df.repartition(4)).collect()}
    for i, words in enumerate(texts):
        want = plain_runs(words) if len(words) < 1000 else [(0, len(words) - (words[-1] == "x"), len(set(words) - {"x"}))]
        assert sorted(tuple(r) for r in got[i]["runs"]) == want
        repeated = {j for start, length, period in want for j in range(start + period, start + length)}
        assert got[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in repeated)


def test_convolution_finds_exactly_the_equal_blocks():
    rnd = np.random.default_rng(1)
    values = rnd.integers(0, 3, 4000).astype(np.uint64)
    for block, nearest in ((4, 1), (8, 14), (16, 30)):
        starts = np.arange(0, 3000, block - 1)
        at, distance = periods.recurrences(values, starts, block, nearest)
        want = {(i, d) for i, s in enumerate(starts) for d in range(nearest, nearest + 3 * block + 1)
                if (values[s:s + block] == values[s + d:s + d + block]).all()}
        assert set(zip(at.tolist(), distance.tolist())) == want


def test_runs_of_odd_texts(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in queries.find_periodic_runs(df).collect()}
    assert len(got) == len(ODD) and all(r["n_runs"] == 0 and r["start"] is None for r in got.values())
    assert got[0]["collapsed_sha256"] == got[2]["collapsed_sha256"] == sha("")
    assert got[7]["collapsed_sha256"] == sha("İ ß İ ß")
    assert periods.periodic_runs(df.limit(0)).count() == 0


def test_summary_names_the_longest_run(spark):
    words = ["a"] * 12 + ["x", "y"] + ["b", "c", "d"] * 5 + ["b"]
    row = queries.find_periodic_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (2, 14, 16, 3, 5333)
    assert row["runs_sha256"] == sha("0,12,1\n14,16,3\n")
    assert row["collapsed_sha256"] == sha("a x y b c d")


# Pieces

MODEL = Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(MODEL.read_bytes())


def test_pieces_equal_the_librarys(model):
    library = SentencePieceProcessor(model_file=str(MODEL))
    encode, decode, rnd = pieces.PieceEncoder(model), pieces.PieceDecoder(model), random.Random(2)
    kinds = ["abcdefgh ", "aab ", "the anding er in on", " \n\t\r;){}/*\"'.,", "日本語текст é²😀▁ a", "0123456789ab", list(model.ids)]
    texts = ["".join(rnd.choice(kind) for _ in range(rnd.randint(0, 20))) for _ in range(4000) for kind in kinds]
    texts += [before + " " * n + after for n in range(70) for before in ("", "a") for after in ("", "b", "\n")]
    for text in texts:
        ids = np.frombuffer(encode(text), "<u4")
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True), text
        assert decode(ids) == library.decode(ids.tolist()), text


def test_pieces_of_odd_and_very_long_texts(spark):
    library = SentencePieceProcessor(model_file=str(MODEL))
    texts = [*ODD, "word " * 30_000, "w" * 50_000, " " * 50_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r["doc_id"]: r for r in pieces.encode_decode(df.repartition(3), str(MODEL)).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == want and got[i]["decoded"] == library.decode(want)
    assert pieces.encode_decode(df.limit(0), str(MODEL)).count() == 0
