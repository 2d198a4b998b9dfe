"""The text operations against brute force, exact round trips and held-out accuracy.

All texts, labels and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from relcat.llm import (bpe, graph, language, lines, neighbours, packing, passages, quality, simhash, toxicity,
                        vector_search)
from relcat.llm.tables import labelled_sample

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choice("abcdefghijklmnoprstuvwz") for _ in range(RANDOM.randint(2, 9))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def smallest_reachable(n: int, links) -> list[int]:
    least = list(range(n))
    for _ in range(n):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated, very short, very long and non-Latin texts."""
    return table(spark, [None, "", " \n\t", "one", "one", "日本語 текст 😀", prose(20_000), "a\x00b\x01c", None, "İ ß\n\nİ ß"])


def test_components_in_one_task_and_in_rounds(spark):
    links = [(i, i + 1) for i in range(30)] + [(40, 35), (50, 50), (35, 60), (61, 60)]
    df = spark.createDataFrame(links, "a long, b long")
    want = smallest_reachable(62, links)
    for limit in (100, 0):
        got = {r["id"]: r["component"] for r in graph.components(df, limit).collect()}
        assert got == {i: want[i] for i in {x for link in links for x in link}}
        assert graph.components(df.limit(0), limit).count() == 0


@pytest.mark.parametrize("segments", [simhash.SEGMENTS, simhash.LONG_SEGMENTS])
def test_fingerprint_links_are_complete(spark, segments):
    rng = np.random.default_rng(1)
    bits = [int(b) for b in rng.integers(0, 2**63, 40)]
    bits += [b ^ sum(1 << int(i) for i in rng.choice(64, d, replace=False)) for b in bits for d in (3, 4, 5)]
    signed = sorted({b - 2**64 if b >= 2**63 else b for b in bits})
    found = simhash.links(spark.createDataFrame([(b,) for b in signed], "bits long"), segments).distinct().collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    assert {tuple(r) for r in found} == want and len(want) >= 80


def test_near_duplicates_of_odd_texts(odd):
    got = {r["doc_id"]: (r["bits"], r["component_id"]) for r in simhash.near_duplicates(odd).collect()}
    assert len(got) == 10 and got[0] == got[1] == got[2] == got[8] == (0, 0) and got[4][1] == 3


def test_encoding_is_the_librarys(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["it's I'LL x''s <|endoftext|> 12 ½ a\n b", "ÀÁ[]^-\\ qxzj"]
    rows = bpe.encode_decode(odd.unionByName(table(spark, texts).withColumn("doc_id", F.col("doc_id") + 100)), path).collect()
    source = {r["doc_id"]: r["text"] or "" for r in odd.collect()} | {100 + i: t for i, t in enumerate(texts)}
    library = Tokenizer.from_file(path)
    assert len(rows) == 12
    for r in rows:
        ids = library.encode(source[r["doc_id"]], add_special_tokens=False).ids
        assert r["ids"] == ids and r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_vector_search_equals_brute_force(spark):
    x = np.random.default_rng(2).normal(size=(300, 8))
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8)]
    df = vector_search.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4), 1024)
    got = vector_search.top_k(df.where("vec_id % 50 = 0"), df, 5).toPandas()
    v = np.floor(1024 * x).astype(int)
    for q, part in got.groupby("query_id"):
        score = v @ v[q]
        order = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        assert part.sort_values("rank")["vec_id"].tolist() == order
        assert part.sort_values("rank")["score"].tolist() == score[order].tolist()
    assert got["query_id"].nunique() == 6
    assert vector_search.top_k(df.limit(0), df, 5).count() == 0
    assert vector_search.top_k(df, df.limit(0), 5).count() == 0


def test_vector_search_reads_few_exact_vectors(spark, monkeypatch):
    read, exact_scores = [], vector_search.exact_scores
    monkeypatch.setattr(vector_search, "exact_scores",
                        lambda pairs, *sides: read.append(pairs.count()) or exact_scores(pairs, *sides))
    monkeypatch.setattr(vector_search, "BLOCK", 500)
    v = np.random.default_rng(3).normal(size=(3000, 16))
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    df = vector_search.whole_numbers(rows, 1024)
    got = vector_search.top_k(df.where("vec_id % 100 = 0"), df, 10)
    whole = np.floor(1024 * v).astype(int)
    for q, part in got.toPandas().groupby("query_id"):
        score = whole @ whole[q]
        assert part.sort_values("rank")["vec_id"].tolist() == [i for i in np.lexsort((np.arange(3000), -score)) if i != q][:10]
    # of the 3,000 vectors that each of the 30 queries could ask for
    assert sum(read) < 30 * 20


def test_vector_search_with_repeated_rows_and_large_numbers(spark):
    big = 2**40
    rows = [(0, [big, 1]), (0, [big, 1]), (1, [big, 0]), (2, [1]), (2, [1]), (3, []), (4, [-big, 0]), (None, [big, 5])]
    df = spark.createDataFrame(rows, "vec_id long, v array<long>")
    got = vector_search.top_k(df.where("vec_id = 0"), df, 4).collect()
    assert [tuple(r) for r in sorted(got)] == [(0, 1, 1, 2**63 - 1), (0, 2, 2, big), (0, 3, 2, big), (0, 4, 3, 0)]


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 16))
    x = np.concatenate([x, x[:30] + rng.normal(size=(30, 16)) * 0.05, x[:1] + rng.normal(size=(40, 16)) * 0.02, x[5:6]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("inf")] * 16)]
    got = neighbours.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id")
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (u @ u.T >= neighbours.COSINE) & ~np.eye(len(u), dtype=bool)
    assert len(got) == len(rows) and (got.loc[[900, 901, 902], "n_links"] == 0).all()
    assert got.loc[range(len(x)), "n_links"].tolist() == near.sum(1).tolist()
    assert got.loc[range(len(x)), "component_id"].tolist() == smallest_reachable(len(x), np.argwhere(near).tolist())


def test_vector_families_that_fill_their_lists_are_linked(spark):
    rng = np.random.default_rng(8)
    x = []
    for _ in range(30):
        a, b = np.linalg.qr(rng.normal(size=(24, 2)))[0].T
        for centre in (a, 0.96 * a + 0.28 * b):
            x.append(centre + rng.normal(size=(9, 24)) * 1e-4)
    u = np.concatenate(x)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(u)]
    got = neighbours.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id")
    near = (u @ u.T >= neighbours.COSINE) & ~np.eye(len(u), dtype=bool)
    assert got.loc[range(len(u)), "n_links"].tolist() == near.sum(1).tolist()
    assert got.loc[range(len(u)), "component_id"].tolist() == smallest_reachable(len(u), np.argwhere(near).tolist())


def test_audit_counts_missed_pairs_beside_a_large_group(spark):
    rng = np.random.default_rng(9)
    pairs = np.repeat(rng.normal(size=(20, 24)), 2, axis=0) + rng.normal(size=(40, 24)) * 1e-3
    x = np.concatenate([rng.normal(size=(1, 24)) + rng.normal(size=(300, 24)) * 1e-3, pairs])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    units = neighbours.unit_vectors(vectors).withColumnRenamed("vec_id", "id")
    groups = spark.createDataFrame([(i, 0) for i in range(300)], "id long, component long")
    assert neighbours.audit(units, groups) < 0.1


def test_similar_lines_equal_brute_force(spark, odd):
    base = [prose(30) for _ in range(30)]
    texts = [f"{line}\n\n{line.replace(' ', ' x', 1)}\nshort {i % 3}" for i, line in enumerate(base)] + base[:5]
    docs = table(spark, texts)
    got = {(r["doc_id"], r["line"]): (r["kept_doc_id"], r["kept_line"]) for r in lines.repeated_lines(docs).collect()}
    every = [(d, i, t) for d, text in enumerate(texts) for i, t in enumerate(text.split("\n")) if t.strip()]
    near = [(a, b) for a in range(len(every)) for b in range(a)
            if lines.similarity(lines.shingles(every[a][2]), lines.shingles(every[b][2])) >= lines.SIMILARITY]
    want = smallest_reachable(len(every), near)
    assert got == {(d, i): every[want[n]][:2] for n, (d, i, _) in enumerate(every)}
    kept = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(docs).collect()}
    assert kept[0] == f"{base[0]}\n\nshort 0" and not set(range(30, 35)) & set(kept)
    assert {r["doc_id"] for r in lines.without_repeated_lines(odd).collect()} == {0, 1, 2, 3, 5, 6, 7, 8, 9}


def test_repeated_passages_are_found_and_cut(spark, odd):
    passage, fresh = prose(80), [prose(120) for _ in range(6)]
    changed = passage.split()
    changed[40] = "changed"
    texts = [fresh[0] + " " + passage, fresh[1] + ". " + passage + ". " + fresh[2], fresh[3], " ".join(changed) + " " + fresh[4],
             fresh[5] + " " + " ".join(passage.split()[:30])]
    docs = table(spark, texts)
    found = {r["doc_id"]: r for r in passages.repeated_passages(docs).collect()}
    assert set(found) == {1, 3} and (found[1]["first_word"], found[1]["end_word"]) == (120, 200)
    assert (found[3]["first_word"], found[3]["end_word"], found[3]["same_words"]) == (0, 80, 79)
    cut = {r["doc_id"]: r["text"] for r in passages.without_repeated_passages(docs).collect()}
    assert cut[1] == f"{fresh[1]}. . {fresh[2]}" and cut[0] == texts[0] and cut[2] == texts[2] and cut[4] == texts[4]
    assert passages.repeated_passages(odd).count() == 0 and passages.without_repeated_passages(odd).count() == 10


def covered(spark, texts) -> dict[int, set[int]]:
    """The words of each document that lie in repeated passages."""
    words: dict[int, set[int]] = {}
    for r in passages.repeated_passages(table(spark, texts)).collect():
        words.setdefault(r["doc_id"], set()).update(range(r["first_word"], r["end_word"]))
    return words


def test_header_and_footer_around_other_text_are_both_found(spark):
    header, footer = prose(100), prose(100)
    got = covered(spark, [f"{header} {prose(100)} {footer}" for _ in range(2)])
    assert set(got) == {1} and set(range(100)) | set(range(200, 300)) <= got[1] and len(got[1]) < 210


def test_passage_of_one_repeated_phrase_is_found_whole(spark):
    phrase = " ".join([prose(10)] * 20)
    got = covered(spark, [f"{prose(60)} {phrase} {prose(60)}", f"{prose(70)} {phrase} {prose(60)}", "spam " * 300, "spam " * 700])
    assert set(got) == {1, 3} and set(range(70, 270)) <= got[1] and len(got[1]) < 210 and got[3] == set(range(700))


def test_passage_of_sentences_that_also_stand_singly_is_found(spark):
    sentences = [prose(15) for _ in range(4)]
    texts = [f"{prose(40)} {s} {prose(40)}" for s in sentences]
    got = covered(spark, [*texts, *[f"{prose(80)} {' '.join(sentences)} {prose(80)}" for _ in range(2)]])
    assert set(range(80, 140)) <= got[5] and len(got[5]) < 70


@pytest.mark.parametrize("copies", [1, 3])
def test_changed_passage_is_found_though_earlier_documents_have_all_its_phrases(spark, copies):
    texts, passages_ = [], [prose(80).split() for _ in range(5)]
    for words in passages_:  # every run of equal words stands in a document of its own first
        texts += [f"{prose(30)} {' '.join(words[i:i + 7])} {prose(30)}" for i in range(0, 80, 8)]
    first = len(texts)
    for words in passages_:
        texts += [f"{prose(50)} {' '.join(words)} {prose(50)}"] * copies
        texts += [f"{prose(50)} {' '.join('changed' if i % 8 == 7 else w for i, w in enumerate(words))} {prose(50)}"]
    got = covered(spark, texts)
    for n in range(5):
        changed = got.get(first + n * (copies + 1) + copies, set())
        assert set(range(53, 126)) <= changed and len(changed) < 90, n


@pytest.mark.parametrize("every", [5, 6, 8, 10, 15, 20])
def test_passages_with_changed_words_are_found(spark, every):
    texts = []
    for n in (50, 60, 100, 200):
        passage = prose(n).split()
        changed = [f"changed{i}" if i % every == every // 2 else w for i, w in enumerate(passage)]
        texts += [f"{prose(50)} {' '.join(passage)} {prose(50)}", f"{prose(50)} {' '.join(changed)} {prose(50)}"]
    got = covered(spark, texts)
    for i, n in enumerate((50, 60, 100, 200)):
        # a passage may end before a changed word that fewer than three equal ones follow
        assert set(range(53, 47 + n)) <= got[2 * i + 1] and len(got[2 * i + 1]) >= 50, n


def test_packing_is_exact_and_tight(spark, odd):
    docs = odd.unionByName(table(spark, [prose(RANDOM.randint(1, 900)) for _ in range(200)]).withColumn("doc_id", F.col("doc_id") + 100))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cut = packing.pieces(docs, path, end_id=2)
    got = packing.place(cut).toPandas().sort_values(["sequence_id", "offset"])
    library = Tokenizer.from_file(path)
    for doc_id, text in docs.select("doc_id", "text").collect():
        own = got[got["doc_id"] == doc_id].sort_values("piece")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and (own["length"][1:] == 1024).all()
    ends = got.groupby("sequence_id")["length"].cumsum()
    assert (ends - got["length"] == got["offset"]).all() and ends.max() <= 1024
    assert got["sequence_id"].nunique() <= 1.02 * got["length"].sum() / 1024 + 1
    assert packing.place(cut.limit(0)).count() == 0


def test_configurations_place_every_piece():
    counts = np.random.default_rng(6).integers(0, 400, 129)
    counts[0] = 0
    plan = packing.configurations(counts)
    used = sum(times * np.bincount(lengths, minlength=129) for times, lengths in plan)
    assert (used == counts).all() and all(lengths.sum() <= 128 for _, lengths in plan)
    # no packing can do with fewer: pieces over half a sequence never share one with each other
    assert sum(times for times, _ in plan) == counts[65:].sum() + -(-counts[64] // 2)


def test_best_fit_places_only_what_rounding_leaves(monkeypatch):
    left, best_fit = [], packing.best_fit
    monkeypatch.setattr(packing, "best_fit", lambda counts: left.append(counts.sum()) or best_fit(counts))
    sizes = np.arange(257)
    counts = {"even": np.where(sizes % 256 > 0, 1000, 0), "no full sequence": np.where(sizes == 150, 10**6, 0),
              "one filler": np.where(sizes == 200, 10**6, 0) + np.where(sizes == 1, 100, 0),
              "small": np.where(sizes == 3, 10**6, 0), "none": 0 * sizes}
    for name, n in counts.items():
        plan = packing.configurations(n)
        used = sum((times * np.bincount(lengths, minlength=257) for times, lengths in plan), 0 * sizes)
        assert (used == n).all() and left[-1] <= 2 * np.count_nonzero(n), name
        least = max(n @ sizes / 256, n[129:].sum())
        assert sum(times for times, _ in plan) <= 1.02 * least, name


def labelled(spark, make, n=400):
    docs = table(spark, [make(i) for i in range(n)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("y"))
    sample = labelled_sample(docs, labels, "y", 1000)
    assert set(sample["doc_id"] % 2) == {0, 1} and len(sample) < n
    return docs, sample


def test_toxicity_is_learnt_from_words(spark, odd):
    docs, sample = labelled(spark, lambda i: prose(40) + (" vilethings " if i % 2 else " ") + prose(40))
    model = toxicity.train(sample)
    got = toxicity.score(docs, model).toPandas()
    assert (((got["toxicity"] >= toxicity.THRESHOLD) == got["doc_id"] % 2).mean()) >= 0.95
    assert toxicity.score(odd, model).toPandas()["toxicity"].between(0, 1).all()
    assert toxicity.score(odd, toxicity.train(sample[:0])).count() == 10


def test_quality_is_learnt_from_lines(spark, odd):
    docs, sample = labelled(spark, lambda i: "\n".join(
        prose(12) + "." if i % 2 else prose(12).upper().replace(" ", "!! ") for _ in range(5)))
    model = quality.train(sample)
    got = quality.score(docs, model).toPandas()
    assert ((got["quality"] >= 0.5) == got["doc_id"] % 2).mean() >= 0.98
    assert list(got.columns) == [*docs.columns, "quality"]
    assert quality.score(odd, model).toPandas()["quality"].between(0, 1).all()
    assert quality.score(odd, quality.train(sample[:0])).count() == 10


def test_marginals_equal_the_sum_over_all_labellings():
    good, moves = np.array([0.5, -1.0, 2.0, 0.3]), np.array([[0.4, -0.2], [0.1, 0.6]])
    p, _ = quality.forward_backward(good, np.array([0, 3, 4]), moves)
    weight = {}
    for y in np.ndindex(2, 2, 2):
        weight[y] = np.exp(sum((1 if s else -1) * g / 2 for s, g in zip(y, good, strict=False)) + moves[y[0], y[1]] + moves[y[1], y[2]])
    want = [sum(w for y, w in weight.items() if y[i]) / sum(weight.values()) for i in range(3)]
    assert np.allclose(p, [*want, 1 / (1 + np.exp(-0.3))])


def test_languages_are_told_apart(spark, odd):
    kinds = {"xa": "ka la ma na ra".split(), "xb": "ek el em en er".split()}
    rows = [(i, " ".join(RANDOM.choices(kinds[lang], k=20)), lang) for i in range(200) for lang in [("xa", "xb")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 5 <> 0"))
    got = language.predict(docs, model).toPandas().sort_values("doc_id")
    assert got["lang_pred"].tolist() == [r[2] for r in rows] and got["score"].between(0, 1).all()
    strange = {r["doc_id"]: r["lang_pred"] for r in language.predict(odd, model).collect()}
    assert len(strange) == 10 and {strange[i] for i in (0, 1, 2, 8)} == {"und"} and strange[3] != "und"
    assert {r["lang_pred"] for r in language.predict(odd, language.train(docs.limit(0))).collect()} == {"und"}
