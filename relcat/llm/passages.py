"""Passages that documents repeat from earlier ones, word for word or nearly so.

Short runs of words (seeds) that several documents share are joined. The seeds that a document
shares with an earlier one are chained in the order both have them, at a cost for the words
between them, and each chain is aligned word by word to find the passage and how well it agrees.
A chain that agrees too little is split at its widest gaps, as good passages may lie around them.

Each seed leads to the first document that has it. Where that gives no passage, pairs of seeds lead to
all other documents that have them, once for each text between the two.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relcat.llm.tables import one_text_each, per_batch, several_texts, stored, with_marks
from relcat.llm.text import blocks, mix, words_of

#: Words from which a passage counts, and those of each stretch it may be pieced together from.
PASSAGE, STRETCH = 50, 20
SIMILARITY = 0.8
#: Words of a seed. One run of so many words in ONE_OF is a seed, chosen by its own hash, so that two
#: documents choose alike whatever stands around it. Of PASSAGE words with every fifth one changed,
#: over 99% share two seeds or more; equal ones nearly always do.
SEED, ONE_OF = 3, 3
#: Phrases that many documents have hide who shares the text around them. Runs of STRETCH words tell,
#: and whoever has one first has a stretch that counts. Of so many neighbouring ones that with the
#: least hash is a seed.
LONG_WINDOW = 16
#: Cost in words of each word between two seeds, on either side; and of each word between two seeds
#: at one distance from those of the other document, where the words between them may just agree.
GAP, STRAIGHT_GAP = 0.25, 0.05
#: Words that the seeds of a chain span at least: those of a passage whose changes lie densest
#: around them.
SPAN = 12
#: Words around a chain that it may grow into, and how many equal words make up for a changed one.
MARGIN, CHANGED = 40, 3
#: A seed that recurs at one distance of so many words or fewer is kept as one run.
PERIOD = 64


def seeds(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Text number, first word, last word, step and hash of every seed, short and long. A seed that
    recurs every ``step`` words is one row from its first to its last place; others have step 0.
    Letters count as lower case, and only letters and digits form words."""
    starts, ends, first, hasher = words_of(texts)
    words = hasher(starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    runs, whole = _runs(words, text, first, SEED)
    short = np.flatnonzero(whole & (runs % np.uint64(ONE_OF) == 0))
    found = [(short, runs[short]), _sampled(*_runs(words, text, first, STRETCH), text, first, LONG_WINDOW)]
    word, seed = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((word, seed, text[word]))
    word, seed = word[order], seed[order]
    if not len(word):
        return word, word, word, word, seed
    step = np.diff(word, prepend=word[0])
    same = np.append(False, (seed[1:] == seed[:-1]) & (text[word[1:]] == text[word[:-1]]))
    step[~same | (step > PERIOD)] = 0
    before = np.append(0, step[:-1])
    begins = np.flatnonzero((step == 0) | ((before > 0) & (step != before)))
    last = np.append(begins[1:], len(word)) - 1
    step = np.where(last > begins, step[np.minimum(begins + 1, len(word) - 1)], 0)
    of = text[word[begins]]
    return of, word[begins] - first[of], word[last] - first[of], step, seed[begins].astype(np.int64)


def _runs(words: np.ndarray, text: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """48-bit hashes of the ``size`` words from each word on, and which of them lie in one text."""
    padded = np.append(words, np.zeros(size, np.uint64))
    runs = np.full(len(words), size, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + padded[i:i + len(runs)]
    return mix(runs) >> np.uint64(16), np.arange(len(runs)) + size <= first[1:][text]


def _sampled(runs: np.ndarray, whole: np.ndarray, text: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the runs that have the least hash of some ``window`` (a power of two)
    neighbouring ones."""
    # texts lie a window apart, so that no window sees two of them
    place = np.arange(len(runs)) + window * (text + 1)
    none = np.uint64(2**64 - 1)
    line = np.full(len(runs) + window * (len(first) + 1), none)
    line[place[whole]] = runs[whole]
    least = _slide(line, np.minimum, window)
    chosen = np.flatnonzero(line[window - 1:] == _slide(least, np.maximum, window)[:len(line) - window + 1]) + window - 1
    word = np.searchsorted(place, chosen[line[chosen] != none])
    return word, runs[word]


def _slide(line: np.ndarray, pick: np.ufunc, window: int) -> np.ndarray:
    """``pick`` over each window of ``window`` values; short ones end the array."""
    out, width = line, 1
    while width < window:
        out = pick(out[:-width], out[width:])
        width *= 2
    return np.append(out, line[len(out):])


def chain(at: np.ndarray, there: np.ndarray) -> list[list[tuple[int, int, int, int]]]:
    """Chains of shared seeds (word ``at`` here, word ``there`` in the other document), best first;
    each seed is in one. A chain is a list of stretches (first and end word here, first and end
    word there).

    Close seeds on one diagonal are joined to stretches first. A stretch follows the one that leaves
    most after gap costs: the one before it on its diagonal, or the best of those ending before it
    on both sides, which a Fenwick tree of maximums over the ends there finds.
    """
    order = np.lexsort((at, at - there))
    a, t = at[order], there[order]
    new = np.flatnonzero(np.append(True, (np.diff(a - t) != 0) | (np.diff(a) > SEED + ONE_OF)))
    last = np.append(new[1:], len(a)) - 1
    stretches = sorted(zip(a[new].tolist(), a[last].tolist(), t[new].tolist(), t[last].tolist(), strict=True))
    if len(stretches) == 1:
        s, e, ts, te = stretches[0]
        return [[(s, e + SEED, ts, te + SEED)]]
    ends = sorted({s[3] for s in stretches})
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ends) + 1)
    score, before = [0.0] * len(stretches), [-1] * len(stretches)
    straight: dict[int, int] = {}
    waiting, by_end = 0, sorted(range(len(stretches)), key=lambda i: stretches[i][1])
    for i in range(len(stretches)):
        s, e, ts, te = stretches[i]
        while stretches[by_end[waiting]][1] < s:  # ends before this one starts
            j = by_end[waiting]
            k, entry = bisect_right(ends, stretches[j][3]), (score[j] + GAP * (stretches[j][1] + stretches[j][3]), j)
            while k <= len(ends):
                tree[k] = max(tree[k], entry)
                k += k & -k
            waiting += 1
        best, k = (-np.inf, -1), bisect_right(ends, ts - 1)
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain, j = best[0] - GAP * (s + ts), straight.get(s - ts, -1)
        if j >= 0:
            gain, best = max((gain, best), (score[j] - STRAIGHT_GAP * (s - stretches[j][1]), (0, j)))
        score[i] = e - s + SEED + max(gain, 0)
        before[i] = best[1] if gain > 0 else -1
        straight[s - ts] = i
    free, found = [True] * len(stretches), []
    for i in sorted(range(len(stretches)), key=lambda i: -score[i]):
        parts = []
        while i >= 0 and free[i]:
            free[i] = False
            s, e, ts, te = stretches[i]
            parts.append((s, e + SEED, ts, te + SEED))
            i = before[i]
        if parts:
            found.append(parts[::-1])
    return found


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, all of ``b`` advancing at once as bits."""
    places: dict[int, int] = {}
    for i, word in enumerate(b.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(b)) - 1
    for word in a.tolist():
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(b) - row.bit_count()


def grown(equal: np.ndarray) -> int:
    """How many words to go on, given which ones are equal: as far as the equal ones make up for
    the changed ones best."""
    worth = np.cumsum(np.where(equal, 1, -CHANGED))
    return len(worth) - int(worth[::-1].argmax()) if len(worth) and worth.max() >= 0 else 0


def align(here: np.ndarray, there: np.ndarray, parts: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """First and end word on both sides and the number of words in common of the passages in one
    chain of stretches: all of it, or what remains of it when split at its widest gaps.

    A chain grows while that pays, and further where PASSAGE words that agree can be had so."""
    found, open_ = [], [parts]
    while open_:
        parts = open_.pop()
        (s, _, ts, _), (_, e, _, te) = parts[0], parts[-1]
        same = e - s if e - s == te - ts and (here[s:e] == there[ts:te]).all() else common(here[s:e], there[ts:te])
        size = max(e - s, te - ts)
        n = min(s, ts, MARGIN)
        equal = (here[s - n:s] == there[ts - n:ts])[::-1]
        back, same_back = grown(equal), np.append(0, np.cumsum(equal))
        x = np.flatnonzero(np.append(True, equal))
        n = min(len(here) - e, len(there) - te, MARGIN)
        equal = here[e:e + n] == there[te:te + n]
        on, same_on = grown(equal), np.append(0, np.cumsum(equal))
        if e - s + back + on < PASSAGE:
            y = np.flatnonzero(np.append(True, equal))
            more = np.add.outer(x, y)
            fits = (e - s + more >= PASSAGE) & (same + np.add.outer(same_back[x], same_on[y]) >= SIMILARITY * (size + more))
            if fits.any():
                i, j = np.unravel_index(np.where(fits, more, 2 * PASSAGE + 2 * MARGIN).argmin(), more.shape)
                back, on = int(x[i]), int(y[j])
        for a, b in ((back, on), (0, 0)):
            agree = int(same + same_back[a] + same_on[b])
            if agree >= SIMILARITY * (size + a + b):
                if e - s + a + b >= STRETCH:
                    found.append((s - a, e + b, ts - a, te + b, agree))
                break
        else:
            if len(parts) > 1:
                gaps = [max(q[0] - p[1], q[2] - p[3]) for p, q in zip(parts[:-1], parts[1:], strict=True)]
                cut = gaps.index(max(gaps)) + 1
                open_ += [parts[:cut], parts[cut:]]
    return found


#: Columns of packed seeds: the seed, its document, its first place, from there to its last, its step.
SEED_ROW = np.dtype([("seed", "<i8"), ("doc_id", "<i8"), ("at", "<i4"), ("more", "<i4"), ("step", "<i4")])
#: Columns of packed pairs of seeds: the pair, what stands between its seeds, the document, the first
#: seed's place, how far the other one is from there, and whether no stretch found so far has both.
PAIR_ROW = np.dtype([("pair", "<i8"), ("between", "<u4"), ("doc_id", "<i8"), ("at", "<i4"), ("apart", "u1"), ("open", "?")])
#: Least and most words from one seed of a pair to the other.
APART = SPAN - SEED, PASSAGE - SEED
#: Rows of a bucket that are worked on at a time, and bytes of a bucket kept in memory.
AT_ONCE, IN_MEMORY = 1 << 18, 1 << 26


def packs_of(rows: np.ndarray, bits: int) -> pd.DataFrame:
    """Rows in packs of one ``bucket`` each, which 2 ** ``bits`` ranges of their first column are.
    A pack has all first bytes first: the many zeros lie together and compress well."""
    key = rows.dtype.names[0]
    rows = rows[np.argsort(rows[key], kind="stable")]
    bucket = rows[key] >> (48 - bits)
    begins = np.flatnonzero(np.diff(bucket, prepend=-1))
    return pd.DataFrame({"bucket": bucket[begins], "pack": [
        part.view(np.uint8).reshape(len(part), -1).T.tobytes() for part in np.split(rows, begins[1:])] if len(rows) else []})


def unpack(packed: bytes, row: np.dtype) -> np.ndarray:
    """The rows of a pack."""
    planes = np.frombuffer(packed, np.uint8).reshape(row.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(row)[:, 0]


def per_bucket(packs: DataFrame, row: np.dtype, first: Callable[[np.ndarray], np.ndarray],
               work: Callable[[np.ndarray, np.ndarray], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """What ``work`` makes of the rows of each bucket, some at a time, and of those that ``first``
    chooses among all of them. Rows that take much room wait in a temporary file."""
    def run(batches):
        every = ((bucket, pack) for batch in batches for bucket, pack in zip(batch["bucket"], batch["pack"], strict=True))
        for _, group in groupby(every, itemgetter(0)):
            with SpooledTemporaryFile(IN_MEMORY) as kept:
                chosen, waiting, size = np.empty(0, row), [], 0
                for _, pack in group:
                    waiting.append(unpack(pack, row))
                    kept.write(waiting[-1].tobytes())
                    size += len(waiting[-1])
                    if size > AT_ONCE + len(chosen):
                        chosen, waiting, size = first(np.concatenate([chosen, *waiting])), [], 0
                chosen = first(np.concatenate([chosen, *waiting]))
                kept.seek(0)
                while some := kept.read(AT_ONCE * row.itemsize):
                    yield from work(np.frombuffer(some, row), chosen)

    return packs.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(run, schema)


def bucket_bits(docs: DataFrame) -> int:
    """Bits that tell buckets apart, of some 2,000 documents' seeds each."""
    return max(4, (docs.count() // 2000).bit_length())


def packed_seeds(docs: DataFrame, bits: int) -> DataFrame:
    """The seeds of all documents in packs."""
    def make():
        def run(batch: pd.DataFrame) -> pd.DataFrame:
            found = [np.empty(0, SEED_ROW)]
            for start, texts in blocks(batch["text"].tolist()):
                text, at, last, step, seed = seeds(texts)
                rows = np.empty(len(seed), SEED_ROW)
                rows["seed"], rows["doc_id"], rows["at"] = seed, batch["doc_id"].to_numpy()[start + text], at
                rows["more"], rows["step"] = last - at, step
                found.append(rows)
            return packs_of(np.concatenate(found), bits)
        return run

    return per_batch(docs.select("doc_id", "text"), make, "bucket long, pack binary")


#: A seed's places in a document and in an earlier one.
LINK = "doc_id long, at int, last int, step int, ref long, ref_at int, ref_last int, ref_step int"


def _two_holders(rows: np.ndarray) -> np.ndarray:
    """Of each seed the rows of its first two documents, with the longest run there, else the first place."""
    rows = rows[np.lexsort((rows["at"], -rows["more"], rows["doc_id"], rows["seed"]))]
    same = np.append(False, rows["seed"][1:] == rows["seed"][:-1])[:len(rows)]
    rows = rows[~same | np.append(True, rows["doc_id"][1:] != rows["doc_id"][:-1])[:len(rows)]]
    return rows[np.append([True, True], rows["seed"][2:] != rows["seed"][:-2])[:len(rows)]]


def shared_seeds(docs: DataFrame, bits: int) -> DataFrame:
    """Every ``seed`` of a document that others have too, with its place in the first document that
    has it as ``ref``, ``ref_at``, ``ref_last`` and ``ref_step``; ``ref`` may be the document itself.

    The first document is where most passages come from. ``open_links`` finds the others."""
    def work(rows: np.ndarray, holders: np.ndarray) -> Iterator[pd.DataFrame]:
        holders = holders[np.flatnonzero(holders["seed"][1:] == holders["seed"][:-1])]
        if len(holders):
            first = holders[np.minimum(np.searchsorted(holders["seed"], rows["seed"]), len(holders) - 1)]
            shared = first["seed"] == rows["seed"]
            yield pd.DataFrame({p + n: x for p, part in (("", rows[shared]), ("ref_", first[shared])) for n, x in (
                ("doc_id", part["doc_id"]), ("at", part["at"]), ("last", part["at"] + part["more"]), ("step", part["step"]))
                } | {"seed": rows["seed"][shared]}).rename(columns={"ref_doc_id": "ref"})

    return per_bucket(packed_seeds(docs, bits), SEED_ROW, _two_holders, work, f"{LINK}, seed long")


def seed_pairs(at: np.ndarray, seed: np.ndarray, line: np.ndarray, reach: np.ndarray, copied: np.ndarray) -> np.ndarray:
    """All pairs of seeds APART words from each other, given in order, without their documents; ``at``
    counts seeds. Stretches found so far go from a seed to ``reach``, and those that equal the earlier
    document's to ``copied``: pairs within these are left out, as that document has them as well. So
    are those of one ``line``: both seeds lead to one first document, at the same distance there."""
    found, i, between = [np.empty(0, PAIR_ROW)], np.arange(len(at)), np.zeros(len(at), np.uint64)
    for on in range(1, len(at)):
        i = i[i + on < len(at)]
        i = i[at[i + on] - at[i] <= APART[1]]
        if not len(i):
            break
        apart = at[i + on] - at[i]
        other = mix(seed[i + on].astype(np.uint64) + apart.astype(np.uint64))
        new = (apart >= APART[0]) & (line[i] != line[i + on]) & (copied[i] < at[i + on] + SEED)
        rows = np.empty(int(new.sum()), PAIR_ROW)
        rows["pair"] = mix(seed[i].astype(np.uint64) * np.uint64(3) + other)[new] >> np.uint64(16)
        rows["between"], rows["at"], rows["apart"] = between[i][new] >> np.uint64(32), i[new], apart[new]
        rows["open"] = (reach[i] < at[i + on] + SEED)[new]
        found.append(rows)
        between[i] = mix(between[i] + other)
    return np.concatenate(found)


def _first_texts(rows: np.ndarray) -> np.ndarray:
    """The first document's row of each pair and text between its seeds, ordered by pair."""
    rows = rows[np.lexsort((rows["at"], rows["doc_id"], rows["between"], rows["pair"]))]
    return rows[np.append(True, (rows["pair"][1:] != rows["pair"][:-1]) | (rows["between"][1:] != rows["between"][:-1]))[:len(rows)]]


def open_links(shared: DataFrame, aligned: DataFrame, bits: int) -> DataFrame:
    """Links of pairs of seeds that no stretch in ``aligned`` has to every earlier document with that
    pair. Where documents have the same seeds between the two as well, the first one stands for
    them: whatever agrees with one there agrees with all."""
    def make():
        def run(batch: pd.DataFrame) -> pd.DataFrame:
            def joined(name):
                return np.concatenate([np.empty(0, np.int64), *[x for x in batch[name] if x is not None]]).astype(np.int64)

            def sizes(name):
                return np.array([0 if x is None else len(x) for x in batch[name]], np.int64)

            # documents lie behind each other, so far apart that no pair has seeds of two
            text, of = np.repeat(np.arange(len(batch)), sizes("at")), np.repeat(np.arange(len(batch)), sizes("s"))
            room = np.zeros(len(batch) + 1, np.int64)
            np.maximum.at(room, text + 1, joined("at") + 2 * PASSAGE)
            np.maximum.at(room, of + 1, joined("e") + 2 * PASSAGE)
            begin = np.cumsum(room)
            order = np.argsort(joined("at") + begin[text], kind="stable")
            text, at = text[order], (joined("at") + begin[text])[order]
            s, e, equal = joined("s") + begin[of], joined("e") + begin[of], joined("equal") > 0

            def reach(s, e):
                order = np.argsort(s)
                return np.append(0, np.maximum.accumulate(e[order]))[np.searchsorted(s[order], at, "right")]

            rows = seed_pairs(at, joined("seed")[order], joined("line")[order], reach(s, e), reach(s[equal], e[equal]))
            rows["doc_id"], rows["at"] = batch["doc_id"].to_numpy()[text[rows["at"]]], (at - begin[text])[rows["at"]]
            return packs_of(np.concatenate([rows[rows["open"]], _first_texts(rows[~rows["open"]])]), bits)
        return run

    def work(rows: np.ndarray, firsts: np.ndarray) -> Iterator[pd.DataFrame]:
        rows = rows[rows["open"]]
        begin = np.searchsorted(firsts["pair"], rows["pair"])
        times = np.searchsorted(firsts["pair"], rows["pair"], "right") - begin
        part = np.cumsum(times) // AT_ONCE
        for some in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(part)) + 1):
            n = times[some]
            here = rows[np.repeat(some, n)]
            there = firsts[np.repeat(begin[some] - np.cumsum(n) + n, n) + np.arange(len(here))]
            earlier = there["doc_id"] < here["doc_id"]
            here, there = here[earlier], there[earlier]
            apart = here["apart"].astype(np.int32)
            # like one seed that recurs after so many words
            yield pd.DataFrame({"doc_id": here["doc_id"], "at": here["at"], "last": here["at"] + apart, "step": apart,
                                "ref": there["doc_id"], "ref_at": there["at"], "ref_last": there["at"] + apart, "ref_step": apart})

    line = F.hash("ref", F.col("at") - F.col("ref_at")).alias("line")
    of_doc = (shared.where(F.col("seed") % ONE_OF == 0).groupBy("doc_id")
              .agg(F.collect_list(F.struct("at", "seed", line)).alias("m")).where(F.size("m") > 1))
    equal = ((F.col("same_words") == F.col("end_word") - F.col("first_word"))
             & (F.col("same_words") == F.col("ref_end_word") - F.col("ref_first_word"))).cast("int")
    known = aligned.groupBy("doc_id").agg(F.collect_list(F.struct(
        F.col("first_word").alias("s"), F.col("end_word").alias("e"), equal.alias("equal"))).alias("k"))
    packs = per_batch(of_doc.join(known, "doc_id", "left").select("doc_id", "m.at", "m.seed", "m.line", "k.s", "k.e", "k.equal"),
                      make, "bucket long, pack binary")
    return per_bucket(packs, PAIR_ROW, _first_texts, work, LINK)


def places(at: np.ndarray, last: np.ndarray, step: np.ndarray, ref: np.ndarray, ref_at: np.ndarray,
           ref_last: np.ndarray, ref_step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every place of a document's shared seeds with the earlier document and the place there.
    A run of one seed runs along the other document's, again from its start if that is shorter."""
    times = np.where(step > 0, (last - at) // np.maximum(step, 1) + 1, 1)
    row = np.repeat(np.arange(len(at)), times)
    on = (np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)) * step[row]
    along = np.where(step == ref_step, ref_last - ref_at + np.maximum(ref_step, 1), 1)
    return at[row] + on, ref[row], ref_at[row] + on % along[row]


def chains(shared: DataFrame, *by: str) -> DataFrame:
    """Spans of words here (``s`` to ``e``) and in the earlier document (``rs`` to ``re``) that
    chained seeds cover, and the stretches of each chain in ``parts``, four numbers each. The links
    that have the columns ``by`` in common are worked on at once."""
    def make():
        def run(batch: pd.DataFrame) -> pd.DataFrame:
            out = []
            for doc_id, *columns in batch.itertuples(index=False):
                at, ref, there = places(*(np.asarray(c, np.int64) for c in columns))
                order = np.argsort(ref, kind="stable")
                at, ref, there = at[order], ref[order], there[order]
                begins = np.flatnonzero(np.append(True, ref[1:] != ref[:-1]))
                reach = np.maximum.reduceat(at, begins) - np.minimum.reduceat(at, begins) + SEED
                for a, b in zip(begins[reach >= SPAN], np.append(begins[1:], len(ref))[reach >= SPAN], strict=True):
                    for parts in chain(at[a:b], there[a:b]):
                        if parts[-1][1] - parts[0][0] >= SPAN:
                            out.append((doc_id, parts[0][0], parts[-1][1], ref[a], parts[0][2], parts[-1][3],
                                        np.array(parts, "<i4").tobytes()))
            return pd.DataFrame(out, columns=["doc_id", "s", "e", "ref", "rs", "re", "parts"])
        return run

    names = ["at", "last", "step", "ref", "ref_at", "ref_last", "ref_step"]
    of_doc = shared.groupBy(*by).agg(F.collect_list(F.struct(*names)).alias("m"))
    return per_batch(of_doc.select("doc_id", *[f"m.{n}" for n in names]), make,
                     "doc_id long, s int, e int, ref long, rs int, re int, parts binary")


def word_slices(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``words`` of each span (``doc_id``, ``s``, ``e``) as 32-bit hashes, with up to MARGIN words
    before and after it; ``first`` is the number of the first one."""
    def make():
        def run(batch: pd.DataFrame) -> pd.DataFrame:
            out = []
            for start, texts in blocks(batch["text"].tolist()):
                starts, ends, first, hasher = words_of(texts)
                words = (hasher(starts, ends) >> np.uint64(32)).astype("<u4")
                for i in range(len(texts)):
                    own, row = words[first[i]:first[i + 1]], batch.iloc[start + i]
                    for s, e in zip(row["s"], row["e"], strict=True):
                        a = max(0, s - MARGIN)
                        out.append((row["doc_id"], s, e, own[a:e + MARGIN].tobytes(), a))
            return pd.DataFrame(out, columns=["doc_id", "s", "e", "words", "first"])
        return run

    wanted = spans.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("s", "e")).alias("m"))
    met = docs.select("doc_id", "text").dropDuplicates(["doc_id"]).join(wanted, "doc_id") \
        .select("doc_id", "text", "m.s", "m.e")
    return per_batch(met, make, "doc_id long, s int, e int, words binary, first int")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Stretches of words that documents repeat from an earlier document (smaller ``doc_id``):
    ``doc_id``, ``first_word`` and ``end_word`` there, ``ref_doc_id``, ``ref_first_word``,
    ``ref_end_word``, and ``same_words``, how many words agree in order.

    Stretches of STRETCH words or more that agree to SIMILARITY are returned where they lie in
    passages of PASSAGE words or more, whether one earlier document has the whole passage or
    several have its parts; they begin and end with words that agree. Stretches that lie within
    another are left out. A null text has no words. A ``doc_id`` that occurs twice is one
    document, of which one text is searched; rows without an id are not. Repeats inside one
    document do not count. Other columns are not read.
    """
    return _repeated(one_text_each(docs, several_texts(docs)))


#: A passage's place here and in the earlier document, and how many words agree.
FOUND = ["doc_id", "first_word", "end_word", "ref_doc_id", "ref_first_word", "ref_end_word", "same_words"]


def aligned_chains(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The stretches that agree of each chain in ``found``."""
    spans = found.select("doc_id", "s", "e").unionByName(
        found.select(F.col("ref").alias("doc_id"), F.col("rs").alias("s"), F.col("re").alias("e")))
    slices = stored(word_slices(docs, spans), "slices")
    there = slices.select(F.col("doc_id").alias("ref"), F.col("s").alias("rs"), F.col("e").alias("re"),
                          *[F.col(c).alias(f"ref_{c}") for c in ("words", "first")])

    def make():
        def run(batch: pd.DataFrame) -> pd.DataFrame:
            out = []
            for r in batch.itertuples():
                shift = np.array([r.first, r.first, r.ref_first, r.ref_first])
                parts = (np.frombuffer(r.parts, "<i4").reshape(-1, 4) - shift).tolist()
                for s, e, rs, re, same in align(np.frombuffer(r.words, "<u4"), np.frombuffer(r.ref_words, "<u4"), parts):
                    out.append((r.doc_id, r.first + s, r.first + e, r.ref, r.ref_first + rs, r.ref_first + re, same))
            return pd.DataFrame(out, columns=FOUND)
        return run

    return per_batch(found.join(slices, ["doc_id", "s", "e"]).join(there, ["ref", "rs", "re"]), make,
                     "doc_id long, first_word int, end_word int, ref_doc_id long, ref_first_word int, "
                     "ref_end_word int, same_words int")


def _repeated(docs: DataFrame) -> DataFrame:
    bits = bucket_bits(docs)
    shared = stored(shared_seeds(docs, bits), "seeds")
    # no more rows than the document has seeds
    first = stored(aligned_chains(docs, stored(chains(shared.where("ref <> doc_id"), "doc_id"), "chains")), "aligned")
    # a document may have such links to many others
    others = stored(chains(open_links(shared, first, bits), "doc_id", "ref"), "chains")
    aligned = first.unionByName(aligned_chains(docs, others))

    def make_joined():
        def run(batch: pd.DataFrame) -> pd.DataFrame:
            out = [np.empty((0, len(FOUND)), np.int64)]
            for doc_id, *columns in batch.itertuples(index=False):
                part = np.stack([np.full(len(columns[0]), doc_id), *columns], 1).astype(np.int64)
                part = part[np.lexsort((-part[:, 2], part[:, 1]))]
                reach = np.maximum.accumulate(np.append(-2, part[:, 2]))
                begins = np.flatnonzero(part[:, 1] > reach[:-1] + 1)
                size = reach[np.append(begins[1:], len(part))] - part[begins, 1]
                long = np.repeat(size >= PASSAGE, np.diff(np.append(begins, len(part))))
                out.append(part[long & (part[:, 2] > reach[:-1])])
            return pd.DataFrame(np.concatenate(out), columns=FOUND)
        return run

    by_doc = aligned.groupBy("doc_id").agg(F.collect_list(F.struct(*FOUND[1:])).alias("m"))
    return per_batch(by_doc.select("doc_id", *[f"m.{n}" for n in FOUND[1:]]), make_joined,
                     aligned.schema.simpleString()[7:-1].replace(":", " "))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, the earliest document keeping its own;
    ``n_chars``, where there is one, follows. A document that loses all its words goes. Rows without
    an id, and further texts of an id, stay as they are."""
    several = several_texts(docs)
    lost = (_repeated(one_text_each(docs, several)).groupBy("doc_id")
            .agg(F.collect_set(F.struct("first_word", "end_word")).alias("m"))
            .select("doc_id", F.col("m.first_word").alias("first"), F.col("m.end_word").alias("end")))
    marked, (first, end) = with_marks(docs, lost, several)

    def make():
        def run(batch: pd.DataFrame) -> pd.DataFrame:
            texts, stays = batch["text"].tolist(), np.ones(len(batch), bool)
            for i, (s, e) in enumerate(zip(batch.pop(first), batch.pop(end), strict=True)):
                if s is not None:
                    starts, ends, _, _ = words_of([texts[i]])
                    keep = np.ones(len(texts[i]), np.int8)
                    for a, b in zip(s, e, strict=True):
                        keep[starts[a]:ends[b - 1]] = 0
                    edges = np.flatnonzero(np.diff(keep, prepend=0, append=0))
                    texts[i] = "".join(texts[i][a:b] for a, b in edges.reshape(-1, 2))
                    stays[i] = any(c.isalnum() for c in texts[i])
            batch["text"] = texts
            return batch[stays]
        return run

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    out = per_batch(marked, make, schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
