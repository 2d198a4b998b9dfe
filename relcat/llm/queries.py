"""Ready-to-run text jobs over a folder of corpus tables.

Each function takes a SparkSession and the folder holding the tables as
``{folder}/{table}.parquet`` and returns the job's result as a DataFrame. The folder of
tokenizer files is read from the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relcat.llm import (bpe, language, lines, manifest, neighbours, packing, passages, periods, pieces, quality,
                        simhash, toxicity, vector_search)
from relcat.llm.tables import fold, labelled_sample, load


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(folds: int, remainder: int) -> Column:
    return (fold(F.col("doc_id"), folds) == remainder).alias("held_out")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of two thirds of them."""
    docs = load(spark, root, "documents")
    model = toxicity.train(labelled_sample(docs, load(spark, root, "labels"), "toxic", toxicity.PER_CLASS))
    return toxicity.score(docs, model).select(
        "doc_id", _held_out(3, 1), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def encode_decode_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    coded = bpe.encode_decode(load(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def group_near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(load(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others, by integer inner product."""
    vectors = vector_search.whole_numbers(load(spark, root, "embeddings"), 1024)
    return vector_search.top_k(vectors.where("vec_id % 100 = 0"), vectors, 10)


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from earlier ones."""
    return passages.repeated_passages(load(spark, root, "documents"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learnt from four fifths of the documents."""
    docs = load(spark, root, "documents")
    model = language.train(docs.where(fold(F.col("doc_id"), 5) != 0))
    return language.predict(docs, model).select("doc_id", _held_out(5, 0), "lang_pred", "score")


def find_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every document with the first of the lines that equal or resemble it."""
    return lines.repeated_lines(load(spark, root, "documents"))


def group_near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's number of near-duplicates and their group."""
    return neighbours.near_duplicates(load(spark, root, "embeddings"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learnt from the labels of two thirds of them."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    model = quality.train(labelled_sample(docs, load(spark, root, "labels"), "quality", quality.PER_CLASS))
    return quality.score(docs, model).select(
        "doc_id", _held_out(3, 1), F.col("quality").alias("score"), (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 1024, each piece with its place."""
    cut = packing.pieces(load(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=2)
    digests = cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.place(digests)


def verify_documents(docs: DataFrame) -> DataFrame:
    """Every document checked against a manifest of them all, as digests.

    The manifest vouches for the columns of ``docs`` but ``text_now``, the text as it is found
    today; a document is verified if that text leads to the manifest's root.
    """
    def leaf(text: str) -> Column:
        return manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))

    tree = manifest.build(docs.select("doc_id", "source", leaf("text").alias("digest"),
                                      leaf("text_now").alias("digest_now")), "source", ["doc_id"])
    found = manifest.proofs(tree, tree.leaves)
    folded = found.withColumn("folded_root", manifest.fold(F.col("digest_now"), F.col("proof")))
    return folded.select("doc_id", F.col("digest").alias("leaf"), F.col("group_digest").alias("subroot"),
                         F.lit(tree.root).cast("string").alias("root"),
                         manifest.digest(manifest.siblings(F.col("proof"))).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.lit(tree.root).cast("string")).alias("verified"))


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's number of periodic runs, its longest one, and digests of all of them and of
    the text without what they repeat."""
    found = periods.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    each = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    period = -F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), period.alias("period"),
        F.floor(1000 * F.col("longest.length") / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(each, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def encode_decode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to the ids of a piece model and decoded again, as counts and digests."""
    coded = pieces.encode_decode(load(spark, root, "documents"), _tokenizer("piece_bpe_32k.model"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
