"""Reading and storing the tables that the text operations work on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relcat import session

#: Texts handed to Python at a time: a few MB of average documents.
ROWS_PER_BATCH = "1000"
#: Characters of a sample that one machine learns from.
SAMPLE_CHARS = 40_000_000


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``, with the session set for text batches."""
    prepare(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def prepare(spark: SparkSession) -> None:
    session.configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read from there.

    Later steps start from the table, so a lost executor costs no earlier step twice.
    """
    path = session.new_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its decimal id, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def several_texts(docs: DataFrame) -> DataFrame:
    """The ``doc_id`` of documents whose rows have different texts, and the hash of the one text,
    ``only``, by which operations that go by ``doc_id`` know the document."""
    text = F.xxhash64("text")
    return stored(docs.groupBy("doc_id").agg(F.min(text).alias("only"), F.max(text).alias("other"))
                  .where("doc_id is not null and only <> other").drop("other"), "several_texts")


def one_text_each(docs: DataFrame, several: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the rows that have an id, without texts that are not their
    document's only one."""
    return (docs.where("doc_id is not null").select("doc_id", "text").join(several, "doc_id", "left")
            .where(F.col("only").isNull() | (F.col("only") == F.xxhash64("text"))).select("doc_id", "text"))


def with_marks(docs: DataFrame, marks: DataFrame, several: DataFrame) -> tuple[DataFrame, list[str]]:
    """``docs`` with the columns of ``marks`` (one row a ``doc_id``) where they concern the row's text,
    and the names these got, which no column of ``docs`` has."""
    names = {c: unused(docs, c) for c in marks.columns if c != "doc_id"}
    doc_id, only = unused(docs, "marked_id"), unused(docs, "marked_only")
    marks = marks.join(several, "doc_id", "left").select(
        F.col("doc_id").alias(doc_id), F.col("only").alias(only), *[F.col(c).alias(n) for c, n in names.items()])
    same_text = F.col(only).isNull() | (F.col(only) == F.xxhash64("text"))
    return (docs.join(marks, (F.col("doc_id") == F.col(doc_id)) & same_text, "left").drop(doc_id, only),
            list(names.values()))


def per_batch(df: DataFrame, make: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]], schema: str) -> DataFrame:
    """Apply the function that ``make`` builds once in each task to every batch of rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        work = make()
        for batch in batches:
            yield work(batch)

    return df.mapInPandas(run, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    folds: int = 3, held_out: int = 1, chars: int = SAMPLE_CHARS) -> pd.DataFrame:
    """Texts and labels to learn from: at most ``per_class`` rows and half of ``chars`` characters
    of either label, but at least one row.

    Rows of the held-out fold, null texts and labels other than 0 and 1 are left out. The rows
    taken are those with the smallest hashes of their ids, so that every run learns the same
    model. ``weight`` tells how many labelled documents a row stands for. Only this bounded
    sample reaches the driver.
    """
    known = (labels.where(F.col(label).isin(0, 1) & (fold(F.col("doc_id"), folds) != held_out))
             .groupBy("doc_id").agg(F.max(label).alias("y")))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = (known.where("y = 0").orderBy(*order).limit(per_class)
              .unionByName(known.where("y = 1").orderBy(*order).limit(per_class)))
    texts = docs.where(F.col("text").isNotNull())
    sizes = (texts.select("doc_id", F.length("text").cast("long").alias("n")).join(F.broadcast(chosen), "doc_id")
             .groupBy("doc_id", "y").agg(F.max("n").alias("n"), F.first(F.xxhash64("doc_id")).alias("order")).toPandas()
             .sort_values(["order", "doc_id"]))
    before = sizes.groupby("y")["n"].cumsum() - sizes["n"]
    fits = (before + sizes["n"] <= chars // 2) | (before == 0)
    if not fits.all():
        chosen = docs.sparkSession.createDataFrame(sizes.loc[fits, ["doc_id", "y"]], "doc_id long, y int")
    rows = (texts.select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).toPandas())
    total = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    rows["weight"] = rows["y"].map(total) / rows.groupby("y")["y"].transform("size")
    return rows.sort_values("doc_id", ignore_index=True)

