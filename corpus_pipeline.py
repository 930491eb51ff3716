"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir). It takes all documents that
its predecessor kept and returns a DataFrame with the same columns; the last one
returns the pieces of the packed sequences. ``run`` writes every stage's result as
Parquet in the session's shared folder and starts the next one from those files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.llm import mixing, near_duplicates, packing, secret_scan, toxicity
from payline.llm.common import saved

#: Documents with this toxicity or more are rejected.
TOXIC = 0.7


def _with_text(docs: DataFrame, row: Column, text: Column) -> list[Column]:
    """The columns of ``docs`` out of a packed row, with another text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [new.get(c, row[c]).alias(c) for c in docs.columns]


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon, fitted to the labels of ``data_dir``, does not reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.fit(docs, labels, "doc_id", "text", "toxic")
    return docs.where(toxicity.score(model, F.col("text")) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, on shingles of five words. Rows with one id stay or go together."""
    others = near_duplicates.group(docs, words=5, percent=80).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret replaced by a mark."""
    ledger = saved(secret_scan.scan_unseen(docs), "secret-ledger")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text"))
    found = secret_scan.spans_by_document(packed, ledger)
    return found.select(*_with_text(docs, F.col("row"), secret_scan.redact(F.col("text"), F.col("spans"))))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources at their target weights: documents repeated, left out, or cut to their share."""
    mixed = mixing.mix(docs, budget_share=1.5, max_epochs=2.0, weights=(3.0, 1.0, 2.0))
    return mixed.select(*_with_text(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]), F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences of 2048 tokens, with their token ids."""
    return packing.pack(docs)


STAGES = [
    ("reject toxic documents", reject_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("redact secrets", redact_secrets),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
