"""The corpus operators applied to the whole tables of a data folder.

Each function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet`` and ``benchmark.parquet``, and returns one row per document,
piece or match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.llm import (
    lexical_search,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeats,
    secret_scan,
    squares_packing,
    token_alignment,
    toxicity,
    vector_search,
)
from payline.llm.common import saved, word_count


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document gives to a mix of one and a half times the corpus, weighted by source, at most two epochs."""
    docs = _table(spark, data_dir, "documents")
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    targets = mixing.source_targets(sizes, budget_share=1.5, max_epochs=2.0, weights=(3.0, 1.0, 2.0))
    return mixing.mix_plan(sizes, targets, "doc_id").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, access keys, long hex strings and private keys."""
    docs = _table(spark, data_dir, "documents")
    ledger = saved(secret_scan.scan_unseen(docs), "secret-ledger")
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = ("assign", "access", "hex")
    return secret_scan.spans_by_document(docs, ledger).select(
        "doc_id", *[count(k) for k in base],
        F.sha2(secret_scan.span_list(spans, base), 256).alias("base_sha256"),
        secret_scan.span_list(spans).alias("spans"))


def _remainder(key: str, n: int) -> Column:
    """CRC-32 of the id's text modulo ``n``: which fold a document is in."""
    return F.crc32(F.col(key).cast("string")) % n


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw a fifth of the labels."""
    docs, held_out = _table(spark, data_dir, "documents"), _remainder("doc_id", 5) == 0
    model = quality.fit(docs, _table(spark, data_dir, "labels").where(~held_out), "doc_id", "text", "quality")
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon that never saw a third of the labels."""
    docs, held_out = _table(spark, data_dir, "documents"), _remainder("doc_id", 3) == 1
    model = toxicity.fit(docs, _table(spark, data_dir, "labels").where(~held_out), "doc_id", "text", "toxic")
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048, with a checksum of each piece."""
    return packing.pack(_table(spark, data_dir, "documents")).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others, over components in 256ths."""
    vectors = vector_search.integer_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return vector_search.top_k(vectors, F.col("id") % 50 == 0).withColumnRenamed("id", "vec_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share at least four fifths of their word pairs, directly or through others."""
    return near_duplicates.group(_table(spark, data_dir, "documents"), words=2, percent=80)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words every document loses to passages of 35 words found elsewhere, and a checksum of the rest."""
    kept = repeats.remove_repeats(_table(spark, data_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def fewest_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in as few sequences of 2048 as the sum-of-squares rule needs."""
    return squares_packing.pack(_table(spark, data_dir, "documents")).select(
        "doc_id", "piece", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "sequence_id", "offset")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where a benchmark leaked into the corpus."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, scored by how common each link is in the corpus."""
    alignment = token_alignment.align(_table(spark, data_dir, "documents"))
    documents = token_alignment.aligned_documents(alignment).select(
        "number", F.col("key").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return documents.join(token_alignment.link_scores(alignment), "number", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256")
