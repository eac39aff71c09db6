"""Jobs over the stored tables ``documents``, ``labels`` and ``embeddings``, each with its production settings.

Models learn from a fixed part of the labelled documents, told by a checksum of the document's id; the results
mark the rest as held out, so accuracy can be measured on them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import (
    bpe,
    filter_audit,
    forest,
    language_id,
    packing,
    quality_rank,
    quality_rules,
    search,
    sharding,
    simhash,
    substring,
    toxicity,
)
from wardline.llm._text import among

SHARDS = 40


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """Which of several folds a document is in; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _held_out(folds: int, fold: int) -> Column:
    return F.coalesce(_fold(folds) == fold, F.lit(False)).alias("held_out")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of 40, its slot there, and its shard if there were one more."""
    placed = sharding.shard_records(_documents(spark, root), "doc_id", "text", [1.0] * SHARDS, [1.0] * (SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    docs = _documents(spark, root)
    model = language_id.fit_languages(docs.filter(_fold(3) != 1), tokenizer_file("piece_bpe_32k.model"))
    return language_id.identify_language(docs, model).select("doc_id", _held_out(3, 1), "lang_pred", "score")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of a document in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(_documents(spark, root), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Word scores learned from the labelled documents that are not held out."""
    return toxicity.fit_toxicity(docs, labels.filter(_fold(3) != 1))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, and its toxic passages."""
    docs = _documents(spark, root)
    model = toxicity_model(docs, _labels(spark, root))
    return toxicity.score_toxicity(docs, model).select("doc_id", _held_out(3, 1), "score", "predicted", "passages")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's byte-pair ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(_documents(spark, root), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from preferences."""
    docs = _documents(spark, root)
    model = quality_rank.fit_quality(docs, _labels(spark, root).filter(_fold(4) != 2))
    return quality_rank.score_quality(docs, model).select("doc_id", _held_out(4, 2), "score", "predicted")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has too."""
    return substring.remove_repeats(_documents(spark, root))


def judge_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """The quality rules' verdict on every document; all texts labelled good are the trusted ones."""
    trusted = among(docs.select("doc_id", "text"), labels.filter("quality = 1"), "doc_id")
    return quality_rules.apply_quality_rules(docs, quality_rules.trusted_ratio(trusted, docs), key)


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Surface counts and the quality rules' verdict for every document."""
    return judge_documents(_documents(spark, root), _labels(spark, root))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors, by inner product of whole numbers, of every fiftieth vector."""
    vectors = search.whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding", 256)
    return search.top_k(vectors.filter(F.col("id") % 50 == 0), vectors, 5)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(_documents(spark, root), shingle=3, distance=2)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove, in every order, for each language: A short, B repetitive, C shouting, D signs, E copied."""
    counts = filter_audit.count_failures(_documents(spark, root), _labels(spark, root), "lang")
    return filter_audit.audit_filters(counts, "ABCDE")


def neighbouring_vectors(spark: SparkSession, root: str) -> DataFrame:
    """About the twenty nearest vectors, by inner product, of every twentieth vector."""
    vectors = forest.clean_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding")
    return forest.nearest(vectors.filter(F.col("id") % 20 == 0), vectors, 20)
