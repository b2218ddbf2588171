"""Jobs over the document, page and vector tables: one function each, taking a
session and the folder that holds the tables (``<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_bpe, embedding_dedup, html_density, katz, packing, quality, ranked_search, simhash, surrogates, toxicity

# Stands in for the secret of a deployment.
SURROGATE_KEY = "surrogates-1"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by its id's CRC-32."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced: doc_id, text, and whether it changed."""
    docs = read(spark, data_dir, "documents")
    return surrogates.replace_personal_data(docs.select("doc_id", "text"), SURROGATE_KEY)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = quality.train_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", in_fold(F.col("doc_id"), 7, 2).alias("held_out"))
    return katz.score_documents(docs, ~F.col("held_out")).withColumn("held_out", in_fold(F.col("doc_id"), 7, 2))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of documents by training sequence, with a checksum of their ids."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def byte_bpe_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(read(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_density.extract_main_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return embedding_dedup.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC).cast("int"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
