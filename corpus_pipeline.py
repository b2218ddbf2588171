"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run``
writes it as Parquet and hands it to the next one, so that a lost executor or a
failed stage never costs the stages before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.llm import packing, quality, queries, simhash, surrogates
from forgelake.session import checkpoint_dir, configure, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train_quality(docs, queries.read(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near-duplicates.

    Ids may be NULL or repeated, so rows are told apart by a number of their own;
    a group has a NULL id only if all its ids are.
    """
    # Written, so that every later read finds the same numbers.
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    first = rows.select("__row", "doc_id").join(groups, "__row").groupBy("component_id").agg(F.min_by("__row", order).alias("__row"))
    return rows.join(first, "__row", "left_semi").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    replaced = surrogates.replace_personal_data(docs, queries.SURROGATE_KEY)
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    configure(spark)
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
