"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept and is written to the
cluster's shared storage before the next one starts, so a failure costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.llm import jaccard_join, line_dedup, packing, quality_rules, secrets
from squadlake.llm.tables import stored


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after a change of texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are outliers among those of their language and source; null and empty texts are among them."""
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier line already says, and documents that have no words left after it; null texts stay."""
    return _measured(line_dedup.dedup_lines(docs))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, and one row of those that repeat its id and text.

    Texts without words resemble nothing and stay. Rows that share an id but
    not their text are documents of their own.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text")).distinct()
    shared = texts.groupBy("doc_id").count().where("count > 1").select("doc_id")
    copies = jaccard_join.near_copies(docs).where("class_id <> doc_id").select("doc_id").join(shared, "doc_id", "left_anti")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in texts; null texts stay null."""
    return _measured(secrets.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2048 tokens; a null or empty text is its end token alone."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_near_copy),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
