"""The operators applied to whole tables of a folder of Parquet files.

Each function takes ``(spark, sf_dir)``, reads ``<sf_dir>/<table>.parquet``
and returns one row per document, piece or vector. Long outputs such as token
ids and texts are given as digests.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.llm import (
    bpe,
    chat_format,
    embedding_graph,
    jaccard_join,
    licences,
    line_dedup,
    merkle_manifest,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secrets,
    vector_codes,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of all documents' token pieces in sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, sf_dir, "documents"), with_ids=False)
    return packing.pack(pieces, 2048, ["doc_id", "piece"])


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they decode to."""
    return bpe.round_trip(_table(spark, sf_dir, "documents"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets found in every document, counted by pattern and listed as ``kind:start:end``."""
    found = secrets.find_secrets(_table(spark, sf_dir, "documents"))
    of_patterns = F.filter("spans", lambda s: s["kind"].isin(secrets.PATTERN_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in secrets.PATTERN_KINDS],
        F.sha2(secrets.spans_text(of_patterns), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and whether it stays, judged within its language and source."""
    return quality_rules.judge_quality(_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fifth."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, sf_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_classifier.score(docs, quality_classifier.learn(docs, labels))
    predicted = (F.col("score") >= 0.3).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def licence_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents, and lines of documents, that are the entire text of a known licence or notice."""
    return licences.find_licences(_table(spark, sf_dir, "documents"))


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of links of every document among those that share 0.8 of their five-word shingles."""
    return jaccard_join.near_copies(_table(spark, sf_dir, "documents"))


def near_vector_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding among those of its label with a cosine of 0.98 or more."""
    return embedding_graph.near_vectors(_table(spark, sf_dir, "embeddings"))


def repeated_line_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the lines to remove because an earlier line is at least 0.8 similar."""
    docs = _table(spark, sf_dir, "documents")
    removed = line_dedup.removed_by_document(docs)
    return docs.select("doc_id", line_dedup.text_tag().alias("tag")).join(removed, ["doc_id", "tag"], "left").select("doc_id", F.coalesce("lines", F.array()).alias("removed_lines"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and learned texts, read back from its formatted samples."""
    parts = chat_format.read_back(chat_format.format_chats(conversations))
    whole = parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("chars").alias("chars"),
        F.sort_array(F.collect_list(F.struct("sample", "turns", "learned"))).alias("parts"),
    )
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"),
    )


def unrepeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of words of every document, how many lie in passages of an earlier one, and digest of the others."""
    kept = repeated_passages.drop_repeated_passages(_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code of every embedding and what it loses, by itself and summed over its label."""
    codes, books = vector_codes.compress(_table(spark, sf_dir, "embeddings"))
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def manifest_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether a copy passes that lost its line breaks.

    Only documents whose id has an even checksum are tampered with.
    """
    docs = _table(spark, sf_dir, "documents")
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    digest = lambda text: merkle_manifest.digest_of(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), digest(tampered).alias("claimed"))
    siblings = F.array_join(F.transform("proof", lambda p: F.concat(p["left"], p["right"])), "")
    checked = merkle_manifest.with_proofs(leaves).withColumn("folded_root", merkle_manifest.fold(F.col("proof"), F.col("claimed")))
    return checked.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
