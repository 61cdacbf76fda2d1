"""Runnable jobs over a folder of tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import byte_bpe, host_rules, language_model, mixing, nearest, passages, ranking, repeated_bytes, similarity, token_files, toxicity, vector_copies
from footfall.session import new_work_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file; ``folder`` defaults to the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it is kept on its host."""
    return host_rules.judged(documents(spark, data_dir))


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and list them as read back from there."""
    folder = new_work_dir(spark, "token-files")
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()
    token_files.write_token_files(documents(spark, data_dir), folder, tokenizer)
    return token_files.read_token_files(spark, folder)


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    encoded = byte_bpe.with_token_ids(documents(spark, data_dir).select("doc_id", "text"), ranks, decoded_sha256="decoded_sha256")
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256",
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all texts under a model that doesn't know every seventh of them."""
    held_out = "crc32(cast(doc_id as string)) % 7 = 2"
    scores = language_model.scored(documents(spark, data_dir), trained=f"not coalesce({held_out}, false)")
    return scores.withColumn("held_out", ~F.col("learned")).drop("learned")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all texts, learnt from four fifths of the labels; ``held_out`` marks the rest."""
    held_out = "coalesce(crc32(cast(doc_id as string)) % 5 = 0, false)"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = toxicity.scored(documents(spark, data_dir), labels, learn=f"not {held_out}")
    return scores.select("doc_id", F.expr(held_out).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest.neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), queries="vec_id % 100 = 0")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return similarity.near_copies(documents(spark, data_dir), width=4, percent=85) \
        .select("doc_id", "n_shingles", "component_id", "n_links")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mix in which small sources are read up to twice."""
    return mixing.mixed(documents(spark, data_dir)).select("doc_id", "source", "pass_no", "place")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands, nearly word for word, in an earlier one."""
    cleaned = passages.without_repeats(documents(spark, data_dir))
    return cleaned.select("doc_id", "removed_words", "removed_passages", F.sha2("text", 256).alias("kept_sha256"))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document belong to repeated 400-byte strings, and a digest of the others."""
    cleaned = repeated_bytes.without_repeated_bytes(documents(spark, data_dir), keep=["doc_id"])
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item's words best."""
    return ranking.ranked(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal vectors within each label."""
    return vector_copies.near_copies(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
