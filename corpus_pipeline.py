"""Prepare a folder's documents for training: judge, deduplicate, mix and encode them.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows that the
stage before it returned.  Stages keep columns of any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import byte_bpe, host_rules, mixing, passages, queries, similarity
from footfall.llm.blocks import numbered, settled, stored
from footfall.operators.sizing import broadcast_if_small


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without the rows of these numbers."""
    placed = numbered(docs, F.struct("*").alias("doc"))
    return placed.join(broadcast_if_small(stored(rows.select("row"))), "row", "left_anti").select("doc.*")


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their host."""
    return without(docs, host_rules.judged(numbered(docs, "text", "source"), keep=["row"]).where("not kept"))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return without(docs, similarity.near_copies(docs).where("row <> first_row"))


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one."""
    cleaned = passages.without_repeats(docs, counts=False)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice."""
    return mixing.mixed(docs, placed=False)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as token ids, with their number and the digest of the text that they decode to.

    The new columns ids, n_tokens and decoded_sha256 replace any of the same name.
    """
    ranks = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.with_token_ids(docs, ranks, decoded_sha256="decoded_sha256")
    return encoded.drop("text").withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", quality),
    ("near_copies", near_copies),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's result is stored for the next."""
    docs = queries.documents(spark, data_dir)
    for _, stage in STAGES[:-1]:
        docs = settled(spark, lambda: stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
