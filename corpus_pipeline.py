"""Turning raw documents into packed training sequences, stage by stage.

Each stage reads all documents that the one before it left, and its result is written before the next begins, so a lost
executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm import ngram_join, packing, quality, queries, repeats, secret_scan
from daylake.llm.storage import keep, read

LEAST_QUALITY = 0.3


def _like(docs: DataFrame, result: DataFrame) -> DataFrame:
    """The columns of the documents, with the number of characters brought up to date where there is one."""
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    machine = quality.train(docs, read(spark, sf_dir, "labels"))
    return quality.score_texts(docs, machine).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    kept = ngram_join.near_duplicates(docs).where("kept").select("row_id").distinct()
    rows = docs.withColumn("row_id", F.xxhash64("doc_id", "text"))
    # Rows that repeat another one whole have its id; one of them stays.
    return rows.join(kept, "row_id").dropDuplicates(["row_id"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that recur; those with nothing else go."""
    left = repeats.remove_repeats(docs).where("n_removed < n_words or n_words = 0")
    return _like(docs, left)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a mark in place of every credential."""
    return _like(docs, secret_scan.redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 2048 tokens."""
    return packing.pack_pieces(packing.token_pieces(docs, queries.tokenizer_file("byte_bpe_50k.json").decode()))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
