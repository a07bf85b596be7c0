"""The text and vector jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm import bpe, licenses, near_vectors, ngram_join, packing, quality, repeats, secret_scan, top_search, url_filter, whitening
from daylake.llm.storage import read


def tokenizer_file(name: str) -> bytes:
    """The content of a file in the folder that TOKENIZER_DIR names, read by the Spark driver only."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, with a checksum of the ids, packed into sequences of 2048 tokens."""
    pieces = packing.token_pieces(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode())
    # Only the checksum travels on: places depend on lengths alone.
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_texts(read(spark, tables_dir, "documents"), ranks)
    return bpe.decode_ids(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four fifths of them."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    machine = quality.train(docs, labels.where(~quality.held_out("doc_id")))
    return quality.score_texts(docs.select("doc_id", "text"), machine).select(
        "doc_id", quality.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = secret_scan.find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.find_licenses(read(spark, tables_dir, "documents"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its passages of 35 or more words that recur, with a digest of what is left."""
    left = repeats.remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate groups of all embeddings, with one vector of each to keep."""
    found = near_vectors.near_duplicates(read(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate groups of all documents, with one document of each to keep."""
    return ngram_join.near_duplicates(read(spark, tables_dir, "documents")).drop("row_id")


def largest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding the five others with the largest inner product, in whole numbers."""
    vectors = read(spark, tables_dir, "embeddings").select(
        "vec_id", F.when(near_vectors.finite("embedding"), F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(256 * x))).alias("vector"))
    return top_search.nearest_rows(vectors, F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four main components of all embeddings, in steps of 1/256, with variance one over the distinct vectors."""
    vectors = read(spark, tables_dir, "embeddings").where(near_vectors.finite("embedding")).select(
        "vec_id", F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(256 * x)).alias("vector"))
    rows, model = whitening.whiten(vectors)
    n, sums = int(model.moments.weight), F.array(*(F.lit(int(s)) for s in model.moments.sums)).cast("array<long>")

    def square(x: Column) -> Column:
        return F.try_multiply(x, x)

    # A deviation that a long cannot hold is null.
    deviation = F.aggregate(F.zip_with("vector", sums, lambda x, s: square(F.try_subtract(F.try_multiply(x, F.lit(n).cast("long")), s))),
                            F.lit(0).cast("long"), F.try_add)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


# Which addresses to keep whatever is known of their paths; the longest that fits decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's address with its verdict."""
    return url_filter.judge_urls(read(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")
