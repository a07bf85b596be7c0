"""Joining texts whose word n-grams overlap, by chosen paths.

Each run gives every text a few of its n-grams, drawn by a hash so that similar texts draw the same ones. Texts that
drew a common n-gram share a bucket. Large buckets are split again by further n-grams, unless their members resemble each
other so much that this would not part them. Buckets are compared in full, with the exact Jaccard coefficient. A single
run finds a pair at the threshold in about two of three cases, so runs are repeated until the target recall. A pair in a
bucket that is split must have further n-grams in common, so texts draw several times as many of those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.arrays import mix, sequence_hashes, span_hashes, text_slices, word_spans
from daylake.llm.links import components, count_links, gather_links, group_edges, shared_buckets
from daylake.llm.storage import keep

NGRAM_WORDS = 5
LEAST_SIMILARITY = 0.8
TARGET_RECALL = 0.9999
SPLITS = 2
# Further n-grams that a pair at the threshold has in common in each run, on average; it needs one for each split.
FURTHER = 4
LARGE_BUCKET = 1024
_RUN_BITS = 6  # the last bits of a bucket or a drawn n-gram name its run
_RUN = (1 << _RUN_BITS) - 1


def runs_for(recall: float) -> int:
    """Runs after which a pair at the threshold has met in a bucket with this probability, even one that was split each time."""
    shared = [math.exp(-FURTHER) * FURTHER ** i / math.factorial(i) for i in range(SPLITS)]
    met = (1 - math.exp(-1)) * (1 - sum(shared))
    return min(_RUN + 1, math.ceil(math.log(1 - recall) / math.log(1 - met)))


def text_ngrams(data: np.ndarray, edges: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as hashes, sorted, and the texts' edges; a shorter text is one n-gram itself."""
    starts, ends = word_spans(data, edges)
    at = np.searchsorted(starts, edges)
    hashes, count = span_hashes(data, starts, ends), np.diff(at)
    row = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(hashes)) - np.repeat(at[:-1], count)
    first = np.flatnonzero(place <= count[row] - words)
    grams = sequence_hashes(hashes, words)[first]
    rows = row[first]
    for i in np.flatnonzero((count > 0) & (count < words)):
        own = hashes[at[i]:at[i + 1]]
        grams, rows = np.append(grams, sequence_hashes(own, len(own), 3)), np.append(rows, i)
    by = np.lexsort((grams, rows))
    grams, rows = grams[by], rows[by]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    return grams[new], np.searchsorted(rows[new], np.arange(len(count) + 1))


def _set_hashes(grams: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each text's set of n-grams."""
    def total(salt: int) -> np.ndarray:
        return mix(np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams, salt), dtype=np.uint64)))[at]), salt).view(np.int64)
    return total(21), total(22)


def _lists(rows: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    by = np.argsort(rows, kind="stable")
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[by], np.arange(n + 1)), pa.int32()), pa.array(values[by].view(np.int64)))


def draw(grams: np.ndarray, at: np.ndarray, runs: int, least: float) -> list[pa.Array]:
    """The n-grams that each text draws in all runs: one in (least x its number) each time, and ``FURTHER`` times as many to split by."""
    n, size = len(at) - 1, np.diff(at)
    row = np.repeat(np.arange(n), size)
    lists = []
    for rate in (1, FURTHER):
        share = np.minimum(1, rate / (least * np.maximum(size, 1)))
        limit = np.repeat((float(2 ** 63) * share).astype(np.uint64) * np.uint64(2) - np.uint64(1), size)
        rows, values = [], []
        for run in range(runs):
            chosen = np.flatnonzero(mix(grams, 100 * rate + run) <= limit)
            rows.append(row[chosen])
            values.append(mix(grams[chosen], run) & ~np.uint64(_RUN) | np.uint64(run))
        lists.append(_lists(np.concatenate(rows), np.concatenate(values), n))
    return lists


def _split_large(sets: DataFrame) -> DataFrame:
    """(``id``, ``bucket``) with large buckets replaced by smaller ones where further n-grams part their members."""
    done = []
    # The n-grams of a path are taken in order, so that no two paths have the same ones.
    open_ = sets.select("id", F.explode(F.array_distinct("drawn")).alias("bucket"), F.lit(-(1 << 63)).alias("last"))
    for _ in range(SPLITS):
        sizes = keep(open_.groupBy("bucket").agg(F.count("*").alias("size")).where(F.col("size") > LARGE_BUCKET), "buckets")
        if sizes.isEmpty():
            break
        large = open_.join(sizes, "bucket", "left_semi").groupBy("id").agg(F.collect_list(F.struct("bucket", "last")).alias("large"))
        run = F.col("bucket").bitwiseAND(F.lit(_RUN))
        same_run = F.filter(F.array_distinct("further"), lambda g: (g.bitwiseAND(F.lit(_RUN)) == run) & (g > F.col("last")) & (g != F.col("bucket")))
        members = keep(large.join(sets.select("id", "further"), "id").select("id", "further", F.inline("large"))
                       .select("id", "bucket", same_run.alias("grams")), "buckets")
        # If half of all members have the same smallest one, they are much alike: the bucket is compared as it is.
        least = members.select("bucket", F.array_min("grams").alias("gram")).where("gram IS NOT NULL").groupBy("bucket", "gram").count()
        most = least.groupBy("bucket").agg(F.max("count").alias("n"))
        split = keep(sizes.join(most, "bucket").where(F.col("n") * 2 < F.col("size")).select("bucket"), "buckets")
        done.append(open_.join(split, "bucket", "left_anti").select("id", "bucket"))
        part = F.shiftleft(F.shiftright(F.xxhash64("bucket", "gram"), _RUN_BITS), _RUN_BITS).bitwiseOR(run)
        parts = members.join(split, "bucket", "left_semi").select("id", "bucket", F.explode("grams").alias("gram"))
        open_ = keep(parts.select("id", part.alias("bucket"), F.col("gram").alias("last")), "buckets")
    found = open_.select("id", "bucket")
    for part in done:
        found = found.union(part)
    return found


def _alike(least: float):
    def similar(contents: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(c, np.uint32) for c in contents]
        size = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(sets)), size)
        _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = np.flatnonzero(count[gram] > 1)
        order = np.cumsum(count > 1) - 1
        row, gram = row[shared], order[gram[shared]]
        both = np.zeros((len(sets), len(sets)), np.float32)
        by = np.argsort(gram, kind="stable")
        row, gram = row[by], gram[by]
        for a in range(0, int(gram[-1]) + 1 if len(gram) else 0, 4096):
            i, j = np.searchsorted(gram, (a, a + 4096))
            held = np.zeros((len(sets), 4096), np.float32)
            held[row[i:j], gram[i:j] - a] = 1
            both += held @ held.T
        return both >= least * (size[:, None] + size[None] - both) - 1e-6
    return similar


def near_duplicates(docs: DataFrame, least: float = LEAST_SIMILARITY, words: int = NGRAM_WORDS, recall: float = TARGET_RECALL,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """The groups of texts that are linked by a Jaccard coefficient of at least ``least`` over their word n-grams.

    Returns for each row the key, ``row_id`` (a hash of key and text), ``class_id`` (the smallest key of its group),
    ``n_links`` (other rows that it is linked to, copies included) and ``kept``, true for one row of each group; rows that
    repeat another one whole are kept with it. Words are compared as they are. Texts without a word, null ones too, are
    linked to nothing. Null keys are allowed and never name a group that has another key.
    """
    runs = runs_for(recall)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("row_id", F.xxhash64("key", "text"))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, edges in text_slices(batch):
                grams, at = text_ngrams(data, edges, words)
                columns = [part.column(0), part.column(2), pa.array(np.diff(at)), *map(pa.array, _set_hashes(grams, at)), *draw(grams, at, runs, least)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "row_id", "size", "id", "id2", "drawn", "further"])

    key_type = docs.schema[key].dataType.simpleString()
    marks = keep(rows.mapInArrow(read_sets, f"key {key_type}, row_id long, size long, id long, id2 long, drawn array<long>, further array<long>"), "ngrams")
    # Texts with the same n-grams are one set; only one of them is compared.
    first = F.min(F.struct(F.col("key").isNull().alias("nameless"), "key", "row_id")).alias("first")
    sets = keep(marks.where("size > 0").groupBy("id", "id2").agg(
        F.count("*").alias("copies"), first, F.first("drawn").alias("drawn"), F.first("further").alias("further")), "sets")

    buckets = shared_buckets(_split_large(sets).groupBy("id").agg(F.collect_set("bucket").alias("buckets")))
    wanted = sets.join(buckets, "id").select("id", "copies", "buckets", F.col("first.row_id").alias("row_id"))

    def read_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, edges in text_slices(batch):
                grams, at = text_ngrams(data, edges, words)
                same = _set_hashes(grams, at)[0] == part.column("id").to_numpy()  # else another row with this row_id
                # Within one pair of texts 32 bits tell n-grams apart, and halve what is sent to the comparisons.
                content = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer(at.astype(np.int64) * 4),
                                                   pa.py_buffer((grams >> np.uint64(32)).astype(np.uint32))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("id", "copies", "buckets")), content],
                                                 ["id", "copies", "buckets", "content"]).filter(pa.array(same))

    contents = rows.select("row_id", "text").join(wanted, "row_id").select("id", "copies", "buckets", "text").mapInArrow(
        read_again, "id long, copies long, buckets array<struct<bucket:long,size:long>>, content binary")
    links = gather_links(count_links(contents, _alike(least)))
    classes = (sets.select("id", "id2", "copies", "first").join(links.drop("roots"), "id", "left").join(components(group_edges(links)), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    heads = classes.groupBy("component").agg(F.min("first").alias("head"))
    known = classes.join(heads, "component").select(
        "id", "id2", "head", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    own = F.struct(F.col("key").isNull().alias("nameless"), "key", "row_id")
    return (marks.where("size > 0").join(known, ["id", "id2"]).select("key", "row_id", "head", "n_links")
            .union(marks.where("size = 0").select("key", "row_id", own.alias("head"), F.lit(0).cast("long")))
            .select(F.col("key").alias(key), "row_id", F.col("head.key").alias("class_id"), "n_links",
                    (F.col("head.row_id") == F.col("row_id")).alias("kept")))
