"""Finding near-duplicate vectors by p-stable hashing.

Each table projects the vectors, scaled to length one, on several random directions and cuts the projections into cells
of fixed width. Vectors that are close fall into the same cells in one of the tables almost surely. Those that
share all cells of a table are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.llm.arrays import mix
from daylake.llm.links import components, count_links, gather_links, group_edges, shared_buckets
from daylake.llm.storage import keep

LEAST_COSINE = 0.98
# A pair at a cosine of 0.98 shares a table's cells with a probability of 1 in 4, and some table with 0.999.
TABLES, DIRECTIONS, WIDTH = 24, 8, 1.0


def finite(vector: str) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def table_cells(vectors: np.ndarray, label: np.ndarray, tables: int, seed: int = 1) -> np.ndarray:
    """A bucket for each vector and table, from its cells, its label and its dimension."""
    chance = np.random.default_rng([seed, vectors.shape[1]])
    directions = chance.normal(size=(vectors.shape[1], tables * DIRECTIONS))
    shifts = chance.uniform(0, WIDTH, tables * DIRECTIONS)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = np.floor((unit @ directions + shifts) / WIDTH).astype(np.int64).view(np.uint64).reshape(len(vectors), tables, DIRECTIONS)
    bucket = mix(label.astype(np.int64).view(np.uint64)[:, None] + np.arange(tables, dtype=np.uint64) * np.uint64(1 << 40), vectors.shape[1])
    for i in range(DIRECTIONS):
        bucket = mix(bucket ^ mix(cells[:, :, i], i))
    return bucket.view(np.int64)


def _close(least: float):
    def similar(contents: list[bytes]) -> np.ndarray:
        if len({len(c) for c in contents}) > 1:  # different dimensions met by a clash of hashes
            size = np.array([len(c) for c in contents])
            out = np.zeros((len(size), len(size)), dtype=bool)
            for one in np.unique(size):
                at = np.flatnonzero(size == one)
                out[np.ix_(at, at)] = similar([contents[i] for i in at])
            return out
        x = np.frombuffer(b"".join(contents), np.float64).reshape(len(contents), -1)
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        return x @ x.T >= least
    return similar


def near_duplicates(vectors: DataFrame, least: float = LEAST_COSINE, tables: int = TABLES, key: str = "vec_id",
                    vector: str = "embedding", label: str = "label") -> DataFrame:
    """The groups of vectors that are linked by a cosine of at least ``least``, among those with the same label.

    Returns for each row the key, ``n_links`` (other rows that it is linked to) and ``component_id`` (the smallest key that
    links reach, its own included). Rows with a null label, and vectors that are null, zero or hold null or non-finite numbers,
    are linked to nothing. Repeated rows are linked to each other. Labels are integers.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).cast("long").alias("label"))
    good = finite("vector") & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull()
    marks = keep(rows.select("key", "vector", "label", good.alias("good"), F.xxhash64("label", "vector").alias("id")), "vectors")
    # Equal vectors are compared once.
    sets = marks.where("good").groupBy("id").agg(F.count("*").alias("copies"), F.min("key").alias("first"),
                                                 F.first("vector").alias("vector"), F.first("label").alias("label"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            size, flat = lists.value_lengths().to_numpy(zero_copy_only=False), lists.flatten().to_numpy()
            start = np.cumsum(size) - size
            for one in np.unique(size):
                at = np.flatnonzero(size == one)
                x = flat[start[at][:, None] + np.arange(one)]
                x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
                part = batch.take(pa.array(at))
                cells = table_cells(x, part.column("label").to_numpy(), tables)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("copies"), part.column("first"), pa.array([v.tobytes() for v in x], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * tables, pa.int32()), pa.array(cells.ravel()))],
                    ["id", "copies", "first", "content", "buckets"])

    key_type = vectors.schema[key].dataType.simpleString()
    sets = keep(sets.mapInArrow(hashed, f"id long, copies long, first {key_type}, content binary, buckets array<long>"), "vectors")
    contents = sets.drop("buckets").join(shared_buckets(sets), "id")
    links = gather_links(count_links(contents, _close(least)))
    classes = (sets.select("id", "copies", "first").join(links.drop("roots"), "id", "left").join(components(group_edges(links)), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    heads = classes.groupBy("component").agg(F.min("first").alias("head"))
    known = classes.join(heads, "component").select("id", "head", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (marks.where("good").select("key", "id").join(known, "id").select("key", "n_links", "head")
            .union(marks.where(~F.col("good")).select("key", F.lit(0).cast("long"), "key"))
            .select(F.col("key").alias(key), "n_links", F.col("head").alias("component_id")))
