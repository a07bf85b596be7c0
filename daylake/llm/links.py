"""Counting the similar pairs among rows that share a bucket, without writing a row for each pair.

Rows come with the buckets that some hashing scheme put them into. A pair can meet in several buckets and is counted
in the smallest one only. Large buckets are compared block by block, each pair of blocks in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.storage import keep

BLOCK_ROWS = 512


def shared_buckets(members: DataFrame) -> DataFrame:
    """From (``id``, ``buckets``: array of long) the buckets worth comparing: (``id``, ``buckets``: array of (bucket, size)).

    Buckets with a single member are dropped, and of buckets with the same members all but one.
    """
    rows = members.select("id", F.explode(F.array_distinct("buckets")).alias("bucket"))
    who = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"who{i}") for i in (1, 2)]
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size"), *who).where("size > 1")
    chosen = sizes.groupBy("size", "who1", "who2").agg(F.min("bucket").alias("bucket")).select("bucket", "size")
    return rows.join(chosen, "bucket").groupBy("id").agg(F.collect_list(F.struct("bucket", "size")).alias("buckets"))


def count_links(rows: DataFrame, similar: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Links between rows (``id``, ``copies``, ``content``: binary, ``buckets`` as given by ``shared_buckets``).

    ``similar`` tells for a list of contents which pairs are links, as a symmetric boolean matrix. Returns (``id``,
    ``links``, ``root``), several rows for an id: ``links`` add up to the copies of all rows linked to it, and the
    pairs of ``id`` and ``root`` connect all rows that links connect.
    """

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        bucket, first, second = (k.as_py() for k in key)
        ids, at = np.unique(table["id"].to_numpy(), return_index=True)  # repeated rows count once
        table = table.take(at)
        linked = similar(table["content"].to_pylist())
        np.fill_diagonal(linked, False)
        if first != second:
            side = table["block"].to_numpy()
            linked &= side[:, None] != side[None]
        if not linked.any():  # most small buckets hold rows that met by chance
            return pa.table({name: np.zeros(0, np.int64) for name in ("id", "links", "root")})
        root = ids.copy()
        while True:
            least = np.minimum(root, np.where(linked, root[None], np.iinfo(np.int64).max).min(1))
            if (least == root).all():
                break
            root = least
        # Pairs that also meet in a smaller bucket are counted there.
        lists = table["all"].combine_chunks()
        row = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy(zero_copy_only=False))
        names = lists.flatten().to_numpy()
        earlier, place = np.unique(names[names < bucket], return_inverse=True)
        if len(earlier):
            inside = np.zeros((len(ids), len(earlier)), np.float32)
            inside[row[names < bucket], place] = 1
            inside = inside[:, inside.sum(0) > 1]
            linked &= inside @ inside.T == 0
        links = linked @ table["copies"].to_numpy()
        found = (links > 0) | (root != ids)
        return pa.table({"id": ids[found], "links": links[found].astype(np.int64), "root": root[found]})

    blocks = F.ceil(F.col("b.size") / BLOCK_ROWS).cast("int")
    spread = rows.select("id", "copies", "content", F.transform("buckets", lambda b: b["bucket"]).alias("all"), F.explode("buckets").alias("b"))
    spread = spread.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    tasks = spread.select(F.col("b.bucket").alias("bucket"), F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                          "block", "id", "copies", "content", "all")
    return tasks.groupBy("bucket", "first", "second").applyInArrow(compare, "id long, links long, root long")


def gather_links(links: DataFrame) -> DataFrame:
    """One row for each id from those of ``count_links``: (``id``, ``links``, ``roots``: the distinct ones)."""
    return keep(links.groupBy("id").agg(F.sum("links").alias("links"), F.collect_set("root").alias("roots")), "links")


def group_edges(gathered: DataFrame) -> DataFrame:
    """Edges (``id``, ``root``) that connect the same ids as all pairs of an id and one of its ``roots`` do.

    Rows of a large bucket have a root from each pair of blocks, and most have the same ones. So each id is tied to its smallest
    root alone, and roots are tied to each other once for every distinct list: the edges grow like the ids.
    """
    ties = gathered.select(F.sort_array("roots").alias("roots")).distinct().select(F.explode("roots").alias("id"), F.array_min("roots").alias("root"))
    return gathered.select("id", F.array_min("roots").alias("root")).union(ties)


def components(edges: DataFrame) -> DataFrame:
    """The connected components of edges (``id``, ``root``): (``id``, ``component``), the smallest id of each.

    Each round ties the larger neighbours of every id to its smallest one, then the smaller ones, until only stars
    are left. Rounds are written to the shared folder, so their lineage stays short.
    """
    edges = edges.where("id <> root").select(F.greatest("id", "root").alias("id"), F.least("id", "root").alias("root")).distinct()
    edges, before = keep(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "root"))).first()
        # A forest of stars has one edge for each id, and no root that has an edge itself.
        if not state[0] or state == before:
            return edges.select("id", F.col("root").alias("component")).union(edges.select("root", "root").distinct())
        before = state
        both = edges.union(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.min("root").alias("least")).select("id", F.least("id", "least").alias("least"))
        large = both.join(least, "id").where("root > id").select(F.col("root").alias("id"), F.col("least").alias("root")).distinct()
        least = large.groupBy("id").agg(F.min("root").alias("least"))
        small = large.join(least, "id")
        edges = keep(small.select("id", F.col("least").alias("root")).union(
            small.where("root <> least").select(F.col("root").alias("id"), F.col("least").alias("root"))).distinct(), "links")
