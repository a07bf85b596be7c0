"""The tree of shared beginnings of conversations, with what could be saved by reading each beginning once.

A turn has an id of fixed width, and a conversation is the string of its turns' ids. These strings are sorted over the
cluster, so each task builds a radix tree over its own stretch of them. Only beginnings of a task's first and last
string can also lie in other tasks; these few are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylake.llm.radix import RadixTree
from daylake.llm.storage import keep

ID_BYTES = 16
# Turns in the tree of one task, about.
TASK_TURNS = 500_000
# Copies of a conversation are gathered for this many numbers at a time, so no task gets all of them as rows.
NUMBERS = 1 << 16


def _paths(conversations: DataFrame, key: str, turns: str) -> DataFrame:
    """The distinct conversations: ``path`` (turn ids), ``sizes`` (bytes of each text) and their copies in blocks of numbers."""
    def text(turn: Column, name: str) -> Column:
        return F.coalesce(turn[name], F.lit(""))

    def turn_id(turn: Column) -> Column:
        whole = F.concat(F.octet_length(text(turn, "role")).cast("string"), F.lit(" "), text(turn, "role"), text(turn, "text"))
        return F.substring(F.sha2(whole, 256), 1, 2 * ID_BYTES)

    said = F.coalesce(turns, F.array().cast(conversations.schema[turns].dataType))
    rows = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("number"), F.unhex(F.array_join(F.transform(said, turn_id), "")).alias("path"),
        F.transform(said, lambda t: F.octet_length(text(t, "text"))).alias("sizes"))
    numbers = F.array_join(F.sort_array(F.collect_list("number")).cast("array<string>"), ",")
    return rows.groupBy("path", F.floor(F.col("number") / NUMBERS).alias("block")).agg(
        F.first("sizes").alias("sizes"), F.count("*").alias("copies"), F.min("number").alias("first"), numbers.alias("numbers"))


_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "ends_sha256 string, node binary, above binary, size long, edge long")


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one task's tree. Those on the edges of its stretch have a digest, ``node``, and hold only what lies inside."""
    tree, last, digest = RadixTree(), None, None
    copies, firsts, sizes, ends, edge_paths = [], [], [], [], [b"", b""]
    for batch in batches:
        lengths, edges = batch.column(2).flatten().to_numpy(), np.concatenate(([0], np.cumsum(batch.column(2).value_lengths().to_numpy())))
        for i, (path, n, first, numbers) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 3, 4, 5)), strict=True)):
            if path == last:  # a further block of copies
                copies[-1], firsts[-1] = copies[-1] + n, min(firsts[-1], first)
                digest.update(b"," + numbers.encode())
                continue
            if digest:
                ends.append(digest.hexdigest())
            tree.insert(path)
            copies.append(n)
            firsts.append(first)
            sizes.append(lengths[edges[i]:edges[i + 1]])
            digest, last = hashlib.sha256(numbers.encode()), path
            edge_paths = [path if len(copies) == 1 else edge_paths[0], path]
    if not copies:
        return
    ends.append(digest.hexdigest())
    parent, depth, sample, at = tree.steps(ID_BYTES)
    start = np.concatenate(([0], np.cumsum([len(s) for s in sizes])))
    size = np.where(depth > 0, np.append(np.concatenate(sizes), 0)[start[sample] + np.maximum(depth, 1) - 1], 0).astype(np.int64)
    count, least = np.zeros(len(parent), np.int64), np.full(len(parent), np.iinfo(np.int64).max)
    count[at], least[at] = copies, firsts
    levels = np.split(by := np.argsort(-depth, kind="stable"), np.flatnonzero(np.diff(depth[by])) + 1)[:-1]  # deepest first, no root
    for rows in levels:
        np.add.at(count, parent[rows], count[rows])
        np.minimum.at(least, parent[rows], least[rows])
    # The beginnings of the first and of the last string, from the root on.
    edges = []
    for row in (at[0], at[-1]):
        edge = [row]
        while parent[edge[-1]] >= 0:
            edge.append(parent[edge[-1]])
        edges.append(np.array(edge[::-1]))
    inner = np.ones(len(parent), dtype=bool)
    inner[np.concatenate(edges)] = False
    children = np.bincount(parent[inner], minlength=len(parent))
    leaves, saved = (inner & (children == 0)).astype(np.int64), np.where(inner, (count - 1) * size, 0)
    for rows in levels:
        np.add.at(leaves, parent[rows], leaves[rows])
        np.add.at(saved, parent[rows], saved[rows])
    end = np.full(len(parent), None, dtype=object)
    end[at] = ends
    names = np.full(len(parent), None, dtype=object)
    for edge, path in zip(edges, edge_paths, strict=True):
        running = hashlib.blake2b(digest_size=16)
        for i, row in enumerate(edge):
            running.update(path[max(i - 1, 0) * ID_BYTES:i * ID_BYTES])
            names[row] = running.copy().digest()
    above = np.where(parent >= 0, names[parent], None)
    part = 2 * TaskContext.get().partitionId()
    known = inner & ~inner[parent]  # the parent's number is known later

    def rows(chosen: np.ndarray, edge: int | None, again: np.ndarray | bool = False) -> pa.RecordBatch:
        some = 1 - np.broadcast_to(again, len(chosen)).astype(np.int64)  # nodes on both edges count once
        up = pa.array(least[parent[chosen]], mask=(parent[chosen] < 0) | known[chosen] | ~inner[chosen])
        columns = [least[chosen], depth[chosen], up, *(x[chosen] * some for x in (count, children, leaves, saved)), pa.array(end[chosen], pa.string()),
                   pa.array(names[chosen], pa.binary()), pa.array(above[chosen], pa.binary()), size[chosen], pa.array([edge] * len(chosen), pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [c.split()[0] for c in _NODES.split(", ")])

    yield rows(edges[0], part)
    yield rows(edges[1], part + 1, np.isin(edges[1], edges[0]))
    for i in range(0, len(parent), 1 << 16):
        yield rows(np.flatnonzero(inner[i:i + (1 << 16)]) + i, None)


def _join_edges(nodes: DataFrame) -> DataFrame:
    """Whole nodes from the parts that several tasks have of them."""
    parts = nodes.where("node is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = keep(parts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256"),
                                           F.max("above").alias("above"), F.max("size").alias("size"), F.min("edge").alias("owner")), "nodes")
    below = whole.groupBy(F.col("above").alias("node")).agg(F.count("*").alias("more"))
    whole = whole.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # Each node counts on one edge that holds it, and so for all nodes above it.
    own = whole.select("node", "owner", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("save"))
    up = Window.partitionBy("edge").orderBy(F.desc("depth"))
    added = parts.select("node", "edge", "depth").join(own, "node").select("node", *(
        F.sum(F.when(F.col("edge") == F.col("owner"), F.col(c)).otherwise(0)).over(up).alias(c) for c in ("leaf", "save")))
    added = added.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.sum("save").alias("save"))
    return whole.join(added, "node").withColumns({"n_leaves": F.col("n_leaves") + F.col("leaf"), "saved_tokens": F.col("saved_tokens") + F.col("save")})


def shared_beginnings(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` is an array of structs with ``role`` and ``text``, where null counts as empty; so does a null array. Keys are
    whole numbers; rows without one take no part, and repeated rows count each time. A node is named by ``conv_id``, the
    smallest key among its members, and ``depth``. ``n_convs`` counts the members, ``n_children`` the next longer nodes and
    ``n_leaves`` the nodes without any in its subtree. ``saved_tokens`` has the bytes of text in the subtree that are repeated.
    ``ends_sha256`` is the digest of the keys that end here, in order and joined by commas. No conversation gives no node.
    """
    paths = keep(_paths(conversations, key, turns), "paths")
    tasks = (paths.agg(F.sum(F.length("path"))).first()[0] or 0) // (ID_BYTES * TASK_TURNS) + 1
    nodes = keep(paths.repartitionByRange(tasks, "path").sortWithinPartitions("path", "block").mapInArrow(_grow, _NODES), "nodes")
    edges = _join_edges(nodes)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("node is null")
    below = inner.where("above is not null").drop("parent_conv_id").unionByName(edges, allowMissingColumns=True)
    below = below.join(edges.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id")), "above", "left")
    nothing = F.sha2(F.lit(""), 256)
    return inner.where("above is null").select(columns).union(below.select(columns)).withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
