"""Exact search for the largest inner products with a dual-tree cover-tree search.

Queries and data are indexed together: rows go to the nearest of a few centres, and within a centre to groups of bounded
size, each with its covering radius. A pair of a query group and a data group is skipped when its radii prove that
no product can reach the worst k-th score of the queries. The same rule prunes pairs of nodes inside each task,
where both groups are cover trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylake.llm.storage import keep

GROUP_ROWS, QUERY_ROWS = 8192, 2048
# Centres are picked from this many rows at most. They decide how well groups can be skipped, not what is found.
SAMPLE_ROWS, CENTRES = 2048, 16
LEAF = 256


@dataclass
class Node:
    """A set of points within a radius of its centre; a leaf has no children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node]


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Nodes whose children lie apart by half the radius and cover all points within it, down to small leaves."""
    rows = np.arange(len(points)) if rows is None else rows
    centre = points[rows[0]]
    away = np.linalg.norm(points[rows] - centre, axis=1)
    node = Node(rows, centre, float(away.max()), [])
    if len(rows) <= LEAF or not node.radius:
        return node
    nearest, owner, chosen = away, np.zeros(len(rows), np.int64), [0]
    while nearest.max() > node.radius / 2:
        if len(chosen) * LEAF > 4 * len(rows):  # the points are spread too evenly to be told apart by distance
            return node
        chosen.append(int(nearest.argmax()))
        d = np.linalg.norm(points[rows] - points[rows[chosen[-1]]], axis=1)
        owner[d < nearest] = len(chosen) - 1
        nearest = np.minimum(nearest, d)
    for i, first in enumerate(chosen):
        own = rows[owner == i]
        node.children.append(cover_tree(points, np.concatenate((rows[first:first + 1], own[own != rows[first]]))))
    return node


def reach(a: np.ndarray, ra: float, b: np.ndarray, rb: float) -> float:
    """The largest inner product that points around two centres can have, with room for rounding."""
    na, nb = np.linalg.norm(a), np.linalg.norm(b)
    return float(a @ b + na * rb + nb * ra + ra * rb + 1e-9 * (na + ra) * (nb + rb))


def search(queries: np.ndarray, own: np.ndarray, floor: np.ndarray, data: np.ndarray, keys: np.ndarray, row: np.ndarray, k: int
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best data rows of each query as (query, data row, score), ties to smaller keys.

    ``own`` and ``row`` name the rows, so that none finds itself. ``floor`` holds scores that each query has reached k
    times elsewhere; lower ones are not looked for.
    """
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * data.shape[1] < 2 ** 53
    q, d = (queries.astype(np.float64), data.astype(np.float64))
    found = [np.zeros(0, np.int64)] * 3
    worst = floor.copy()
    stack = [(cover_tree(q), cover_tree(d))]
    while stack:
        a, b = stack.pop()
        if reach(a.centre, a.radius, b.centre, b.radius) < worst[a.rows].min():
            continue
        if a.children or b.children:
            split_query = bool(a.children) and (not b.children or a.radius > b.radius)
            pairs = [(x, b) for x in a.children] if split_query else [(a, x) for x in b.children]
            stack += sorted(pairs, key=lambda p: reach(p[0].centre, p[0].radius, p[1].centre, p[1].radius))  # the best comes next
            continue
        score = (q[a.rows] @ d[b.rows].T).astype(np.int64) if exact else queries[a.rows] @ data[b.rows].T
        allowed = (score >= worst[a.rows][:, None]) & (own[a.rows][:, None] != row[b.rows][None])
        i, j = np.nonzero(allowed)
        found = [np.concatenate(x) for x in zip(found, (a.rows[i], b.rows[j], score[i, j]), strict=True)]
        by = np.lexsort((row[found[1]], keys[found[1]], -found[2], found[0]))
        who = found[0][by]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        found = [x[by][place < k] for x in found]
        last = np.flatnonzero(place[place < k] == k - 1)
        worst[found[0][last]] = np.maximum(worst[found[0][last]], found[2][last])
    return found[0], found[1], found[2]


def _matrix(table: pa.Table | pa.RecordBatch, name: str = "vector") -> np.ndarray:
    lists = table[name]
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1) if len(lists) else np.zeros((0, 0), np.int64)


def nearest_rows(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the largest inner product.

    ``vector`` is an array of whole numbers. Returns ``query_id``, ``rank`` (from 1), the key and ``score``; ties go to the smaller
    key. A query finds every row but itself, rows that repeat its key or vector included, and only vectors as long as its
    own; it has fewer results if there are fewer. Rows with a null key, a null or empty vector or a null in it take no part.
    """
    good = F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull()) & F.col(key).isNotNull(), F.lit(False))
    rows = vectors.where(good).select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<long>").alias("vector"),
                                      F.coalesce(is_query, F.lit(False)).alias("query"))
    sample = rows.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).toArrow()["vector"].to_pylist()
    centres: dict[int, np.ndarray] = {}
    for size in {len(v) for v in sample}:
        points = np.array([v for v in sample if len(v) == size], np.float64)
        chosen, nearest = [0], np.linalg.norm(points - points[0], axis=1)
        while len(chosen) < CENTRES and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, np.linalg.norm(points - points[chosen[-1]], axis=1))
        centres[size] = points[chosen]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for one in np.unique(size):
                part = batch.take(pa.array(np.flatnonzero(size == one)))
                x, own = _matrix(part).astype(np.float64), centres.get(int(one), np.zeros((1, one)))
                far = (own ** 2).sum(1) - 2 * x @ own.T
                cell = far.argmin(1)
                radius = np.linalg.norm(x - own[cell], axis=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell + int(one) * CENTRES), pa.array(radius)],
                                                 ["key", "vector", "query", "cell", "away"])

    placed = keep(rows.mapInArrow(assign, "key long, vector array<long>, query boolean, cell long, away double")
                  .withColumn("row", F.monotonically_increasing_id()), "search")

    def grouped(some: DataFrame, most: int, name: str) -> DataFrame:
        sizes = some.groupBy("cell").agg(F.ceil(F.count("*") / most).alias("parts"))
        return some.join(sizes, "cell").withColumn(name, F.struct("cell", F.pmod(F.xxhash64("row"), "parts").alias("part")))

    data, queries = grouped(placed, GROUP_ROWS, "group"), grouped(placed.where("query"), QUERY_ROWS, "block")
    groups = data.groupBy("group").agg(F.max("away").alias("radius"))
    blocks = queries.groupBy("block").agg(F.max("away").alias("radius"))

    def compare(pairs: DataFrame, floors: DataFrame | None) -> DataFrame:
        asked = queries.select("block", "row", "key", "vector")
        asked = (asked.join(floors, "row", "left") if floors is not None else asked.withColumn("floor", F.lit(None).cast("long"))).join(pairs, "block")
        left = asked.select("block", "group", "row", "vector", F.coalesce("floor", F.lit(-(2 ** 62))).alias("floor"))
        right = data.join(pairs, "group").select("block", "group", "row", "key", "vector")
        right = right.toDF(*right.columns)  # both sides come from the same rows; new names tell them apart

        def meet(a: pa.Table, b: pa.Table) -> pa.Table:
            if len(a) and len(b):
                own, row, keys = a["row"].to_numpy(), b["row"].to_numpy(), b["key"].to_numpy()
                i, j, score = search(_matrix(a), own, a["floor"].to_numpy(), _matrix(b), keys, row, k)
                return pa.table({"row": own[i], "found": row[j], "key": keys[j], "score": score})
            return pa.table({n: np.zeros(0, np.int64) for n in ("row", "found", "key", "score")})

        on = ["block", "group"]
        return left.groupBy(*on).cogroup(right.groupBy(*on)).applyInArrow(meet, "row long, found long, key long, score long")

    best = Window.partitionBy("row").orderBy(F.desc("score"), "key", "found")
    # First each block asks one group around its own centre, which gives all its queries a score to beat.
    near = blocks.select("block", F.struct(F.col("block.cell").alias("cell"), F.lit(0).cast("long").alias("part")).alias("group"))
    first = keep(compare(near, None), "search")
    floors = first.groupBy("row").agg(F.count("*").alias("n"), F.min("score").alias("floor")).where(F.col("n") == k).select("row", "floor")
    worst = queries.join(floors, "row", "left").groupBy("block").agg(
        F.when(F.count("floor") == F.count("*"), F.min("floor")).alias("floor"))
    # Then all other groups that the radii don't rule out. There are a few centres for each length of vectors.
    cells = [r[0] for r in groups.select("group.cell").distinct().collect()]
    middle = {c: centres.get(c // CENTRES, np.zeros((CENTRES, c // CENTRES)))[c % CENTRES] for c in cells}
    between = placed.sparkSession.createDataFrame(
        [(a, b, float(middle[a] @ middle[b]), float(np.linalg.norm(middle[a])), float(np.linalg.norm(middle[b])))
         for a in cells for b in cells if a // CENTRES == b // CENTRES], "asked long, cell long, dot double, na double, nb double")
    asked = blocks.join(worst, "block").select("block", "floor", F.col("radius").alias("ra"), F.col("block.cell").alias("asked"))
    reached = F.expr("dot + na * rb + nb * ra + ra * rb + 1e-9 * (na + ra) * (nb + rb)")
    pairs = asked.join(F.broadcast(between), "asked").join(groups.select("group", F.col("radius").alias("rb"), F.col("group.cell").alias("cell")), "cell")
    pairs = pairs.where(F.col("floor").isNull() | (reached >= F.col("floor"))).select("block", "group").join(near, ["block", "group"], "left_anti")
    found = first.union(compare(keep(pairs, "search"), floors)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = placed.where("query").select("row", F.col("key").alias("query_id"))
    return found.join(names, "row").select("query_id", "rank", F.col("key").alias(key), "score")
