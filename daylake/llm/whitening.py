"""Whitening vectors: turned to their principal components and scaled so that each has variance one.

Equal vectors are grouped first. The covariance is fitted over the distinct ones, each weighted by its copies or by one, in
two passes: exact sums, then products of the centred vectors, summed task by task. Every distinct vector is
whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.storage import keep

COMPONENTS = 4
# Components whose variance is a smaller share of the largest one are rounding errors of none.
LEAST_VARIANCE = 1e-12


@dataclass
class Moments:
    """What a fit knows: the total weight, the sum in each dimension and the covariance."""

    weight: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass
class Whitening:
    """A fitted transformation. ``axes`` has a unit eigenvector in each column, by falling ``variance``.

    ``explained`` is each one's share of the whole variance, and ``identity_error`` the largest difference between the
    covariance of the whitened vectors and the identity.
    """

    moments: Moments
    axes: np.ndarray
    variance: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.moments.sums / self.moments.weight) @ self.axes / np.sqrt(self.variance)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def moments(vectors: DataFrame, weight: str = "weight", vector: str = "x") -> Moments:
    """Weight, sums and covariance of vectors of one length; the sums of whole numbers are exact.

    Each task sends one row for each dimension, and Spark adds them up. The Spark driver gets a row for each dimension.
    """
    rows, kind = vectors.select(F.col(weight).alias("weight"), F.col(vector).alias("x")), vectors.schema[vector].dataType.elementType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, total = 0, 0
        for batch in batches:
            if len(batch):
                w = batch.column(0).to_numpy()
                weight, total = weight + int(w.sum()), total + w @ _matrix(batch.column(1))
        if weight:
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total), dtype=np.int32), "weight": np.full(len(total), weight), "total": total})

    found = rows.mapInArrow(add, f"i int, weight long, total {kind}").groupBy("i").agg(F.sum("weight"), F.sum("total")).orderBy("i").collect()
    if not found:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    n, sums = found[0][1], np.array([r[2] for r in found])
    mean = sums / n

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(1)) - mean
                products += (x * batch.column(0).to_numpy()[:, None]).T @ x
        if products.any():
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(mean), dtype=np.int32), "row": list(products)})

    def add_rows(key: tuple, parts: pa.Table) -> pa.Table:
        return pa.table({"i": [key[0].as_py()], "row": [_matrix(parts["row"].combine_chunks()).sum(0)]}, schema=pa.schema([("i", pa.int32()), ("row", pa.list_(pa.float64()))]))

    products = np.zeros((len(mean), len(mean)))
    for r in rows.mapInArrow(multiply, "i int, row array<double>").groupBy("i").applyInArrow(add_rows, "i int, row array<double>").toLocalIterator():
        products[r["i"]] = r["row"]
    return Moments(n, sums, products / n)


def principal(found: Moments, components: int) -> Whitening:
    """The components with the largest variance, as many as have any."""
    variance, axes = np.linalg.eigh((found.covariance + found.covariance.T) / 2)
    variance, axes = variance[::-1], axes[:, ::-1]
    some = variance[:components] > LEAST_VARIANCE * max(variance[:1].max(initial=0), np.finfo(float).tiny)
    variance, axes = variance[:components][some], axes[:, :components][:, some]
    return Whitening(found, axes, variance, variance / max(np.trace(found.covariance), np.finfo(float).tiny))


def whiten(vectors: DataFrame, components: int = COMPONENTS, by_copies: bool = False, vector: str = "vector") -> tuple[DataFrame, Whitening]:
    """The rows with ``whitened``, an array of up to ``components`` numbers, and the transformation.

    With ``by_copies`` a vector counts as often as it occurs in the fit, else once. Null and empty vectors, and those that hold
    nulls, take no part and give no row; nor do vectors of another length than most (of two as frequent, the
    longer counts). Fewer components are returned where the vectors vary in fewer directions, none at all for a single vector.
    Numbers have to be finite. All columns are kept; one named ``whitened`` is replaced.
    """
    rows = vectors.drop("whitened").where(F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull()), F.lit(False)))
    groups = keep(rows.groupBy(F.col(vector).alias("x")).agg(F.count("*").alias("copies")), "vectors")
    usual = groups.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    groups = groups.where(F.size("x") == (usual["length"] if usual else 0)).withColumn("weight", F.col("copies") if by_copies else F.lit(1).cast("long"))
    model = principal(moments(groups), components)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                turned = model(_matrix(batch.column(0)))
                edges = pa.array(np.arange(len(batch) + 1) * turned.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(edges, pa.array(turned.ravel()))], ["x", "weight", "whitened"])

    kind = vectors.schema[vector].dataType.simpleString()
    done = keep(groups.select("x", "weight").mapInArrow(turn, f"x {kind}, weight long, whitened array<double>"), "vectors")
    if len(model.variance):
        model.identity_error = float(np.abs(moments(done, vector="whitened").covariance - np.eye(len(model.variance))).max())
    return rows.join(done.select(F.col("x").alias(vector), "whitened"), vector).select(*rows.columns, "whitened"), model
